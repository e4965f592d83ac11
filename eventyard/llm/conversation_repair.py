"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Each turn can be kept, given another role or deleted, and empty turns can be inserted. What edits cost and how
they are spelled is one whole number: high digits carry the cost, low digits of fixed width the letters of
the edits in order, with zeros after the last. The least number is thus the cheapest repair, and of several
cheapest ones the first in ASCII order. It is found from the last turn back to the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.llm.components import stored
from eventyard.session import run_dir

# Letters of the edits, by the digits that keep their ASCII order; 0 pads the end.
LETTERS = {1: "D", 2: "I", 3: "K", 4: "R"}
DELETE, INSERT, KEEP, REROLE = LETTERS
DIGIT = 3  # bits
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED = 5  # for a turn that stays although it breaks off
SPACE = " \t\n\x0b\x0c\r"

# What may follow nothing, a system turn, a user turn and an assistant turn; a repair ends on nothing or the last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
FOLLOWS = {NOTHING: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}


class Turn(NamedTuple):
    """What a repair needs to know of a turn: the first letter of its role, and its faults."""

    initial: str
    must_go: bool
    truncated: bool


class Edit(NamedTuple):
    """One edit: its digit, the turn it is about (none for an inserted one) and the role it leaves there."""

    digit: int
    turn: int | None
    state: int


def cheapest_edits(turns: list[Turn]) -> tuple[int, list[Edit]]:
    """The least cost of repairing a conversation, and the edits in order."""
    width = DIGIT * (2 * len(turns) + 2)  # no more than one turn is ever inserted before each and at the end
    first, letters = width - DIGIT, (1 << width) - 1

    def before(digit: int, cost: int, rest: int) -> int:
        """The weight of an edit followed by edits of the weight ``rest``."""
        low = rest & letters
        return rest - low + (cost << width) + (digit << first) + (low >> DIGIT)

    def with_insertion(weights: list) -> list[tuple[int, Edit | None] | None]:
        """Per state, the better of going on as it is and inserting an empty turn first."""
        best = []
        for state, rest in enumerate(weights):
            options = [] if rest is None else [(rest, None)]
            role = FOLLOWS[state][-1]
            if weights[role] is not None:
                options.append((before(INSERT, COSTS[INSERT], weights[role]), Edit(INSERT, None, role)))
            best.append(min(options, key=lambda o: o[0], default=None))
        return best

    after = with_insertion([0, None, None, 0])
    steps = []  # from the last turn to the first: what to do with it, and what to insert after it
    for number in range(len(turns) - 1, -1, -1):
        turn, weights, edits = turns[number], [], []
        penalty = TRUNCATED if turn.truncated else 0
        for state in range(4):
            options = []

            def option(digit: int, cost: int, to: int) -> None:
                if after[to] is not None:
                    options.append((before(digit, cost, after[to][0]), Edit(digit, number, to)))

            option(DELETE, COSTS[DELETE], state)
            if not turn.must_go:
                if INITIALS.get(turn.initial) in FOLLOWS[state]:
                    option(KEEP, COSTS[KEEP] + penalty, INITIALS[turn.initial])
                option(REROLE, COSTS[REROLE] + penalty, FOLLOWS[state][-1])
            best = min(options, key=lambda o: o[0], default=(None, None))
            weights.append(best[0])
            edits.append(best[1])
        steps.append((edits, after))
        after = with_insertion(weights)
    total, state, chosen = after[NOTHING][0], NOTHING, []
    for edits, insertions in [(None, after), *reversed(steps)]:
        if edits:
            chosen.append(edits[state])
            state = edits[state].state
        insertion = insertions[state][1]
        if insertion:
            chosen.append(insertion)
            state = insertion.state
    return total >> width, chosen


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _report(rows: list[tuple]) -> tuple[dict, list[dict]]:
    """What is wrong with a conversation's rows (turn, initial, last character, digest), and its repaired turns."""
    seen, turns = set(), []
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, initial, last, digest in rows:
        fault = "blank" if not last else "duplicate" if digest in seen else "truncated" if last not in ".!?" else None
        seen.add(digest)
        if fault:
            faults[fault] += 1
        turns.append(Turn(initial, fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {t for t, *_ in rows if t is not None}
    cost, edits = cheapest_edits(turns)
    report = {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **faults,
        "illegal": sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
        "cost": cost,
        "audit": "".join(LETTERS[e.digit] for e in edits),
    }
    kept = [
        {"digest": None if e.turn is None else rows[e.turn][3], "role": None if e.digit == KEEP else ROLES[e.state]}
        for e in edits
        if e.digit != DELETE
    ]
    return report, kept


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Reports on all conversations, and their repaired turns.

    The report has a row for each conversation: gaps (missing turn numbers), blank, duplicate and truncated turns (the
    first fault of each counts), illegal pairs of neighbouring roles, and cost and audit (letters of the edits)
    of the cheapest repair. Blank and duplicate turns must go. The repaired turns are rows of ``key``, place
    (from 0), role and text. Turns are taken by number, nulls first, then by role and a digest of the text; null roles and
    texts count as one space. Rows without a key belong together as one more conversation. Only roles and faults
    of a conversation come together in one task; texts are joined to the repaired turns afterwards.
    """
    root = run_dir(turns.sparkSession, "conversation-repair")
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    rows = rows.withColumn("digest", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    facts = rows.select(
        "key", "turn", "role", F.left("role", F.lit(1)).alias("initial"), F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).alias("last"), "digest"
    )
    order = ["key", F.asc_nulls_first("turn"), "role", "digest"]
    facts = facts.repartition("key").sortWithinPartitions(*order).select("key", "turn", "initial", "last", "digest")
    kind = turns.schema[key].dataType.simpleString()
    shape_sql = f"key {kind}, {REPORT}, kept array<struct<digest:string,role:string>>"

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = ((r[0], r[1:]) for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        for key, members in groupby(stream, key=lambda r: r[0]):
            report, kept = _report([facts for _, facts in members])
            yield pa.RecordBatch.from_pylist([{"key": key, **report, "kept": kept}], schema=shape)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    shape = to_arrow_schema(StructType.fromDDL(shape_sql))
    decided = stored(facts.mapInArrow(decide, shape_sql), f"{root}/decided")
    kept = decided.select("key", F.posexplode("kept").alias("place", "k")).select("key", "place", "k.digest", F.col("k.role").alias("new_role"))
    # Of equal turns only the first can stay, so a digest names one turn of a conversation.
    texts = rows.groupBy("key", "digest").agg(F.any_value("role").alias("role"), F.any_value("text").alias("text"))
    same = kept["key"].eqNullSafe(texts["key"]) & (kept["digest"] == texts["digest"])
    repaired = kept.join(texts, same, "left").select(
        kept["key"].alias(key), "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return decided.drop("kept").withColumnRenamed("key", key), repaired


def text_digests(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """The SHA-256 of each conversation's turns as ``role:text`` lines, read as a stream so that a conversation
    of any length fits."""
    lines = repaired.select(F.col(key).alias("key"), "place", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("key").sortWithinPartitions("key", "place").select("key", "line")
    kind = repaired.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        for key, members in groupby(stream, key=lambda r: r[0]):
            digest, between = sha256(), b""
            for _, line in members:
                digest.update(between + line.encode())
                between = b"\n"
            yield pa.RecordBatch.from_pylist([{"key": key, "repaired_sha256": digest.hexdigest()}], schema=shape)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    shape = to_arrow_schema(StructType.fromDDL(f"key {kind}, repaired_sha256 string"))
    return lines.mapInArrow(run, f"key {kind}, repaired_sha256 string").withColumnRenamed("key", key)
