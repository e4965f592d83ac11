import itertools
import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from eventyard.llm.conversation_repair import LETTERS, Turn, cheapest_edits, repair_conversations, text_digests

SPACE = " \t\n\x0b\x0c\r"


def by_brute_force(turns):
    """The least (cost, audit) over all edits with up to three inserted turns, and the repaired initials."""
    best = None
    inserts = [[(5, "I", "u"), (5, "I", "a")]]
    choices = []
    for t in turns:
        kept = [] if t.must_go else [(5 * t.truncated + c, e, r) for c, e, r in ((0, "K", t.initial), (1, "R", "u"), (1, "R", "a"))]
        choices.append([(2, "D", ""), *kept])
    gaps = range(len(turns) + 1)
    for count in range(4):
        for places in itertools.combinations_with_replacement(gaps, count):
            line = []
            for i in gaps:
                line += inserts * places.count(i) + choices[i : i + 1]
            for edits in itertools.product(*line):
                if re.fullmatch("(s?(ua)+)?", "".join(r for _, _, r in edits)):
                    found = (sum(c for c, _, _ in edits), "".join(e for _, e, _ in edits))
                    best = min(best or found, found)
    return best


def test_cheapest_edits_equal_brute_force():
    r = random.Random(1)
    for _ in range(400):
        turns = [Turn(r.choice("suuaax"), r.random() < 0.15, r.random() < 0.3) for _ in range(r.randrange(5))]
        cost, edits = cheapest_edits(turns)
        assert (cost, "".join(LETTERS[e.digit] for e in edits)) == by_brute_force(turns), turns


def test_reports_and_repaired_turns(spark):
    # Made-up conversations with every fault; the last one is sound.
    rows = [
        (1, None, "system", "Be brief."), (1, 2, "user", "Hi"), (1, 2, "user", "Hi"), (1, 5, "assistant", " \t"), (1, 6, "assistant", "Yes. \n"),
        (2, 1, "assistant", "Well."), (2, 2, None, None), (3, 0, "user", "é?"), (3, 1, "assistant", "𝄞!"), (None, 1, "user", "a" * 100_000 + "."),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("key", F.lit(1)).withColumn("place", F.lit(1))
    report, repaired = repair_conversations(table)
    found = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found[1] == (2, 1, 1, 1, 2, 7, "RDDDK")
    assert found[2] == (0, 1, 0, 0, 1, 4, "DD")
    assert found[3] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[None] == (0, 0, 0, 0, 0, 2, "D")
    turns = {}
    for r in repaired.orderBy("place").collect():
        turns.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert turns == {1: ["user:Be brief.", "assistant:Yes. \n"], 3: ["user:é?", "assistant:𝄞!"]}
    digests = {r["conv_id"]: r["repaired_sha256"] for r in text_digests(repaired).collect()}
    assert digests == {k: sha256("\n".join(lines).encode()).hexdigest() for k, lines in turns.items()}


def test_no_conversations(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == 0 and text_digests(repaired).count() == 0
