"""Find passages of benchmark items in texts, with one Aho-Corasick automaton over all of them.

Items and texts are normalised alike: lower case A to Z, and words of digits, letters and anything beyond
ASCII. Every run of ``size`` consecutive words of an item is a window; an item with fewer words is one window as a
whole. The automaton holds all windows and reads each text once, and what it finds is mapped back to
places in the original text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.llm.components import stored
from eventyard.session import run_dir

# Bytes to words: A to Z in lower case, other ASCII but digits and letters as spaces.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")
# The automaton takes about 2 KB for each window, so a worker holds some 200 MB of it at most.
WINDOWS_AT_ONCE = 100_000

FOUND = "struct<words:long,hits:long,items:array<string>,ranges:array<struct<start:int,end:int>>,spans:array<struct<start:int,end:int>>>"


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode(errors="replace").translate(_PLAIN).split()


def windows_of(text: Column, size: int) -> Column:
    """The distinct windows of a benchmark text, each with a space on both sides."""

    def run(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            words = plain_words(text.as_py())
            runs = range(max(1, len(words) - size + 1) if words else 0)
            found.append(sorted({b" %b " % b" ".join(words[i : i + size]) for i in runs}))
        return pa.array(found, pa.list_(pa.binary()))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<binary>")(text)


class _Windows(tuple):
    """(window, ids of its items) pairs, told apart by a digest so that a worker builds each automaton once."""

    def __hash__(self) -> int:
        return hash(self.digest)

    def __eq__(self, other) -> bool:
        return self.digest == other.digest


def _known(pairs: list[tuple[bytes, str | None]]) -> _Windows:
    items: dict[bytes, list[str]] = {}
    for window, item in pairs:
        items.setdefault(window, []).extend([] if item is None else [item])
    known = _Windows(sorted(items.items()))
    known.digest = hashlib.sha256(repr(tuple(known)).encode()).hexdigest()
    return known


@lru_cache(maxsize=2)
def _automaton(known: _Windows) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for window, items in known:
        # One character for each byte, so that places are counted in bytes.
        machine.add_word(window.decode("latin-1"), (window.count(b" ") - 1, items))
    machine.make_automaton()
    return machine


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges without overlaps, in order; adjoining ones become one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _places(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges of words as places in the text, in code points."""
    data = text.encode(errors="replace")
    words = [m.span() for m in _WORD.finditer(data.translate(_PLAIN))]
    cuts = [at for start, end in ranges for at in (words[start][0], words[end - 1][1])]
    lengths = [len(data[a:b].decode()) for a, b in zip([0, *cuts], cuts)]
    points = list(accumulate(lengths))
    return list(zip(points[::2], points[1::2]))


def scan(text: str | None, machine: ahocorasick.Automaton, before: dict | None = None) -> dict:
    """What the windows of ``machine`` find in a text, added to what was found ``before``."""
    words = plain_words(text)
    items, ranges = set(), []
    found = list(machine.iter((" %s " % b" ".join(words).decode("latin-1")))) if words and len(machine) else []
    if found:
        ends = {end: i + 1 for i, end in enumerate(accumulate(len(w) + 1 for w in words))}
        for end, (length, names) in found:
            ranges.append((ends[end] - length, ends[end]))
            items.update(names)
    if before:
        items.update(before["items"])
        ranges += [(r["start"], r["end"]) for r in before["ranges"]]
    ranges = _merged(ranges)
    pairs = lambda places: [{"start": a, "end": b} for a, b in places]
    return {
        "words": len(words),
        "hits": sum(b - a for a, b in ranges),
        "items": sorted(items),
        "ranges": pairs(ranges),
        "spans": pairs(_places(text, ranges)) if ranges else [],
    }


def _scanned(text: Column, known: _Windows, before: Column) -> Column:
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import DataType

    shape = to_arrow_type(DataType.fromDDL(FOUND))
    pairs, digest = tuple(known), known.digest

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        wanted = _Windows(pairs)
        wanted.digest = digest
        machine = _automaton(wanted)
        for texts, earlier in batches:
            yield pa.array([scan(t.as_py(), machine, e.as_py()) for t, e in zip(texts, earlier)], shape)

    return F.arrow_udf(run, FOUND)(text, before)


def find_passages(texts: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", size: int = 10) -> DataFrame:
    """Add ``found`` to ``texts``: where passages of ``size`` words of benchmark items occur in them.

    ``found`` holds words (their number), hits (words inside any window), items (ids of the items with a window
    there, as sorted strings), ranges (of hit words) and spans (the same in code points of the text). Null and
    empty texts have no words, and null and empty items no windows. Items without an id mark words but are
    not listed; items that share an id count as one. A benchmark of more than ``WINDOWS_AT_ONCE`` windows is
    searched for in several passes over each text, so a worker's memory stays bounded.
    """
    spark = texts.sparkSession
    windows = benchmark.select(F.col(item).cast("string").alias("item"), F.explode(windows_of(F.col(item_text), size)).alias("window"))
    windows = stored(windows.distinct(), f"{run_dir(spark, 'decontamination')}/windows")
    parts = max(1, math.ceil(windows.count() / WINDOWS_AT_ONCE))
    found = F.lit(None).cast(FOUND)
    for part in range(parts):
        pairs = windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(parts)) == part).collect()
        found = _scanned(F.col(text), _known([(bytes(r["window"]), r["item"]) for r in pairs]), found)
    return texts.withColumn("found", found)
