import re

from pyspark.sql import functions as F

from eventyard.llm import decontamination

SIZE = 4


def by_brute_force(text, items):
    """Words, hit words, items and the hit words themselves, by comparing every pair of places."""
    cut = lambda t: [(m.group(), m.span()) for m in re.finditer("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))]
    words = [w for w, _ in cut(text)]
    hit, names = set(), set()
    for name, item in items:
        other = [w for w, _ in cut(item)]
        size = min(SIZE, len(other))
        for i in range(len(other) - size + 1 if other else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == other[i : i + size]:
                    hit |= set(range(j, j + size))
                    names |= {str(name)} - {"None"}
    return len(words), len(hit), sorted(names), [cut(text)[i][1] for i in sorted(hit)]


def test_passages_equal_brute_force(spark, monkeypatch):
    # Made-up benchmark items: overlapping ones, a short one, one twice, and odd ones.
    items = [(2, "one two three four five"), (10, "Three, FOUR; five six"), (3, "straße é"), (3, "straße é"), (4, None), (5, "?!"), (None, "nine ten eleven twelve"), (7, "a a a a")]
    long_text = "filler words " * 20_000 + "one two three four"
    texts = ["zero ONE-two...three\nfour five six seven", "xone two three four", "STRASSE Straße é!", "𝄞 nine ten eleven twelve, ok", "a a a a a b a a a", "one two three", "", None, " .. ", long_text]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("item_id", F.lit("x")).withColumn("window", F.lit(0))
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    for at_once in (100_000, 3):  # all windows in one automaton, or few in each of several
        monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", at_once)
        for row in decontamination.find_passages(table, benchmark, size=SIZE).collect():
            text, found = texts[row["doc_id"]], row["found"]
            words, hits, names, places = by_brute_force(text, items)
            assert (found["words"], found["hits"], found["items"]) == (words, hits, names), text
            inside = [p for p in places if any(s["start"] <= p[0] and p[1] <= s["end"] for s in found["spans"])]
            assert inside == places and len(found["spans"]) <= len(places)
            assert all(any(s["start"] == p[0] for p in places) and any(s["end"] == p[1] for p in places) for s in found["spans"])


def test_empty_benchmark_and_empty_texts(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    table = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    found = decontamination.find_passages(table, none).first()["found"]
    assert (found["words"], found["hits"], found["items"]) == (2, 0, [])
    assert decontamination.find_passages(table.limit(0), none).count() == 0
