"""Removing repeated and nearly repeated lines, by an exact set-similarity join in column expressions.

A line is its set of words. The words of each line are ordered by rarity, so two similar lines share one
of their first few; only those prefixes are joined. The lengths of two lines, the places of a common word
and the parities of their words bound what they can share at most, which drops most pairs before their
words are compared: first by 64 parities, then by 256. Only pairs that pass both carry their words through
a shuffle. No group of similar lines is expanded into all its pairs.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.llm.components import stored
from eventyard.session import run_dir

BUCKETS = 1 << 16
LINE = ["key", "version", "line"]


def word_hashes(line: Column) -> Column:
    """Hashes of a line's distinct words, which lie between white space; case does not matter."""
    return F.array_remove(F.array_distinct(F.transform(_split_words(line), lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))


def _split_words(text: Column) -> Column:
    """Words of a text; an empty one where it starts or ends with white space."""
    return F.split(F.lower(text), "[ \\t-\\r]+")


def once(value: Column) -> Column:
    """A generator of one row: filters and later columns use the value without computing it again."""
    return F.explode_outer(F.array(value))


def parities(words: Column) -> Column:
    """64 bits; each word flips one. Two sets differ in at least as many words as their bits differ."""
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(63).cast("int"))))


def fine_parities(words: Column) -> Column:
    """256 bits in four numbers, for sets of so many words that 64 bits say little."""

    def quarter(part: int) -> Column:
        return F.filter(words, lambda w: F.shiftrightunsigned(w, 62) == part)

    return F.array(*(parities(quarter(part)) for part in range(4)))


def most_different(n: Column, percent: int) -> Column:
    """In how many words two similar sets can differ that have ``n`` words together."""
    return n - 2 * (n * percent / (100 + percent) - 1e-9)


def first_words(n: Column, percent: int) -> Column:
    """How many of its first words a set of ``n`` needs to share one with every similar set of its size or more."""
    return (n - F.ceil(n * 2 * percent / (100 + percent)) + 1).cast("int")


def _bucket(word: Column) -> Column:
    return F.shiftrightunsigned(word, 48)


def possible_matches(sets: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs of word sets that may be similar, by their numbers (later, earlier).

    Rows of both are a set's words of the prefix, one each: (set, n, bits, place, word). Places count
    from 0, so a word and all after it are what two sets can share at most if they share none before.
    Each set meets the earlier ones of ``others`` where these are marked ``earlier``, and the smaller ones
    where they are not: of those the first words do.
    """
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    needed = (x("n") + y("n")) * percent / (100 + percent) - 1e-9
    room = F.least(x("n") - x("place"), y("n") - y("place"))
    differing = F.bit_count(x("bits").bitwiseXOR(y("bits")))
    possible = (room >= needed) & (F.least(x("n"), y("n")) >= needed) & (differing <= most_different(x("n") + y("n"), percent))
    ordered = (x("set") > y("set")) & (y("earlier") | (x("n") == y("n"))) | ~y("earlier") & (x("n") > y("n"))
    found = sets.alias("x").join(others.alias("y"), "word").where(ordered & possible)
    return found.select(F.greatest(x("set"), y("set")).alias("later"), F.least(x("set"), y("set")).alias("earlier")).distinct()


def remove_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Remove each line whose words have a Jaccard similarity of ``percent`` or more with an earlier line.

    Earlier means in a document with a smaller key, or further up in the same one. Returns ``documents``
    with the other lines in ``text``, and n_removed. Lines without words stay, as do null and empty texts
    and rows without a key. Rows of equal key and text count as one document.
    """
    root = run_dir(documents.sparkSession, "line-dedup")
    texts = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    split = texts.select("key", "version", F.posexplode_outer(F.split("text", "\n", -1)).alias("line", "content"))

    # How often words occur, by groups of words: a table of fixed size for all tasks.
    words = texts.select(F.explode_outer(_split_words(F.col("text"))).alias("word")).where("word <> ''")
    counted = words.groupBy(_bucket(F.xxhash64("word")).alias("bucket")).count().collect()
    common = [0] * BUCKETS  # shifted to the upper half of a number
    for row in counted:
        common[row["bucket"]] = min(row["count"], 2**31 - 1) << 32
    table = F.from_json(F.lit(json.dumps(common)), "array<bigint>")
    # One number for each word: its frequency above the lower half of its hash. Numbers sort by rarity.
    ranked = F.sort_array(F.transform("words", lambda w: F.get(table, _bucket(w).cast("int")).bitwiseOR(w.bitwiseAND(0xFFFFFFFF))))
    hashed = split.select(*LINE, once(word_hashes(F.col("content"))).alias("words")).where(F.size("words") > 0)
    lines = hashed.select(*LINE, F.size("words").alias("n"), F.get("words", F.lit(0)).alias("one"), once(ranked).alias("words"))
    # A number keeps half of its word's hash, too little to tell lines of a single word apart.
    same = F.when(F.col("n") == 1, F.col("one")).otherwise(F.xxhash64("words"))
    first = F.slice("words", 1, (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int"))
    # In order, words need only the lower half of their number, which halves what the joins shuffle of them.
    prefix = F.transform(first, lambda w: (w.bitwiseAND(0xFFFFFFFF) - 2**31).cast("int"))
    lines = lines.select(*LINE, "n", same.alias("id"), parities(F.col("words")).alias("bits"), prefix.alias("prefix"))
    lines = stored(lines, f"{root}/lines")

    sets = lines.groupBy("id").agg(F.min(F.struct(*LINE)).alias("first"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("bits").alias("bits"), F.first("prefix").alias("prefix"))
    # Sets are numbered in the order of their first lines, so one number tells which of two is earlier.
    sets = stored(sets.orderBy("first").withColumn("set", F.monotonically_increasing_id()), f"{root}/sets")
    # A set of few words is only like its equals, which share its id; the others meet in the joins.
    large = sets.where(F.col("n") * 100 >= (F.col("n") + 1) * percent)
    offers = lambda some: some.select("set", "n", "bits", F.posexplode("prefix").alias("place", "word"))

    def from_texts(pairs: DataFrame, name: str, **of_words) -> DataFrame:
        """Values computed from the words of the sets of ``pairs``; the lines come from their documents again.

        What the documents are joined with is written first, so its size is known and a small table spares
        the texts their shuffle.
        """
        wanted = pairs.select(F.explode(F.array("later", "earlier")).alias("set")).distinct().join(sets.select("set", "first"), "set")
        wanted = wanted.groupBy("first.key", "first.version").agg(F.collect_list(F.struct("set", "first.line")).alias("lines"))
        parts = texts.join(stored(wanted, f"{root}/{name}-wanted"), ["key", "version"]).select("lines", once(F.split("text", "\n", -1)).alias("parts"))
        content = parts.select(F.explode("lines").alias("l"), "parts").select("l.set", once(word_hashes(F.get("parts", F.col("l.line")))).alias("words"))
        values = content.select("set", *(value(F.col("words")).alias(c) for c, value in of_words.items()))
        return stored(values.dropDuplicates(["set"]), f"{root}/{name}")

    def with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
        for s in ("later", "earlier"):
            pairs = pairs.join(values.select(F.col("set").alias(s), *(F.col(c).alias(f"{s}_{c}") for c in values.columns if c != "set")), s)
        return pairs

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """The later sets whose words are similar."""
        pairs = stored(pairs, f"{root}/{name}-pairs")
        pairs = with_both(pairs, from_texts(pairs, f"{name}-bits", n=F.size, bits=fine_parities))
        differing = F.aggregate(F.zip_with("later_bits", "earlier_bits", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, bits: n + bits)
        close = pairs.where(differing <= most_different(F.col("later_n") + F.col("earlier_n"), percent)).select("later", "earlier")
        close = stored(close, f"{root}/{name}-close")
        pairs = with_both(close, from_texts(close, f"{name}-words", words=lambda words: words))
        shared = F.size(F.array_intersect("later_words", "earlier_words"))
        alike = pairs.where(shared * 100 >= (F.size("later_words") + F.size("earlier_words") - shared) * percent)
        return stored(alike.select(F.col("later").alias("set")).distinct(), f"{root}/{name}")

    # One earlier match is enough to remove a line. Most lines of a large group are like its earliest or its
    # most copied one, so each word's sets meet these two first; only what is left meets all of the others.
    # The first words of a leader do here: sets of its size or more share one of them if they are similar.
    one = F.struct("set", "n", "bits", "place")
    copied = large.select("set", "n", "bits", "copies", F.posexplode(F.slice("prefix", 1, first_words(F.col("n"), percent))).alias("place", "word"))
    leaders = copied.groupBy("word").agg(F.count("*").alias("members"), F.min(one).alias("x1"), F.max_by(one, F.struct("copies", "set")).alias("x2"))
    leaders = leaders.where("members > 1").select("word", F.explode(F.array_distinct(F.array("x1", "x2"))).alias("x")).select("word", "x.*", F.lit(True).alias("earlier"))
    led = confirmed(possible_matches(offers(large), stored(leaders, f"{root}/leaders"), percent), "led")
    left = offers(large.join(led, "set", "left_anti"))
    smaller = left.where(F.col("place") < first_words(F.col("n"), percent)).withColumn("earlier", F.lit(False))
    removed = offers(large.join(led, "set", "left_semi")).withColumn("earlier", F.lit(True))
    others = confirmed(possible_matches(left, smaller.unionByName(removed), percent), "others")
    later = led.unionByName(others).withColumn("later", F.lit(True))

    marked = sets.join(later, "set", "left").where("later or copies > 1").select("id", "first", F.coalesce("later", F.lit(False)).alias("later"))
    gone = lines.select("id", *LINE).join(marked, "id").where(F.col("later") | (F.struct(*LINE) != F.col("first")))
    gone = stored(gone.groupBy("key", "version").agg(F.collect_set("line").alias("gone")), f"{root}/gone")
    columns = [c for c in documents.columns if c != "n_removed"]
    on = (F.col(f"d.{key}") == F.col("g.key")) & (F.xxhash64(f"d.{text}") == F.col("g.version"))
    joined = documents.select(*columns).alias("d").join(gone.alias("g"), on, "left")
    kept = F.when(F.col("g.gone").isNull(), F.col(f"d.{text}")).otherwise(left_lines(F.col(f"d.{text}"), F.col("g.gone")))
    return joined.select(*(kept.alias(c) if c == text else F.col(f"d.`{c}`") for c in columns), F.coalesce(F.size("g.gone"), F.lit(0)).alias("n_removed"))


def left_lines(text: Column, gone: Column) -> Column:
    """A text without the lines of these numbers."""

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    return F.transform(F.array(F.split(text, "\n", -1)), rest)[0]
