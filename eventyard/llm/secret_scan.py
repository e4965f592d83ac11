"""Finding secrets in texts with column expressions alone.

Patterns find secrets that have a known form. Two Markov models of characters find the others: one
learned from random strings, one from ordinary words and identifiers. A long run of key characters is a secret if
the first explains it better, by the logarithm of the likelihood ratio.
"""

from __future__ import annotations

import json
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"(AKIA[A-Z0-9]{16,})"
HEX = r"([0-9a-f]{24,})"
RUN = r"([A-Za-z0-9+/_=-]{20,})"
PLAIN = "^(?:[A-Z]?[a-z]{0,18}|[A-Z]{1,18}|[0-9]{1,8})$"  # a word or a number
BASE = [("assign", ASSIGN, 6), ("access", ACCESS, 20), ("hex", HEX, 24)]

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SPAN = "struct<start:int,end:int,kind:string,rank:int,value:string>"


def matches(text: Column, pattern: str, kind: str, rank: int, least: int) -> Column:
    """Leftmost matches that do not overlap, as spans in code points; ``value`` is the pattern's group.

    A match whose value is shorter than ``least`` is left out, after it has taken its place.
    """
    whole, value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    # The texts between the matches tell where each match starts.
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["gap"])
        end = start + F.length(m["whole"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), m["value"].alias("value"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(F.length(m["value"]) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(found, empty, add, lambda done: done["spans"])).otherwise(F.array().cast(f"array<{SPAN}>"))


def base_spans(text: Column) -> Column:
    """Spans of the secrets with a known form, by start, then kind."""
    text = F.coalesce(text, F.lit(""))
    found = [matches(text, pattern, kind, rank, least) for rank, (kind, pattern, least) in enumerate(BASE)]
    by_place = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["rank"] - b["rank"])
    return F.array_sort(F.concat(*found), by_place)


def other_runs(text: Column, spans: Column) -> Column:
    """Long runs of key characters that touch none of the spans."""
    runs = matches(F.coalesce(text, F.lit("")), RUN, "random", len(BASE), 20)
    return F.filter(runs, lambda r: ~F.exists(spans, lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))


def letters(value: Column) -> Column:
    """Places of a string's characters in the alphabet, from 1; 0 for others."""
    return F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def train(samples: DataFrame, value: str = "value", random: str = "random", add: float = 0.5) -> list[float]:
    """Log-likelihood ratios of each character after each other, from strings labelled as random or not.

    Null strings and labels teach nothing. ``add`` smooths the counts; without samples all ratios are 0.
    """
    size = len(ALPHABET) + 1
    found = samples.where(F.col(value).isNotNull()).select(F.col(random).alias("random"), letters(F.col(value)).alias("c"))
    pairs = found.select("random", F.explode(F.arrays_zip(F.slice("c", 1, F.greatest(F.size("c") - 1, F.lit(0))).alias("a"), F.slice("c", 2, F.size("c")).alias("b"))).alias("p"))
    counts = {(r["random"], r["a"], r["b"]): r["count"] for r in pairs.groupBy("random", "p.a", "p.b").count().collect()}  # a row for each pair of characters

    def share(label: bool, a: int) -> list[float]:
        row = [counts.get((label, a, b), 0) + add for b in range(size)]
        return [log(n / sum(row)) for n in row]

    return [r - w for a in range(size) for r, w in zip(share(True, a), share(False, a))]


def log_ratio(value: Column, model: list[float]) -> Column:
    """How much better the model of random strings explains a string, as a natural logarithm."""
    ratios = F.from_json(F.lit(json.dumps(model)), "array<double>")
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("last"))

    def add(done: Column, c: Column) -> Column:
        step = F.when(done["last"] >= 0, F.get(ratios, done["last"] * (len(ALPHABET) + 1) + c)).otherwise(0.0)
        return F.struct((done["sum"] + step).alias("sum"), c.alias("last"))

    return F.aggregate(letters(value), start, add, lambda done: done["sum"])


def labelled_strings(documents: DataFrame, text: str = "text") -> DataFrame:
    """Training samples: each pair of key characters once as a random string, for there all are equally
    likely, and the distinct words and identifiers of the texts as ordinary ones.

    Secrets of a known form are left out. So are long runs of key characters, which may be the keys to
    find, unless their signs cut them into plain words and numbers.
    """
    size, place = len(ALPHABET), F.col("id").cast("int")
    letter = lambda at: F.substr(F.lit(ALPHABET), at.cast("int") + 1, F.lit(1))
    pairs = documents.sparkSession.range(size**2).select(F.concat(letter(place / size), letter(place % size)).alias("value"), F.lit(True).alias("random"))
    rest = redact(F.col(text), base_spans(F.col(text)), mark=" ")
    words = documents.select(F.explode(F.array_distinct(F.split(rest, "[^A-Za-z0-9+/_=-]+"))).alias("value")).distinct()
    plain = F.forall(F.split("value", "[+/_=-]+"), lambda part: part.rlike(PLAIN))
    return pairs.unionByName(words.where((F.length("value") < 20) | plain).withColumn("random", F.lit(False)))


def find_secrets(documents: DataFrame, model: list[float], text: str = "text", spans: str = "spans", least: float = 10.0) -> DataFrame:
    """Add a column with the spans of all secrets: (start, end, kind, rank, value), in order.

    Offsets are code points, the end exclusive. Runs of 20 or more key characters count as secrets from a
    log-ratio of ``least``. Null and empty texts have no spans. A column of the name ``spans`` is replaced.
    """
    known = documents.withColumn(spans, base_spans(F.col(text)))
    others = F.filter(other_runs(F.col(text), F.col(spans)), lambda r: log_ratio(r["value"], model) >= least)
    return known.withColumn(spans, F.array_sort(F.concat(spans, others), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["rank"] - b["rank"])))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span replaced by a mark; spans that overlap share one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, s: Column) -> Column:
        part = F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], F.concat(done["parts"], F.array(part))).otherwise(done["parts"]).alias("parts"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, add, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
