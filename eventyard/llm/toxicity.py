"""Toxicity by multiple-instance learning: labels mark documents, the model scores sentences.

A sentence's probability comes from its words. A document is toxic if any of its sentences is, so
its probability is the noisy-or of theirs, and training on document labels teaches the model which
sentences offend.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.llm.memo import Memo

FEATURES = 1 << 18
BLOCK = 1 << 20
_find_sentences = re.compile(r"[^.!?\n]+").finditer
_find_letters = re.compile(r"[^\W\d_]+").findall


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: the word itself, and its first four and six letters."""
    parts = [f"={word}", *(word[:n] for n in (4, 6) if len(word) > n)]
    return [zlib.crc32(p.encode()) % FEATURES for p in parts]


@dataclass
class Model:
    """Weights of word features and the score of a sentence without any."""

    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self._words = Memo(self._word)

    def __getstate__(self):
        return self.weights, self.bias

    def __setstate__(self, state):
        self.weights, self.bias = state
        self.__post_init__()

    def _word(self, word: str) -> float:
        return float(self.weights[word_features(word)].sum())

    def sentence_scores(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and log-odds of each sentence."""
        weight = self._words
        return [
            (m.start(), m.end(), self.bias + sum(map(weight.__getitem__, _find_letters(m.group()))))
            for m in _find_sentences(text.lower())
        ]

    def score(self, text: str) -> float:
        """The noisy-or of the sentences' probabilities; 0 for a text without sentences."""
        odds = np.array([s for _, _, s in self.sentence_scores(text)])
        return float(-np.expm1(-np.logaddexp(0, odds).sum())) if len(odds) else 0.0


def _as_features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each text's features as 32-bit integers, with -1 at the end of each sentence."""
    known = Memo(lambda word: np.array(word_features(word), "<i4").tobytes())
    end = np.array([-1], "<i4").tobytes()
    for batch in texts:
        yield pa.array(
            [b"".join(b"".join(map(known.__getitem__, _find_letters(m.group()))) + end for m in _find_sentences((t.as_py() or "").lower())) for t in batch],
            pa.binary(),
        )


def fit(
    features: list[bytes], labels: np.ndarray, shares: np.ndarray, rounds: int = 200, step: float = 0.05, sparse: float = 1e-4, least: int = 5
) -> Model:
    """Fit sentence weights to document labels by gradient descent on the noisy-or likelihood.

    ``shares`` weights the documents. Features of fewer than ``least`` documents are left out, and an
    L1 penalty (``sparse``) keeps only the weights that the labels need.
    """
    count = len(features)
    seen, sizes = np.zeros(FEATURES, "int64"), np.zeros(count, "int64")
    for i, text in enumerate(features):
        found = np.frombuffer(text, "<i4")
        sizes[i] = (found == -1).sum()
        seen[np.unique(found[found >= 0])] += 1
    document, before = np.repeat(np.arange(count), sizes), np.cumsum(sizes) - sizes
    kept, places = [np.zeros(0, "<i4")], [np.zeros(0, "int32")]
    for first, text in zip(before, features):
        found = np.frombuffer(text, "<i4")
        often = (found >= 0) & (seen[found] >= least)
        kept.append(found[often])
        places.append((first + np.cumsum(found == -1))[often].astype("int32"))
    flat, sentence = np.concatenate(kept), np.concatenate(places)
    del kept, places
    # Sums over all features are made block by block, for numpy makes wider copies of what it sums.
    blocks = [slice(at, at + BLOCK) for at in range(0, len(flat), BLOCK)]
    share, toxic = (shares / shares.sum())[document], labels[document] == 1
    # The last parameter is the bias.
    params, mean, square = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    params[-1] = -5.0
    for n in range(1, rounds + 1 if len(document) else 1):
        odds = np.full(len(document), params[-1])
        for b in blocks:
            first, last = sentence[b][0], sentence[b][-1]
            odds[first : last + 1] += np.bincount(sentence[b] - first, params[flat[b]], minlength=last - first + 1)
        clean = np.bincount(document, np.logaddexp(0, odds), minlength=count)[document]
        p = np.exp(-np.logaddexp(0, -odds))
        slope = share * np.where(toxic, -p / np.expm1(np.clip(clean, 1e-9, 500)), p)
        gradient = np.append(sum((np.bincount(flat[b], slope[sentence[b]], minlength=FEATURES) for b in blocks), np.zeros(FEATURES)), slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        rate = step / (np.sqrt(square / (1 - 0.99**n)) + 1e-5)
        params -= rate * mean / (1 - 0.9**n)
        params[:-1] = np.sign(params[:-1]) * np.maximum(np.abs(params[:-1]) - rate[:-1] * sparse, 0)
    return Model(params[:-1].astype("float32"), float(params[-1]))


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", most: int = 5000) -> Model:
    """Learn from labelled documents: at most ``most`` of each label, picked by a hash of their keys.

    Rows with a null key or label, and labels without a document, teach nothing; a key labelled twice
    counts as toxic if any label says so. The sampled documents are weighted to stand for all labelled
    ones. Without any label the model scores everything near 0.
    """
    labels = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).cast("int").alias("label"))
    totals = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
    picked = None
    for value in (0, 1):  # two bounded samples, so the join below may send them to every task
        some = labels.where(F.col("label") == value).orderBy(F.xxhash64(key), key).limit(most)
        picked = some if picked is None else picked.unionByName(some)
    rows = documents.select(key, F.col(text).alias("text")).join(F.broadcast(picked), key)
    found = rows.select("label", F.arrow_udf(_as_features, "binary")("text").alias("features")).collect()
    y = np.array([row["label"] for row in found], "int64")
    seen = np.maximum(np.bincount(y, minlength=2), 1)
    each = np.array([totals.get(0, 0) / seen[0], totals.get(1, 0) / seen[1]])
    return fit([row["features"] for row in found], y, each[y])


def score(spark: SparkSession, text: Column, model: Model) -> Column:
    """The probability that a text is toxic, 0 to 1; a null or empty text has 0."""
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.score(t.as_py() or "") for t in texts], pa.float64())

    return F.arrow_udf(run, "double")(text)


def offending_sentences(spark: SparkSession, text: Column, model: Model, least: float = 0.3) -> Column:
    """The sentences whose own probability is ``least`` or more, in order; none for null texts."""
    shared = spark.sparkContext.broadcast(model)

    def find(text: str) -> list[str]:
        lower = len(text.lower()) == len(text)  # a few letters have longer lower-case forms
        source = text if lower else text.lower()
        return [source[a:b].strip() for a, b, odds in shared.value.sentence_scores(text) if odds >= np.log(least / (1 - least))]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([find(t.as_py() or "") for t in texts], pa.list_(pa.string()))

    return F.arrow_udf(run, "array<string>")(text)
