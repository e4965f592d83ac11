"""Probability of texts under a subword lattice.

An existing vocabulary of word pieces spans a lattice over every word: each way to cut the word into
pieces is a path, and the word's probability is the sum over all of them, by a forward recursion. The
vocabulary's own scores weigh the pieces first; expected counts over the corpus then fit the weights.
Words that the training texts hold are arcs of their own: their counts, less a discount, come first, and
what the discount frees goes to the lattice, so that unseen words have a probability too.
"""

from __future__ import annotations

import functools
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.llm.components import stored
from eventyard.llm.words import plain_words
from eventyard.session import run_dir

DISCOUNT = 0.7
END = b""  # the token that closes a text; no word is empty


LETTERS = 0x110000


class Pieces:
    """The pieces of a vocabulary, one more for letters that it lacks, and the end of a word."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.numbers = {model.id_to_piece(i): n for n, i in enumerate(usable)}
        self.longest = max(map(len, self.numbers))
        self.other, self.stop = len(usable), len(usable) + 1
        # The scores are places in an order of merges, most frequent first. By Zipf's law a piece's share
        # falls with its place.
        order = -np.array([model.get_score(i) for i in usable])
        weights = np.append(1 / (order - order.min() + 10), [1e-3, 2.0])
        self.first_weights = np.log(weights / weights.sum())
        # Pieces are found by their hash: in one table, or in another for those whose place is taken.
        prefixes = [_prefix_hashes(p) for p in self.numbers]
        self.hashes = np.array([p[-1] for p in prefixes], "uint64")
        # Whether a longer piece may start with letters of this hash; wrong now and then, but never for a real start.
        self.goes_on = np.zeros(1 << 22, bool)
        self.goes_on[np.array([h for p in prefixes for h in p[:-1]], "uint64") >> np.uint64(42)] = True
        self.first, self.second = np.zeros(1 << 20, "int32"), np.zeros(1 << 20, "int32")
        self.first[self.hashes >> np.uint64(44)] = np.arange(len(self.hashes))
        moved = np.flatnonzero(self.first[self.hashes >> np.uint64(44)] != np.arange(len(self.hashes)))
        self.second[self.hashes[moved] >> np.uint64(20) & np.uint64(0xFFFFF)] = moved
        if (self.find(self.hashes) != np.arange(len(self.hashes))).any():
            raise ValueError("two pieces share their places in both tables")

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the pieces with these hashes, -1 for none."""
        one, other = self.first[hashes >> np.uint64(44)], self.second[hashes >> np.uint64(20) & np.uint64(0xFFFFF)]
        return np.where(self.hashes[one] == hashes, one, np.where(self.hashes[other] == hashes, other, -1))


def _append(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Hashes of strings with one more letter each; an empty string's is 0."""
    found = (hashes ^ letters) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
    return found ^ found >> np.uint64(32)


def _prefix_hashes(text: str) -> list[np.uint64]:
    """Hashes of a string's first 1, 2, ... letters."""
    found, now = [], np.zeros(1, "uint64")
    for letter in text:
        now = _append(now, np.array([ord(letter)], "uint64"))
        found.append(now[0])
    return found


@functools.cache
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def lattice(pieces: Pieces, weights: np.ndarray, words: list[str], counts: np.ndarray | None = None) -> np.ndarray:
    """Log-probability of each word, all of one length, summed over all ways to cut it.

    With ``counts``, adds to it how often each piece is expected in the words.
    """
    size, arcs = len(words[0]), []
    letters = np.ascontiguousarray(np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, size).T)
    forward = np.full((size + 1, len(words)), -np.inf)
    forward[0] = 0
    for start in range(size):
        alive, hashes = np.arange(len(words)), np.zeros(len(words), "uint64")  # words where a piece may go on
        for end in range(start + 1, min(size, start + pieces.longest) + 1):
            hashes = _append(hashes, letters[end - 1, alive])
            found = pieces.find(hashes)
            if end == start + 1:
                logs = np.where(found >= 0, weights[found], weights[pieces.other] - np.log(LETTERS))
                rows, found = slice(None), np.where(found >= 0, found, pieces.other)
            else:
                known = found >= 0
                rows, found = alive[known], found[known]
                logs = weights[found]
            forward[end, rows] = np.logaddexp(forward[end, rows], forward[start, rows] + logs)
            if counts is not None:
                arcs.append((start, end, rows, found, logs))
            more = pieces.goes_on[hashes >> np.uint64(42)]
            alive, hashes = alive[more], hashes[more]
            if not len(alive):
                break
    if counts is not None:
        backward = np.full((size + 1, len(words)), -np.inf)
        backward[size] = -forward[size]
        for start, end, rows, found, logs in reversed(arcs):
            after = logs + backward[end, rows]
            counts += np.bincount(found, np.exp(forward[start, rows] + after), minlength=len(counts))
            backward[start, rows] = np.logaddexp(backward[start, rows], after)
        counts[pieces.stop] += len(words)
    return forward[size] + weights[pieces.stop]


def _by_length(words: list[bytes], most: int = 400_000) -> Iterator[tuple[list[int], list[str]]]:
    """Positions and texts of words, in groups of one length; each starts with the mark of a word's start."""
    groups = defaultdict(list)
    texts = ["▁" + w.decode("utf-8", "replace") for w in words]
    for i, text in enumerate(texts):
        groups[len(text)].append(i)
    for size, members in groups.items():
        step = max(1, most // size**2)
        for at in range(0, len(members), step):
            yield members[at : at + step], [texts[i] for i in members[at : at + step]]


def _joined(batches: Iterator[pa.RecordBatch], rows: int = 100_000, size: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Larger batches, so that words of one length come together; each closes at these rows or bytes."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows or sum(b.nbytes for b in held) >= size:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def count_words(documents: DataFrame, trains: Column, text: str = "text", most: int = 400_000) -> DataFrame:
    """Every word of all texts, with its count in those where ``trains`` holds.

    Tasks count before they send anything, at most ``most`` words at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent():
            words = list(train | other.keys())
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([train[w] for w in words], pa.int64())], ["word", "count"])

        train, other = Counter(), {}
        for batch in batches:
            for learns, t in zip(batch.column(0), batch.column(1)):
                words = [*plain_words(t.as_py()), END]
                if learns.as_py():
                    train.update(words)
                else:
                    other.update(dict.fromkeys(words))
                if len(train) + len(other) > most:
                    yield sent()
                    train, other = Counter(), {}
        yield sent()

    return documents.select(trains, text).mapInArrow(run, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def fit_weights(words: DataFrame, pieces_path: str, rounds: int = 2) -> np.ndarray:
    """Log-weights of the pieces, from their expected counts in the training words.

    The lattice serves words that are new, so each word counts once, however frequent it is.
    """
    weights = load_pieces(pieces_path).first_weights
    for _ in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], now: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            pieces, counts = load_pieces(pieces_path), np.zeros(len(now))
            for batch in _joined(batches):
                for _, texts in _by_length(batch.column(0).to_pylist()):
                    lattice(pieces, now, texts, counts)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["piece", "count"])

        found = words.where((F.col("count") > 0) & (F.length("word") > 0)).select("word").mapInArrow(run, "piece long, count double")
        totals = found.groupBy("piece").agg(F.sum("count").alias("count")).toPandas()  # a row for each piece at most
        counts = np.full(len(weights), 0.01)
        counts[totals["piece"]] += totals["count"]
        weights = np.log(counts / counts.sum())
    return weights


def score_texts(
    documents: DataFrame, trains: Column, pieces_path: str, key: str = "doc_id", text: str = "text", frequent: int = 200_000, add: float = 0.1
) -> DataFrame:
    """Log10 probability of every text, learned from the rows where ``trains`` holds.

    Words lie between ASCII white space, A to Z in lower case; an end token closes each text, so a null
    or empty one is that token alone. Returns per input row: ``key``, n_tokens, n_known (tokens that the
    training texts hold), train_tokens, base_score (word counts plus ``add``, all unseen words alike) and
    score (the lattice). ``frequent`` words go to every task; the texts' other words meet their
    probabilities in a join.
    """
    root = run_dir(documents.sparkSession, "language-model")
    words = stored(count_words(documents, F.coalesce(trains, F.lit(False)), text), f"{root}/words")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    weights = fit_weights(words, pieces_path)
    free = DISCOUNT * distinct / total if total else 1.0

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(pieces_path)
        for batch in _joined(batches):
            found, counts = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            new = np.zeros(len(found))
            for at, texts in _by_length(found):
                new[at] = lattice(pieces, weights, texts)
            with np.errstate(divide="ignore"):  # a word without a count has the lattice alone
                seen = np.log(np.maximum(counts - DISCOUNT, 0) / max(total, 1))
            score = np.logaddexp(seen, np.log(free) + new) / np.log(10)  # long words have less than a float can hold
            base = np.log10((counts + add) / (total + add * (distinct + 1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(base), pa.array(score)], ["word", "count", "base", "score"])

    rated = stored(words.mapInArrow(rate, "word binary, count long, base double, score double"), f"{root}/rated")
    top = rated.orderBy(F.desc("count"), "word").limit(frequent).toPandas()
    shared = documents.sparkSession.sparkContext.broadcast(({bytes(w): i for i, w in enumerate(top["word"])}, top[["count", "base", "score"]].to_numpy()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums and the key for each text, and a row for each of its words that is not in the table."""
        numbers, table = shared.value
        for batch in batches:
            out, places = [], []
            for place, (row, t) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                words = [*plain_words(t.as_py()), END]
                at = np.array([numbers.get(w, -1) for w in words])
                found = table[at[at >= 0]]
                out.append((row, None, len(words), int((found[:, 0] > 0).sum()), *found[:, 1:].sum(axis=0).tolist()))
                out += [(row, w, n, 0, 0.0, 0.0) for w, n in Counter(words[i] for i in np.flatnonzero(at < 0)).items()]
                places += [place] + [None] * (len(out) - len(places) - 1)
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
            names = ["row", "word", "tokens", "known", "base_sum", "score_sum"]
            columns = [pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 6, kinds)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(2).take(pa.array(places, pa.int64()))], [*names, "key"])

    # Another read of the documents may number its rows differently, so the keys are written with the numbers.
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"), F.col(key).alias("key"))
    kinds = "row long, word binary, tokens long, known long, base_sum double, score_sum double"
    parts = numbered.mapInArrow(look_up, f"{kinds}, key {numbered.schema['key'].dataType.simpleString()}")
    parts = stored(parts, f"{root}/parts")
    rare = parts.where("word is not null").join(rated, "word").select(
        "row",
        F.lit(0).alias("tokens"),
        F.when(F.col("count") > 0, F.col("tokens")).otherwise(0).alias("known"),
        (F.col("base") * F.col("tokens")).alias("base_sum"),
        (F.col("score") * F.col("tokens")).alias("score_sum"),
        "key",
    )
    sums = parts.where("word is null").drop("word").unionByName(rare).groupBy("row")
    sums = sums.agg(F.first("key", ignorenulls=True).alias("key"), *(F.sum(c).alias(c) for c in ("tokens", "known", "base_sum", "score_sum")))
    return sums.select(
        F.col("key").alias(key),
        F.col("tokens").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.col("base_sum").alias("base_score"),
        F.col("score_sum").alias("score"),
    )
