"""Hard negatives by an inverted multi-index: rows of another label that score nearly as high as a positive.

Two codebooks, one for each half of the vectors, form a grid of cells. No member of a cell can score higher with
an anchor than the sum of two half scores: the anchor's halves with the two centroids, plus the anchor's
length times the centroid's radius. Cells are visited from a heap in the order of these bounds, until no
cell left could change the result. How much a vector must score for that is known beforehand from a sample
of the rows: what is found among some of them is a least value for all of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from statistics import mode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventyard.llm.components import stored
from eventyard.llm.vector_search import centroids
from eventyard.llm.vectors import blocks
from eventyard.session import run_dir

NOTHING = -(2**63)
_SHIFT = 1e-6  # bounds are computed in floating point; this share of slack keeps them above every score


def whole_numbers(vector: Column, scale: int) -> Column:
    """A vector as the bytes of 64-bit integers, each component times ``scale`` and rounded down; null when
    the vector or a component is null, not finite or too large."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            found = []
            for v in vectors:
                x = np.array(v.values.cast(pa.float64()), dtype="float64") * scale if v.is_valid and len(v.values) else np.full(1, np.nan)
                usable = np.isfinite(x).all() and (np.abs(x) < 2**31).all()
                found.append(np.floor(x).astype("<i8").tobytes() if usable else None)
            yield pa.array(found, pa.binary())

    return F.arrow_udf(run, "binary")(vector)


def scores(anchors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors."""
    most = np.abs(anchors).max(initial=0) * np.abs(others).max(initial=0) * anchors.shape[1]
    if most < 2**53:  # every sum is a whole number that a double holds exactly
        return (anchors.astype("float64") @ others.T.astype("float64")).astype("int64")
    return anchors @ others.T


class Grid:
    """The cells of the index: centroids and radii of both halves, and how many vectors each cell holds."""

    def __init__(self, one: np.ndarray, two: np.ndarray):
        self.halves, self.cut = (one, two), one.shape[1]
        self.radii = [np.zeros(len(one)), np.zeros(len(two))]
        self.filled = np.zeros((len(one), len(two)), bool)

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector, its centroid in each half and its distance from it."""
        places, distances = [], []
        for half, centres in zip((vectors[:, : self.cut], vectors[:, self.cut :]), self.halves):
            apart = (half**2).sum(1)[:, None] - 2 * half @ centres.T + (centres**2).sum(1)
            nearest = apart.argmin(axis=1)
            places.append(nearest)
            distances.append(np.sqrt(((half - centres[nearest]) ** 2).sum(axis=1)))
        return np.stack(places, 1), np.stack(distances, 1)

    def visit(self, anchor: np.ndarray, least: float) -> dict[int, int]:
        """Cells that can hold a score of ``least`` or more: for each first centroid, a bit for each second one."""
        bounds = []
        for half, centres, radii in zip((anchor[: self.cut], anchor[self.cut :]), self.halves, self.radii):
            bound = centres @ half + np.sqrt((half**2).sum()) * radii
            bounds.append(bound + np.abs(bound) * _SHIFT + _SHIFT)
        a, b = (-bounds[0]).argsort(kind="stable"), (-bounds[1]).argsort(kind="stable")
        top = lambda i, j: (-(bounds[0][a[i]] + bounds[1][b[j]]), i, j)
        heap, found = [top(0, 0)], {}
        while heap:
            bound, i, j = heapq.heappop(heap)
            if -bound < least:
                break  # certified: every cell left is bounded below what is needed
            if self.filled[a[i], b[j]]:
                found[int(a[i])] = found.get(int(a[i]), 0) | 1 << int(b[j])
            if j + 1 < len(b):
                heapq.heappush(heap, top(i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, top(i + 1, 0))
        return found


def _in_window(score: np.ndarray, positive: int, window: tuple[int, int]) -> np.ndarray:
    """Which scores lie between two percentages of a positive's score."""
    return (window[0] * positive <= 100 * score) & (100 * score <= window[1] * positive)


def _best(ids: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties to the smaller id."""
    if len(score) > 8 * count:  # sort only what can be among them
        keep = np.flatnonzero(score >= np.partition(score, -count)[-count])
        return keep[np.lexsort((ids[keep], -score[keep]))[:count]]
    return np.lexsort((ids, -score))[:count]


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    halves: int = 32,
    sample: int = 10_000,
) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives within a window below the positive.

    Components are multiplied by ``scale`` and rounded down; scores are exact integer inner products, higher
    ones first, ties to the smaller key. An anchor's positives are its ``positives`` best other rows of the same
    label, its negatives the ``negatives`` best rows of another label that score between the two percentages
    of the positive's score. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Rows without a key or label, vectors that are null, hold null, non-finite or huge
    components, or have another length than most take no part; an empty table gives no rows. The codebooks,
    ``halves`` centroids each (at most 63), are fitted on at most ``sample`` vectors, which also give the first least
    scores; every vector is indexed and the result is exact.
    """
    spark = vectors.sparkSession
    root = run_dir(spark, "hard-negatives")
    rows = vectors.select(
        F.col(key).cast("long").alias("id"),
        F.xxhash64(F.col(label)).alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        whole_numbers(F.col(vector), scale).alias("data"),
        F.col(label).isNotNull().alias("known"),
    )
    rows = stored(rows.where("known and id is not null and data is not null").drop("known"), f"{root}/rows")
    shape = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    sampled = rows.select("id", "label", "data").orderBy(F.xxhash64("id")).limit(sample).collect()
    if not sampled:
        return spark.createDataFrame([], shape)
    usual = mode(len(r["data"]) for r in sampled)
    sampled = [r for r in sampled if len(r["data"]) == usual]
    width = usual // 8
    some = np.array([np.frombuffer(r["data"], "<i8") for r in sampled])
    some_ids, some_labels = np.array([r["id"] for r in sampled]), np.array([r["label"] for r in sampled])
    cut = max(1, width // 2)
    points = some.astype("float64")
    grid = Grid(centroids(points[:, :cut], halves), centroids(points[:, cut:], halves))
    as_vectors = lambda values, size=width: np.frombuffer(b"".join(values), "<i8").reshape(-1, size)

    def cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            places, apart = grid.place(as_vectors(values.to_pylist()).astype("float64"))
            columns = [places[:, 0], places[:, 1], apart[:, 0], apart[:, 1]]
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["one", "two", "r1", "r2"])

    placed = rows.where(F.length("data") == usual).withColumn("c", F.arrow_udf(cell, "struct<one:long,two:long,r1:double,r2:double>")("data"))
    index = stored(placed.select("id", "label", "asks", "data", "c.*"), f"{root}/index")
    for r in index.groupBy("one", "two").agg(F.max("r1").alias("r1"), F.max("r2").alias("r2")).collect():  # a row for each cell at most
        grid.filled[r["one"], r["two"]] = True
        grid.radii[0][r["one"]] = max(grid.radii[0][r["one"]], r["r1"])
        grid.radii[1][r["two"]] = max(grid.radii[1][r["two"]], r["r2"])

    # Entries and anchors meet shelf by shelf (a shelf is a first centroid) in blocks of many vectors. In front
    # of each vector stand two numbers: its label and its second centroid, or the bits of those to visit.
    def fronted(*numbers: str) -> Column:
        def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for *fronts, values in batches:
                fronts = np.stack([f.to_numpy(zero_copy_only=False) for f in fronts], 1).astype("<i8")
                yield pa.array([f.tobytes() + v.as_py() for f, v in zip(fronts, values)], pa.binary())

        return F.arrow_udf(run, "binary")(*numbers, "data")

    entries = index.select("id", F.col("one").alias("shelf"), "two", fronted("label", "two").alias("value"))
    entries = blocks(entries, ["shelf"], ["two"], "id", "value", 4096).select("shelf", "ids", F.col("data").alias("entries"))
    entries = stored(entries, f"{root}/entries")

    def shelves(least) -> Column:
        """Per anchor, the cells to visit for scores of at least ``least(label, vector, rest)``."""
        def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for ids, labels, values, wanted in batches:
                visits = []
                for id, own, x, rest in zip(ids.to_pylist(), labels.to_pylist(), as_vectors(values.to_pylist()), wanted.to_pylist()):
                    needed = least(id, own, x, rest)
                    found = {} if needed is None else grid.visit(x.astype("float64"), needed)
                    visits.append([{"shelf": s, "mask": m} for s, m in found.items()])
                yield pa.array(visits, pa.list_(pa.struct([("shelf", pa.int64()), ("mask", pa.int64())])))

        return F.explode(F.arrow_udf(run, "array<struct<shelf:long,mask:long>>")("id", "label", "data", "wanted"))

    def search(anchors: DataFrame, extra: int, least, pick, found: str) -> DataFrame:
        """Visit cells for anchors (id, label, data, wanted: ``extra`` numbers as bytes) and ``pick`` from each block."""
        asked = anchors.withColumn("v", shelves(least)).select("id", "label", "v.*", F.concat("wanted", "data").alias("data"))
        asked = asked.select("id", "shelf", fronted("label", "mask").alias("value"))
        asked = blocks(asked, ["shelf"], [], "id", "value", 256).select("shelf", F.col("ids").alias("anchor_ids"), F.col("data").alias("anchors"))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    ids, others = np.frombuffer(row["ids"], "<i8"), as_vectors([row["entries"]], width + 2)
                    asking = as_vectors([row["anchors"]], width + 2 + extra)
                    score = scores(asking[:, 2 + extra :], others[:, 2:])
                    for anchor, front, s in zip(np.frombuffer(row["anchor_ids"], "<i8"), asking[:, : 2 + extra], score):
                        visited = (front[1] >> others[:, 1] & 1).astype(bool)
                        columns = pick(anchor, front[2:], ids, s, visited & (others[:, 0] == front[0]), visited & (others[:, 0] != front[0]))
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], found.replace(" long", "").split(", "))

        return asked.join(entries, "shelf").select("anchor_ids", "anchors", "ids", "entries").mapInArrow(compare, found)

    def least_positive(id, own, x, rest):
        """What the last wanted positive scores in the sample; any score if it holds fewer."""
        same = np.sort(scores(x[None], some[(some_labels == own) & (some_ids != id)])[0])
        return float(same[-positives]) if len(same) >= positives else -np.inf

    def pick_positives(anchor, rest, ids, score, same, other):
        at = np.flatnonzero(same & (ids != anchor))
        at = at[_best(ids[at], score[at], positives)]
        return np.full(len(at), anchor), ids[at], score[at]

    anchors = index.where("asks").select("id", "label", "data")
    found = search(anchors.withColumn("wanted", F.lit(b"")), 0, least_positive, pick_positives, "id long, positive_id long, score long")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "positive_id"))
    best = stored(found.withColumn("place", place).where(F.col("place") <= positives), f"{root}/positives")

    # Each anchor now asks for all its windows at once: the positives' scores stand in front of its vector.
    lists = best.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "score"))).alias("p"))  # at most ``positives``

    def packed(lists: pa.Array) -> pa.Array:
        padded = [([p["score"] for p in row] + [NOTHING] * positives)[:positives] for row in lists.to_pylist()]
        return pa.array([np.array(p, "<i8").tobytes() for p in padded], pa.binary())

    packed.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    asking = anchors.join(lists, "id").select("id", "label", "data", F.arrow_udf(packed, "binary")("p").alias("wanted"))

    def least_negative(id, own, x, rest):
        """The least score that any window still needs: what its last wanted negative scores in the sample."""
        other = scores(x[None], some[some_labels != own])[0]
        needed = []
        for positive in np.frombuffer(rest, "<i8"):
            if positive == NOTHING or positive < 0:
                continue  # below zero the window is empty
            inside = np.sort(other[_in_window(other, positive, window)])
            needed.append(float(inside[-negatives]) if len(inside) >= negatives else window[0] * float(positive) / 100)
        return min(needed, default=None)

    def pick_negatives(anchor, wanted, ids, score, same, other):
        places, negative, value = [], [], []
        for number, positive in enumerate(wanted, 1):
            if positive != NOTHING and positive >= 0:
                at = np.flatnonzero(other & _in_window(score, positive, window))
                at = at[_best(ids[at], score[at], negatives)]
                places += [number] * len(at)
                negative += ids[at].tolist()
                value += score[at].tolist()
        return np.full(len(places), anchor), places, negative, value

    found = search(asking, positives, least_negative, pick_negatives, "id long, place long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("id", "place").orderBy(F.desc("negative_score"), "negative_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return found.join(best.select("id", "place", "positive_id", F.col("score").alias("positive_score")), ["id", "place"]).select(
        F.col("id").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
