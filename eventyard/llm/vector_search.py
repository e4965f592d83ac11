"""Nearest neighbours by an inverted multi-index.

The two halves of every vector are quantised separately, so a few centroids for each half make a fine
grid of cells. A query visits cells by the summed distance of its halves to the cell's two centroids,
nearest first, until they hold enough vectors; those are compared by their exact distance.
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
from eventyard.llm.vectors import as_doubles, blocks, numbered
from eventyard.session import run_dir


def centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids, started from distinct points."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(5).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        size = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, minlength=len(centres)) for column in points.T], axis=1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1)


def visit_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells by the sum of their two centroids' distances, until they hold ``enough`` vectors.

    ``sizes`` has a row for each centroid of the first half; a cell's number is its place in it.
    """
    a, b = first.argsort(kind="stable"), second.argsort(kind="stable")
    heap, found, held = [(first[a[0]] + second[b[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        if sizes[a[i], b[j]]:
            found.append(int(a[i] * len(b) + b[j]))
            held += int(sizes[a[i], b[j]])
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return found


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", halves: int = 64, share: float = 0.45, sample: int = 20_000
) -> DataFrame:
    """The ``k`` nearest other rows found for every row where ``is_query`` holds, by Euclidean distance.

    Returns query_id, rank (from 1), ``key`` and score (the distance), ties to the smaller key. The
    quantisers, ``halves`` centroids each (64 at most), are fitted on at most ``sample`` vectors; every
    vector is indexed. A query looks at this ``share`` of all vectors or a few more. The default finds nine
    in ten true neighbours even among vectors without any clusters; clustered ones need far less. Vectors that are null, zero or not finite,
    of another length than most, or without a key take no part. Of equal vectors only the
    k + 1 smallest keys can be answers, so only those are indexed.
    """
    root = run_dir(vectors.sparkSession, "vector-search")
    rows = vectors.select(F.col(key).cast("long").alias("id"), is_query.alias("asks"), as_doubles(F.col(vector)).alias("v"))
    rows = stored(rows.where("v is not null and id is not null").select("id", "asks", "v.*"), f"{root}/rows")
    shape = f"query_id long, `{key}` long, score double"
    sampled = [r["data"] for r in rows.select("data").orderBy(F.xxhash64("id", "high")).limit(sample).collect()]
    if not sampled:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, `{key}` long, score double")
    usual = mode(map(len, sampled))
    points = np.array([np.frombuffer(v) for v in sampled if len(v) == usual])
    width, cut = points.shape[1], points.shape[1] // 2
    one, two = centroids(points[:, :cut], halves), centroids(points[:, cut:], halves)

    def cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            x = np.frombuffer(b"".join(v.as_py() for v in values)).reshape(-1, width)
            yield pa.array(_distances(x[:, :cut], one).argmin(1) * len(two) + _distances(x[:, cut:], two).argmin(1))

    same = Window.partitionBy("high", "low").orderBy("id")
    rows = rows.where(F.length("data") == 8 * width)
    index = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).select("id", "data")
    index = stored(index.withColumn("cell", F.arrow_udf(cell, "long")("data")), f"{root}/index")
    sizes = np.zeros(len(one) * len(two), "int64")
    for row in index.groupBy("cell").count().collect():  # a row for each cell at most
        sizes[row["cell"]] = row["count"]
    sizes = sizes.reshape(len(one), len(two))

    enough = max(int(share * sizes.sum()), k + 1)

    def shelves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Per query: each first centroid it visits, with a bit for each second centroid."""
        for values in batches:
            x = np.frombuffer(b"".join(v.as_py() for v in values)).reshape(-1, width)
            visits = []
            for first, second in zip(_distances(x[:, :cut], one), _distances(x[:, cut:], two)):
                masks: dict[int, int] = {}
                for cell in visit_cells(first, second, sizes, enough):
                    shelf, bit = divmod(cell, len(two))
                    masks[shelf] = masks.get(shelf, 0) | 1 << bit
                visits.append([{"shelf": s, "mask": m - (m >> 63 << 64)} for s, m in masks.items()])
            yield pa.array(visits, pa.list_(pa.struct([("shelf", pa.int64()), ("mask", pa.int64())])))

    visits = F.arrow_udf(shelves, "array<struct<shelf:long,mask:long>>")("data")
    asked = rows.where("asks").select("id", "data", F.explode(visits).alias("v")).select("id", "v.shelf", numbered(F.col("v.mask"), F.col("data")).alias("value"))
    shelf, bit = F.floor(F.col("cell") / len(two)), F.col("cell") % len(two)
    shelved = index.select("id", shelf.alias("shelf"), bit.alias("bit"), numbered(bit, F.col("data")).alias("value"))
    queries = blocks(asked, ["shelf"], [], "id", "value", 256).select("shelf", F.col("ids").alias("query_ids"), F.col("data").alias("queries"))
    entries = blocks(shelved, ["shelf"], ["bit"], "id", "value", 4096).select("shelf", "ids", "data")

    def split(values: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The numbers in front of vectors, and the vectors."""
        return np.frombuffer(values, "<u8").reshape(-1, width + 1)[:, 0], np.frombuffer(values).reshape(-1, width + 1)[:, 1:]

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, (bits, data) = np.frombuffer(row["ids"], "<i8"), split(row["data"])
                for query, mask, q in zip(np.frombuffer(row["query_ids"], "<i8"), *split(row["queries"])):
                    visited = np.flatnonzero(mask >> bits & np.uint64(1))
                    score = np.sqrt(((data[visited] - q) ** 2).sum(axis=1))
                    best = np.lexsort((ids[visited], score))[: k + 1]
                    near, score = ids[visited][best], score[best]
                    others = np.flatnonzero(near != query)[:k]
                    columns = [np.full(len(others), query), near[others], score[others]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", key, "score"])

    found = queries.join(entries, "shelf").select("query_ids", "queries", "ids", "data").mapInArrow(rerank, shape)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", key))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), key, "score")
