"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are sorted by the cells of a grid on their leading principal dimensions. As wide as the
largest distance of a link, the cells put linked vectors close together, so blocks of the sorted sequence
whose bounds lie further apart are skipped, and near blocks are halved again and again in the same way
before any vectors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.llm.components import components, stored
from eventyard.llm.vectors import as_doubles, blocks, numbered
from eventyard.session import run_dir

LEADING = 4  # dimensions of the grid
LEAF = 64


def principal_dimensions(rows: DataFrame) -> dict[int, np.ndarray]:
    """The leading principal directions of all vectors (column data), by their number of components."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            vectors = [np.append(np.frombuffer(v.as_py()), 1.0) for v in batch.column(0)]
            for n in {len(v) for v in vectors}:
                some = np.array([v for v in vectors if len(v) == n])
                sums[n] = sums.get(n, 0) + some.T @ some
        for n, total in sums.items():
            i, j = np.divmod(np.arange(n * n), n)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n * n, n)), pa.array(i), pa.array(j), pa.array(total.ravel())], ["n", "i", "j", "total"])

    found = rows.select("data").mapInArrow(products, "n long, i long, j long, total double")
    totals = found.groupBy("n", "i", "j").agg(F.sum("total").alias("total")).toPandas()
    out = {}
    for n, part in totals.groupby("n"):
        total = np.zeros((n, n))
        total[part["i"], part["j"]] = part["total"]
        mean = total[-1, :-1] / total[-1, -1]
        spread = total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean)
        out[int(n) - 1] = np.linalg.eigh(spread)[1][:, ::-1][:, :LEADING]
    return out


def unit(data: Column) -> Column:
    """Vectors of doubles scaled to length 1."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            vectors = (np.frombuffer(v.as_py()) for v in values)
            # Scaling by the largest component first keeps the squares in range.
            scaled = (v / np.abs(v).max() for v in vectors)
            yield pa.array([(v / np.sqrt(v @ v)).tobytes() for v in scaled], pa.binary())

    return F.arrow_udf(run, "binary")(data)


def _near(x: np.ndarray, y: np.ndarray, reach: float) -> bool:
    """Whether the bounds of two sets of points leave room for a pair within reach."""
    gap = np.maximum(0, np.maximum(x.min(0) - y.max(0), y.min(0) - x.max(0)))
    return gap @ gap <= reach * reach


def join_intervals(x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, least: float, reach: float, at: tuple[int, int] = (0, 0)) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors with a cosine of ``least`` or more; px and py are their leading dimensions."""
    if not _near(px, py, reach):
        return
    if max(len(x), len(y)) <= LEAF:
        i, j = np.nonzero(x @ y.T >= least - 1e-9)
        exact = np.einsum("ij,ij->i", x[i], y[j]) >= least
        yield i[exact] + at[0], j[exact] + at[1]
    elif len(x) >= len(y):
        half = len(x) // 2
        yield from join_intervals(x[:half], y, px[:half], py, least, reach, at)
        yield from join_intervals(x[half:], y, px[half:], py, least, reach, (at[0] + half, at[1]))
    else:
        half = len(y) // 2
        yield from join_intervals(x, y[:half], px, py[:half], least, reach, at)
        yield from join_intervals(x, y[half:], px, py[half:], least, reach, (at[0], at[1] + half))


def _spanning(i: np.ndarray, j: np.ndarray, count: int) -> np.ndarray:
    """The smallest node that each of ``count`` nodes is connected with by the links i, j."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def vector_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", within: str = "label", least: float = 0.98) -> DataFrame:
    """Link vectors of the same ``within`` value whose cosine is ``least`` (above 0) or more.

    Returns per input row: ``key``, n_links (other rows linked directly), component_id (the smallest key
    that links lead to, itself included) and kept (whether it is that row). Rows with a null ``within``
    and vectors that are null, empty, zero or not finite link with nothing, nor do vectors of different
    lengths. Equal vectors are compared once, however many there are.
    """
    root = run_dir(vectors.sparkSession, "vector-duplicates")
    reach = (2 - 2 * least) ** 0.5 + 1e-9
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(within).alias("within"), as_doubles(F.col(vector)).alias("v"))
    rows = stored(rows.select("id", "within", "v.*"), f"{root}/rows")
    digest = ["within", "high", "low"]
    usable = rows.where("data is not null and within is not null and id is not null")
    same = usable.groupBy(digest).agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("data").alias("data"))
    same = stored(same.withColumn("data", unit(F.col("data"))), f"{root}/same")
    directions = principal_dimensions(same)

    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            units = [np.frombuffer(v.as_py()) for v in values]
            yield pa.array([np.floor(v @ directions[len(v)] / reach).astype("int64").tolist() for v in units], pa.list_(pa.int64()))

    placed = same.withColumn("cells", F.arrow_udf(place, "array<long>")("data")).withColumn("length", F.length("data"))
    # Each block value is the vector with its number of copies in front.
    placed = placed.withColumn("value", numbered(F.col("copies"), F.col("data")))
    packed = stored(blocks(placed, ["within", "length"], ["cells"], "first", "value"), f"{root}/blocks")

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cells of the two leading dimensions that each block touches."""
        for batch in batches:
            for length, block, data in zip(batch.column("length").to_pylist(), batch.column("block").to_pylist(), batch.column("data")):
                points = np.frombuffer(data.as_py()).reshape(-1, length // 8 + 1)[:, 1:] @ directions[length // 8][:, :2]
                cells = np.unique(np.floor(points / reach).astype("int64"), axis=0)
                cells = np.pad(cells, ((0, 0), (0, 2 - cells.shape[1])))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), block)), pa.array(cells[:, 0]), pa.array(cells[:, 1])], ["block", "c0", "c1"])

    headers = packed.select("length", "block", "data").mapInArrow(bounds, "block long, c0 long, c1 long").join(packed.select("within", "length", "block"), "block")
    around = [F.struct((F.col("c0") + i).alias("c0"), (F.col("c1") + j).alias("c1")) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    reached = headers.select("within", "length", F.col("block").alias("a"), F.explode(F.array(*around)).alias("c")).select("within", "length", "a", "c.*").distinct()
    pairs = reached.join(headers.withColumnRenamed("block", "b"), ["within", "length", "c0", "c1"]).where("a <= b").select("a", "b").distinct()
    sides = [packed.select(F.col("block").alias(s), F.col("ids").alias(f"{s}_ids"), F.col("data").alias(f"{s}_data"), *(["length"] if s == "a" else [])) for s in "ab"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per vector of a pair of blocks: how many rows it links with, and a vector it is connected with."""
        for batch in batches:
            for row in batch.to_pylist():
                own, width = row["a"] == row["b"], row["length"] // 8 + 1
                ids = [np.frombuffer(row[f"{s}_ids"], "<i8") for s in "ab"]
                x, y = (np.frombuffer(row[f"{s}_data"]).reshape(-1, width) for s in "ab")
                copies = [np.frombuffer(row[f"{s}_data"], "<i8").reshape(-1, width)[:, 0] for s in "ab"]
                lead = directions[width - 1]
                found = list(join_intervals(x[:, 1:], y[:, 1:], x[:, 1:] @ lead, y[:, 1:] @ lead, least, reach))
                i, j = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, "int64") for k in (0, 1))
                if own:
                    i, j = i[i != j], j[i != j]
                nodes, shift = (ids[0], 0) if own else (np.concatenate(ids), len(x))
                links = np.bincount(i, copies[1][j], minlength=len(nodes))
                if not own:
                    links += np.bincount(j + shift, copies[0][i], minlength=len(nodes))
                label, linked = _spanning(i, j + shift, len(nodes)), links > 0
                columns = [nodes[linked], links[linked].astype("int64"), nodes[label[linked]]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "links", "other"])

    met = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "length", "a_ids", "a_data", "b_ids", "b_data")
    links = stored(met.mapInArrow(compare, "id long, links long, other long"), f"{root}/links")
    groups = components(links.select(F.col("id").alias("a"), F.col("other").alias("b")), f"{root}/components")
    counted = same.select(*digest, "first", "copies").join(links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
    counted = counted.join(groups.withColumnRenamed("id", "first"), "first", "left")
    counted = counted.select(*digest, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    counted = counted.withColumn("usable", F.lit(True))
    found = rows.withColumn("usable", F.expr("data is not null and id is not null")).join(counted, [*digest, "usable"], "left")
    component = F.coalesce("component", "id")
    return found.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )
