"""Vectors packed into blocks, so that joins move and compare many of them at once."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_doubles(vector: Column) -> Column:
    """A vector column as the bytes of its doubles, with a 128-bit digest; null unless all components are
    finite and one is not zero."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            data, high, low = [], [], []
            for v in vectors:
                numbers = np.array(v.values.cast(pa.float64()), dtype="float64") if v.is_valid and len(v.values) else np.zeros(0)
                usable = len(numbers) and np.isfinite(numbers).all() and numbers.any()
                numbers = numbers + 0.0  # minus zero is zero
                data.append(numbers.tobytes() if usable else None)
                digest = np.frombuffer(xxhash.xxh3_128_digest(numbers.tobytes()), "<i8")
                high.append(digest[0])
                low.append(digest[1])
            fields = [pa.array(data, pa.binary()), pa.array(high, pa.int64()), pa.array(low, pa.int64())]
            yield pa.StructArray.from_arrays(fields, ["data", "high", "low"], mask=pa.array([d is None for d in data]))

    return F.arrow_udf(run, "struct<data:binary,high:long,low:long>")(vector)


def numbered(number: Column, data: Column) -> Column:
    """Vector bytes with a 64-bit integer in front."""

    def run(numbers: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array([np.int64(n.as_py()).tobytes() + v.as_py() for n, v in zip(numbers, values)], pa.binary())

    run.__annotations__ = {"numbers": pa.Array, "values": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "binary")(number, data)


def blocks(rows: DataFrame, group: list[str], order: list[str], id: str, data: str, most: int = 1024) -> DataFrame:
    """Pack rows into blocks of at most ``most``, in the order of ``group`` and ``order``.

    Returns ``group``, block (a unique number), ids (64-bit integers) and data (equally long values, one
    after another). The rows are dealt by ranges of the order, so a common group spreads over many tasks.
    """
    columns = [*group, *order, id]
    ranged = rows.select(*group, *order, F.col(id).alias("_id"), F.col(data).alias("_data"))
    ranged = ranged.repartitionByRange(*group, *order, "_id").sortWithinPartitions(*group, *order, "_id")
    ranged = ranged.withColumn("_part", F.spark_partition_id())
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranged.schema if f.name in group)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0
        for batch in batches:
            table = batch.to_pydict()
            keys = list(zip(*(table[g] for g in group)))
            for key, run in groupby(range(len(keys)), key=keys.__getitem__):
                members = list(run)
                for at in range(0, len(members), most):
                    some = members[at : at + most]
                    ids = np.array([table["_id"][i] for i in some], "<i8").tobytes()
                    block = (table["_part"][some[0]] << 32) + count
                    count += 1
                    values = [*key, block, ids, b"".join([table["_data"][i] for i in some])]
                    yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, shape)], schema=shape)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    shape_sql = f"{kinds}, block long, ids binary, data binary"
    shape = to_arrow_schema(StructType.fromDDL(shape_sql))
    return ranged.drop(*(c for c in columns if c in order and c not in group)).mapInArrow(pack, shape_sql)
