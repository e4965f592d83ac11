"""Order-dependent values over a whole table without funnelling it through one task.

A window with an ORDER BY but no PARTITION BY runs in a single task. These helpers instead
split the order into ranges of its leading column (approximate quantiles, a bounded list of
split points), compute each range's total (one row per range, so the broadcast is bounded by
the number of ranges), and finish with windows partitioned by range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventyard.session import written

_BUCKET = "_order_range"


def range_number(df: DataFrame, lead: str, n: int) -> Column:
    """Column giving the range of each row: the number of split points below its ``lead`` value.

    Equal lead values always share a range, so ties are ordered inside one window.
    """
    if n <= 1:
        return F.lit(0)
    fractions = [i / n for i in range(1, n)]
    row = df.select(F.percentile_approx(F.col(lead), fractions, 10000).alias("q")).first()
    splits = sorted(set(v for v in (row["q"] or []) if v is not None))
    if not splits:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(s) for s in splits]), lambda s: s < F.col(lead)))


def running_total(
    df: DataFrame, order: list[str], value: Column, out: str, ranges: int | None = None
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including this one in ``order``.

    ``order`` must be a total order (append a unique column to break ties).
    """
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = df.withColumn("_order_value", value)
    staged = staged.withColumn(_BUCKET, range_number(staged, order[0], n))
    per_range = staged.groupBy(_BUCKET).agg(F.sum("_order_value").alias("_range_total"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        _BUCKET, F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_range_offset")
    )
    inside = Window.partitionBy(_BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        staged.join(F.broadcast(offsets), _BUCKET, "left")
        .withColumn(out, F.col("_range_offset") + F.sum("_order_value").over(inside))
        .drop(_BUCKET, "_range_offset", "_order_value")
    )


def trailing_mean(
    df: DataFrame, index: str, value: str, width: int, out: str, block: int = 65536
) -> DataFrame:
    """Add ``out``: the mean of ``value`` over rows whose dense ``index`` is in [i-width+1, i].

    Rows are cut into blocks of consecutive indexes; the last ``width - 1`` rows of each block
    are copied into the next one, so every frame lies inside one block.
    """
    block = max(block, width)
    blk = F.floor(F.col(index) / block)
    own = df.withColumn("_blk", blk).withColumn("_halo", F.lit(False))
    halo = (
        df.where((F.col(index) % block) >= block - (width - 1))
        .withColumn("_blk", blk + 1)
        .withColumn("_halo", F.lit(True))
    )
    frame = Window.partitionBy("_blk").orderBy(index).rowsBetween(-(width - 1), 0)
    return (
        own.unionByName(halo)
        .withColumn(out, F.avg(value).over(frame))
        .where(~F.col("_halo"))
        .drop("_blk", "_halo")
    )


def numbered(df: DataFrame, order: list[str], out: str = "position", limit: int | None = None) -> DataFrame:
    """Order a small result (a page, a top-k) and number its rows from 1.

    Only for results bounded by ``limit`` or by construction (a few thousand rows).
    """
    ordered = df.orderBy(*order)
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work (JSON parsing, validation) every core of the cluster.

    A small input file is read as one partition, so its parsing would run in one task; such an
    input is redistributed round-robin first. Inputs already split across enough partitions
    are left alone.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def values_at_ranks(df: DataFrame, keys: list[str], value: str, ranks: dict[str, str]) -> DataFrame:
    """Exact order statistics per group: one row per ``keys`` with ``n``, its values that are not null, and
    for each entry of ``ranks`` the value at that rank (from 1), given as SQL over ``n``.

    Ranks are counted, not collected: equal values are counted first, the distinct ones are dealt by ranges of
    (keys, value), and each range starts from the counts of those before it. A group of any size is spread
    over as many ranges as it fills.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count"))
    dealt = written(counts.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    ranges = (
        dealt.groupBy(*keys, "_range")
        .agg(F.sum("_count").alias("_total"))
        .withColumn("n", F.sum("_total").over(group))
        .withColumn("_before", F.sum("_total").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_total"))
    )
    for name, rank in ranks.items():
        ranges = ranges.withColumn(f"_rank_{name}", F.expr(rank))
    holds = [F.col(f"_rank_{name}").between(F.col("_before") + 1, F.col("_before") + F.col("_total")) for name in ranks]
    # Only the ranges that hold a wanted rank are ordered.
    wanted = ranges.where(reduce(Column.__or__, holds))
    matching = [F.col(f"d.{k}").eqNullSafe(F.col(f"w.{k}")) for k in [*keys, "_range"]]
    inside = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.alias("d").join(wanted.alias("w"), reduce(Column.__and__, matching)).select(
        *[F.col(f"d.{k}").alias(k) for k in [*keys, "_range"]], value, "_count", "_before", "n", *[f"_rank_{name}" for name in ranks]
    )
    placed = placed.withColumn("_upto", F.col("_before") + F.sum("_count").over(inside))
    at = lambda name: F.col(f"_rank_{name}").between(F.col("_upto") - F.col("_count") + 1, F.col("_upto"))
    return placed.groupBy(*keys).agg(F.max("n").alias("n"), *[F.max(F.when(at(name), F.col(value))).alias(name) for name in ranks])


def ranked(df: DataFrame, column: str, out: str = "position") -> DataFrame:
    """Number distinct values of ``column`` from 1 in their order, range by range instead of in one task."""
    dealt = written(df.repartitionByRange(column).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    before = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(column))
    return dealt.join(F.broadcast(before), "_range").withColumn(out, F.col("_before") + place).drop("_range", "_before")


def percentile_rank(percent: int) -> str:
    """The rank of the smallest value that at least ``percent`` of ``n`` values do not exceed."""
    return f"({percent} * n + 99) div 100"
