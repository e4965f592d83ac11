"""A daily rollup of latencies from which percentiles of any period can be read.

Latencies are counted in buckets whose bounds grow by a constant factor, so that the middle of a bucket is at
most ``ERROR`` off any latency in it. Counts of the same bucket add up: over days, sources and runs. Each run
appends the counts of its own rows, and readers add them, so no old raw row is read again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventyard.functions import variants as V
from eventyard.functions.ordering import percentile_rank
from eventyard.sources.tables import refresh

ERROR = 0.009
GROWTH = (1 + ERROR) / (1 - ERROR)
ZERO = -(2**31)  # the bucket of latencies of 0
SCHEMA = "source STRING, bucket INT, events BIGINT, largest DOUBLE, day DATE"


def latencies(raw: DataFrame, attribute: str = "latency_ms") -> DataFrame:
    """Rows whose attribute holds a number of 0 or more: day, source and latency."""
    rows = raw.where(V.may_have_key(F.col("attributes"), attribute))
    rows = rows.select(F.to_date("timestamp").alias("day"), "source", V.member(V.parse(F.col("attributes")), attribute).alias("v"))
    number = F.when(V.is_number(F.col("v")), F.try_variant_get("v", "$", "double"))
    return rows.select("day", "source", number.alias("latency")).where("latency >= 0")


def add_latencies(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Count the latencies of new raw rows into the rollup at ``path``."""
    bucket = F.when(F.col("latency") > 0, F.ceil(F.log("latency") / math.log(GROWTH))).otherwise(F.lit(ZERO))
    counts = latencies(rows).groupBy("day", "source", bucket.cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("events"), F.max("latency").alias("largest")
    )
    counts.repartition("day").write.mode("append").partitionBy("day").parquet(path)
    refresh(spark, path)


def weekly_percentiles(spark: SparkSession, path: str, first_day: str, last_day: str, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Per week and source, read from the stored counts alone: week (its Monday), events, the percentiles (at most
    ``ERROR`` off) and the largest latency."""
    counts = spark.read.schema(SCHEMA).parquet(path).where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    group = ["week", "source"]
    # One row for each bucket: a few thousand for latencies from a microsecond to a year.
    counts = counts.groupBy(F.to_date(F.date_trunc("week", "day")).alias("week"), "source", "bucket").agg(
        F.sum("events").alias("events"), F.max("largest").alias("largest")
    )
    upto = F.sum("events").over(Window.partitionBy(*group).orderBy("bucket"))
    counts = counts.withColumn("upto", upto).withColumn("n", F.sum("events").over(Window.partitionBy(*group)))
    middle = F.when(F.col("bucket") == ZERO, F.lit(0.0)).otherwise(2 * F.pow(F.lit(GROWTH), "bucket") / (GROWTH + 1))
    reaches = lambda p: F.col("upto") >= F.expr(percentile_rank(p))
    return counts.groupBy(*group).agg(
        F.sum("events").alias("events"),
        *[F.min(F.when(reaches(p), F.struct("bucket", middle.alias("value"))))["value"].alias(f"p{p}_ms") for p in percents],
        F.max("largest").alias("max_ms"),
    )
