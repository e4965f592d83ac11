"""Raw table upkeep: an unpartitioned copy for comparison, compaction of closed days, retention."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard import schemas
from eventyard.functions.ordering import values_at_ranks
from eventyard.plans.loader import exists
from eventyard.sources.tables import RETENTION, ROWS_PER_FILE, read_raw, refresh

ROWS_PER_TASK = 100_000  # fewer rows are not worth a task


def flat_table_copy(spark: SparkSession, raw: DataFrame, target: str, n: int = 100_000) -> DataFrame:
    """Copy the ``n`` rows with the smallest id into an unpartitioned table, unless it already
    holds ``n`` rows. Returns the target read back."""
    flat = spark.read.schema(schemas.EVENTS_RAW)
    if not (exists(spark, target) and flat.parquet(target).count() >= n):
        rows = raw.select(*schemas.RAW_COLUMNS)
        last = values_at_ranks(rows, [], "id", {"last": str(n)}).first()["last"]  # none: there are fewer rows
        if last is not None:
            rows = rows.where(F.col("id") <= last)
        rows.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(target)
        refresh(spark, target)
    return flat.parquet(target)


def cluster_raw_table(spark: SparkSession, raw_path: str, as_of) -> DataFrame:
    """Rewrite days before the date of ``as_of`` into few large files, keeping every row.

    Rows are range-partitioned by (day, event_type, actor_id, timestamp) and sorted so inside
    each file, so type, actor and time filters skip files and row groups by their statistics; a
    Parquet bloom filter on actor_id skips row groups for single-actor lookups. Later days are
    left as they are. Returns the table read back.
    """
    cutoff = dt.date.fromisoformat(str(as_of)[:10])
    closed = read_raw(spark, raw_path).where(F.col("day") < F.lit(cutoff))
    rows = closed.count()
    if rows:
        # A table of few files still keeps all cores busy.
        parts = max(math.ceil(rows / ROWS_PER_FILE), min(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK)))
        (
            closed.repartitionByRange(parts, "day", "event_type", "actor_id", "timestamp")
            .sortWithinPartitions("day", "event_type", "actor_id", "timestamp")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("parquet.bloom.filter.enabled#actor_id", "true")
            .option("maxRecordsPerFile", ROWS_PER_FILE)
            .partitionBy("day")
            .parquet(raw_path)
        )
        refresh(spark, raw_path)
    return read_raw(spark, raw_path)


def retention_plan(raw: DataFrame, keep_days: int, as_of) -> DataFrame:
    """Days before the date of ``as_of`` minus ``keep_days`` that hold rows, with their counts."""
    cutoff = dt.date.fromisoformat(str(as_of)[:10]) - dt.timedelta(days=keep_days)
    return (
        raw.where(F.col("day") < F.lit(cutoff))
        .groupBy("day")
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    )


def raw_retention(spark: SparkSession, path: str, keep_days: int, as_of) -> DataFrame:
    """Drop whole days older than the retention period from the raw table at ``path``.

    Returns the plan: one row per dropped day with its row count. The table's first day is written next
    to its data, and ``read_raw`` reads no partition before it. The files stay for the storage's own
    lifecycle rules to remove. The rollup is a separate table and is not touched.
    """
    plan = retention_plan(read_raw(spark, path), keep_days, as_of).checkpoint()
    first = dt.date.fromisoformat(str(as_of)[:10]) - dt.timedelta(days=keep_days)
    spark.createDataFrame([(first,)], "first_day DATE").coalesce(1).write.mode("append").parquet(f"{path}/{RETENTION}")
    return plan
