"""Read the exported tables of a folder, and keep the raw and rollup tables in Parquet.

The raw table is partitioned by ``day`` (UTC date of the event time) so that time-window
queries read only the days they overlap. The rollup is partitioned by ``day`` as well, so a
merge rewrites only the days it touches.
"""

from __future__ import annotations

import hashlib
import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard import schemas
from eventyard.session import shared_root

# Rows per output file when a job lays out a table; large enough to avoid small files,
# small enough that one task never writes an outsized file.
ROWS_PER_FILE = 2_000_000

# Rows that one task sorts when a whole table is laid out; so many fit into a task's share of memory.
ROWS_PER_SORT = 500_000
ROWS_PER_TASK = 20_000  # fewer rows are not worth a task


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one exported table of ``root`` with its explicit schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


RETENTION = "_retention"


def first_day(spark: SparkSession, path: str):
    """The first day that retention left in the raw table at ``path``; None when it never ran."""
    if not _exists(spark, f"{path}/{RETENTION}"):
        return None
    return spark.read.schema("first_day DATE").parquet(f"{path}/{RETENTION}").agg(F.max("first_day")).first()[0]


def read_raw(spark: SparkSession, path: str, all_days: bool = False) -> DataFrame:
    """Read a day-partitioned raw table written by this library, without the days that retention dropped.

    ``all_days`` reads those too, for as long as their files are there.
    """
    rows = spark.read.schema(schemas.RAW_TABLE).parquet(path)
    first = None if all_days else first_day(spark, path)
    return rows if first is None else rows.where(F.col("day") >= F.lit(str(first)).cast("date"))


def with_day(raw: DataFrame) -> DataFrame:
    """Add ``day``, the UTC date of the event time (the session zone is UTC)."""
    return raw.withColumn("day", F.to_date("timestamp"))


def sort_tasks(spark: SparkSession, rows: int) -> int:
    """How many tasks sort a table of ``rows``: all cores for a small one, more for one that would not fit into memory."""
    return max(1, math.ceil(rows / ROWS_PER_SORT), min(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK)))


def write_raw(df: DataFrame, path: str, mode: str = "append", bounded: bool = False, rows: int | None = None) -> None:
    """Write raw rows into the day-partitioned table at ``path``.

    Rows are range-partitioned by (day, event_type, actor_id, timestamp): a day's rows land in
    few files, a day (or an actor) holding a third of the rows is still split across tasks,
    and each file covers a narrow range of type, actor and time, so Parquet statistics skip
    row groups. A ``bounded`` input (a micro-batch) is written by one task instead, which saves
    the shuffle and the sampling job that range partitioning needs. With the number of ``rows``, the
    number of tasks follows it, so that none has to spill what it sorts, however large the table.
    """
    out = df
    for field in schemas.RAW_TABLE.fields:
        if field.name not in out.columns:
            out = out.withColumn(field.name, F.lit(None).cast(field.dataType))
    out = out.selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.RAW_TABLE.fields])
    tasks = [] if rows is None else [sort_tasks(df.sparkSession, rows)]
    spread_out = out.coalesce(1) if bounded else out.repartitionByRange(*tasks, "day", "event_type", "actor_id", "timestamp")
    (
        spread_out.sortWithinPartitions("day", "event_type", "actor_id", "timestamp")
        .write.mode(mode)
        .option("compression", "zstd")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .partitionBy("day")
        .parquet(path)
    )
    refresh(df.sparkSession, path)


def rewrite_days(spark: SparkSession, path: str, days: list, keep) -> None:
    """Write some days of the raw table at ``path`` again with the rows that ``keep`` leaves of them."""
    rows = read_raw(spark, path, all_days=True)
    kept = keep(rows.where(F.col("day").isin(days))).select(*rows.columns)
    left = {r["day"] for r in kept.select("day").distinct().collect()}
    (
        kept.repartitionByRange("day", "event_type", "actor_id", "timestamp")
        .sortWithinPartitions("day", "event_type", "actor_id", "timestamp")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .partitionBy("day")
        .parquet(path)
    )
    for day in set(days) - left:  # a partition that loses every row is not among the written ones
        spark.createDataFrame([], rows.drop("day").schema).write.mode("overwrite").parquet(f"{path}/day={day}")
    refresh(spark, path)


def refresh(spark: SparkSession, path: str) -> None:
    """Forget cached file listings of ``path`` after it was rewritten."""
    spark.catalog.refreshByPath(path)


def stage_raw(spark: SparkSession, root: str) -> str:
    """Lay out the exported ``events_raw`` of ``root`` as a day-partitioned raw table.

    The layout is derived once per source file and kept below the shared root, keyed by the
    source's path, size and modification time, so every later query reuses it.
    """
    source = table_path(root, "events_raw")
    stamp = _stamp(spark, source)
    target = f"{shared_root(spark)}/eventyard/raw-by-day-{stamp}"
    if not _exists(spark, f"{target}/_SUCCESS"):
        exported = read_table(spark, root, "events_raw")
        write_raw(with_day(exported), target, mode="overwrite", rows=exported.count())
    return target


def raw_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The exported raw events of ``root`` read from their day-partitioned layout."""
    return read_raw(spark, stage_raw(spark, root))


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned rollup table."""
    return spark.read.schema(schemas.DAILY_COUNTS).parquet(path)


def write_rollup(df: DataFrame, path: str, mode: str = "overwrite", touched_only: bool = True) -> None:
    """Write rollup rows by day. With ``touched_only`` only the days present in ``df`` are replaced."""
    cols = [F.col(f.name).cast(f.dataType) for f in schemas.DAILY_COUNTS.fields]
    writer = df.select(cols).repartition("day").write.mode(mode).partitionBy("day")
    if touched_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    refresh(df.sparkSession, path)


def stage_rollup(spark: SparkSession, root: str, target: str) -> str:
    """Copy the exported ``daily_counts`` of ``root`` into a new rollup table at ``target``.

    Exact repeated rows are copies and are stored once, so keys stay unique.
    """
    write_rollup(read_table(spark, root, "daily_counts").dropDuplicates(), target, touched_only=False)
    return target


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def _stamp(spark: SparkSession, path: str) -> str:
    fs, p = _jvm_path(spark, path)
    status = fs.getFileStatus(p)
    size = fs.getContentSummary(p).getLength()
    key = f"{os.path.abspath(path) if '://' not in path else path}|{size}|{status.getModificationTime()}"
    return hashlib.sha1(key.encode()).hexdigest()[:16]


def count_files(spark: SparkSession, path: str) -> int:
    """Number of data files below ``path`` (used to check compaction)."""
    fs, p = _jvm_path(spark, path)
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if name.endswith(".parquet"):
            n += 1
    return n
