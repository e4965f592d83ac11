"""Loading log messages into the raw table, and setting aside those that cannot load.

Raw rows get ``id = load_number * 2**32 + index`` (unique across loads of one writer),
``batch_id`` (the flush) and ``ingested_at`` (the load time). A load takes its number before it
writes any row, so a load that was cut short never shares one. Message ids already loaded or
dead-lettered are never written again, so any load can be repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventyard import schemas
from eventyard.functions import times
from eventyard.functions.ordering import running_total
from eventyard.operators.log import decode
from eventyard.operators.monitoring import deliveries
from eventyard.session import written
from eventyard.sources.tables import read_raw, refresh, write_raw

ID_SPAN = 2**32
EXCEEDED = "exceeded 3 delivery attempts"
MAX_DELIVERIES = 3


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


LOADS = "_loads"
LOADS_SCHEMA = "load BIGINT, loaded_at TIMESTAMP, day DATE, since TIMESTAMP"
COMPLETE = dt.date(1, 1, 1)  # the entry that closes a load, next to those of its days


def line_of(spark: SparkSession, schema, *values) -> DataFrame:
    """One row of literals, planned without a Python worker: the records that loaders write often."""
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    return spark.range(1, numPartitions=1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, fields)])


def next_load_number(spark: SparkSession, raw: DataFrame | None, raw_path: str | None = None) -> int:
    """The next free load number of a raw table.

    Loads are recorded in the small ``_loads`` table inside the raw folder (Spark skips
    folders starting with '_' when reading the table), so finding the next number reads that
    table, not the ids. A table without it (an import) falls back to one scan of ``id``.
    """
    if raw_path is not None and exists(spark, f"{raw_path}/{LOADS}"):
        top = read_loads(spark, raw_path).agg(F.max("load")).first()[0]
        if top is not None:
            return int(top) + 1
    if raw is None:
        return 1
    top = raw.agg(F.max("id").alias("m")).first()["m"]
    return 1 if top is None else int(top) // ID_SPAN + 1


def reserve_load(spark: SparkSession, raw: DataFrame | None, raw_path: str, loaded_at: dt.datetime) -> int:
    """Take the next load number of a raw table, before anything is written under it."""
    load = next_load_number(spark, raw, raw_path)
    line_of(spark, LOADS_SCHEMA, load, loaded_at, None, None).write.mode("append").parquet(f"{raw_path}/{LOADS}")
    return load


def read_loads(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table's load record: one row per (load, day it wrote to)."""
    return spark.read.schema(LOADS_SCHEMA).parquet(f"{raw_path}/{LOADS}")


def event_days(messages: DataFrame) -> DataFrame:
    """The days that decoded messages belong to."""
    return messages.select(F.to_date("event_time").alias("day"))


def record_load(spark: SparkSession, raw_path: str, load: int, loaded_at: dt.datetime, rows: DataFrame | list[dt.date]) -> None:
    """Note that a load is complete, and the ``day`` of each of its ``rows`` (or the days, if known).

    Every row of a load is stamped ``ingested_at = loaded_at``, so the record tells which days
    hold the rows that arrived in a time window.
    """
    if isinstance(rows, list):
        listed = F.transform(F.split(F.lit(",".join(str(d) for d in [COMPLETE, *rows])), ","), lambda d: d.cast("date"))
        days = spark.range(1, numPartitions=1).select(F.explode(listed).alias("day"))
    else:
        days = rows.select("day").unionByName(line_of(spark, "day DATE", str(COMPLETE))).distinct()
    entry = days.select(F.lit(load).cast("long").alias("load"), F.lit(loaded_at).cast("timestamp").alias("loaded_at"), "day")
    entry.coalesce(1).write.mode("append").parquet(f"{raw_path}/{LOADS}")


def record_import(spark: SparkSession, raw_path: str) -> None:
    """Give a raw table that was laid out from an export its load record: for each hour of arrivals, the days
    that its rows went to."""
    if exists(spark, f"{raw_path}/{LOADS}/_SUCCESS"):
        return
    rows = read_raw(spark, raw_path, all_days=True)
    hours = rows.groupBy(F.date_trunc("hour", "ingested_at"), "day").agg(
        F.max("id").alias("id"), F.max("ingested_at").alias("loaded_at"), F.min("ingested_at").alias("since")
    )
    days = hours.select(F.expr(f"id div {ID_SPAN}").alias("load"), "loaded_at", "day", "since")
    closing = days.groupBy("load").agg(F.max("loaded_at").alias("loaded_at")).select(
        "load", "loaded_at", F.lit(str(COMPLETE)).cast("date").alias("day"), F.lit(None).cast("timestamp").alias("since")
    )
    days.unionByName(closing).coalesce(1).write.mode("overwrite").parquet(f"{raw_path}/{LOADS}")


def arrival_days(spark: SparkSession, raw_path: str, since, until) -> DataFrame | None:
    """Days holding rows loaded in (since, until], from the load record.

    None when the record cannot tell: there is none, or a load of that time was cut short.
    """
    if not exists(spark, f"{raw_path}/{LOADS}"):
        return None
    lo, hi = F.lit(since).cast("timestamp"), F.lit(until).cast("timestamp")
    loads = read_loads(spark, raw_path).where((F.col("loaded_at") > lo) & (F.coalesce("since", "loaded_at") <= hi))
    if not loads.where("since is null").groupBy("load").agg(F.max("day").alias("day")).where("day is null").isEmpty():
        return None
    return loads.where(F.col("day") > F.lit(str(COMPLETE)).cast("date")).select("day").distinct()


def dense_index(df: DataFrame, order: list[str], out: str = "_index") -> DataFrame:
    """0-based position of each row in ``order`` (a total order), computed range by range."""
    return running_total(df, order, F.lit(1), out).withColumn(out, F.col(out) - 1)


def with_ids(df: DataFrame, load_number: int, order: list[str]) -> DataFrame:
    return dense_index(df, order).withColumn(
        "id", (F.lit(load_number) * F.lit(ID_SPAN) + F.col("_index")).cast("long")
    ).drop("_index")


def read_dead(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.DEAD_LETTERS).parquet(path)


def write_dead(rows: DataFrame, path: str) -> None:
    """Append dead letters (the five original strings, original id, reason, attempts)."""
    cols = [F.col(f.name).cast(f.dataType) for f in schemas.DEAD_LETTERS.fields]
    rows.select(cols).write.mode("append").parquet(path)
    refresh(rows.sparkSession, path)


def dead_rows(
    decided: DataFrame, run_time: dt.datetime, reason_col: str = "reason", bounded: bool = False
) -> DataFrame:
    """Dead-letter rows for decided messages; ids are ``<run ms>-<index>``.

    ``bounded`` numbers rows with one window, for inputs of bounded size (a micro-batch).
    """
    base = decided.withColumn("_ms", times.ms_of_id(F.col("message_id"))).withColumn(
        "_seq", times.seq_of_id(F.col("message_id"))
    )
    if bounded:
        order = Window.orderBy("_ms", "_seq", "message_id")
        indexed = base.withColumn("_index", F.row_number().over(order) - 1)
    else:
        indexed = dense_index(base, ["_ms", "_seq", "message_id"])
    run_ms = int(run_time.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return indexed.select(
        F.concat(F.lit(f"{run_ms}-"), F.col("_index").cast("string")).alias("dead_id"),
        "event_type",
        "actor_id",
        "source",
        F.col("timestamp_text").alias("timestamp"),
        F.col("attributes_text").alias("attributes"),
        F.col("message_id").alias("_original_id"),
        F.col(reason_col).alias("_reason"),
        F.col("times_delivered").cast("int").alias("attempts")
        if "times_delivered" in decided.columns
        else F.lit(None).cast("int").alias("attempts"),
    )


def record_flush(spark: SparkSession, path: str, batch_id: int, worker: str, mode: str, started_at, rows: int) -> None:
    """Append the record of a flush that is now complete: who wrote how many raw rows, how and when."""
    line_of(spark, schemas.FLUSH_RECORDS, batch_id, worker, mode, started_at, now_utc(), rows).write.mode("append").parquet(path)


def read_flushes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.FLUSH_RECORDS).parquet(path)


def raw_rows(decoded: DataFrame, load_number: int, batch_id, ingested_at: dt.datetime) -> DataFrame:
    """Raw table rows for decoded, loadable messages."""
    base = decoded.withColumn("_ms", times.ms_of_id(F.col("message_id"))).withColumn(
        "_seq", times.seq_of_id(F.col("message_id"))
    )
    return with_ids(base, load_number, ["_ms", "_seq", "message_id"]).select(
        "id",
        "event_type",
        "actor_id",
        "source",
        F.col("event_time").alias("timestamp"),
        "attributes",
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
        "message_id",
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.to_date("event_time").alias("day"),
    )


def on_days(raw: DataFrame, days: list[dt.date]) -> DataFrame:
    """The raw rows of some days; a table partitioned by day reads only their partitions."""
    return raw.where((F.col("day") if "day" in raw.columns else F.to_date("timestamp")).isin(days))


def stored_ids(spark: SparkSession, log: DataFrame, existing: DataFrame | None, raw_path: str) -> DataFrame:
    """Message ids in the raw table (and in ``existing``, rows loaded elsewhere) on the days of ``log``.

    A message is stored on the day of its own time, so no other day can hold it, and one without a valid
    time is not stored at all. Only the list of days (bounded by the calendar) reaches the driver.
    """
    day = F.to_date(times.parse_time_text(F.col("timestamp")))
    days = [r[0] for r in log.select(day).distinct().collect() if r[0] is not None]
    parts = [] if existing is None else [on_days(existing, days).select("message_id")]
    if exists(spark, raw_path):
        parts.append(on_days(read_raw(spark, raw_path, all_days=True), days).select("message_id"))
    out = spark.createDataFrame([], "message_id STRING")
    for p in parts:
        out = out.unionByName(p)
    return out.where(F.col("message_id").isNotNull()).distinct()


def known_dead(spark: SparkSession, dead_path: str) -> DataFrame:
    if not exists(spark, dead_path):
        return spark.createDataFrame([], "message_id STRING")
    return read_dead(spark, dead_path).select(F.col("_original_id").alias("message_id")).distinct()


def load_log(
    spark: SparkSession,
    log: DataFrame,
    raw_path: str,
    dead_path: str,
    existing: DataFrame | None = None,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Load unloaded log messages into the raw table and dead-letter those that cannot load.

    Returns one row per message: message_id, outcome ('already_loaded', 'dead_letter' or
    'loaded'), reason (dead letters only) and day (loaded only). A rerun loads and
    dead-letters nothing more.
    """
    run_time = run_time or now_utc()
    loaded = stored_ids(spark, log, existing, raw_path).withColumn("_loaded", F.lit(True))
    dead_before = known_dead(spark, dead_path).withColumn("_dead_before", F.lit(True))
    d = decode(log).join(loaded, "message_id", "left").join(dead_before, "message_id", "left")
    outcome = (
        F.when(F.col("_loaded").isNotNull(), F.lit("already_loaded"))
        .when(~F.col("ok"), F.lit("dead_letter"))
        .otherwise(F.lit("loaded"))
    )
    decided = written(d.withColumn("outcome", outcome))
    load_number = reserve_load(spark, read_raw(spark, raw_path, all_days=True) if exists(spark, raw_path) else existing, raw_path, run_time)
    new = decided.where(F.col("outcome") == "loaded")
    write_raw(raw_rows(new, load_number, load_number, run_time), raw_path)
    record_load(spark, raw_path, load_number, run_time, event_days(new))
    fresh_dead = decided.where((F.col("outcome") == "dead_letter") & F.col("_dead_before").isNull())
    write_dead(dead_rows(fresh_dead, run_time), dead_path)
    return decided.select(
        "message_id",
        "outcome",
        F.when(F.col("outcome") == "dead_letter", F.col("reason")).alias("reason"),
        F.when(F.col("outcome") == "loaded", F.to_date("event_time")).alias("day"),
    )


def raw_append(
    spark: SparkSession,
    log: DataFrame,
    raw_path: str,
    existing: DataFrame | None = None,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Append the loadable, not yet loaded messages of ``log`` to the raw table by day.

    Returns the rows appended by this run, read back (none on a rerun).
    """
    run_time = run_time or now_utc()
    loaded = stored_ids(spark, log, existing, raw_path)
    d = decode(log).where("ok").join(loaded, "message_id", "left_anti")
    load_number = reserve_load(spark, read_raw(spark, raw_path, all_days=True) if exists(spark, raw_path) else existing, raw_path, run_time)
    rows = written(raw_rows(d, load_number, load_number, run_time))
    write_raw(rows, raw_path)
    record_load(spark, raw_path, load_number, run_time, rows)
    return read_raw(spark, raw_path).where(F.col("batch_id") == load_number).select(
        "message_id", "event_type", "actor_id", "source", "timestamp", "attributes", "day", "id", "ingested_at"
    )


def route(decoded: DataFrame, attempts: DataFrame) -> DataFrame:
    """Decide per decoded message: loadable ('load') or dead letter with its reason.

    A message that cannot load is set aside at once; a loadable one delivered three or more
    times is set aside too.
    """
    d = decoded.join(attempts, "message_id", "left")
    reason = F.when(~F.col("ok"), F.col("reason")).when(
        F.coalesce(F.col("times_delivered"), F.lit(0)) >= MAX_DELIVERIES, F.lit(EXCEEDED)
    )
    return d.withColumn("dead_reason", reason)


def dead_letter_route(
    spark: SparkSession,
    log: DataFrame,
    pending: DataFrame,
    raw_path: str,
    dead_path: str,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Load what can load and dead-letter the rest, both written in the same run.

    Messages that are already loaded or set aside are left alone. Returns the table's dead letters: _original_id, _reason and the five strings as logged.
    """
    run_time = run_time or now_utc()
    handled = stored_ids(spark, log, None, raw_path).unionByName(known_dead(spark, dead_path))
    decided = written(route(decode(log), deliveries(pending)).join(handled, "message_id", "left_anti"))
    load_number = reserve_load(spark, read_raw(spark, raw_path, all_days=True) if exists(spark, raw_path) else None, raw_path, run_time)
    new = decided.where(F.col("dead_reason").isNull())
    write_raw(raw_rows(new, load_number, load_number, run_time), raw_path)
    record_load(spark, raw_path, load_number, run_time, event_days(new))
    write_dead(dead_rows(decided.where(F.col("dead_reason").isNotNull()), run_time, "dead_reason"), dead_path)
    return read_dead(spark, dead_path).select(
        "_original_id", "_reason", "event_type", "actor_id", "source", "timestamp", "attributes"
    )


def latest_dead(dead: DataFrame) -> DataFrame:
    """One dead letter per original id: the entry with the latest dead_id."""
    order = times.id_order(F.col("dead_id"))
    cols = ["event_type", "actor_id", "source", "timestamp", "attributes", "_reason", "dead_id"]
    picked = dead.groupBy("_original_id").agg(F.max_by(F.struct(*cols), order).alias("e"))
    return picked.select("_original_id", *[F.col(f"e.{c}").alias(c) for c in cols])


def dead_letter_replay(
    spark: SparkSession,
    dead: DataFrame,
    raw: DataFrame,
    raw_path: str,
    repair=None,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Feed repaired dead letters back into the raw table, skipping those already loaded.

    ``repair`` maps a DataFrame of the five string fields to a repaired one (identity when
    None). The dead-letter table is not changed. Returns one row per original id: outcome
    ('already_loaded', 'replayed' or 'still_invalid') and the day of replayed events.
    """
    run_time = run_time or now_utc()
    latest = latest_dead(dead)
    if repair is not None:
        latest = repair(latest)
    as_log = latest.select(F.col("_original_id").alias("message_id"), "event_type", "actor_id", "source", "timestamp", "attributes")
    loaded = stored_ids(spark, as_log, raw, raw_path).withColumn("_loaded", F.lit(True))
    d = decode(as_log).join(loaded, "message_id", "left")
    outcome = (
        F.when(F.col("_loaded").isNotNull(), F.lit("already_loaded"))
        .when(F.col("ok"), F.lit("replayed"))
        .otherwise(F.lit("still_invalid"))
    )
    decided = written(d.withColumn("outcome", outcome))
    current = read_raw(spark, raw_path, all_days=True) if exists(spark, raw_path) else raw
    load_number = reserve_load(spark, current, raw_path, run_time)
    new = decided.where(F.col("outcome") == "replayed")
    write_raw(raw_rows(new, load_number, load_number, run_time), raw_path)
    record_load(spark, raw_path, load_number, run_time, event_days(new))
    return decided.select(
        F.col("message_id").alias("_original_id"),
        "outcome",
        F.when(F.col("outcome") == "replayed", F.to_date("event_time")).alias("day"),
    )


def recover_pending(
    spark: SparkSession,
    decisions: DataFrame,
    raw_path: str,
    dead_path: str,
    existing: DataFrame | None = None,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Carry out pending-message decisions: reload 'reload' messages, dead-letter 'dead_letter'
    ones. ``decisions`` comes from ``operators.monitoring.pending_recovery``."""
    run_time = run_time or now_utc()
    decided = written(decisions)
    msgs = decided.dropDuplicates(["message_id"])
    current = read_raw(spark, raw_path, all_days=True) if exists(spark, raw_path) else existing
    load_number = reserve_load(spark, current, raw_path, run_time)
    new = msgs.where(F.col("action") == "reload")
    write_raw(raw_rows(new, load_number, load_number, run_time), raw_path)
    record_load(spark, raw_path, load_number, run_time, event_days(new))
    dead = msgs.where(F.col("action") == "dead_letter").withColumn(
        "dead_reason", F.coalesce(F.col("reason"), F.lit(EXCEEDED))
    )
    write_dead(dead_rows(dead, run_time, "dead_reason"), dead_path)
    return decided.select("group_name", "message_id", "times_delivered", "action")
