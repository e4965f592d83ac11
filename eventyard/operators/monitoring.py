"""Pipeline health: day coverage, clock skew, log backlog, loader throughput, reconciliation.

Checks that compare the log with the raw table join on message ids. Raw rows are reduced to
distinct message ids (with a count) before the join, so the shuffle carries one narrow row per
message, and a message loaded many times costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.functions import times
from eventyard.functions.ordering import running_total, trailing_mean
from eventyard.operators.log import decode

LOG_LENGTH_ALERT = 500_000
LAG_ALERT = 10_000
BASELINE_BATCHES = 20
DROP_RATIO = 0.5


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def _date(value) -> Column:
    return F.lit(str(value)).cast("date")


def _day_col(raw: DataFrame) -> Column:
    return F.col("day") if "day" in raw.columns else F.to_date("timestamp")


def partition_coverage(raw: DataFrame, as_of, lookahead: int = 7) -> DataFrame:
    """Rows per expected day (the date of ``as_of`` minus one through plus ``lookahead``), zeros kept."""
    spark = raw.sparkSession
    first = F.date_sub(F.to_date(_ts(as_of)), 1)
    last = F.date_add(F.to_date(_ts(as_of)), lookahead)
    days = spark.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    d = _day_col(raw)
    counts = raw.where((d >= first) & (d <= last)).groupBy(d.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return (
        days.join(counts, "day", "left")
        .select("day", F.coalesce("n", F.lit(0)).cast("long").alias("row_count"))
        .orderBy("day")
    )


def out_of_range_events(raw: DataFrame, first_day, last_day) -> DataFrame:
    """One row: rows dated before ``first_day`` or after ``last_day``, and their first and last time."""
    d = _day_col(raw)
    out = raw.where((d < _date(first_day)) | (d > _date(last_day)))
    return out.agg(
        F.count(F.lit(1)).cast("long").alias("out_of_range_rows"),
        F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"),
    )


def loaded_ids(raw: DataFrame) -> DataFrame:
    """Distinct message ids of raw rows, with how many rows each has."""
    return (
        raw.where(F.col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(F.count(F.lit(1)).alias("loaded_rows"))
    )


def dead_ids(dead: DataFrame) -> DataFrame:
    return dead.select(F.col("_original_id").alias("message_id")).where(F.col("message_id").isNotNull()).distinct()


def latest_pending(pending: DataFrame, per_group: bool = True) -> DataFrame:
    """Rows of the latest snapshot (of each group, or overall), exact repeats once."""
    p = pending.dropDuplicates()
    if per_group:
        latest = p.groupBy("group_name").agg(F.max("snapshot_at").alias("snapshot_at"))
        return p.join(latest, ["group_name", "snapshot_at"], "left_semi")
    latest = p.agg(F.max("snapshot_at").alias("snapshot_at"))
    return p.join(F.broadcast(latest), "snapshot_at", "left_semi")


def log_stats(log: DataFrame) -> DataFrame:
    """One row: log_length, first_id and last_id (ordered by the id's two numbers)."""
    order = times.id_order(F.col("message_id"))
    return log.agg(
        F.count(F.lit(1)).cast("long").alias("log_length"),
        F.min_by("message_id", order).alias("first_id"),
        F.max_by("message_id", order).alias("last_id"),
    )


def unloaded(log: DataFrame, raw: DataFrame, dead: DataFrame) -> DataFrame:
    """Log messages neither in the raw table nor dead-lettered."""
    ids = log.select("message_id")
    return ids.join(loaded_ids(raw).select("message_id"), "message_id", "left_anti").join(
        dead_ids(dead), "message_id", "left_anti"
    )


def stream_backlog(log: DataFrame, raw: DataFrame, dead: DataFrame, pending: DataFrame) -> DataFrame:
    """Per consumer group: log length, first and last id, pending messages, lag and alerts."""
    stats = log_stats(log)
    lag = unloaded(log, raw, dead).agg(F.count(F.lit(1)).cast("long").alias("lag"))
    groups = latest_pending(pending).groupBy("group_name").agg(
        F.count_distinct("message_id").cast("long").alias("pending")
    )
    return groups.crossJoin(F.broadcast(stats)).crossJoin(F.broadcast(lag)).select(
        "group_name",
        "log_length",
        "first_id",
        "last_id",
        "pending",
        "lag",
        (F.col("log_length") > LOG_LENGTH_ALERT).alias("length_alert"),
        (F.col("lag") > LAG_ALERT).alias("lag_alert"),
    )


def flush_rows(flushes: DataFrame, raw: DataFrame) -> DataFrame:
    """Distinct flush lines with ``rows``, the raw rows each wrote (0 if none)."""
    per_batch = (
        raw.where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    )
    return flushes.dropDuplicates().join(per_batch, "batch_id", "left").withColumn(
        "rows", F.coalesce("rows", F.lit(0)).cast("long")
    )


def ingest_throughput(flushes: DataFrame, raw: DataFrame) -> DataFrame:
    """Per flush: rows, duration, events per second, the trailing baseline and a drop alert.

    The baseline is the mean rate of up to 20 earlier flushes with a known rate, in
    (started_at, batch_id) order across workers. It is computed without a single-task window:
    flushes get a running count of known rates, and the trailing mean runs over blocks of
    consecutive flushes.
    """
    f = flush_rows(flushes, raw)
    duration = times.seconds_between(F.col("started_at"), F.col("finished_at"))
    rate = F.when(duration.isNull(), F.lit(None)).when(duration == 0, F.lit(0.0)).otherwise(F.col("rows") / duration)
    f = f.withColumn("duration_s", duration.cast("double")).withColumn("events_per_s", rate.cast("double"))
    # One row per flush, kept so the running count's passes do not rescan the raw table.
    f = f.checkpoint()
    known = F.col("events_per_s").isNotNull().cast("long")
    f = running_total(f, ["started_at", "batch_id"], known, "_known_through")
    # Index of a flush among flushes with a known rate, and how many known ones precede it.
    f = f.withColumn("_known_before", F.col("_known_through") - known)
    rated = f.where(F.col("events_per_s").isNotNull()).select(
        F.col("_known_before").alias("_idx"), "events_per_s"
    )
    means = trailing_mean(rated, "_idx", "events_per_s", BASELINE_BATCHES, "_mean").select(
        (F.col("_idx") + 1).alias("_known_before"), "_mean"
    )
    out = f.join(means, "_known_before", "left").withColumn("baseline", F.col("_mean").cast("double"))
    alert = F.coalesce(F.col("events_per_s") < F.lit(DROP_RATIO) * F.col("baseline"), F.lit(False))
    return out.select(
        "batch_id",
        "worker",
        "mode",
        "started_at",
        "rows",
        "duration_s",
        "events_per_s",
        "baseline",
        alert.alias("drop_alert"),
    )


def rollup_freshness(rollup: DataFrame, as_of, max_age_s: float = 300.0) -> DataFrame:
    from eventyard.operators.reads import rollup_freshness as freshness

    return freshness(rollup, as_of, max_age_s)


def health_report(
    log: DataFrame,
    raw: DataFrame,
    dead: DataFrame,
    pending: DataFrame,
    rollup: DataFrame,
    flushes: DataFrame,
    as_of,
    first_day,
    lookahead: int = 7,
) -> DataFrame:
    """One row of loader health flags; ``healthy`` only when no flag is raised."""
    now = _ts(as_of)
    last_day = F.date_add(F.to_date(now), lookahead)
    stats = log_stats(log).select("log_length")
    lag = unloaded(log, raw, dead).agg(F.count(F.lit(1)).cast("long").alias("lag"))
    stale = rollup_freshness(rollup, as_of).select("stale")
    d = _day_col(raw)
    oor = raw.where((d < _date(first_day)) | (d > last_day)).agg(
        F.count(F.lit(1)).cast("long").alias("out_of_range_rows")
    )
    since = _ts(as_of) - F.expr("INTERVAL 24 HOURS")
    drops = (
        ingest_throughput(flushes, raw)
        .where(F.col("drop_alert") & (F.col("started_at") >= since) & (F.col("started_at") <= now))
        .agg(F.count(F.lit(1)).cast("long").alias("drop_alerts"))
    )
    row = stats.crossJoin(lag).crossJoin(stale).crossJoin(oor).crossJoin(drops)
    length_alert = F.col("log_length") > LOG_LENGTH_ALERT
    lag_alert = F.col("lag") > LAG_ALERT
    healthy = ~length_alert & ~lag_alert & ~F.col("stale") & (F.col("out_of_range_rows") == 0) & (
        F.col("drop_alerts") == 0
    )
    return row.select(
        "log_length",
        "lag",
        length_alert.alias("length_alert"),
        lag_alert.alias("lag_alert"),
        "stale",
        "out_of_range_rows",
        "drop_alerts",
        healthy.alias("healthy"),
    )


def ingest_reconciliation(log: DataFrame, raw: DataFrame, dead: DataFrame, pending: DataFrame) -> DataFrame:
    """Per arrival day of a message: how many were loaded, loaded twice, dead-lettered, pending
    or unaccounted for."""
    snap = latest_pending(pending, per_group=False).select("message_id").distinct().withColumn("_pending", F.lit(True))
    m = (
        log.select("message_id", F.to_date(times.time_of_id(F.col("message_id"))).alias("arrival_day"))
        .join(loaded_ids(raw), "message_id", "left")
        .join(dead_ids(dead).withColumn("_dead", F.lit(True)), "message_id", "left")
        .join(snap, "message_id", "left")
    )
    loaded = F.col("loaded_rows").isNotNull()
    dead_c = F.col("_dead").isNotNull()
    pend = F.col("_pending").isNotNull()

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1))).cast("long")

    return m.groupBy("arrival_day").agg(
        F.count(F.lit(1)).cast("long").alias("messages"),
        n(loaded).alias("loaded"),
        n(F.col("loaded_rows") > 1).alias("loaded_twice"),
        n(dead_c).alias("dead_lettered"),
        n(loaded & dead_c).alias("loaded_and_dead"),
        n(pend).alias("pending"),
        n(~loaded & ~dead_c & ~pend).alias("unaccounted"),
    )


def flush_mode_rates(flushes: DataFrame, raw: DataFrame) -> DataFrame:
    """Per write mode over finished flushes: batches, rows, total seconds and events per second."""
    f = flush_rows(flushes, raw).where(F.col("finished_at").isNotNull())
    dur = times.seconds_between(F.col("started_at"), F.col("finished_at"))
    agg = f.groupBy("mode").agg(
        F.count(F.lit(1)).cast("long").alias("batches"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum(dur).cast("double").alias("total_s"),
    )
    return agg.withColumn(
        "events_per_s",
        F.when(F.col("total_s") == 0, F.lit(0.0)).otherwise(F.col("rows") / F.col("total_s")).cast("double"),
    )


def dead_letter_summary(dead: DataFrame) -> DataFrame:
    """Per reason: entries, distinct original messages, first and last time set aside."""
    at = times.time_of_id(F.col("dead_id"))
    return dead.groupBy("_reason").agg(
        F.count(F.lit(1)).cast("long").alias("entries"),
        F.count_distinct("_original_id").cast("long").alias("messages"),
        F.min(at).alias("first_at"),
        F.max(at).alias("last_at"),
    )


def deliveries(pending: DataFrame) -> DataFrame:
    """Per message: the greatest times_delivered in its latest snapshot."""
    latest = pending.groupBy("message_id").agg(F.max(F.struct("snapshot_at", "times_delivered")).alias("s"))
    return latest.select("message_id", F.col("s.times_delivered").alias("times_delivered"))


def pending_recovery(pending: DataFrame, log: DataFrame, raw: DataFrame) -> DataFrame:
    """For each (group, message) of the latest snapshot: acknowledge, reload, dead_letter or missing.

    The decoded log rows come along so a job can load or dead-letter them.
    """
    snap = latest_pending(pending, per_group=False)
    entries = snap.groupBy("group_name", "message_id").agg(F.max("times_delivered").cast("int").alias("times_delivered"))
    decoded = decode(log).withColumn("_in_log", F.lit(True))
    m = (
        entries.join(decoded, "message_id", "left")
        .join(loaded_ids(raw), "message_id", "left")
    )
    action = (
        F.when(F.col("_in_log").isNull(), F.lit("missing"))
        .when(F.col("loaded_rows").isNotNull(), F.lit("acknowledge"))
        .when((F.col("times_delivered") >= 3) | ~F.col("ok"), F.lit("dead_letter"))
        .otherwise(F.lit("reload"))
    )
    return m.withColumn("action", action)




# ------------------------------------------------------------------- reference SQL
# DuckDB SQL over the exported tables for the standard runs in ``eventyard.jobs``.

PARTITION_COVERAGE_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-03-27', DATE '2024-04-04', INTERVAL 1 DAY) g(d)),
c AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS n FROM events_raw GROUP BY ALL)
SELECT days.day, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count FROM days LEFT JOIN c USING (day) ORDER BY day
"""

OUT_OF_RANGE_EVENTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS out_of_range_rows, timezone('UTC', min("timestamp")) AS earliest,
       timezone('UTC', max("timestamp")) AS latest
FROM events_raw
WHERE CAST(timezone('UTC', "timestamp") AS DATE) < DATE '2024-03-01'
   OR CAST(timezone('UTC', "timestamp") AS DATE) > DATE '2024-04-07'
"""

DEAD_LETTER_SUMMARY_SQL = """
SELECT _reason, CAST(count(*) AS BIGINT) AS entries, CAST(count(DISTINCT _original_id) AS BIGINT) AS messages,
       make_timestamp(min(CAST(split_part(dead_id, '-', 1) AS BIGINT)) * 1000) AS first_at,
       make_timestamp(max(CAST(split_part(dead_id, '-', 1) AS BIGINT)) * 1000) AS last_at
FROM dead_letters GROUP BY ALL
"""

FLUSH_MODE_RATES_SQL = """
WITH f AS (SELECT DISTINCT * FROM batch_flushes WHERE finished_at IS NOT NULL),
r AS (SELECT batch_id, count(*) AS n FROM events_raw WHERE batch_id IS NOT NULL GROUP BY ALL),
j AS (SELECT f.mode, coalesce(r.n, 0) AS n, (epoch_us(f.finished_at) - epoch_us(f.started_at)) / 1e6 AS s
      FROM f LEFT JOIN r USING (batch_id))
SELECT mode, CAST(count(*) AS BIGINT) AS batches, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(s) AS DOUBLE) AS total_s,
       CAST(CASE WHEN sum(s) = 0 THEN 0 ELSE sum(n) / sum(s) END AS DOUBLE) AS events_per_s
FROM j GROUP BY ALL
"""

INGEST_THROUGHPUT_SQL = """
WITH f AS (SELECT DISTINCT * FROM batch_flushes),
r AS (SELECT batch_id, count(*) AS n FROM events_raw WHERE batch_id IS NOT NULL GROUP BY ALL),
j AS (SELECT f.*, CAST(coalesce(r.n, 0) AS BIGINT) AS rows,
             (epoch_us(f.finished_at) - epoch_us(f.started_at)) / 1e6 AS duration_s
      FROM f LEFT JOIN r USING (batch_id)),
k AS (SELECT *, CASE WHEN duration_s IS NULL THEN NULL WHEN duration_s = 0 THEN 0.0 ELSE rows / duration_s END AS rate
      FROM j),
o AS (SELECT *, coalesce(count(rate) OVER (ORDER BY started_at, batch_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM k),
b AS (SELECT x.batch_id, avg(y.rate) AS baseline FROM o x JOIN o y
      ON y.rate IS NOT NULL AND y.before >= x.before - 20 AND y.before < x.before GROUP BY x.batch_id)
SELECT o.batch_id, worker, mode, timezone('UTC', started_at) AS started_at, rows, CAST(duration_s AS DOUBLE) AS duration_s,
       CAST(rate AS DOUBLE) AS events_per_s, CAST(b.baseline AS DOUBLE) AS baseline,
       coalesce(rate < 0.5 * b.baseline, false) AS drop_alert
FROM o LEFT JOIN b USING (batch_id)
"""

INGEST_RECONCILIATION_SQL = """
WITH loaded AS (SELECT message_id, count(*) AS n FROM events_raw WHERE message_id IS NOT NULL GROUP BY ALL),
dead AS (SELECT DISTINCT _original_id AS message_id FROM dead_letters),
snap AS (SELECT DISTINCT message_id FROM pending_entries
         WHERE snapshot_at = (SELECT max(snapshot_at) FROM pending_entries)),
m AS (SELECT CAST(make_timestamp(CAST(split_part(l.message_id, '-', 1) AS BIGINT) * 1000) AS DATE) AS arrival_day,
             ld.n AS n, d.message_id IS NOT NULL AS is_dead, s.message_id IS NOT NULL AS is_pending
      FROM event_log l LEFT JOIN loaded ld USING (message_id) LEFT JOIN dead d USING (message_id)
      LEFT JOIN snap s USING (message_id))
SELECT arrival_day, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE n IS NOT NULL) AS BIGINT) AS loaded,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS loaded_twice,
       CAST(count(*) FILTER (WHERE is_dead) AS BIGINT) AS dead_lettered,
       CAST(count(*) FILTER (WHERE n IS NOT NULL AND is_dead) AS BIGINT) AS loaded_and_dead,
       CAST(count(*) FILTER (WHERE is_pending) AS BIGINT) AS pending,
       CAST(count(*) FILTER (WHERE n IS NULL AND NOT is_dead AND NOT is_pending) AS BIGINT) AS unaccounted
FROM m GROUP BY ALL
"""

STREAM_BACKLOG_SQL = """
WITH ids AS (SELECT message_id, CAST(split_part(message_id, '-', 1) AS BIGINT) AS ms,
                    CAST(split_part(message_id, '-', 2) AS BIGINT) AS seq FROM event_log),
stats AS (SELECT CAST(count(*) AS BIGINT) AS log_length, arg_min(message_id, (ms, seq)) AS first_id,
                 arg_max(message_id, (ms, seq)) AS last_id FROM ids),
lag AS (SELECT CAST(count(*) AS BIGINT) AS lag FROM event_log l
        WHERE l.message_id NOT IN (SELECT message_id FROM events_raw WHERE message_id IS NOT NULL)
          AND l.message_id NOT IN (SELECT _original_id FROM dead_letters WHERE _original_id IS NOT NULL)),
latest AS (SELECT group_name, max(snapshot_at) AS snapshot_at FROM pending_entries GROUP BY ALL),
groups AS (SELECT p.group_name, CAST(count(DISTINCT p.message_id) AS BIGINT) AS pending
           FROM pending_entries p JOIN latest USING (group_name, snapshot_at) GROUP BY ALL)
SELECT group_name, log_length, first_id, last_id, pending, lag,
       log_length > 500000 AS length_alert, lag > 10000 AS lag_alert
FROM groups, stats, lag
"""


def arrival_lag_profile(raw: DataFrame) -> DataFrame:
    """Per arrival day (UTC date of ingested_at): how late rows arrive after their event time.

    Lag quantiles (approximate, from a mergeable sketch, so a hot day costs no more than a
    cold one) and exact counts of rows more than an hour, a day and a week late. Events dated
    after their arrival have a negative lag. Used to size recount windows.
    """
    lag = times.seconds_between(F.col("timestamp"), F.col("ingested_at"))
    return (
        raw.select(F.to_date("ingested_at").alias("arrival_day"), lag.alias("lag_s"))
        .groupBy("arrival_day")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.percentile_approx("lag_s", [0.5, 0.95, 0.99], 10000).alias("q"),
            F.max("lag_s").alias("max_lag_s"),
            F.count(F.when(F.col("lag_s") > 3600, 1)).cast("long").alias("late_1h"),
            F.count(F.when(F.col("lag_s") > 86400, 1)).cast("long").alias("late_1d"),
            F.count(F.when(F.col("lag_s") > 7 * 86400, 1)).cast("long").alias("late_7d"),
        )
        .select(
            "arrival_day",
            "rows",
            F.col("q")[0].alias("p50_lag_s"),
            F.col("q")[1].alias("p95_lag_s"),
            F.col("q")[2].alias("p99_lag_s"),
            "max_lag_s",
            "late_1h",
            "late_1d",
            "late_7d",
        )
    )

HEALTH_REPORT_SQL = f"""
WITH throughput AS ({INGEST_THROUGHPUT_SQL}),
log AS (SELECT CAST(count(*) AS BIGINT) AS log_length FROM event_log),
lag AS (SELECT CAST(count(*) AS BIGINT) AS lag FROM event_log l
        WHERE l.message_id NOT IN (SELECT message_id FROM events_raw WHERE message_id IS NOT NULL)
          AND l.message_id NOT IN (SELECT _original_id FROM dead_letters WHERE _original_id IS NOT NULL)),
fresh AS (SELECT coalesce((epoch_us(TIMESTAMPTZ '2024-04-01 00:10:00+00') - epoch_us(max(updated_at))) / 1e6 > 300, true)
                 AS stale FROM daily_counts),
oor AS (SELECT CAST(count(*) AS BIGINT) AS out_of_range_rows FROM events_raw
        WHERE CAST(timezone('UTC', "timestamp") AS DATE) < DATE '2024-03-01'
           OR CAST(timezone('UTC', "timestamp") AS DATE) > DATE '2024-04-08'),
drops AS (SELECT CAST(count(*) AS BIGINT) AS drop_alerts FROM throughput
          WHERE drop_alert AND started_at >= TIMESTAMP '2024-03-31 00:10:00' AND started_at <= TIMESTAMP '2024-04-01 00:10:00')
SELECT log_length, lag, log_length > 500000 AS length_alert, lag > 10000 AS lag_alert, stale, out_of_range_rows,
       drop_alerts,
       NOT (log_length > 500000) AND NOT (lag > 10000) AND NOT stale AND out_of_range_rows = 0 AND drop_alerts = 0
         AS healthy
FROM log, lag, fresh, oor, drops
"""
