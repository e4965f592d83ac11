"""The daily rollup: counts per (UTC day, event_type, source), and how it is kept current.

``day`` is the UTC date of the event time, whatever the arrival time, so a late event is always
counted under its own day. Merges are keyed equi-joins on (day, event_type, source) over the
touched days only; counts are partially aggregated before any shuffle, so a hot key costs one
row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.schemas import ROLLUP_KEY

ROLLUP_COLUMNS = ["day", "event_type", "source", "count", "updated_at", "applied_through"]

# Reference SQL (DuckDB) for the daily rollup over the exported raw table.
DAILY_ROLLUP_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, event_type, source,
       CAST(count(*) AS BIGINT) AS count
FROM events_raw
GROUP BY ALL
"""


def _day(raw: DataFrame):
    return F.col("day") if "day" in raw.columns else F.to_date("timestamp")


def daily_rollup(raw: DataFrame) -> DataFrame:
    """Count raw rows per (day, event_type, source). Every stored row counts."""
    return (
        raw.select(_day(raw).alias("day"), "event_type", "source")
        .groupBy(*ROLLUP_KEY)
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
    )


def _ts(value: dt.datetime | str):
    return F.lit(value).cast("timestamp")


def _full(rollup: DataFrame) -> DataFrame:
    if "applied_through" not in rollup.columns:
        rollup = rollup.withColumn("applied_through", F.lit(None).cast("timestamp"))
    return rollup.select(*ROLLUP_COLUMNS)


def merge_add(old: DataFrame, delta: DataFrame, run_time, applied_through=None) -> DataFrame:
    """Add ``delta`` counts to ``old``: matched keys get old + delta and ``run_time``; new keys
    are inserted; keys only in ``old`` are unchanged. ``old`` should hold the touched days only.
    """
    o = _full(old).alias("o")
    d = delta.select(*ROLLUP_KEY, F.col("count").alias("delta")).alias("d")
    joined = o.join(d, ROLLUP_KEY, "full_outer")
    hit = F.col("delta").isNotNull()
    marker = F.col("applied_through") if applied_through is None else _ts(applied_through)
    return joined.select(
        *ROLLUP_KEY,
        (F.coalesce(F.col("count"), F.lit(0)) + F.coalesce(F.col("delta"), F.lit(0))).cast("long").alias("count"),
        F.when(hit, _ts(run_time)).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(hit, marker).otherwise(F.col("applied_through")).alias("applied_through"),
    )


def merge_replace(old: DataFrame, fresh: DataFrame, run_time, applied_through=None) -> DataFrame:
    """Replace matched keys of ``old`` with ``fresh`` counts (time ``run_time``), insert new keys,
    and keep keys absent from ``fresh`` as stored, even on recounted days.
    """
    kept = _full(old).join(fresh.select(*ROLLUP_KEY), ROLLUP_KEY, "left_anti")
    # Fresh keys take the given progress marker, or keep the one they had.
    marker = F.col("_prev") if applied_through is None else _ts(applied_through)
    stored = _full(old).select(*ROLLUP_KEY, F.col("applied_through").alias("_prev"))
    new = (
        fresh.select(*ROLLUP_KEY, F.col("count").cast("long").alias("count"))
        .join(stored, ROLLUP_KEY, "left")
        .select(
            *ROLLUP_KEY,
            "count",
            _ts(run_time).alias("updated_at"),
            marker.alias("applied_through"),
        )
    )
    return kept.unionByName(new)


def days_of(df: DataFrame) -> DataFrame:
    return df.select("day").distinct()


def touched(rollup: DataFrame, days: DataFrame) -> DataFrame:
    """Rollup rows on the given days. ``days`` has one row per calendar day, so broadcasting it
    is bounded by the calendar, not by the events."""
    return rollup.join(F.broadcast(days), "day", "left_semi")


def incremental_delta(rollup: DataFrame, raw: DataFrame, since, until) -> DataFrame:
    """Per key, raw rows with lower < ingested_at <= until, where lower is ``since`` or the key's
    stored ``applied_through`` when that is later. Only keys with rows appear.
    """
    arrived = raw.where((F.col("ingested_at") > _ts(since)) & (F.col("ingested_at") <= _ts(until)))
    per_arrival = arrived.select(_day(arrived).alias("day"), "event_type", "source", "ingested_at")
    marks = _full(rollup).select(*ROLLUP_KEY, "applied_through")
    # Rows are grouped by key and arrival time first, so the join sees one row per (key, time).
    grouped = per_arrival.groupBy(*ROLLUP_KEY, "ingested_at").agg(F.count(F.lit(1)).alias("n"))
    return (
        grouped.join(marks, ROLLUP_KEY, "left")
        .where(F.col("applied_through").isNull() | (F.col("ingested_at") > F.col("applied_through")))
        .groupBy(*ROLLUP_KEY)
        .agg(F.sum("n").cast("long").alias("count"))
    )


def rollup_incremental(rollup: DataFrame, raw: DataFrame, since, until, run_time) -> DataFrame:
    """The whole rollup after adding the rows that arrived in (since, until].

    Keys with a positive amount get count + amount, ``run_time`` and ``applied_through = until``;
    a rerun with the same bounds adds nothing.
    """
    delta = incremental_delta(rollup, raw, since, until)
    days = days_of(delta)
    merged = merge_add(touched(rollup, days), delta, run_time, applied_through=until)
    untouched = _full(rollup).join(F.broadcast(days), "day", "left_anti")
    return untouched.unionByName(merged)


def recount_recent(raw: DataFrame, as_of) -> DataFrame:
    """Fresh counts of days from the date of ``as_of`` minus one onward (future days included),
    over rows that arrived by ``as_of``."""
    first = F.date_sub(F.to_date(_ts(as_of)), 1)
    r = raw.where((_day(raw) >= first) & (F.col("ingested_at") <= _ts(as_of)))
    return daily_rollup(r)


def recount_range(raw: DataFrame, start_date, end_date) -> DataFrame:
    """Fresh counts of the days in [start_date, end_date]."""
    d = _day(raw)
    r = raw.where((d >= F.lit(start_date).cast("date")) & (d <= F.lit(end_date).cast("date")))
    return daily_rollup(r)


def replace_days(rollup: DataFrame, fresh: DataFrame, run_time, applied_through=None) -> DataFrame:
    """The whole rollup with ``fresh`` merged in by replacement over its days."""
    days = days_of(fresh)
    merged = merge_replace(touched(rollup, days), fresh, run_time, applied_through)
    return _full(rollup).join(F.broadcast(days), "day", "left_anti").unionByName(merged)


def check_backfill(start_date, end_date, retention_cutoff=None) -> bool:
    """Refuse ranges before the retention cutoff; False when the range is empty."""
    start = dt.date.fromisoformat(str(start_date))
    end = dt.date.fromisoformat(str(end_date))
    if retention_cutoff is not None and start < dt.date.fromisoformat(str(retention_cutoff)):
        raise ValueError(f"backfill from {start} reaches before the retention cutoff {retention_cutoff}")
    return start <= end


def retention_guard(rollup: DataFrame, raw: DataFrame, keep_days: int, dropped_at) -> DataFrame:
    """Days whose raw rows retention dropped at ``dropped_at``, but whose stored counts a backfill would replace
    with the few rows that arrived since.

    One row per such day: stored_rows (all keys of the day), rows_at_risk (keys with later rows), their
    stored_events and recount_events, and events_lost, the difference.
    """
    dropped_at = dt.datetime.fromisoformat(str(dropped_at))
    gone = F.col("day") < F.lit(str(dropped_at.date() - dt.timedelta(days=keep_days)))
    later = raw.where(gone & (F.col("ingested_at") > F.lit(dropped_at).cast("timestamp")))
    recount = later.groupBy(*ROLLUP_KEY).agg(F.count(F.lit(1)).alias("recount"))
    at_risk = F.col("recount").isNotNull()
    return (
        rollup.where(gone)
        .join(recount, ROLLUP_KEY, "left")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("stored_rows"),
            F.count("recount").alias("rows_at_risk"),
            F.sum(F.when(at_risk, F.col("count"))).alias("stored_events"),
            F.sum("recount").alias("recount_events"),
        )
        .where("rows_at_risk > 0")
        .withColumn("events_lost", F.col("stored_events") - F.col("recount_events"))
    )


ROLLUP_RETENTION_GUARD_SQL = """
WITH s AS (SELECT DISTINCT day, event_type, source, count FROM daily_counts WHERE day < DATE '2024-03-06'),
r AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, event_type, source, count(*) AS n FROM events_raw
      WHERE ingested_at > TIMESTAMPTZ '2024-03-20 12:00:00+00' GROUP BY ALL)
SELECT day, count(*) AS stored_rows, count(n) AS rows_at_risk, CAST(sum(count) FILTER (WHERE n IS NOT NULL) AS BIGINT) AS stored_events,
       CAST(sum(n) AS BIGINT) AS recount_events, CAST(sum(count) FILTER (WHERE n IS NOT NULL) - sum(n) AS BIGINT) AS events_lost
FROM s LEFT JOIN r USING (day, event_type, source) GROUP BY day HAVING count(n) > 0
"""


def drift_audit(rollup: DataFrame, raw: DataFrame, start_date, end_date) -> DataFrame:
    """Keys whose stored count differs from a recount of raw rows, over [start_date, end_date]."""
    lo, hi = F.lit(start_date).cast("date"), F.lit(end_date).cast("date")
    stored = rollup.where((F.col("day") >= lo) & (F.col("day") <= hi)).select(
        *ROLLUP_KEY, F.col("count").alias("stored_count")
    )
    recount = recount_range(raw, start_date, end_date).withColumnRenamed("count", "recount")
    both = stored.join(recount, ROLLUP_KEY, "full_outer")
    rc = F.coalesce(F.col("recount"), F.lit(0)).cast("long")
    diff = (F.coalesce(F.col("stored_count"), F.lit(0)) - rc).cast("long")
    return both.select(
        *ROLLUP_KEY, F.col("stored_count").cast("long"), rc.alias("recount"), diff.alias("diff")
    ).where(F.col("diff") != 0)

# Reference SQL (DuckDB) for the drift audit over March.
ROLLUP_DRIFT_AUDIT_SQL = """
WITH stored AS (SELECT DISTINCT day, event_type, source, count FROM daily_counts
                WHERE day >= DATE '2024-03-01' AND day <= DATE '2024-03-31'),
recount AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, event_type, source, count(*) AS n
            FROM events_raw GROUP BY ALL),
r AS (SELECT * FROM recount WHERE day >= DATE '2024-03-01' AND day <= DATE '2024-03-31')
SELECT coalesce(s.day, r.day) AS day, coalesce(s.event_type, r.event_type) AS event_type,
       coalesce(s.source, r.source) AS source, CAST(s.count AS BIGINT) AS stored_count,
       CAST(coalesce(r.n, 0) AS BIGINT) AS recount,
       CAST(coalesce(s.count, 0) - coalesce(r.n, 0) AS BIGINT) AS diff
FROM stored s FULL OUTER JOIN r ON s.day = r.day AND s.event_type = r.event_type AND s.source = r.source
WHERE coalesce(s.count, 0) <> coalesce(r.n, 0)
"""
