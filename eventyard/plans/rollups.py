"""Rollup maintenance jobs: each writes only the days it touches and returns the whole rollup.

Writes use dynamic partition overwrite: the new days are staged and swapped in when the job
commits, after all reads of the old days are done, so a job may read and rewrite its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventyard.operators import rollup as R
from eventyard.plans.loader import arrival_days, now_utc, on_days
from eventyard.sources.tables import read_rollup, write_rollup


def _write_days(merged: DataFrame, path: str) -> None:
    write_rollup(merged, path, touched_only=True)


def merge_add(spark: SparkSession, rollup_path: str, delta: DataFrame, run_time=None) -> DataFrame:
    """Add a delta of counts into the rollup at ``rollup_path``."""
    run_time = run_time or now_utc()
    old = read_rollup(spark, rollup_path)
    delta = delta.persist()  # read for the touched days and for the merge; one row per key
    _write_days(R.merge_add(R.touched(old, R.days_of(delta)), delta, run_time), rollup_path)
    delta.unpersist()
    return read_rollup(spark, rollup_path)


def merge_replace(spark: SparkSession, rollup_path: str, fresh: DataFrame, run_time=None, applied_through=None) -> DataFrame:
    """Replace matched keys with fresh counts, insert new keys, keep absent keys."""
    run_time = run_time or now_utc()
    old = read_rollup(spark, rollup_path)
    fresh = fresh.persist()  # read for the touched days, the kept keys and the new rows
    merged = R.merge_replace(R.touched(old, R.days_of(fresh)), fresh, run_time, applied_through)
    _write_days(merged, rollup_path)
    fresh.unpersist()
    return read_rollup(spark, rollup_path)


def incremental(spark: SparkSession, rollup_path: str, raw: DataFrame, since, until, run_time=None, raw_path=None):
    """Add rows that arrived in (since, until]; returns (rollup, keys touched, next watermark).

    With ``raw_path`` and its load record, only the days that loads in the window wrote to are
    read (partition pruning); otherwise every day is scanned for the arrival window.
    """
    run_time = run_time or now_utc()
    days = arrival_days(spark, raw_path, since, until) if raw_path else None
    if days is not None:
        raw = on_days(raw, [r["day"] for r in days.collect()])
    old = read_rollup(spark, rollup_path)
    delta = R.incremental_delta(old, raw, since, until).checkpoint()
    merged = R.merge_add(R.touched(old, R.days_of(delta)), delta, run_time, applied_through=until)
    _write_days(merged, rollup_path)
    return read_rollup(spark, rollup_path), delta.count(), until


def recompute_recent(spark: SparkSession, rollup_path: str, raw: DataFrame, as_of, run_time=None) -> DataFrame:
    """Recount yesterday onward (future days included) over rows that arrived by ``as_of``."""
    return merge_replace(spark, rollup_path, R.recount_recent(raw, as_of), run_time, applied_through=as_of)


def backfill(
    spark: SparkSession, rollup_path: str, raw: DataFrame, start_date, end_date, retention_cutoff=None, run_time=None
) -> DataFrame:
    """Recount [start_date, end_date] and replace those keys; refuses days before the cutoff."""
    run_time = run_time or now_utc()
    if R.check_backfill(start_date, end_date, retention_cutoff):
        merge_replace(spark, rollup_path, R.recount_range(raw, start_date, end_date), run_time, applied_through=run_time)
    return read_rollup(spark, rollup_path)


