"""Rollup upkeep: merges, increments, recounts and backfills on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventyard.operators import rollup as R
from eventyard.plans import rollups
from eventyard.session import run_dir
from eventyard.sources.tables import write_rollup

RUN = dt.datetime(2024, 4, 1, 0, 0)
D1, D2 = dt.date(2024, 3, 30), dt.date(2024, 3, 31)


def rollup_df(spark, rows):
    return spark.createDataFrame(rows, "day DATE, event_type STRING, source STRING, count BIGINT, updated_at TIMESTAMP, applied_through TIMESTAMP")


def raw_df(spark, rows):
    """Made-up raw rows: (event time, arrival time, type, source)."""
    data = [(i + 1, t, "u1", s, ts, "{}", ia, f"{i}-0", 1) for i, (ts, ia, t, s) in enumerate(rows)]
    return spark.createDataFrame(
        data,
        "id BIGINT, event_type STRING, actor_id STRING, source STRING, timestamp TIMESTAMP, attributes STRING, "
        "ingested_at TIMESTAMP, message_id STRING, batch_id BIGINT",
    )


def as_dict(df):
    return {(r["day"], r["event_type"], r["source"]): r["count"] for r in df.collect()}


def test_add_and_replace(spark):
    old = rollup_df(spark, [(D1, "a", "web", 500, RUN, None), (D1, "b", "web", 7, RUN, None)])
    delta = spark.createDataFrame([(D1, "a", "web", 100), (D2, "c", "web", 1)], "day DATE, event_type STRING, source STRING, count BIGINT")
    assert as_dict(R.merge_add(old, delta, RUN)) == {(D1, "a", "web"): 600, (D1, "b", "web"): 7, (D2, "c", "web"): 1}
    assert as_dict(R.merge_replace(old, delta, RUN)) == {(D1, "a", "web"): 100, (D1, "b", "web"): 7, (D2, "c", "web"): 1}


def test_incremental_bounds_and_rerun(spark):
    t0 = dt.datetime(2024, 3, 30, 0, 0)
    raw = raw_df(spark, [
        (dt.datetime(2024, 3, 30, 1), t0, "a", "web"),                       # exactly at since: not counted
        (dt.datetime(2024, 3, 30, 1), t0 + dt.timedelta(hours=1), "a", "web"),
        (dt.datetime(2024, 2, 18, 1), t0 + dt.timedelta(hours=2), "a", "web"),  # 40 days late
        (dt.datetime(2024, 3, 30, 1), t0 + dt.timedelta(days=2), "a", "web"),   # after until
    ])
    path = run_dir(spark, "test-incremental")
    write_rollup(rollup_df(spark, [(D1, "a", "web", 10, RUN, None)]), path, touched_only=False)
    until = t0 + dt.timedelta(days=1)
    first, touched, mark = rollups.incremental(spark, path, raw, t0, until, RUN)
    first = as_dict(first)
    assert first == {(D1, "a", "web"): 11, (dt.date(2024, 2, 18), "a", "web"): 1}
    assert touched == 2 and mark == until
    again, _, _ = rollups.incremental(spark, path, raw, t0, until, RUN)
    assert as_dict(again) == first


def test_increments_equal_one_recount(spark):
    base = dt.datetime(2024, 3, 30)
    rows = [(base + dt.timedelta(hours=h % 30), base + dt.timedelta(hours=h), "t%d" % (h % 3), "web") for h in range(40)]
    raw = raw_df(spark, rows)
    path = run_dir(spark, "test-increments")
    write_rollup(rollup_df(spark, []), path, touched_only=False)
    since = base - dt.timedelta(days=1)
    for cut in (base + dt.timedelta(hours=10), base + dt.timedelta(hours=25), base + dt.timedelta(days=3)):
        out, _, _ = rollups.incremental(spark, path, raw, since, cut, RUN)
        since = cut
    assert as_dict(out) == as_dict(R.daily_rollup(raw))


def test_backfill_refuses_before_cutoff(spark):
    with pytest.raises(ValueError):
        R.check_backfill("2024-03-01", "2024-03-05", retention_cutoff="2024-03-02")
    assert R.check_backfill("2024-03-06", "2024-03-05") is False


def test_recount_keeps_keys_it_does_not_see(spark):
    raw = raw_df(spark, [(dt.datetime(2024, 3, 31, 1), dt.datetime(2024, 3, 31, 2), "a", "web")])
    path = run_dir(spark, "test-recount")
    write_rollup(rollup_df(spark, [(D2, "a", "web", 9, RUN, None), (D2, "gone", "web", 4, RUN, None)]), path, touched_only=False)
    once = as_dict(rollups.recompute_recent(spark, path, raw, dt.datetime(2024, 3, 31, 12), RUN))
    assert once == {(D2, "a", "web"): 1, (D2, "gone", "web"): 4}
    twice = as_dict(rollups.recompute_recent(spark, path, raw, dt.datetime(2024, 3, 31, 12), RUN))
    assert twice == once


def test_merge_add_law_on_export(spark, sf001):
    from eventyard import jobs

    old_total = jobs._rollup(spark, sf001).agg(F.sum("count")).first()[0]
    raw = jobs._raw(spark, sf001)
    delta = raw.where((F.col("ingested_at") > "2024-03-30 00:00:00") & (F.col("ingested_at") <= "2024-03-31 00:00:00")).count()
    new_total = jobs.rollup_merge_add(spark, sf001).agg(F.sum("count")).first()[0]
    assert new_total == old_total + delta


def test_incremental_reads_only_days_loaded_in_the_window(spark, sf001):
    from eventyard import jobs
    from eventyard.plans import loader
    from eventyard.sources.tables import read_raw

    out = run_dir(spark, "test-arrival-days")
    log = jobs._t(spark, sf001, "event_log")
    t1 = dt.datetime(2024, 4, 2)
    loader.raw_append(spark, log, f"{out}/raw", run_time=t1)
    raw = read_raw(spark, f"{out}/raw")
    write_rollup(rollup_df(spark, []), f"{out}/rollup", touched_only=False)
    days = loader.arrival_days(spark, f"{out}/raw", t1 - dt.timedelta(hours=1), t1)
    assert sorted(r["day"] for r in days.collect()) == sorted(r["day"] for r in raw.select("day").distinct().collect())
    assert loader.arrival_days(spark, f"{out}/raw", t1, t1 + dt.timedelta(hours=1)).count() == 0
    pruned, _, _ = rollups.incremental(spark, f"{out}/rollup", raw, t1 - dt.timedelta(hours=1), t1, RUN, raw_path=f"{out}/raw")
    assert as_dict(pruned) == as_dict(R.daily_rollup(raw))


def test_increments_over_an_imported_table_read_only_days_with_arrivals(spark):
    """An import gets its load record from its rows; the window's days alone are scanned."""
    from eventyard.plans import loader
    from eventyard.sources.tables import read_raw, with_day, write_raw

    out = run_dir(spark, "test-import-days")
    t0 = dt.datetime(2024, 3, 30)
    arrivals = [(t0 - dt.timedelta(days=d), t0 + dt.timedelta(hours=h), "a", "web") for d, h in ((0, 1), (3, 2), (5, 30), (9, -5), (12, 0))]
    write_raw(with_day(raw_df(spark, arrivals)), f"{out}/raw")
    loader.record_import(spark, f"{out}/raw")
    until = t0 + dt.timedelta(days=1)
    days = sorted(r["day"] for r in loader.arrival_days(spark, f"{out}/raw", t0, until).collect())
    assert days == [dt.date(2024, 3, 27), dt.date(2024, 3, 30)]
    raw = read_raw(spark, f"{out}/raw")
    plan = loader.on_days(raw, days)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [day" in plan and "2024-03-27" not in plan.split("PartitionFilters")[0]
    write_rollup(rollup_df(spark, []), f"{out}/rollup", touched_only=False)
    rollup, touched, _ = rollups.incremental(spark, f"{out}/rollup", raw, t0, until, RUN, raw_path=f"{out}/raw")
    assert touched == 2 and as_dict(rollup) == {(d, "a", "web"): 1 for d in days}


def test_backfill_replaces_only_its_days(spark):
    raw = raw_df(spark, [(dt.datetime(2024, 3, 30, h), dt.datetime(2024, 3, 31), "a", "web") for h in range(3)])
    path = run_dir(spark, "test-backfill")
    stored = [(D1, "a", "web", 9, RUN, None), (D1, "gone", "web", 4, RUN, None), (D2, "a", "web", 7, RUN, None)]
    write_rollup(rollup_df(spark, stored), path, touched_only=False)
    got = as_dict(rollups.backfill(spark, path, raw, "2024-03-29", "2024-03-30", retention_cutoff="2024-03-29", run_time=RUN))
    assert got == {(D1, "a", "web"): 3, (D1, "gone", "web"): 4, (D2, "a", "web"): 7}
    with pytest.raises(ValueError):
        rollups.backfill(spark, path, raw, "2024-03-28", "2024-03-30", retention_cutoff="2024-03-29")
    assert as_dict(rollups.backfill(spark, path, raw, "2024-03-31", "2024-03-30")) == got  # an empty range
