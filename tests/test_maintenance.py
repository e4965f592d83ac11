"""Table upkeep: compaction keeps every row, retention drops only old days, layouts agree."""

import datetime as dt

from pyspark.sql import functions as F

from eventyard import jobs
from eventyard.plans import maintenance
from eventyard.session import run_dir
from eventyard.sources import tables
from eventyard.sources.tables import count_files, read_raw, with_day, write_raw


def files_by_day(spark, path):
    named = read_raw(spark, path).select("day", F.input_file_name().alias("f")).distinct()
    return {r["day"]: r["count"] for r in named.groupBy("day").count().collect()}


def test_cluster_rewrites_closed_days_only(spark, sf001):
    out = run_dir(spark, "test-cluster")
    path = jobs._loaded_copy(spark, sf001, f"{out}/raw")
    before_rows = sorted(tuple(r) for r in read_raw(spark, path).drop("request_key", "position").collect())
    before_files = files_by_day(spark, path)
    n_before = count_files(spark, path)
    after = maintenance.cluster_raw_table(spark, path, "2024-03-31 12:00:00")
    assert sorted(tuple(r) for r in after.drop("request_key", "position").collect()) == before_rows
    after_files = files_by_day(spark, path)
    cutoff = dt.date(2024, 3, 31)
    assert all(after_files[d] == 1 for d in after_files if d < cutoff)
    assert all(after_files[d] == before_files[d] for d in after_files if d >= cutoff)
    assert count_files(spark, path) < n_before


def test_retention_drops_old_days_from_the_table(spark, sf001):
    path = jobs._loaded_copy(spark, sf001, f"{run_dir(spark, 'test-retention')}/raw")
    raw = jobs._t(spark, sf001, "events_raw").select(F.to_date("timestamp").alias("day"))
    want = {r["day"]: r["count"] for r in raw.groupBy("day").count().collect()}
    old = {day for day in want if day < dt.date(2024, 3, 17)}
    plan = {r["day"]: r["row_count"] for r in maintenance.raw_retention(spark, path, 14, "2024-03-31 12:00:00").collect()}
    assert plan == {day: want[day] for day in old}
    left = {r["day"]: r["count"] for r in read_raw(spark, path).groupBy("day").count().collect()}
    assert left == {day: n for day, n in want.items() if day not in old}


def test_layouts_agree(spark, sf001):
    rows = jobs.layout_benchmark_queries(spark, sf001).collect()
    assert len(rows) == 6 and all(r["same"] for r in rows)


def test_flat_copy_skips_when_full(spark, sf001):
    out = run_dir(spark, "test-flat")
    raw = jobs._t(spark, sf001, "events_raw")
    first = maintenance.flat_table_copy(spark, raw, f"{out}/flat", n=1000)
    ids = sorted(r["id"] for r in first.collect())
    assert ids == sorted(r["id"] for r in raw.orderBy("id").limit(1000).collect())
    again = maintenance.flat_table_copy(spark, raw, f"{out}/flat", n=1000)
    assert sorted(r["id"] for r in again.collect()) == ids


def test_arrival_lag_profile_matches_exact_counts(spark, sf001):
    import numpy as np

    got = {r["arrival_day"]: r for r in jobs.arrival_lag_profile(spark, sf001).collect()}
    raw = jobs._t(spark, sf001, "events_raw").select(
        F.to_date("ingested_at").alias("d"), ((F.unix_micros("ingested_at") - F.unix_micros("timestamp")) / 1e6).alias("lag")
    ).collect()
    by_day = {}
    for r in raw:
        by_day.setdefault(r["d"], []).append(r["lag"])
    assert set(got) == set(by_day)
    for d, lags in by_day.items():
        a = np.array(lags)
        g = got[d]
        assert g["rows"] == len(a)
        assert g["late_1h"] == int((a > 3600).sum()) and g["late_1d"] == int((a > 86400).sum())
        assert abs(g["max_lag_s"] - a.max()) < 1e-6
        rank = (a <= g["p50_lag_s"]).mean()
        assert abs(rank - 0.5) <= 0.05 or len(a) < 20


def test_a_larger_copy_has_no_more_files_per_day(spark, tmp_path):
    """The files of a loader-style copy are bounded by its days, however many rows these hold."""
    rows = spark.range(500_000).selectExpr(
        "id", "'t' AS event_type", "'a' AS actor_id", "'web' AS source", "timestamp'2024-03-01' + make_interval(0, 0, 0, int(id % 2)) AS timestamp",
        "'{}' AS attributes", "timestamp'2024-03-03' AS ingested_at", "string(id) AS message_id", "id div 500 AS batch_id",
    )
    rows.write.parquet(f"{tmp_path}/events_raw.parquet")
    path = jobs._loaded_copy(spark, str(tmp_path), f"{run_dir(spark, 'test-copy')}/raw")
    assert read_raw(spark, path).count() == 500_000
    assert all(2 <= n <= jobs.FLUSH_GROUPS for n in files_by_day(spark, path).values())


def test_days_of_few_rows_have_few_files(spark, tmp_path):
    """Days with a hundred rows, as wrong clocks leave them, cost a copy two files each and not sixteen."""
    rows = spark.range(400_000).selectExpr(
        "id", "'t' AS event_type", "'a' AS actor_id", "'web' AS source", "timestamp'2020-03-01' + make_interval(0, int(if(id < 400, id % 4, 9))) AS timestamp",
        "'{}' AS attributes", "timestamp'2024-03-03' AS ingested_at", "string(id) AS message_id", "id AS batch_id",
    )
    rows.write.parquet(f"{tmp_path}/events_raw.parquet")
    path = jobs._loaded_copy(spark, str(tmp_path), f"{run_dir(spark, 'test-few')}/raw")
    assert read_raw(spark, path).count() == 400_000
    *few, busy = (n for _, n in sorted(files_by_day(spark, path).items()))
    assert len(few) == 4 and max(few) <= 2 < busy


def test_clustering_keeps_all_cores_busy(spark):
    """A table too small for several full files is still written by more than one task."""
    path = f"{run_dir(spark, 'test-cores')}/raw"
    rows = spark.range(400_000).selectExpr("id", "string(id % 7) AS event_type", "string(id % 1000) AS actor_id", "timestamp_seconds(1709251200 + id % 3600) AS timestamp")
    write_raw(with_day(rows), path)
    assert maintenance.cluster_raw_table(spark, path, "2024-03-31").count() == 400_000
    assert set(files_by_day(spark, path).values()) == {4}


def test_a_larger_table_is_sorted_by_more_tasks(spark, tmp_path, monkeypatch):
    rows = spark.range(0, 4000, 1, 4).selectExpr(
        "id", "'api_call' AS event_type", "concat('u', id) AS actor_id", "'web' AS source", "timestamp_seconds(1709251200 + id) AS timestamp",
        "'{}' AS attributes", "timestamp_seconds(1709251200 + id) AS ingested_at", "CAST(NULL AS STRING) AS message_id", "1L AS batch_id",
    )
    rows.write.parquet(f"{tmp_path}/events_raw.parquet")
    monkeypatch.setattr(tables, "ROWS_PER_SORT", 200)
    staged = tables.stage_raw(spark, str(tmp_path))
    # All rows are of one day, so each task that sorted some of them left one file.
    assert tables.count_files(spark, staged) == 20 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert tables.read_raw(spark, staged).select("id").distinct().count() == 4000
