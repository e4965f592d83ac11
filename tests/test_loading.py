"""Loading the log: outcomes, idempotent reruns, dead letters, streaming with a stop and restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventyard import jobs, schemas
from eventyard.operators import monitoring
from eventyard.operators import rollup as R
from eventyard.plans import loader
from eventyard.session import run_dir
from eventyard.sources.tables import read_raw


def made_up_log(spark):
    """Made-up log messages: two good ones with equal fields, and one of each dead-letter reason."""
    rows = [
        ("1709251200000-0", "api_call", "u1", "web", "2024-03-01T00:00:00+00:00", "{}"),
        ("1709251200000-1", "api_call", "u1", "web", "2024-03-01T00:00:00+00:00", "{}"),
        ("1709251200001-0", None, "u1", "web", "2024-03-01T00:00:00+00:00", "{}"),
        ("1709251200002-0", "api_call", "", "web", "2024-03-01T00:00:00+00:00", "{}"),
        ("1709251200003-0", "api_call", "u1", "web", "yesterday", "{}"),
        ("1709251200004-0", "api_call", "u1", "web", "2024-03-01T00:00:00+00:00", "{not json"),
        ("1709251200005-0", "api_call", "u1", "web", "2024-03-01T00:00:00+00:00", "[1]"),
    ]
    return spark.createDataFrame(rows, "message_id STRING, event_type STRING, actor_id STRING, source STRING, timestamp STRING, attributes STRING")


def test_load_then_rerun_adds_nothing(spark):
    out = run_dir(spark, "test-load")
    log = made_up_log(spark)
    first = {r["message_id"]: r["outcome"] for r in loader.load_log(spark, log, f"{out}/raw", f"{out}/dead").collect()}
    assert sorted(first.values()).count("loaded") == 2 and sorted(first.values()).count("dead_letter") == 5
    second = {r["message_id"]: r["outcome"] for r in loader.load_log(spark, log, f"{out}/raw", f"{out}/dead").collect()}
    assert [v for v in second.values() if v == "loaded"] == []
    assert read_raw(spark, f"{out}/raw").count() == 2
    assert loader.read_dead(spark, f"{out}/dead").count() == 5
    ids = [r["id"] for r in read_raw(spark, f"{out}/raw").collect()]
    assert len(set(ids)) == 2


def test_late_events_stream_equals_batch_rollup(spark, sf001):
    got = {tuple(r[:3]): r["count"] for r in jobs.stream_late_events(spark, sf001).collect()}
    want = {tuple(r[:3]): r["count"] for r in R.daily_rollup(jobs._raw(spark, sf001)).collect()}
    assert got == want


def hourly_recounts(stored, raw, start):
    """What ticks by the clock leave: brute force over every full hour from ``start`` to the last arrival.

    ``stored`` maps keys to (count, applied_through); ``raw`` lists (key, arrival).
    """
    counts = {k: c for k, (c, _) in stored.items()}
    recounted = set()
    arrivals = {}
    for k, t in raw:
        arrivals.setdefault(k, []).append(t)
        mark = stored.get(k, (0, None))[1]
        if t > start and (mark is None or t > mark):
            counts[k] = counts.get(k, 0) + 1
    hour, last = start + dt.timedelta(hours=1), max(t for _, t in raw)
    while hour <= last:
        recounted |= {k for k, ts in arrivals.items() if k[0] >= hour.date() - dt.timedelta(days=1) and min(ts) <= hour}
        hour += dt.timedelta(hours=1)
    return counts | {k: len(arrivals[k]) for k in recounted}


def test_raw_files_are_compressed_well(spark):
    out = run_dir(spark, "test-raw-files")
    loader.raw_append(spark, made_up_log(spark), f"{out}/raw")
    files = read_raw(spark, f"{out}/raw").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_stream_dedup_keeps_first_arrival_within_a_day(spark, sf001):
    got = jobs.stream_dedup_events(spark, sf001)
    raw = jobs._t(spark, sf001, "events_raw")
    batch = jobs.dedup_events(spark, sf001).count()
    n = got.count()
    assert batch <= n <= raw.count()
    assert got.join(raw, "id", "left_anti").count() == 0
    keys = ["actor_id", "event_type", "timestamp"]
    close = (
        got.alias("a")
        .join(got.alias("b"), keys)
        .where("a.id < b.id AND abs(unix_micros(a.ingested_at) - unix_micros(b.ingested_at)) < 86400000000 / 2")
    )
    assert close.count() == 0


def test_dead_letters_replay_once_when_repaired(spark):
    """Of a message set aside twice the latest entry counts; loaded ones and invalid ones stay as they are."""
    out = run_dir(spark, "test-replay")
    good = ("api_call", "u1", "web", "2024-03-01T00:00:00Z", "{}")
    bad = ("api_call", "u1", "web", "yesterday", "{}")
    # Made-up dead letters; the ids of "7-0" order by number, so 900-10 comes after 900-9.
    rows = [("900-10", *good, "7-0", "x", 3), ("900-9", *bad, "7-0", "x", 3), ("901-0", *bad, "8-0", "x", None), ("902-0", *good, "9-0", "x", 3)]
    dead = spark.createDataFrame(rows, schemas.DEAD_LETTERS)
    raw = spark.createDataFrame([(5, "9-0", "2024-03-01 00:00:00")], "id BIGINT, message_id STRING, t STRING")
    raw = raw.select("id", "message_id", F.col("t").cast("timestamp").alias("timestamp"))
    outcomes = lambda repair=None: {r["_original_id"]: r["outcome"] for r in loader.dead_letter_replay(spark, dead, raw, f"{out}/raw", repair).collect()}
    assert outcomes() == {"7-0": "replayed", "8-0": "still_invalid", "9-0": "already_loaded"}
    repair = lambda letters: letters.withColumn("timestamp", F.when(F.col("timestamp") == "yesterday", "2024-03-02").otherwise(F.col("timestamp")))
    assert outcomes(repair) == {"7-0": "already_loaded", "8-0": "replayed", "9-0": "already_loaded"}
    assert outcomes(repair) == {"7-0": "already_loaded", "8-0": "already_loaded", "9-0": "already_loaded"}
    assert sorted(r["message_id"] for r in read_raw(spark, f"{out}/raw").collect()) == ["7-0", "8-0"]


def test_pending_messages_are_decided_and_carried_out(spark):
    out = run_dir(spark, "test-pending")
    log = made_up_log(spark)
    ids = ["1709251200000-0", "1709251200000-1", "1709251200003-0", "1-1"]
    entries = [("2024-03-02", "g", m, 3 if m.endswith("-1") else 1) for m in ids] + [("2024-03-01", "g", "1709251200002-0", 1)]
    pending = spark.createDataFrame(entries * 2, "t STRING, group_name STRING, message_id STRING, times_delivered INT")
    pending = pending.withColumn("snapshot_at", F.col("t").cast("timestamp")).withColumn("consumer", F.lit("c")).withColumn("idle_ms", F.lit(1))
    raw = spark.createDataFrame([(1, "other")], "id BIGINT, message_id STRING")
    decided = loader.recover_pending(spark, monitoring.pending_recovery(pending, log, raw), f"{out}/raw", f"{out}/dead", existing=raw)
    want = {"1709251200000-0": "reload", "1709251200000-1": "dead_letter", "1709251200003-0": "dead_letter", "1-1": "missing"}
    assert {r["message_id"]: r["action"] for r in decided.collect()} == want and decided.count() == 4
    assert [r["message_id"] for r in read_raw(spark, f"{out}/raw").collect()] == ["1709251200000-0"]
    assert {r["_original_id"]: r["_reason"] for r in loader.read_dead(spark, f"{out}/dead").collect()} == {
        "1709251200000-1": loader.EXCEEDED, "1709251200003-0": "invalid timestamp"
    }
