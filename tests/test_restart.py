"""Restarting the loader over made-up messages: order of steps, outcomes, and stops at any point."""

import pytest
from pyspark.sql import functions as F

from eventyard import schemas
from eventyard.operators.monitoring import ingest_throughput
from eventyard.plans import loader, restart
from eventyard.session import run_dir
from eventyard.sources.tables import read_raw

GOOD = ("api_call", "u1", "web", "2024-03-01T00:00:00+00:00", "{}")
# Made-up log: equal fields in several messages, one message that cannot load, two known from before.
LOG = [(f"170925120000{i}-0", *GOOD) for i in range(8)] + [("1709251200100-0", "api_call", "u1", "web", "yesterday", "{}")]
PENDING = [
    ("170925120000{}-0", 1), ("170925120000{}-0", 3), ("170925120000{}-0", 1), ("1600000000000-{}", 1),
]
WANT = {
    "1709251200000-0": (True, "loaded"),
    "1709251200001-0": (True, "dead_letter"),
    "1709251200002-0": (True, "already_loaded"),
    "1600000000000-3": (True, "missing"),
    "1709251200003-0": (False, "already_dead"),
    "1709251200004-0": (False, "loaded"),
    "1709251200005-0": (False, "loaded"),
    "1709251200006-0": (False, "loaded"),
    "1709251200007-0": (False, "loaded"),
    "1709251200100-0": (False, "dead_letter"),
}


def made_up_state(spark):
    log = spark.createDataFrame(LOG, schemas.EVENT_LOG)
    entries = [(name.format(i), times) for i, (name, times) in enumerate(PENDING)]
    latest = [("2024-03-02 00:00:00", "g", "c", m, 5, n) for m, n in entries]
    older = [("2024-03-01 00:00:00", "g", "c", "1709251200004-0", 5, 9)]  # an older snapshot says nothing
    pending = spark.createDataFrame(latest + latest[:1] + older, "t STRING, group_name STRING, consumer STRING, message_id STRING, idle_ms BIGINT, times_delivered INT")
    pending = pending.withColumn("snapshot_at", F.col("t").cast("timestamp")).select(*schemas.PENDING_ENTRIES.fieldNames())
    raw = spark.createDataFrame([(1, "1709251200002-0", "2024-03-01 00:00:00")], "id BIGINT, message_id STRING, t STRING")
    raw = raw.select("id", "message_id", F.col("t").cast("timestamp").alias("timestamp"))
    dead = spark.createDataFrame([("1709251200003-0",)], "_original_id STRING")
    return log, pending, raw, dead


def run(spark, out, **kw):
    log, pending, raw, dead = made_up_state(spark)
    paths = [f"{out}/{name}" for name in ("raw", "dead", "acks", "flushes")]
    return restart.restart_loader(spark, log, pending, *paths, existing_raw=raw, existing_dead=dead, messages_per_flush=2, **kw)


def check_stored_once(spark, out):
    stored = [r["message_id"] for r in read_raw(spark, f"{out}/raw").collect()]
    dead = [r["_original_id"] for r in loader.read_dead(spark, f"{out}/dead").collect()]
    acked = [r["message_id"] for r in restart.read_acks(spark, f"{out}/acks").collect()]
    assert sorted(stored) == sorted(m for m, (_, o) in WANT.items() if o == "loaded")
    assert sorted(dead) == sorted(m for m, (_, o) in WANT.items() if o == "dead_letter")
    assert sorted(acked) == sorted(m for m, (_, o) in WANT.items() if o != "missing")


def test_outcomes_and_tables(spark):
    out = run_dir(spark, "test-restart")
    got = {r["message_id"]: (r["pending"], r["outcome"]) for r in run(spark, out).collect()}
    assert got == WANT
    check_stored_once(spark, out)
    flushes = loader.read_flushes(spark, f"{out}/flushes")
    assert flushes.agg(F.sum("rows")).first()[0] == 5
    # Pending messages come first, and the library's own flush records feed the throughput report.
    first = flushes.orderBy("batch_id").first()["batch_id"]
    assert [r["message_id"] for r in read_raw(spark, f"{out}/raw").where(F.col("batch_id") == first).collect()] == ["1709251200000-0"]
    rates = ingest_throughput(flushes.drop("rows"), read_raw(spark, f"{out}/raw")).collect()
    assert sum(r["rows"] for r in rates) == 5 and all(r["duration_s"] > 0 for r in rates)


@pytest.mark.parametrize("step", ["write_raw", "write_dead", "_acknowledge", "record_flush"])
def test_a_stop_after_any_step_stores_nothing_twice(spark, monkeypatch, step):
    out = run_dir(spark, "test-restart-stop")
    real, calls = getattr(restart, step), []

    def stopping(*args, **kwargs):
        real(*args, **kwargs)
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(restart, step, stopping)
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        run(spark, out)
    monkeypatch.setattr(restart, step, real)
    run(spark, out)
    check_stored_once(spark, out)


def test_a_requested_stop_finishes_the_current_flush(spark):
    out = run_dir(spark, "test-restart-request")
    asked = []
    run(spark, out, stop_requested=lambda: asked.append(1) or len(asked) > 2)
    assert loader.read_flushes(spark, f"{out}/flushes").count() == 2
    run(spark, out)
    check_stored_once(spark, out)
