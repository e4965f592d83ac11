"""Loads, receipts and streams that are repeated, stopped or mixed keep every message once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventyard import schemas
from eventyard.functions import variants
from eventyard.operators import reads
from eventyard.plans import loader
from eventyard.session import run_dir
from eventyard.sources.tables import read_raw


def messages(spark, first, count, attributes="{}"):
    start = int(dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [(f"{start + i}-0", "opened", f"user {i}", "web", f"2024-03-{20 + i % 3}T10:00:00+00:00", attributes) for i in range(first, first + count)]
    return spark.createDataFrame(rows, "message_id string, event_type string, actor_id string, source string, timestamp string, attributes string")


def assert_once(spark, path, count):
    rows = read_raw(spark, path).select("id", "message_id").collect()
    assert len(rows) == len({r["id"] for r in rows}) == len({r["message_id"] for r in rows}) == count


def test_stop_between_rows_and_their_record(spark, monkeypatch):
    path = f"{run_dir(spark, 'test-record')}/raw"

    def stopped(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(loader, "record_load", stopped)
    with pytest.raises(RuntimeError):
        loader.raw_append(spark, messages(spark, 0, 5), path)
    monkeypatch.undo()
    assert loader.arrival_days(spark, path, dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1)) is None
    loader.raw_append(spark, messages(spark, 0, 8), path)
    assert_once(spark, path, 8)


def test_loader_clock_behind_the_log(spark):
    path = f"{run_dir(spark, 'test-clock')}/raw"
    for _ in range(2):
        loader.raw_append(spark, messages(spark, 0, 3), path, run_time=dt.datetime(2024, 3, 1))
    assert_once(spark, path, 3)


def test_dead_letters_are_routed_once(spark):
    out = run_dir(spark, "test-route")
    log = messages(spark, 0, 4).unionByName(messages(spark, 4, 2, attributes="{} x"))
    for _ in range(2):
        dead = loader.dead_letter_route(spark, log, spark.createDataFrame([], schemas.PENDING_ENTRIES), f"{out}/raw", f"{out}/dead")
        assert dead.count() == 2
        assert_once(spark, f"{out}/raw", 4)


@pytest.mark.parametrize("text", ["{} x", "{} {}", "{},{}", '{}, "end": 0} x', "{}]", "", "[1", None])
def test_text_after_json_is_refused(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(variants.parse(F.col("t")).isNull())
    assert row.first()[0]


def test_a_window_until_midnight_does_not_read_the_next_day(spark):
    path = f"{run_dir(spark, 'test-window')}/raw"
    loader.raw_append(spark, messages(spark, 0, 6), path)
    rows = reads.raw_range_scan(read_raw(spark, path), "2024-03-20", "2024-03-22")
    read = {f.split("day=")[1][:10] for f in (r[0] for r in rows.select(F.input_file_name()).distinct().collect())}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert read == {"2024-03-20", "2024-03-21"} and "2024-03-22" not in plan.split("PartitionFilters")[1].split("]")[0]
