"""Generated events: deterministic, within bounds, every value from its list."""

import datetime as dt
import json

from pyspark.sql import functions as F

from eventyard.sources import generate as G


def test_generated_events(spark):
    start, end = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 31)
    df = G.generate_events(spark, 5000, start, end, seed=7)
    rows = df.collect()
    assert len(rows) == 5000 and len({r["id"] for r in rows}) == 5000
    assert {r["event_type"] for r in rows} == set(G.EVENT_TYPES)
    assert {r["source"] for r in rows} <= set(G.SOURCES)
    assert all(start <= r["timestamp"] < end for r in rows)
    assert all(r["ingested_at"] >= r["timestamp"] for r in rows)
    a = [json.loads(r["attributes"]) for r in rows]
    assert all(1 <= x["latency_ms"] <= 500 and x["region"] in G.REGIONS and x["plan"] in G.PLANS for x in a)
    assert all(1 <= int(r["actor_id"][5:]) <= 10000 for r in rows)
    again = G.generate_events(spark, 5000, start, end, seed=7)
    assert again.exceptAll(df).count() == 0
    assert df.where(F.col("message_id").isNotNull()).count() == 0
