"""Synthetic telemetry events for load tests and layout benchmarks.

Rows come from ``spark.range``, so generation is spread over the cluster and any size can be
made. Every value is a hash of the row id and a seed: the same arguments give the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Value lists of generated events: event types, sources, regions and plans.
EVENT_TYPES = [
    "project_created",
    "api_call",
    "user_signup",
    "feature_enabled",
    "page_viewed",
    "error_raised",
    "payment_completed",
]
SOURCES = ["web", "mobile", "api", "cli", "sdk"]
REGIONS = ["us-east", "eu-west", "ap-south", "us-west", "eu-central"]
PLANS = ["free", "pro", "enterprise"]
ACTORS = 10_000
MAX_LATENCY_MS = 500


def _pick(values: list[str], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(h, F.lit(len(values))) + 1).cast("int"))


def generate_events(
    spark: SparkSession,
    n: int,
    start: dt.datetime,
    end: dt.datetime,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` events spread evenly at random over [start, end), as raw-table rows.

    Columns: id, event_type, actor_id ('user_00001' to 'user_10000'), source, timestamp,
    attributes (region, plan, latency_ms from 1 to 500), ingested_at (a few seconds after the
    event), message_id and batch_id (NULL: written directly).
    """
    span = int((end - start).total_seconds() * 1_000_000)
    if span <= 0:
        raise ValueError("end must be after start")
    ids = spark.range(0, n, numPartitions=partitions or spark.sparkContext.defaultParallelism)

    def h(salt: int) -> Column:
        return F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt))

    start_us = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) if start.tzinfo is None else int(start.timestamp() * 1_000_000)
    ts = F.timestamp_micros(F.lit(start_us) + F.pmod(h(1), F.lit(span)))
    attributes = F.to_json(
        F.struct(
            _pick(REGIONS, h(5)).alias("region"),
            _pick(PLANS, h(6)).alias("plan"),
            (F.pmod(h(7), F.lit(MAX_LATENCY_MS)) + 1).alias("latency_ms"),
        )
    )
    return ids.select(
        (F.col("id") + 1).alias("id"),
        _pick(EVENT_TYPES, h(2)).alias("event_type"),
        F.format_string("user_%05d", (F.pmod(h(3), F.lit(ACTORS)) + 1).cast("int")).alias("actor_id"),
        _pick(SOURCES, h(4)).alias("source"),
        ts.alias("timestamp"),
        attributes.alias("attributes"),
        F.timestamp_add("SECOND", F.pmod(h(8), F.lit(5)), ts).alias("ingested_at"),
        F.lit(None).cast("string").alias("message_id"),
        F.lit(None).cast("long").alias("batch_id"),
    )
