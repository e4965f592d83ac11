"""Weekly usage statements: every call is billed once, and a written statement never changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.plans.loader import exists, line_of
from eventyard.sources.tables import refresh

SCHEMA = "actor_id STRING, calls BIGINT, late_calls BIGINT, week DATE"


def usage(raw: DataFrame, since: str, until: str, event_type: str = "api_call", grace_hours: int = 24) -> DataFrame:
    """Calls per actor and statement: rows of actor_id, week (the Monday its week starts), calls and late_calls.

    Rows with equal actor and time are one call, which arrived with the first of them. A week closes
    ``grace_hours`` after it ends. A call belongs to its own week's statement if it arrived by then, else to that
    of the first week that closed no earlier than it arrived.
    """
    at = F.col("timestamp")
    week = F.date_trunc("week", at)
    rows = raw.where((F.col("event_type") == event_type) & (at >= F.lit(since).cast("timestamp")) & (at < F.lit(until).cast("timestamp")))
    calls = rows.groupBy("actor_id", "timestamp").agg(F.min("ingested_at").alias("arrived"))
    open_since = F.col("arrived") - F.expr(f"INTERVAL {7 * 24 + grace_hours} HOURS")  # the latest start of a week closed before
    monday = F.date_trunc("week", open_since)
    first_open = F.when(monday == open_since, monday).otherwise(monday + F.expr("INTERVAL 7 DAYS"))
    statement = F.greatest(week, first_open)
    return (
        calls.groupBy("actor_id", F.to_date(statement).alias("week"))
        .agg(F.count(F.when(week == statement, 1)).alias("calls"), F.count(F.when(week < statement, 1)).alias("late_calls"))
    )


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path).select("actor_id", "week", "calls", "late_calls")


def write_statements(spark: SparkSession, raw: DataFrame, path: str, since: str, until: str, as_of: dt.datetime, grace_hours: int = 24) -> DataFrame:
    """Write the statements of weeks that closed by ``as_of`` and have none yet; returns all of them.

    A week is noted as billed after its statements are written. A run that was cut short is repeated by the
    next one, which writes the same rows, since only calls that arrived by a week's close are on it.
    """
    closed = (as_of - dt.timedelta(days=7, hours=grace_hours)).date()
    closed -= dt.timedelta(days=closed.weekday())
    billed = f"{path}/_billed"
    done = spark.read.schema("through DATE").parquet(billed).agg(F.max("through")).first()[0] if exists(spark, billed) else None
    if done is None or done < closed:
        arrived = raw.where(F.col("ingested_at") <= F.lit(as_of).cast("timestamp"))
        due = usage(arrived, since, until, grace_hours=grace_hours).where(F.col("week") <= F.lit(str(closed)))
        if done is not None:
            due = due.where(F.col("week") > F.lit(str(done)))
        due.repartition("week", F.pmod(F.hash("actor_id"), F.lit(16))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week").parquet(path)
        line_of(spark, "through DATE", str(closed)).write.mode("append").parquet(billed)
        refresh(spark, path)
    return read_statements(spark, path)


USAGE_STATEMENTS_SQL = """
WITH c AS (SELECT actor_id, timezone('UTC', "timestamp") AS t, timezone('UTC', min(ingested_at)) AS arrived FROM events_raw
           WHERE event_type = 'api_call' AND "timestamp" >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
             AND "timestamp" < TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY ALL),
w AS (SELECT CAST(x AS DATE) AS week, x + INTERVAL 8 DAY AS closes FROM generate_series(TIMESTAMP '2024-03-04', TIMESTAMP '2034-03-06', INTERVAL 7 DAY) g(x)),
s AS (SELECT actor_id, CAST(date_trunc('week', t) AS DATE) AS own, min(week) AS week
      FROM c JOIN w ON closes >= arrived AND week >= date_trunc('week', t) GROUP BY actor_id, t, arrived)
SELECT actor_id, week, count(*) FILTER (WHERE own = week) AS calls, count(*) FILTER (WHERE own < week) AS late_calls FROM s GROUP BY ALL
"""
