"""What became of logged messages: how long the loader took, and what each of its flushes achieved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.functions import times
from eventyard.functions.ordering import percentile_rank, values_at_ranks
from eventyard.operators.monitoring import dead_ids, loaded_ids


def loader_latency(acks: DataFrame, log: DataFrame, raw: DataFrame, dead: DataFrame) -> DataFrame:
    """Per UTC hour in which messages arrived: seconds from arrival to acknowledgement (exact median, 95th
    percentile and maximum), messages not acknowledged yet, and acknowledged ones that are stored nowhere."""
    hour = F.date_trunc("hour", times.time_of_id(F.col("message_id"))).alias("hour")
    taken = (F.unix_micros("acked_at") - times.ms_of_id(F.col("message_id")) * 1000).alias("taken")
    acked = acks.select(hour, taken)
    ranks = {"p50": percentile_rank(50), "p95": percentile_rank(95)}
    latencies = acked.groupBy("hour").agg(F.count(F.lit(1)).alias("acknowledged"), F.max("taken").alias("max"))
    latencies = latencies.join(values_at_ranks(acked, ["hour"], "taken", ranks), "hour", "left")
    count = lambda messages, name: messages.groupBy(hour).agg(F.count(F.lit(1)).alias(name))
    pending = count(log.join(acks, "message_id", "left_anti"), "pending")
    stored = loaded_ids(raw).select("message_id").unionByName(dead_ids(dead).select("message_id"))
    lost = count(acks.join(stored, "message_id", "left_anti"), "lost")
    hours = log.select(hour).distinct().join(latencies, "hour", "full")
    number = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    seconds = lambda name: (F.col(name) / 1e6).alias(f"{name}_s")
    return hours.join(pending, "hour", "left").join(lost, "hour", "left").select(
        "hour", number("acknowledged"), seconds("p50"), seconds("p95"), seconds("max"), number("pending"), number("lost")
    )


LOADER_LATENCY_SQL = """
WITH a AS (SELECT message_id, date_trunc('hour', make_timestamp(CAST(split_part(message_id, '-', 1) AS BIGINT) * 1000)) AS hour,
                  epoch_us(acked_at) - CAST(split_part(message_id, '-', 1) AS BIGINT) * 1000 AS taken FROM message_acks),
l AS (SELECT message_id, date_trunc('hour', make_timestamp(CAST(split_part(message_id, '-', 1) AS BIGINT) * 1000)) AS hour FROM event_log),
h AS (SELECT hour FROM a UNION SELECT hour FROM l),
q AS (SELECT hour, count(*) AS acknowledged, quantile_disc(taken, 0.5) / 1e6 AS p50_s, quantile_disc(taken, 0.95) / 1e6 AS p95_s,
             max(taken) / 1e6 AS max_s,
             count(*) FILTER (WHERE message_id NOT IN (SELECT message_id FROM events_raw WHERE message_id IS NOT NULL)
                                AND message_id NOT IN (SELECT _original_id FROM dead_letters)) AS lost FROM a GROUP BY hour),
p AS (SELECT hour, count(*) AS pending FROM l WHERE message_id NOT IN (SELECT message_id FROM a) GROUP BY hour)
SELECT hour, coalesce(acknowledged, 0) AS acknowledged, p50_s, p95_s, max_s, coalesce(pending, 0) AS pending, coalesce(lost, 0) AS lost
FROM h LEFT JOIN q USING (hour) LEFT JOIN p USING (hour)
"""


def loader_batch_outcomes(flushes: DataFrame, raw: DataFrame, dead: DataFrame, acks: DataFrame) -> DataFrame:
    """Per loader flush: rows loaded for the first time, rows of messages that had an outcome before,
    messages set aside, and rows whose message was never acknowledged.

    A message had an outcome before if an earlier row holds it, or if it was set aside before the row was
    loaded. Batches appear if a flush line, a raw row or an acknowledgement names them.
    """
    rows = raw.where(F.col("batch_id").isNotNull()).select("batch_id", "id", "message_id", "ingested_at")
    direct = rows.where(F.col("message_id").isNull()).groupBy("batch_id").agg(F.count(F.lit(1)).alias("loaded"))
    first = raw.where(F.col("message_id").isNotNull()).groupBy("message_id").agg(F.min("id").alias("first_id"))
    set_aside = dead.groupBy(F.col("_original_id").alias("message_id")).agg(
        F.min(times.time_of_id(F.col("dead_id"))).alias("dead_at")
    )
    acked = acks.select("message_id", F.col("batch_id").alias("acked_by"))
    again = (F.col("first_id") < F.col("id")) | F.coalesce(F.col("dead_at") < F.col("ingested_at"), F.lit(False))
    # Rows of one message meet on its id; every side but the rows holds each message once.
    stored = (
        rows.where(F.col("message_id").isNotNull())
        .join(first, "message_id")
        .join(set_aside, "message_id", "left")
        .join(acked.withColumn("acked", F.lit(True)), "message_id", "left")
        .groupBy("batch_id")
        .agg(
            F.count(F.when(~again, 1)).alias("loaded"),
            F.count(F.when(again, 1)).alias("replayed"),
            F.count(F.when(F.col("acked").isNull(), 1)).alias("unacknowledged"),
        )
    )
    named = acked.where(F.col("acked_by").isNotNull())
    dead_lettered = named.join(set_aside, "message_id", "left").groupBy(F.col("acked_by").alias("batch_id")).agg(
        F.count("dead_at").alias("dead_lettered")
    )
    counts = ["loaded", "replayed", "dead_lettered", "unacknowledged"]
    parts = [direct, stored, dead_lettered, flushes.select("batch_id").where(F.col("batch_id").isNotNull())]
    everything = parts[0]
    for part in parts[1:]:
        everything = everything.unionByName(part, allowMissingColumns=True)
    totals = everything.groupBy("batch_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    lines = flushes.select("batch_id", "worker", "mode", "started_at").dropDuplicates(["batch_id"])
    return totals.join(lines, "batch_id", "left").select("batch_id", "worker", "mode", "started_at", *counts)


LOADER_BATCH_OUTCOMES_SQL = """
WITH f AS (SELECT DISTINCT ON (batch_id) * FROM batch_flushes),
firsts AS (SELECT message_id, min(id) AS first_id FROM events_raw WHERE message_id IS NOT NULL GROUP BY ALL),
d AS (SELECT _original_id AS message_id, min(make_timestamp(CAST(split_part(dead_id, '-', 1) AS BIGINT) * 1000)) AS dead_at
      FROM dead_letters GROUP BY ALL),
r AS (SELECT e.batch_id, coalesce(first_id < e.id, false) OR coalesce(dead_at < timezone('UTC', e.ingested_at), false) AS again,
             e.message_id IS NOT NULL AND a.message_id IS NULL AS unacked
      FROM events_raw e LEFT JOIN firsts USING (message_id) LEFT JOIN d USING (message_id) LEFT JOIN message_acks a USING (message_id)
      WHERE e.batch_id IS NOT NULL),
c AS (SELECT batch_id, count(*) FILTER (WHERE NOT again) AS loaded, count(*) FILTER (WHERE again) AS replayed,
             count(*) FILTER (WHERE unacked) AS unacknowledged FROM r GROUP BY ALL),
k AS (SELECT batch_id, count(*) AS dead_lettered FROM message_acks WHERE message_id IN (SELECT message_id FROM d) GROUP BY ALL),
ids AS (SELECT batch_id FROM f UNION SELECT batch_id FROM c UNION SELECT batch_id FROM message_acks WHERE batch_id IS NOT NULL)
SELECT batch_id, worker, mode, timezone('UTC', started_at) AS started_at, coalesce(loaded, 0) AS loaded, coalesce(replayed, 0) AS replayed,
       coalesce(dead_lettered, 0) AS dead_lettered, coalesce(unacknowledged, 0) AS unacknowledged
FROM ids LEFT JOIN f USING (batch_id) LEFT JOIN c USING (batch_id) LEFT JOIN k USING (batch_id)
"""
