"""Start the loader after a stop: settle what was pending first, then load the rest of the log.

Every message is decided once, against the tables as the stop left them, and the decisions are written to
a working table cut into flushes. A flush writes its raw rows, then its dead letters, then its
acknowledgements and last its own record, so a message is acknowledged only when it is stored. After
another stop the next start decides anew: what is stored counts as stored, what is not is loaded, and
stored messages that lack their acknowledgement get it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard import schemas
from eventyard.functions import times
from eventyard.functions.ordering import range_number
from eventyard.operators.log import decode
from eventyard.operators.monitoring import latest_pending
from eventyard.plans.loader import (
    EXCEEDED,
    MAX_DELIVERIES,
    dead_rows,
    event_days,
    exists,
    known_dead,
    now_utc,
    raw_rows,
    record_flush,
    record_load,
    reserve_load,
    stored_ids,
    write_dead,
)
from eventyard.session import run_dir, written
from eventyard.sources.tables import read_raw, refresh, write_raw

MESSAGES_PER_FLUSH = 1_000_000


def decide(log: DataFrame, pending: DataFrame, stored: DataFrame, dead: DataFrame) -> DataFrame:
    """What to do with each message of the log or of the latest snapshot of pending entries.

    ``stored`` and ``dead`` hold the message ids of the raw table and of the dead letters. Adds to the
    decoded messages: pending, times_delivered, reason and outcome, the first that applies of 'missing' (no
    longer in the log), 'already_loaded', 'already_dead', 'dead_letter' (cannot load, or was delivered
    three times) and 'loaded'.
    """
    snapshot = (
        latest_pending(pending, per_group=False)
        .groupBy("message_id")
        .agg(F.max("times_delivered").alias("times_delivered"), F.lit(True).alias("_pending"))
    )
    logged = decode(log).withColumn("_logged", F.lit(True))
    worn_out = F.coalesce("times_delivered", F.lit(0)) >= MAX_DELIVERIES
    return (
        logged.join(snapshot, "message_id", "full")
        .join(stored.distinct().withColumn("_stored", F.lit(True)), "message_id", "left")
        .join(dead.distinct().withColumn("_dead", F.lit(True)), "message_id", "left")
        .withColumn(
            "outcome",
            F.when(F.col("_logged").isNull(), "missing")
            .when(F.col("_stored"), "already_loaded")
            .when(F.col("_dead"), "already_dead")
            .when(~F.col("ok") | worn_out, "dead_letter")
            .otherwise("loaded"),
        )
        .withColumn("reason", F.coalesce("reason", F.when(worn_out, F.lit(EXCEEDED))))
        .withColumn("pending", F.coalesce("_pending", F.lit(False)))
        .drop("_logged", "_stored", "_dead", "_pending")
    )


def read_acks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.MESSAGE_ACKS).parquet(path)


def _acknowledge(messages: DataFrame, batch_id: int | None, acks_path: str) -> None:
    """Acknowledge stored messages that are not acknowledged yet."""
    spark = messages.sparkSession
    if exists(spark, acks_path):
        messages = messages.join(read_acks(spark, acks_path), "message_id", "left_anti")
    messages.select(
        "message_id", F.lit(now_utc()).cast("timestamp").alias("acked_at"), F.lit(batch_id).cast("long").alias("batch_id")
    ).write.mode("append").parquet(acks_path)
    refresh(spark, acks_path)


def _flush(messages: DataFrame, raw_path: str, dead_path: str, acks_path: str, flushes_path: str, existing) -> None:
    """Store the messages of one flush, then acknowledge them, then record the flush."""
    spark = messages.sparkSession
    started_at = now_utc()
    current = read_raw(spark, raw_path, all_days=True) if exists(spark, raw_path) else existing
    load = reserve_load(spark, current, raw_path, started_at)
    new = messages.where(F.col("outcome") == "loaded")
    write_raw(raw_rows(new, load, load, started_at), raw_path)
    record_load(spark, raw_path, load, started_at, event_days(new))
    write_dead(dead_rows(messages.where(F.col("outcome") == "dead_letter"), started_at), dead_path)
    _acknowledge(messages, load, acks_path)
    record_flush(spark, flushes_path, load, "loader-restart", "bulk", started_at, new.count())


def restart_loader(
    spark: SparkSession,
    log: DataFrame,
    pending: DataFrame,
    raw_path: str,
    dead_path: str,
    acks_path: str,
    flushes_path: str,
    existing_raw: DataFrame | None = None,
    existing_dead: DataFrame | None = None,
    messages_per_flush: int = MESSAGES_PER_FLUSH,
    stop_requested: Callable[[], bool] = lambda: False,
) -> DataFrame:
    """Settle pending messages, then load the rest of the log, each message once.

    ``existing_raw`` and ``existing_dead`` stand for rows that other tables hold. A flush takes about
    ``messages_per_flush`` messages in order of arrival; ``stop_requested`` is asked before each flush, so a
    stop finishes the current one. Returns one row per message: message_id, pending and outcome.
    """
    dead = known_dead(spark, dead_path)
    if existing_dead is not None:
        dead = dead.unionByName(existing_dead.select(F.col("_original_id").alias("message_id")))
    stored = stored_ids(spark, log, existing_raw, raw_path)
    decided = written(decide(log, pending, stored, dead).withColumn("_ms", times.ms_of_id(F.col("message_id"))))
    to_store = decided.where(F.col("outcome").isin("loaded", "dead_letter"))
    work = f"{run_dir(spark, 'loader-restart')}/flushes"
    for is_pending in (True, False):
        part = to_store.where(F.col("pending") == is_pending)
        flushes = max(1, math.ceil(part.count() / messages_per_flush))
        part.withColumn("flush", range_number(part, "_ms", flushes)).withColumn(
            "phase", F.lit(0 if is_pending else 1)
        ).write.mode("append").partitionBy("phase", "flush").parquet(work)
        # Messages that an earlier run stored, but was stopped before it acknowledged them.
        settled = decided.where(F.col("outcome").isin("already_loaded", "already_dead") & (F.col("pending") == is_pending))
        _acknowledge(settled, None, acks_path)
        if part.isEmpty():
            continue
        queue = spark.read.parquet(work).where(F.col("phase") == (0 if is_pending else 1))
        for number in sorted(r[0] for r in queue.select("flush").distinct().collect()):
            if stop_requested():
                return decided.select("message_id", "pending", "outcome")
            _flush(queue.where(F.col("flush") == number), raw_path, dead_path, acks_path, flushes_path, existing_raw)
    return decided.select("message_id", "pending", "outcome")
