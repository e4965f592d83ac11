"""Take in request files as a stream: receipts for every line, accepted events to the event log.

A micro-batch first appends its messages to the log, then writes its receipts, so a receipt never
speaks of events that are not stored. Message ids and receipts are derived from the request key. The
first micro-batch after a start may repeat one that was cut short, so it is looked up in the log and in
the receipts and only what is missing is written. A stop at any point therefore loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard import schemas
from eventyard.operators.bulk import MAX_EVENTS, accepted_events, admitted, receipts
from eventyard.operators.log import encode
from eventyard.plans.ingest import write_receipts
from eventyard.sources.event_log import LOG_COLUMNS, read_log, write_segments
from eventyard.sources.request_files import stream_request_files


def _not_logged(messages: DataFrame, log_path: str) -> DataFrame:
    """The messages the log does not hold yet; only segments in their range of ids are searched."""
    span = messages.agg(F.min("message_id").alias("lo"), F.max("message_id").alias("hi")).first()
    if span["lo"] is None:
        return messages
    near = read_log(messages.sparkSession, log_path).where(F.col("message_id").between(span["lo"], span["hi"]))
    return messages.join(near.select("message_id"), "message_id", "left_anti")


def start_intake(
    spark: SparkSession,
    requests_path: str,
    log_path: str,
    receipts_path: str,
    checkpoint: str,
    max_events: int = MAX_EVENTS,
    files_per_trigger: int = 1,
    interval: str | None = None,
):
    """Start taking in the JSON-lines files below ``requests_path``; returns the StreamingQuery.

    ``interval`` (for example '2 seconds') runs it continuously; None drains what is available and stops.
    """
    # An empty segment gives the log its folder, so its readers can start before the first request.
    write_segments(spark.createDataFrame([], schemas.EVENT_LOG), log_path)
    run = {"first": True, "length": 0}

    def process(batch: DataFrame, epoch: int) -> None:
        may_be_repeat, run["first"] = run["first"], False
        checked = admitted(batch, max_events).persist()
        messages = encode(accepted_events(batch, max_events, checked)).select(*LOG_COLUMNS).persist()
        queued = messages.count()
        new = messages
        if may_be_repeat:
            new = _not_logged(messages, log_path).checkpoint()
            run["length"] = read_log(spark, log_path).count() - (queued - new.count())
        write_segments(new, log_path)
        length = spark.createDataFrame([(run["length"],)], "n BIGINT")
        write_receipts(receipts(batch, length, "queue", max_events, checked, bounded=True), receipts_path, look_up=may_be_repeat)
        run["length"] += queued
        messages.unpersist()
        checked.unpersist()

    stream = stream_request_files(spark, requests_path, files_per_trigger)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()
