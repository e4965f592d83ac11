"""Ready-to-run jobs over a folder of exported tables, each with its standard parameters.

Every function takes ``(spark, root)``: ``root`` is a folder holding the exported tables as
``<name>.parquet`` (bulk_requests, event_log, events_raw, daily_counts, dead_letters,
pending_entries, batch_flushes, message_acks). Read-only reports return a lazy DataFrame. Jobs that write
work on new tables below the shared checkpoint folder (``spark.checkpoint.dir``), seeded from
the exports where the job needs existing state, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard import schemas
from eventyard.operators import actors, attributes, bulk, delivery, experiments, log, monitoring, reads
from eventyard.operators import rollup as R
from eventyard.plans import forget, ingest, latencies, loader, maintenance, once, repair, restart, rollups, statements
from eventyard.session import configure, run_dir
from eventyard.sources.event_log import append_messages
from eventyard.sources.request_files import write_request_files
from eventyard.sources.replay import replay_by_arrival, stream_replay
from eventyard.sources.tables import (
    raw_by_day,
    stage_raw,
    read_raw,
    read_table,
    stage_rollup,
    with_day,
)
from eventyard.streaming import dedup as SD
from eventyard.streaming import loader as SL
from eventyard.streaming import profiles
from eventyard.streaming import rollup as SR
from eventyard.streaming.service import TelemetryService
from eventyard.streaming.worker import Worker

# Standard parameters: the reporting month and the moments the reports are taken at.
MONTH_START, MONTH_END = "2024-03-01", "2024-03-31"
RANGE_SINCE, RANGE_UNTIL = "2024-03-10 00:00:00", "2024-03-13 00:00:00"
HOUR_SINCE, HOUR_UNTIL = "2024-03-20 14:00:00", "2024-03-20 15:00:00"
RECENT_SINCE = "2024-03-24 00:00:00"
HOT_ACTOR = "svc:synthetic-monitor"
FORGOTTEN = ["user_0000001", "usr-élodie-42", HOT_ACTOR]
AS_OF_NOON = "2024-03-31 12:00:00"
AS_OF_AFTER_STOP = "2024-04-01 00:10:00"
DELTA_SINCE, DELTA_UNTIL = "2024-03-30 00:00:00", "2024-03-31 00:00:00"
PAGE_START, PAGE_END = "2024-03-20", "2024-03-31"
MAX_MESSAGES = 500
FLUSH_GROUPS = 16  # files per day of a raw table as the loader leaves it; days of few rows have two
BUSY_DAY = 1000  # rows
MAX_COPY_TASKS = 1000


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, name)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return raw_by_day(spark, root)


def _rollup(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "daily_counts").dropDuplicates()


def _ts(value: str) -> dt.datetime:
    return dt.datetime.fromisoformat(value)


# ------------------------------------------------------------------------- admission


def bulk_request_scan(spark, root):
    """One row per element of each request's events array, in list order."""
    return bulk.bulk_request_scan(_t(spark, root, "bulk_requests"))


def normalize_strings(spark, root):
    """Type, actor and source of each event object with outer whitespace stripped."""
    return bulk.normalize_strings(_t(spark, root, "bulk_requests"))


def validate_fields(spark, root):
    """The required-field rules each event object breaks."""
    return bulk.validate_fields(_t(spark, root, "bulk_requests"))


def reject_unknown_fields(spark, root):
    """Undeclared keys on requests and on their events."""
    return bulk.reject_unknown_fields(_t(spark, root, "bulk_requests"))


def default_attributes(spark, root):
    """Each event's attributes object ('{}' when absent) and whether it is valid."""
    return bulk.default_attributes(_t(spark, root, "bulk_requests"))


def parse_event_time(spark, root):
    """Each event's timestamp as a UTC instant, or NULL when invalid."""
    return bulk.parse_event_time(_t(spark, root, "bulk_requests"))


def validate_requests(spark, root):
    """202, 413 or 422 for every request line (at most 5,000 events)."""
    return bulk.validate_requests(_t(spark, root, "bulk_requests"), max_events=bulk.MAX_EVENTS)


def assign_request_id(spark, root):
    """Canonical, generated or rejected request id of each JSON-object line."""
    return bulk.assign_request_id(_t(spark, root, "bulk_requests"))


def ingest_receipts(spark, root):
    """Write and return one queue-mode receipt per line; stream_len counts the existing log."""
    out = run_dir(spark, "receipts")
    return ingest.ingest_receipts(
        spark, _t(spark, root, "bulk_requests"), _t(spark, root, "event_log"), f"{out}/receipts"
    )


def bulk_ingest_queue(spark, root):
    """The whole queue ingest: validate, write receipts, append admitted events to a new log."""
    out = run_dir(spark, "bulk-ingest")
    return ingest.bulk_ingest_queue(
        spark,
        _t(spark, root, "bulk_requests"),
        f"{out}/event_log",
        f"{out}/receipts",
        prior_log=_t(spark, root, "event_log"),
    )


def idempotent_ingest(spark, root):
    """Ingest request files in which clients retry: each request id's events enter a new log once."""
    out = run_dir(spark, "idempotent")
    return once.idempotent_ingest(spark, _t(spark, root, "bulk_requests"), f"{out}/event_log", f"{out}/receipts", f"{out}/accepted")


def event_log_encode(spark, root):
    """Encode admitted events and append them to a new log folder; returns the messages."""
    out = run_dir(spark, "encode")
    messages = log.event_log_encode(_t(spark, root, "bulk_requests")).checkpoint()
    append_messages(messages, f"{out}/event_log")
    return messages


def event_log_decode(spark, root):
    """Every log message decoded to typed fields, with whether it can load."""
    return log.event_log_decode(_t(spark, root, "event_log"))


def direct_ingest(spark, root):
    """Write admitted events straight to a new raw table (no log) with bypass-queue receipts."""
    out = run_dir(spark, "direct")
    return ingest.direct_ingest(spark, _t(spark, root, "bulk_requests"), f"{out}/raw", f"{out}/receipts")


# --------------------------------------------------------------------------- loading


def raw_append(spark, root):
    """Append the loadable log messages to a new raw table by day; a rerun adds nothing."""
    out = run_dir(spark, "raw-append")
    return loader.raw_append(spark, _t(spark, root, "event_log"), f"{out}/raw")


def log_to_raw_load(spark, root):
    """The whole loader over the log: outcome per message against the exported raw rows."""
    out = run_dir(spark, "log-load")
    return loader.load_log(
        spark, _t(spark, root, "event_log"), f"{out}/raw", f"{out}/dead", existing=_raw(spark, root)
    )


def dead_letter_route(spark, root):
    """Load what can load and dead-letter the rest (or messages delivered three times)."""
    out = run_dir(spark, "route")
    return loader.dead_letter_route(
        spark, _t(spark, root, "event_log"), _t(spark, root, "pending_entries"), f"{out}/raw", f"{out}/dead"
    )


def dead_letter_replay(spark, root):
    """Replay the latest entry of each dead letter into a new raw table unless already loaded."""
    out = run_dir(spark, "replay")
    return loader.dead_letter_replay(
        spark, _t(spark, root, "dead_letters"), _raw(spark, root), f"{out}/raw"
    )


def pending_recovery(spark, root):
    """Decide and carry out acknowledge, reload, dead-letter or missing for pending messages."""
    out = run_dir(spark, "pending")
    raw = _t(spark, root, "events_raw")
    decisions = monitoring.pending_recovery(_t(spark, root, "pending_entries"), _t(spark, root, "event_log"), raw)
    return loader.recover_pending(spark, decisions, f"{out}/raw", f"{out}/dead", existing=raw)


def loader_restart(spark, root):
    """Start the loader after its stop: settle pending messages, then load the rest of the log."""
    out = run_dir(spark, "restart")
    return restart.restart_loader(
        spark,
        _t(spark, root, "event_log"),
        _t(spark, root, "pending_entries"),
        f"{out}/raw",
        f"{out}/dead",
        f"{out}/acks",
        f"{out}/flushes",
        existing_raw=_raw(spark, root),
        existing_dead=_t(spark, root, "dead_letters"),
    )


# ------------------------------------------------------------------------- raw reads


def raw_range_scan(spark, root):
    """Raw rows from 10 March (inclusive) to 13 March (exclusive), reading only those days."""
    return reads.raw_range_scan(_raw(spark, root), RANGE_SINCE, RANGE_UNTIL)


def raw_window_filter(spark, root):
    """Raw 'web' rows of the hour from 14:00 on 20 March."""
    return reads.raw_window_filter(_raw(spark, root), since=HOUR_SINCE, until=HOUR_UNTIL, source="web")


def raw_events_latest(spark, root):
    """The 100 newest raw rows of the hour from 14:00 on 20 March."""
    return reads.raw_events_latest(_raw(spark, root), limit=100, since=HOUR_SINCE, until=HOUR_UNTIL)


def actor_history(spark, root):
    """The monitoring actor's 100 newest events since 24 March."""
    return reads.actor_history(_raw(spark, root), HOT_ACTOR, RECENT_SINCE)


def events_by_type(spark, root):
    """The first 500 'error_raised' events since 24 March, in time order."""
    return reads.events_by_type(_raw(spark, root), "error_raised", RECENT_SINCE)


def daily_type_counts(spark, root):
    """Rows per day and type from 10 to 13 March."""
    return reads.daily_type_counts(_raw(spark, root), RANGE_SINCE, RANGE_UNTIL)


def last_24h_summary(spark, root):
    """Per type and source, rows since 30 March 12:00 with first and last time."""
    return reads.last_24h_summary(_raw(spark, root), AS_OF_NOON)


def attribute_filter(spark, root):
    """Raw rows whose attribute 'region' is 'eu-west'."""
    return reads.attribute_filter(_raw(spark, root), "region", "eu-west")


def dedup_events(spark, root):
    """Raw rows without redeliveries: the first arrival per (actor, type, event time)."""
    return reads.dedup_events(_raw(spark, root))


def daily_rollup(spark, root):
    """The daily rollup recounted from every raw row."""
    return R.daily_rollup(_raw(spark, root))


def flat_table_copy(spark, root):
    """Copy up to 100,000 raw rows by id into a new unpartitioned table."""
    out = run_dir(spark, "flat")
    return maintenance.flat_table_copy(spark, _t(spark, root, "events_raw"), f"{out}/flat", n=100_000)


def _loaded_copy(spark: SparkSession, root: str, path: str) -> str:
    """A new raw table holding the exported rows as a loader leaves them: in every day several files,
    one for each group of flushes. A larger table has larger files, not more of them. Most days of a large
    table hold a few rows with a wrong clock, and opening a file for each row would take longer than all else."""
    rows = with_day(_t(spark, root, "events_raw"))
    days = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()  # bounded by the calendar
    parts = max(1, math.ceil(sum(r["n"] for r in days) / 20000))
    busy = F.col("day").isin([r["day"] for r in days if r["n"] >= BUSY_DAY])
    cols = [F.col(f.name).cast(f.dataType) for f in schemas.RAW_TABLE.fields if f.name in rows.columns or f.name == "day"]
    batch = F.coalesce(F.col("batch_id"), F.col("id"))  # rows without a batch spread out
    group = F.pmod(F.xxhash64(batch), F.when(busy, F.lit(FLUSH_GROUPS)).otherwise(F.lit(2)))
    rows = rows.select(cols).repartition(min(parts, MAX_COPY_TASKS), "day", group)
    rows.write.mode("overwrite").partitionBy("day").parquet(path)
    return path


def cluster_raw_table(spark, root):
    """Compact the days before 31 March of a loader-style raw copy into few sorted files."""
    out = run_dir(spark, "cluster")
    path = _loaded_copy(spark, root, f"{out}/raw")
    return maintenance.cluster_raw_table(spark, path, AS_OF_NOON).select(*schemas.RAW_COLUMNS, "day")


def raw_retention(spark, root):
    """Drop raw days older than 14 days before 31 March from a copy; returns the plan."""
    out = run_dir(spark, "retention")
    path = _loaded_copy(spark, root, f"{out}/raw")
    return maintenance.raw_retention(spark, path, keep_days=14, as_of=AS_OF_NOON)


def double_load_repair(spark, root):
    """Remove repeated loads of messages from a raw copy and take them out of a copy of the rollup."""
    out = run_dir(spark, "repair")
    path = _loaded_copy(spark, root, f"{out}/raw")
    return repair.double_load_repair(spark, path, stage_rollup(spark, root, f"{out}/rollup"), f"{out}/repairs")


def forget_actors(spark, root):
    """Erase three actors from copies of the request files, the event log, the raw table and the dead letters."""
    out = run_dir(spark, "forget")
    tables = [_t(spark, root, t) for t in ("bulk_requests", "event_log", "dead_letters")]
    return forget.forget_actors(spark, FORGOTTEN, *tables, _loaded_copy(spark, root, f"{out}/raw"), out)


# -------------------------------------------------------------------------- analytics


def active_actors(spark, root):
    """Daily, weekly and monthly active actors for each day of March."""
    return actors.active_actors(_raw(spark, root), MONTH_START, MONTH_END)


def actor_sessions(spark, root):
    """Each actor's sessions, cut where it pauses for more than 30 minutes."""
    return actors.actor_sessions(_raw(spark, root), gap_minutes=30)


def signup_funnel(spark, root):
    """From first page view to signup to payment within 14 days, per source of the first view."""
    return actors.signup_funnel(_raw(spark, root), window_days=14)


def signup_cohorts(spark, root):
    """Weekly retention of the actors who signed up in each week of the first quarter."""
    return actors.signup_cohorts(_raw(spark, root), "2024-01-01", "2024-04-01")


def attribute_catalog(spark, root):
    """The attributes each event type carries, how often and with what kinds of values."""
    return attributes.attribute_catalog(_raw(spark, root))


def experiment_results(spark, root):
    """How many actors of each A/B variant go on to pay, compared with the control group."""
    return experiments.experiment_results(_raw(spark, root))


def usage_statements(spark, root):
    """Write and return every weekly statement of the API calls made from 4 to 31 March."""
    out = run_dir(spark, "statements")
    raw = _raw(spark, root)
    last = raw.agg(F.max("ingested_at")).first()[0] or _ts(MONTH_END)
    as_of = max(last, _ts(MONTH_END)) + dt.timedelta(days=15)  # by then the last open week has closed
    return statements.write_statements(spark, raw, f"{out}/statements", "2024-03-04", "2024-04-01", as_of)


def latency_rollup(spark, root):
    """Count latencies into a new daily rollup and read weekly percentiles from it."""
    out = run_dir(spark, "latencies")
    latencies.add_latencies(spark, _raw(spark, root), f"{out}/latencies")
    return latencies.weekly_percentiles(spark, f"{out}/latencies", "2024-03-04", MONTH_END)


# ------------------------------------------------------------------------ monitoring


def loader_latency(spark, root):
    """Per arrival hour, the time from a message's arrival to its acknowledgement."""
    return delivery.loader_latency(*[_t(spark, root, t) for t in ("message_acks", "event_log", "events_raw", "dead_letters")])


def loader_batch_outcomes(spark, root):
    """Per loader flush, rows loaded, replayed, dead-lettered and never acknowledged."""
    return delivery.loader_batch_outcomes(*[_t(spark, root, t) for t in ("batch_flushes", "events_raw", "dead_letters", "message_acks")])


def rollup_retention_guard(spark, root):
    """Days whose stored counts a backfill would lose, after retention ran on 20 March."""
    return R.retention_guard(_rollup(spark, root), _raw(spark, root), keep_days=14, dropped_at="2024-03-20 12:00:00")


def partition_coverage(spark, root):
    """Rows per expected day from 27 March to 4 April, zeros included."""
    return monitoring.partition_coverage(_raw(spark, root), "2024-03-28 12:00:00", lookahead=7)


def out_of_range_events(spark, root):
    """Raw rows dated outside 1 March to 7 April."""
    return monitoring.out_of_range_events(_raw(spark, root), "2024-03-01", "2024-04-07")


def stream_backlog(spark, root):
    """Log length, first and last id, pending and unloaded messages per consumer group."""
    return monitoring.stream_backlog(
        _t(spark, root, "event_log"),
        _t(spark, root, "events_raw"),
        _t(spark, root, "dead_letters"),
        _t(spark, root, "pending_entries"),
    )


def ingest_throughput(spark, root):
    """Rate of each loader flush against the mean of the 20 before it."""
    return monitoring.ingest_throughput(_t(spark, root, "batch_flushes"), _t(spark, root, "events_raw"))


def rollup_freshness(spark, root):
    """Whether the stored rollup was refreshed within five minutes of 1 April 00:10."""
    return reads.rollup_freshness(_rollup(spark, root), AS_OF_AFTER_STOP)


def health_report(spark, root):
    """One row of loader health flags at 1 April 00:10."""
    return monitoring.health_report(
        _t(spark, root, "event_log"),
        _raw(spark, root),
        _t(spark, root, "dead_letters"),
        _t(spark, root, "pending_entries"),
        _rollup(spark, root),
        _t(spark, root, "batch_flushes"),
        as_of=AS_OF_AFTER_STOP,
        first_day=MONTH_START,
        lookahead=7,
    )


def ingest_reconciliation(spark, root):
    """Per arrival day, what became of every logged message."""
    return monitoring.ingest_reconciliation(
        _t(spark, root, "event_log"),
        _t(spark, root, "events_raw"),
        _t(spark, root, "dead_letters"),
        _t(spark, root, "pending_entries"),
    )


def flush_mode_rates(spark, root):
    """Rows, seconds and events per second per loader write mode."""
    return monitoring.flush_mode_rates(_t(spark, root, "batch_flushes"), _t(spark, root, "events_raw"))


def arrival_lag_profile(spark, root):
    """How late raw rows arrive, per arrival day."""
    return monitoring.arrival_lag_profile(_t(spark, root, "events_raw"))


def dead_letter_summary(spark, root):
    """Dead letters per reason: entries, messages, first and last time."""
    return monitoring.dead_letter_summary(_t(spark, root, "dead_letters"))


# --------------------------------------------------------------------- rollup reads


def rollup_filter(spark, root):
    """Stored 'api_call' rollup rows from 10 to 20 March."""
    return reads.rollup_filter(_rollup(spark, root), "2024-03-10", "2024-03-20", None, "api_call", "").select(
        "day", "event_type", "source", "count", "updated_at"
    )


def daily_counts_page(spark, root):
    """The first 500 stored rollup rows of March, newest day and largest count first."""
    return reads.daily_counts_page(_rollup(spark, root), limit=500, start_date=MONTH_START, end_date=MONTH_END)


def daily_counts_cursor(spark, root):
    """Pages of seven rows from 20 to 31 March walked with the day cursor."""
    return reads.daily_counts_cursor(_rollup(spark, root), limit=7, start_date=PAGE_START, end_date=PAGE_END)


def daily_counts_lossless_cursor(spark, root):
    """Pages of seven rows from 20 to 31 March walked with the full-key cursor."""
    return reads.daily_counts_lossless_cursor(_rollup(spark, root), limit=7, start_date=PAGE_START, end_date=PAGE_END)


def top_event_types(spark, root):
    """The ten event types with the largest March totals."""
    return reads.top_event_types(_rollup(spark, root), MONTH_START, MONTH_END, n=10)


def source_totals(spark, root):
    """March totals of every source."""
    return reads.source_totals(_rollup(spark, root), MONTH_START, MONTH_END)


def summary_totals(spark, root):
    """March total events and distinct types and sources."""
    return reads.summary_totals(_rollup(spark, root), MONTH_START, MONTH_END)


def events_summary(spark, root):
    """The March summary record: totals, distinct counts, top ten types, all sources."""
    return reads.events_summary(_rollup(spark, root), MONTH_START, MONTH_END, top_n=10)


def distinct_event_types(spark, root):
    """Every event type in the stored rollup, in code-point order."""
    return reads.distinct_event_types(_rollup(spark, root))


def daily_volume_trend(spark, root):
    """Daily totals for the week ending 31 March, oldest first."""
    return reads.daily_volume_trend(_rollup(spark, root), as_of=MONTH_END)


def dashboard_refresh(spark, root):
    """The dashboard's data set under one filter (the reporting month, all types and sources):
    one row with the summary record, the daily trend, the first page and the type list."""
    rollup = _rollup(spark, root)
    summary = reads.events_summary(rollup, MONTH_START, MONTH_END, top_n=10)
    trend = reads.daily_volume_trend(rollup, start_date=MONTH_START, end_date=MONTH_END).agg(
        F.sort_array(F.collect_list(F.struct("day", "total"))).alias("trend")
    )
    page = reads.daily_counts_page(rollup, limit=500, start_date=MONTH_START, end_date=MONTH_END).agg(
        F.sort_array(F.collect_list(F.struct("position", "day", "event_type", "source", "count"))).alias("first_page")
    )
    types = reads.distinct_event_types(rollup).agg(
        F.sort_array(F.collect_list(F.struct("position", "event_type"))).alias("event_types")
    )
    return summary.crossJoin(trend).crossJoin(page).crossJoin(types)


# -------------------------------------------------------------------- rollup upkeep


def _rollup_copy(spark, root, name):
    out = run_dir(spark, name)
    return stage_rollup(spark, root, f"{out}/rollup")


def daily_rollup_columns(df: DataFrame) -> DataFrame:
    """The rollup columns reports show (without the progress marker)."""
    return df.select("day", "event_type", "source", "count", "updated_at")


def rollup_merge_add(spark, root):
    """Add the counts of rows that arrived on 30 March to a copy of the stored rollup."""
    path = _rollup_copy(spark, root, "merge-add")
    raw = _raw(spark, root)
    arrived = raw.where((F.col("ingested_at") > F.lit(DELTA_SINCE).cast("timestamp")) & (F.col("ingested_at") <= F.lit(DELTA_UNTIL).cast("timestamp")))
    return daily_rollup_columns(rollups.merge_add(spark, path, R.daily_rollup(arrived)))


def rollup_merge_replace(spark, root):
    """Replace keys of 25 to 31 March in a copy of the stored rollup with a recount."""
    path = _rollup_copy(spark, root, "merge-replace")
    fresh = R.recount_range(_raw(spark, root), "2024-03-25", MONTH_END)
    return daily_rollup_columns(rollups.merge_replace(spark, path, fresh))


def rollup_incremental(spark, root):
    """Add rows that arrived on 30 March to a copy of the rollup, with progress markers."""
    path = _rollup_copy(spark, root, "incremental")
    raw = _raw(spark, root)
    raw_path = stage_raw(spark, root)
    loader.record_import(spark, raw_path)
    rollup, _, _ = rollups.incremental(spark, path, raw, _ts(DELTA_SINCE), _ts(DELTA_UNTIL), raw_path=raw_path)
    return rollup.select(*R.ROLLUP_COLUMNS)


def rollup_recompute_recent(spark, root):
    """Recount from 30 March onward (rows arrived by 31 March 12:00) into a rollup copy."""
    path = _rollup_copy(spark, root, "recompute")
    return daily_rollup_columns(rollups.recompute_recent(spark, path, _raw(spark, root), _ts(AS_OF_NOON)))


def rollup_backfill(spark, root):
    """Recount 5 to 7 March into a copy of the stored rollup."""
    path = _rollup_copy(spark, root, "backfill")
    return daily_rollup_columns(rollups.backfill(spark, path, _raw(spark, root), "2024-03-05", "2024-03-07"))


def rollup_drift_audit(spark, root):
    """March keys whose stored count differs from a recount of raw rows."""
    return R.drift_audit(_rollup(spark, root), _raw(spark, root), MONTH_START, MONTH_END)


# ------------------------------------------------------------------------- streaming


def _log_folder(spark, root, out):
    path = f"{out}/event_log"
    append_messages(_t(spark, root, "event_log"), path, MAX_MESSAGES)
    return path


def stream_ingest(spark, root):
    """Stream the log into a new raw table and dead-letter sink; returns the loaded rows."""
    out = run_dir(spark, "stream-ingest")
    log_path = _log_folder(spark, root, out)
    SL.run_loader(spark, log_path, f"{out}/raw", f"{out}/dead", f"{out}/checkpoint")
    return SL.loaded_rows(spark, f"{out}/raw")


def stream_resume(spark, root):
    """Load the log as a stream, stop right after writing a micro-batch (before its commit),
    restart from the checkpoint and drain; returns the loaded rows."""
    out = run_dir(spark, "stream-resume")
    log_path = _log_folder(spark, root, out)
    args = (spark, log_path, f"{out}/raw", f"{out}/dead", f"{out}/checkpoint")
    try:
        SL.run_loader(*args, files_per_trigger=1, fail_after_batch=2)
    except Exception as stop:  # the drill's stop surfaces as a StreamingQueryException
        if "stopped after writing micro-batch" not in str(stop):
            raise
    SL.run_loader(*args, files_per_trigger=1)
    return read_raw(spark, f"{out}/raw").select("message_id", "day", F.col("timestamp").alias("event_time"))


def _raw_stream_source(spark, root, out):
    """The exported raw rows as a day-partitioned raw table folder to stream from (the cached
    day layout; a stream only reads it)."""
    configure(spark)
    return stage_raw(spark, root)


def stream_daily_rollup(spark, root):
    """Keep a copy of the rollup current from streamed raw rows, then recount recent days."""
    out = run_dir(spark, "stream-rollup")
    rollup_path = stage_rollup(spark, root, f"{out}/rollup")
    source = _raw_stream_source(spark, root, out)
    SR.run_rollup_stream(
        spark, SR.stream_raw(spark, source), rollup_path, f"{out}/checkpoint", start_watermark=_ts(DELTA_SINCE)
    )
    final = rollups.recompute_recent(spark, rollup_path, read_raw(spark, source), _ts("2024-04-01 12:00:00"))
    return daily_rollup_columns(final)


def stream_late_events(spark, root):
    """Stream every raw row into an empty rollup; late rows count under their own day."""
    out = run_dir(spark, "late-events")
    source = _raw_stream_source(spark, root, out)
    return SR.late_event_rollup(spark, SR.stream_raw(spark, source), f"{out}/rollup", f"{out}/checkpoint")


def actor_profiles(spark, root):
    """Stream every raw row into a new table of actor profiles; returns the profiles."""
    out = run_dir(spark, "profiles")
    stream = SR.stream_raw(spark, _raw_stream_source(spark, root, out))
    profiles.start_profiles(spark, stream, f"{out}/profiles", f"{out}/checkpoint").awaitTermination()
    return profiles.read_profiles(spark, f"{out}/profiles")


def stream_dedup_events(spark, root):
    """Replay the exported raw rows in arrival order and drop redeliveries within a day."""
    out = run_dir(spark, "stream-dedup")
    source = f"{out}/arrivals"
    replay_by_arrival(_t(spark, root, "events_raw"), source)
    return SD.run_dedup(
        spark, stream_replay(spark, source, files_per_trigger=4), f"{out}/deduped", f"{out}/checkpoint", max_delay="24 hours"
    )


def telemetry_service(spark, root):
    """Run the whole service over the request lines, read as JSON-lines files: receipts, event log, raw
    table and rollup, from empty tables; returns the rollup."""
    out = run_dir(spark, "service")
    write_request_files(_t(spark, root, "bulk_requests"), f"{out}/requests")
    service = TelemetryService(spark, f"{out}/requests", f"{out}/tables", files_per_trigger=8)
    service.run()
    return service.rollup().select(*schemas.ROLLUP_KEY, "count")


def worker_service(spark, root):
    """Run the service once over the exported log, beside the rows already loaded: load the rest, add it
    to the rollup, report coverage."""
    out = run_dir(spark, "worker")
    w = Worker(
        spark,
        _log_folder(spark, root, out),
        _loaded_copy(spark, root, f"{out}/raw"),
        f"{out}/dead",
        stage_rollup(spark, root, f"{out}/rollup"),
        f"{out}/checkpoint",
        start_watermark=loader.now_utc(),
    )
    w.run()
    return w.coverage("2024-03-28 12:00:00")


# ------------------------------------------------------------------------ benchmarks


def layout_benchmark_queries(spark, root):
    """The three layout benchmark queries on the day-partitioned table and on a flat copy.

    One row per (query, layout): rows returned and an order-independent fingerprint of them;
    ``same`` tells whether the flat result equals the partitioned one.
    """
    out = run_dir(spark, "layouts")
    partitioned = _raw(spark, root)
    exported = _t(spark, root, "events_raw")
    flat = maintenance.flat_table_copy(spark, exported, f"{out}/flat", n=max(1, exported.count()))
    results = []
    for layout, raw in (("partitioned", partitioned), ("flat", flat)):
        for name, df in (
            ("range_scan", reads.daily_type_counts(raw, RANGE_SINCE, RANGE_UNTIL)),
            ("actor_history", reads.actor_history(raw, HOT_ACTOR, RECENT_SINCE)),
            ("type_filter", reads.events_by_type(raw, "error_raised", RECENT_SINCE)),
        ):
            fp = df.agg(
                F.count(F.lit(1)).cast("long").alias("rows"),
                F.coalesce(F.sum(F.xxhash64(*df.columns).bitwiseAND(F.lit(0xFFFFFFFF))), F.lit(0)).cast("long").alias("fingerprint"),
            )
            results.append(fp.select(F.lit(name).alias("query"), F.lit(layout).alias("layout"), "rows", "fingerprint"))
    allr = results[0]
    for r in results[1:]:
        allr = allr.unionByName(r)
    ref = allr.where(F.col("layout") == "partitioned").select("query", F.col("fingerprint").alias("_ref"))
    return allr.join(ref, "query").withColumn("same", F.col("fingerprint") == F.col("_ref")).drop("_ref")
