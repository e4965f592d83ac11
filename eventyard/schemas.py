"""Explicit schemas of every table the library reads or writes.

File sources read every column as nullable, so non-null rules are enforced by validation,
never assumed from the schema.
"""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One line of a bulk request file, with the caller's input key and where it came from.
BULK_REQUESTS = _schema(
    ("request_key", LongType()),
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("received_at", TimestampType()),
    ("body", StringType()),
)

# The event log: a message id and five string fields per event.
EVENT_LOG = _schema(
    ("message_id", StringType()),
    ("event_type", StringType()),
    ("actor_id", StringType()),
    ("source", StringType()),
    ("timestamp", StringType()),
    ("attributes", StringType()),
)

# Loaded events. ``batch_id`` is the loader flush; both lineage columns are null for direct rows.
EVENTS_RAW = _schema(
    ("id", LongType()),
    ("event_type", StringType()),
    ("actor_id", StringType()),
    ("source", StringType()),
    ("timestamp", TimestampType()),
    ("attributes", StringType()),
    ("ingested_at", TimestampType()),
    ("message_id", StringType()),
    ("batch_id", LongType()),
)
RAW_COLUMNS = [f.name for f in EVENTS_RAW.fields]

# Raw table as stored by this library: the raw columns, the request lineage of direct loads,
# and the ``day`` partition column (UTC date of the event time).
RAW_TABLE = StructType(
    EVENTS_RAW.fields
    + [
        StructField("request_key", LongType(), True),
        StructField("position", IntegerType(), True),
        StructField("day", DateType(), True),
    ]
)

# The daily rollup, keyed by (day, event_type, source).
DAILY_COUNTS = _schema(
    ("day", DateType()),
    ("event_type", StringType()),
    ("source", StringType()),
    ("count", LongType()),
    ("updated_at", TimestampType()),
    ("applied_through", TimestampType()),
)
ROLLUP_KEY = ["day", "event_type", "source"]

DEAD_LETTERS = _schema(
    ("dead_id", StringType()),
    ("event_type", StringType()),
    ("actor_id", StringType()),
    ("source", StringType()),
    ("timestamp", StringType()),
    ("attributes", StringType()),
    ("_original_id", StringType()),
    ("_reason", StringType()),
    ("attempts", IntegerType()),
)

PENDING_ENTRIES = _schema(
    ("snapshot_at", TimestampType()),
    ("group_name", StringType()),
    ("consumer", StringType()),
    ("message_id", StringType()),
    ("idle_ms", LongType()),
    ("times_delivered", IntegerType()),
)

BATCH_FLUSHES = _schema(
    ("batch_id", LongType()),
    ("worker", StringType()),
    ("mode", StringType()),
    ("started_at", TimestampType()),
    ("finished_at", TimestampType()),
)

# Flushes as this library's loaders record them: the number of raw rows comes with the line.
FLUSH_RECORDS = StructType(BATCH_FLUSHES.fields + [StructField("rows", LongType(), True)])

# When the loader acknowledged a message, after storing it.
MESSAGE_ACKS = _schema(
    ("message_id", StringType()),
    ("acked_at", TimestampType()),
    ("batch_id", LongType()),
)

# One receipt per bulk request line.
RECEIPTS = _schema(
    ("request_key", LongType()),
    ("request_id", StringType()),
    ("status", IntegerType()),
    ("queued", LongType()),
    ("stream_len", LongType()),
    ("mode", StringType()),
)

TABLES = {
    "bulk_requests": BULK_REQUESTS,
    "event_log": EVENT_LOG,
    "events_raw": EVENTS_RAW,
    "daily_counts": DAILY_COUNTS,
    "dead_letters": DEAD_LETTERS,
    "pending_entries": PENDING_ENTRIES,
    "batch_flushes": BATCH_FLUSHES,
    "message_acks": MESSAGE_ACKS,
}

__all__ = [
    "BULK_REQUESTS",
    "EVENT_LOG",
    "EVENTS_RAW",
    "RAW_COLUMNS",
    "RAW_TABLE",
    "DAILY_COUNTS",
    "ROLLUP_KEY",
    "DEAD_LETTERS",
    "PENDING_ENTRIES",
    "BATCH_FLUSHES",
    "FLUSH_RECORDS",
    "MESSAGE_ACKS",
    "RECEIPTS",
    "TABLES",
]
