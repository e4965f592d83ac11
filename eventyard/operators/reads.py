"""Read queries over the rollup and the raw table: filters, pages, top-N, summaries, windows.

Raw queries put bounds on both ``day`` (the partition column, so only overlapped days are read)
and ``timestamp`` (pushed to Parquet row-group statistics). Sorts that end in a limit are
planned as top-k; every sort ends in key columns so ties have one order.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventyard.functions import variants as V
from eventyard.functions.ordering import numbered, ranked
from eventyard.schemas import RAW_COLUMNS

def page_order() -> list[Column]:
    """Day descending, count descending, then event_type and source by code point."""
    return [F.col("day").desc(), F.col("count").desc(), F.col("event_type").asc(), F.col("source").asc()]


MAX_PAGE = 10000
MAX_TOP_N = 100
MAX_RAW_LIMIT = 5000
MAX_WINDOW_SECONDS = 3600


def _given(value) -> bool:
    return value is not None and value != ""


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def _date(value) -> Column:
    return F.lit(str(value)).cast("date")


def _check_range(name: str, value: int, lo: int, hi: int) -> None:
    if not (lo <= value <= hi):
        raise ValueError(f"{name} must be between {lo} and {hi}, got {value}")


# ---------------------------------------------------------------------------- rollup queries


def rollup_filter(
    rollup: DataFrame, start_date=None, end_date=None, after_day=None, event_type=None, source=None
) -> DataFrame:
    """Rollup rows passing every given filter; an empty string or None means no filter."""
    out = rollup
    if _given(start_date):
        out = out.where(F.col("day") >= _date(start_date))
    if _given(end_date):
        out = out.where(F.col("day") <= _date(end_date))
    if _given(after_day):
        out = out.where(F.col("day") < _date(after_day))
    if _given(event_type):
        out = out.where(F.col("event_type") == F.lit(event_type))
    if _given(source):
        out = out.where(F.col("source") == F.lit(source))
    return out


def daily_counts_page(rollup: DataFrame, limit: int = 500, **filters) -> DataFrame:
    """One page of filtered rollup rows, newest day and largest count first, numbered from 1."""
    _check_range("limit", limit, 1, MAX_PAGE)
    rows = rollup_filter(rollup, **filters).select("day", "event_type", "source", "count", "updated_at")
    return numbered(rows, page_order(), limit=limit).select(
        "position", "day", "event_type", "source", "count", "updated_at"
    )


def _ranked_by_day(rows: DataFrame) -> DataFrame:
    """Rows with ``rank_in_day`` (1-based, in page order) and ``day_offset``, the number of rows
    on later days. Ranking is partitioned by day; offsets come from one row per day."""
    in_day = Window.partitionBy("day").orderBy(F.col("count").desc(), "event_type", "source")
    per_day = rows.groupBy("day").agg(F.count(F.lit(1)).alias("day_rows"))
    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("day", "day_rows", F.coalesce(F.sum("day_rows").over(later), F.lit(0)).alias("day_offset"))
    # ``offsets`` has one row per day.
    return rows.withColumn("rank_in_day", F.row_number().over(in_day)).join(F.broadcast(offsets), "day")


def daily_counts_lossless_cursor(rollup: DataFrame, limit: int = 7, **filters) -> DataFrame:
    """Every filtered row once, cut into pages of ``limit`` rows in page order.

    Paging with a cursor on the full sort key (day, count, event_type, source) gives exactly
    these pages: page k holds rows (k-1)*limit+1 .. k*limit of the order.
    """
    _check_range("limit", limit, 1, MAX_PAGE)
    r = _ranked_by_day(rollup_filter(rollup, **filters))
    idx = F.col("day_offset") + F.col("rank_in_day") - 1
    return r.select(
        (F.floor(idx / limit) + 1).cast("int").alias("page"),
        (idx % limit + 1).cast("int").alias("position"),
        "day",
        "event_type",
        "source",
        F.col("count").cast("long"),
    )


def day_cursor_pages(day_rows: list[tuple[dt.date, int]], limit: int) -> list[tuple[int, dt.date, int, int, dt.date | None]]:
    """Walk pages with the day cursor over per-day row counts (newest day first).

    Returns (page, day, first rank, last rank, next_cursor) segments: a page starts at the top
    of a day and takes ``limit`` rows; a full page's cursor is its least day, and the next page
    starts at the first day before it, skipping what was left of that day.
    """
    days = sorted(day_rows, key=lambda r: r[0], reverse=True)
    segments = []
    page, i = 0, 0
    while i < len(days):
        page += 1
        need, j, seg = limit, i, []
        while j < len(days) and need > 0:
            take = min(need, days[j][1])
            seg.append((days[j][0], 1, take))
            need -= take
            j += 1
        full = need == 0
        cursor = seg[-1][0] if full else None
        segments.extend((page, d, lo, hi, cursor) for d, lo, hi in seg)
        if not full:
            break
        i = next((k for k in range(i, len(days)) if days[k][0] < cursor), len(days))
    return segments


def daily_counts_cursor(rollup: DataFrame, limit: int = 7, **filters) -> DataFrame:
    """Pages as the day cursor walks them: a full page returns its least day as next_cursor and
    the next page takes earlier days only, so rows left on that day are skipped.

    Only one row per day reaches the driver; the rows are ranked within their day on executors.
    """
    _check_range("limit", limit, 1, MAX_PAGE)
    rows = rollup_filter(rollup, **filters)
    spark = rollup.sparkSession
    per_day = [(r["day"], r["n"]) for r in rows.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()]
    segs = day_cursor_pages(per_day, limit)
    seg_df = spark.createDataFrame(
        segs, "page INT, day DATE, lo INT, hi INT, next_cursor DATE"
    )
    in_day = Window.partitionBy("day").orderBy(F.col("count").desc(), "event_type", "source")
    ranked = rows.withColumn("rank_in_day", F.row_number().over(in_day))
    # At most one segment per (page, day): bounded by the days in range.
    joined = ranked.join(F.broadcast(seg_df), "day").where(
        (F.col("rank_in_day") >= F.col("lo")) & (F.col("rank_in_day") <= F.col("hi"))
    )
    page_pos = Window.partitionBy("page").orderBy(*page_order())
    return joined.select(
        "page",
        F.row_number().over(page_pos).cast("int").alias("position"),
        "day",
        "event_type",
        "source",
        F.col("count").cast("long"),
        "next_cursor",
    )


def _totals(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.sum("count").cast("long").alias("total"))


def top_event_types(rollup: DataFrame, start_date=None, end_date=None, n: int = 10) -> DataFrame:
    """The ``n`` event types with the largest summed counts, numbered from 1."""
    _check_range("n", n, 1, MAX_TOP_N)
    t = _totals(rollup_filter(rollup, start_date, end_date), "event_type")
    return numbered(t, [F.col("total").desc(), F.col("event_type")], limit=n).select(
        "position", "event_type", "total"
    )


def source_totals(rollup: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Every source with its summed count, largest first (then by source)."""
    t = _totals(rollup_filter(rollup, start_date, end_date), "source")
    return t.orderBy(F.col("total").desc(), F.col("source"))


def summary_totals(rollup: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """One row: total_events, unique_event_types, unique_sources (zeros when empty)."""
    r = rollup_filter(rollup, start_date, end_date)
    return r.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_events"),
        F.count_distinct("event_type").cast("long").alias("unique_event_types"),
        F.count_distinct("source").cast("long").alias("unique_sources"),
    )


def _ranked_list(totals: DataFrame, key: str, n: int | None) -> DataFrame:
    """One row holding the totals as an array of (key, total), largest first, then by key."""
    if n is not None:
        totals = totals.orderBy(F.desc("total"), key).limit(n)
    entries = F.sort_array(F.collect_list(F.struct((-F.col("total")).alias("k"), F.col(key), F.col("total"))))
    listed = F.transform(entries, lambda e: F.struct(e[key].alias(key), e["total"].alias("total")))
    return totals.agg(listed.alias("items"))


def events_summary(rollup: DataFrame, start_date=None, end_date=None, top_n: int = 10) -> DataFrame:
    """One record: totals, distinct counts, the top event types and every source.

    Only the top types are gathered into their list; the list of sources holds each distinct source.
    """
    _check_range("top_n", top_n, 1, MAX_TOP_N)
    r = rollup_filter(rollup, start_date, end_date)
    totals = summary_totals(r)
    types = _ranked_list(_totals(r, "event_type"), "event_type", top_n).withColumnRenamed("items", "top_event_types")
    sources = _ranked_list(_totals(r, "source"), "source", None).withColumnRenamed("items", "top_sources")
    return totals.crossJoin(types).crossJoin(sources)


def distinct_event_types(rollup: DataFrame) -> DataFrame:
    """Distinct event types anywhere in the rollup, in code-point order, numbered from 1.

    Types are free text, so they are numbered range by range.
    """
    types = ranked(rollup.select("event_type").distinct(), "event_type")
    return types.select(F.col("position").cast("int").alias("position"), "event_type")


def daily_volume_trend(
    rollup: DataFrame, as_of=None, start_date=None, end_date=None, event_type=None, source=None
) -> DataFrame:
    """Daily totals, oldest first; the range defaults to the date of ``as_of`` minus 7 through it."""
    today = dt.date.fromisoformat(str(as_of)[:10]) if as_of is not None else dt.datetime.now(dt.timezone.utc).date()
    start = start_date if _given(start_date) else today - dt.timedelta(days=7)
    end = end_date if _given(end_date) else today
    r = rollup_filter(rollup, start, end, None, event_type, source)
    return r.groupBy("day").agg(F.sum("count").cast("long").alias("total")).orderBy("day")


def rollup_freshness(rollup: DataFrame, as_of, max_age_s: float = 300.0) -> DataFrame:
    """One row: last_refresh, age_s at ``as_of``, and stale (older than ``max_age_s`` or empty)."""
    last = rollup.agg(F.max("updated_at").alias("last_refresh"))
    age = (F.unix_micros(_ts(as_of)) - F.unix_micros(F.col("last_refresh"))) / F.lit(1e6)
    return last.select(
        "last_refresh",
        age.cast("double").alias("age_s"),
        F.coalesce(age > F.lit(max_age_s), F.lit(True)).alias("stale"),
    )


# ------------------------------------------------------------------------------- raw queries


def _day_col(raw: DataFrame) -> Column:
    return F.col("day") if "day" in raw.columns else F.to_date("timestamp")


def time_window(raw: DataFrame, since=None, until=None) -> DataFrame:
    """Rows with since <= timestamp < until; either bound may be open.

    Bounds are applied to ``day`` as well, so a day-partitioned table reads only those days.
    """
    out = raw
    d = _day_col(raw)
    if since is not None:
        out = out.where((d >= F.to_date(_ts(since))) & (F.col("timestamp") >= _ts(since)))
    if until is not None:
        out = out.where((d <= F.to_date(_ts(until) - F.expr("INTERVAL 1 MICROSECOND"))) & (F.col("timestamp") < _ts(until)))
    return out


def raw_range_scan(raw: DataFrame, since, until) -> DataFrame:
    """Raw rows of the half-open window [since, until), with their ``day``."""
    return time_window(raw, since, until).select(*RAW_COLUMNS, _day_col(raw).alias("day"))


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    text = str(value).replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def raw_window_filter(
    raw: DataFrame, as_of=None, since=None, until=None, event_type=None, actor_id=None, source=None
) -> DataFrame:
    """Raw rows in [since, until) of at most an hour, with optional exact-equality filters.

    ``since`` defaults to ``as_of`` minus one hour and ``until`` to ``as_of``. A window longer than
    3,600 s raises ValueError; an empty or reversed one gives no rows.
    """
    now = _as_datetime(as_of) if as_of is not None else dt.datetime.now(dt.timezone.utc)
    lo = _as_datetime(since) if since is not None else now - dt.timedelta(hours=1)
    hi = _as_datetime(until) if until is not None else now
    if (hi - lo).total_seconds() > MAX_WINDOW_SECONDS:
        raise ValueError(f"window longer than {MAX_WINDOW_SECONDS} seconds")
    out = time_window(raw, lo, hi)
    for name, value in (("event_type", event_type), ("actor_id", actor_id), ("source", source)):
        if _given(value):
            out = out.where(F.col(name) == F.lit(value))
    return out.select(*RAW_COLUMNS)


def raw_events_latest(raw: DataFrame, limit: int = 100, **window) -> DataFrame:
    """Newest events of the window (see raw_window_filter), numbered from 1."""
    _check_range("limit", limit, 1, MAX_RAW_LIMIT)
    rows = raw_window_filter(raw, **window)
    return numbered(rows, [F.col("timestamp").desc(), F.col("id")], limit=limit).select(
        "position", "id", "event_type", "actor_id", "source", "timestamp", "attributes", "ingested_at"
    )


def actor_history(raw: DataFrame, actor_id: str, since, limit: int = 100) -> DataFrame:
    """One actor's newest ``limit`` events since a time (no upper bound)."""
    rows = time_window(raw, since, None).where(F.col("actor_id") == F.lit(actor_id))
    return numbered(rows, [F.col("timestamp").desc(), F.col("id")], limit=limit).select(
        "position", "id", "event_type", "timestamp"
    )


def events_by_type(raw: DataFrame, event_type: str, since, limit: int = 500) -> DataFrame:
    """The first ``limit`` events of one type since a time, in time order."""
    rows = time_window(raw, since, None).where(F.col("event_type") == F.lit(event_type))
    return numbered(rows, [F.col("timestamp"), F.col("id")], limit=limit).select(
        "position", "id", "actor_id", "source", "timestamp"
    )


def daily_type_counts(raw: DataFrame, since, until) -> DataFrame:
    """Rows per (UTC day, event_type) in [since, until), ordered by day then type."""
    w = time_window(raw, since, until)
    return (
        w.select(_day_col(w).alias("day"), "event_type")
        .groupBy("day", "event_type")
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
        .orderBy("day", "event_type")
    )


def last_24h_summary(raw: DataFrame, as_of) -> DataFrame:
    """Per (event_type, source) since ``as_of`` minus 24 h, no upper bound: count, first, last."""
    since = _as_datetime(as_of) - dt.timedelta(hours=24)
    w = time_window(raw, since, None)
    return w.groupBy("event_type", "source").agg(
        F.count(F.lit(1)).cast("long").alias("event_count"),
        F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"),
    )


def attribute_text(attributes: Column, key: str) -> Column:
    """Top-level attribute ``key`` as text: a string unquoted, other values as JSON text; NULL
    when the key is absent, the value is JSON null, or attributes is not a JSON object."""
    def text(m: Column) -> Column:
        return V.let(
            V.kind(m),
            lambda k: F.when(k == F.lit("STRING"), F.try_variant_get(m, "$", "string")).when(
                m.isNotNull() & (k != F.lit("VOID")), F.to_json(m)
            ),
        )

    return V.let(V.member(V.parse(attributes), key), text)


def attribute_filter(raw: DataFrame, key: str, value: str) -> DataFrame:
    """Raw rows whose top-level attribute ``key``, read as text, equals ``value`` exactly.

    Only rows that can match are parsed: the key, and for a plain string value the value too,
    must appear in the text unless the text holds a JSON escape. Numbers, booleans, objects and
    arrays can be respelled by JSON, so for those only the key is required.
    """
    attrs = F.col("attributes")
    escaped = F.contains(attrs, F.lit("\\"))
    maybe = F.contains(attrs, F.lit(key)) | escaped
    respellable = re.match(r"^\s*[-0-9{\[]", value) is not None or value in ("true", "false")
    if not respellable:
        maybe = maybe & (F.contains(attrs, F.lit(value)) | escaped)
    return raw.where(maybe & (attribute_text(attrs, key) == F.lit(value))).select(*RAW_COLUMNS)


def dedup_events(raw: DataFrame, keys: tuple[str, ...] = ("actor_id", "event_type", "timestamp")) -> DataFrame:
    """One row per distinct key: the earliest arrival (smallest ingested_at, then id).

    A min over a struct is a partial aggregate, so even a key holding a third of all rows is
    reduced on each task before the shuffle.
    """
    rest = [c for c in RAW_COLUMNS if c not in ("ingested_at", "id")]
    first = F.min(F.struct(F.col("ingested_at"), F.col("id"), *[F.col(c).alias(f"_v_{c}") for c in rest]))
    picked = raw.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(first.alias("r"))
    return picked.select(
        F.col("r.id").alias("id"),
        *[F.col(f"r._v_{c}").alias(c) for c in rest if c in RAW_COLUMNS],
        F.col("r.ingested_at").alias("ingested_at"),
    ).select(*RAW_COLUMNS)


# ------------------------------------------------------------------- reference SQL
# DuckDB SQL over the exported tables (registered as views under their names), stating what
# the standard runs in ``eventyard.jobs`` return. Times are compared as instants and returned
# as UTC timestamps.

_UTC = "timezone('UTC', {c})"
_RAW_SELECT = (
    "id, event_type, actor_id, source, timezone('UTC', \"timestamp\") AS \"timestamp\", attributes, "
    "timezone('UTC', ingested_at) AS ingested_at, message_id, batch_id"
)

RAW_RANGE_SCAN_SQL = f"""
SELECT {_RAW_SELECT}, CAST(timezone('UTC', "timestamp") AS DATE) AS day
FROM events_raw
WHERE "timestamp" >= TIMESTAMPTZ '2024-03-10 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-03-13 00:00:00+00'
"""

RAW_WINDOW_FILTER_SQL = f"""
SELECT {_RAW_SELECT}
FROM events_raw
WHERE "timestamp" >= TIMESTAMPTZ '2024-03-20 14:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-03-20 15:00:00+00'
  AND source = 'web'
"""

RAW_EVENTS_LATEST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id) AS INTEGER) AS position, id, event_type, actor_id,
       source, timezone('UTC', "timestamp") AS "timestamp", attributes, timezone('UTC', ingested_at) AS ingested_at
FROM events_raw
WHERE "timestamp" >= TIMESTAMPTZ '2024-03-20 14:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-03-20 15:00:00+00'
ORDER BY position LIMIT 100
"""

ACTOR_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id) AS INTEGER) AS position, id, event_type,
       timezone('UTC', "timestamp") AS "timestamp"
FROM events_raw
WHERE actor_id = 'svc:synthetic-monitor' AND "timestamp" >= TIMESTAMPTZ '2024-03-24 00:00:00+00'
ORDER BY position LIMIT 100
"""

EVENTS_BY_TYPE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp", id) AS INTEGER) AS position, id, actor_id, source,
       timezone('UTC', "timestamp") AS "timestamp"
FROM events_raw
WHERE event_type = 'error_raised' AND "timestamp" >= TIMESTAMPTZ '2024-03-24 00:00:00+00'
ORDER BY position LIMIT 500
"""

DAILY_TYPE_COUNTS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, event_type, CAST(count(*) AS BIGINT) AS count
FROM events_raw
WHERE "timestamp" >= TIMESTAMPTZ '2024-03-10 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-03-13 00:00:00+00'
GROUP BY ALL ORDER BY day, event_type
"""

LAST_24H_SUMMARY_SQL = """
SELECT event_type, source, CAST(count(*) AS BIGINT) AS event_count,
       timezone('UTC', min("timestamp")) AS earliest, timezone('UTC', max("timestamp")) AS latest
FROM events_raw
WHERE "timestamp" >= TIMESTAMPTZ '2024-03-30 12:00:00+00'
GROUP BY ALL
"""

ATTRIBUTE_FILTER_SQL = f"""
SELECT {_RAW_SELECT}
FROM events_raw
WHERE json_valid(attributes) AND json_type(attributes) = 'OBJECT'
  AND (CASE WHEN json_type(attributes, '$."region"') = 'VARCHAR' THEN json_extract_string(attributes, '$."region"')
            WHEN json_type(attributes, '$."region"') IS NULL OR json_type(attributes, '$."region"') = 'NULL' THEN NULL
            ELSE CAST(json_extract(attributes, '$."region"') AS VARCHAR) END) = 'eu-west'
"""

DEDUP_EVENTS_SQL = f"""
SELECT {_RAW_SELECT}
FROM events_raw
QUALIFY row_number() OVER (PARTITION BY actor_id, event_type, "timestamp" ORDER BY ingested_at, id) = 1
"""

ROLLUP_FILTER_SQL = """
SELECT DISTINCT day, event_type, source, count, timezone('UTC', updated_at) AS updated_at
FROM daily_counts
WHERE day >= DATE '2024-03-10' AND day <= DATE '2024-03-20' AND event_type = 'api_call'
"""

DAILY_COUNTS_PAGE_SQL = """
WITH r AS (SELECT DISTINCT day, event_type, source, count, updated_at FROM daily_counts
           WHERE day >= DATE '2024-03-01' AND day <= DATE '2024-03-31')
SELECT CAST(row_number() OVER (ORDER BY day DESC, count DESC, event_type, source) AS INTEGER) AS position,
       day, event_type, source, count, timezone('UTC', updated_at) AS updated_at
FROM r ORDER BY position LIMIT 500
"""

DAILY_COUNTS_LOSSLESS_CURSOR_SQL = """
WITH r AS (SELECT DISTINCT day, event_type, source, count FROM daily_counts
           WHERE day >= DATE '2024-03-20' AND day <= DATE '2024-03-31'),
n AS (SELECT *, row_number() OVER (ORDER BY day DESC, count DESC, event_type, source) - 1 AS i FROM r)
SELECT CAST(i // 7 + 1 AS INTEGER) AS page, CAST(i % 7 + 1 AS INTEGER) AS position, day, event_type, source, count
FROM n
"""

TOP_EVENT_TYPES_SQL = """
WITH r AS (SELECT DISTINCT day, event_type, source, count FROM daily_counts
           WHERE day >= DATE '2024-03-01' AND day <= DATE '2024-03-31'),
t AS (SELECT event_type, CAST(sum(count) AS BIGINT) AS total FROM r GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total DESC, event_type) AS INTEGER) AS position, event_type, total
FROM t ORDER BY position LIMIT 10
"""

SOURCE_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT day, event_type, source, count FROM daily_counts
           WHERE day >= DATE '2024-03-01' AND day <= DATE '2024-03-31')
SELECT source, CAST(sum(count) AS BIGINT) AS total FROM r GROUP BY ALL ORDER BY total DESC, source
"""

SUMMARY_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT day, event_type, source, count FROM daily_counts
           WHERE day >= DATE '2024-03-01' AND day <= DATE '2024-03-31')
SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS total_events,
       CAST(count(DISTINCT event_type) AS BIGINT) AS unique_event_types,
       CAST(count(DISTINCT source) AS BIGINT) AS unique_sources
FROM r
"""

EVENTS_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT day, event_type, source, count FROM daily_counts
           WHERE day >= DATE '2024-03-01' AND day <= DATE '2024-03-31'),
t AS (SELECT event_type, CAST(sum(count) AS BIGINT) AS total FROM r GROUP BY ALL),
s AS (SELECT source, CAST(sum(count) AS BIGINT) AS total FROM r GROUP BY ALL)
SELECT CAST(coalesce((SELECT sum(count) FROM r), 0) AS BIGINT) AS total_events,
       CAST((SELECT count(DISTINCT event_type) FROM r) AS BIGINT) AS unique_event_types,
       CAST((SELECT count(DISTINCT source) FROM r) AS BIGINT) AS unique_sources,
       coalesce((SELECT list(struct_pack(event_type := event_type, total := total) ORDER BY total DESC, event_type)[1:10] FROM t), []) AS top_event_types,
       coalesce((SELECT list(struct_pack(source := source, total := total) ORDER BY total DESC, source) FROM s), []) AS top_sources
"""

DISTINCT_EVENT_TYPES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_type) AS INTEGER) AS position, event_type
FROM (SELECT DISTINCT event_type FROM daily_counts)
"""

DAILY_VOLUME_TREND_SQL = """
WITH r AS (SELECT DISTINCT day, event_type, source, count FROM daily_counts
           WHERE day >= DATE '2024-03-24' AND day <= DATE '2024-03-31')
SELECT day, CAST(sum(count) AS BIGINT) AS total FROM r GROUP BY ALL ORDER BY day
"""

ROLLUP_FRESHNESS_SQL = """
SELECT timezone('UTC', max(updated_at)) AS last_refresh,
       CAST(epoch_us(TIMESTAMPTZ '2024-04-01 00:10:00+00') - epoch_us(max(updated_at)) AS DOUBLE) / 1e6 AS age_s,
       coalesce((epoch_us(TIMESTAMPTZ '2024-04-01 00:10:00+00') - epoch_us(max(updated_at))) / 1e6 > 300, true) AS stale
FROM daily_counts
"""
