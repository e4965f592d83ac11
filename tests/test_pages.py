"""Paging the rollup: both cursors against a brute-force walk of the sorted rows."""

import datetime as dt

from eventyard import jobs
from eventyard.operators import reads


def sorted_rows(spark, root):
    r = reads.rollup_filter(jobs._rollup(spark, root), "2024-03-20", "2024-03-31").collect()
    return sorted(((x["day"], x["count"], x["event_type"], x["source"]) for x in r),
                  key=lambda t: (-t[0].toordinal(), -t[1], t[2].encode(), t[3].encode()))


def walk_day_cursor(rows, limit):
    pages, cursor = [], None
    while True:
        rest = [r for r in rows if cursor is None or r[0] < cursor]
        page = rest[:limit]
        if not page:
            break
        nxt = page[-1][0] if len(page) == limit else None
        pages.append((page, nxt))
        if nxt is None:
            break
        cursor = nxt
    return [(p + 1, i + 1, r[0], r[2], r[3], r[1], nxt) for p, (page, nxt) in enumerate(pages) for i, r in enumerate(page)]


def test_day_cursor_matches_walk(spark, sf001):
    rows = sorted_rows(spark, sf001)
    want = walk_day_cursor(rows, 7)
    got = sorted(tuple(r) for r in jobs.daily_counts_cursor(spark, sf001).collect())
    assert got == want


def test_lossless_cursor_concatenates_to_everything(spark, sf001):
    rows = sorted_rows(spark, sf001)
    got = sorted(tuple(r) for r in jobs.daily_counts_lossless_cursor(spark, sf001).collect())
    want = [((i // 7) + 1, (i % 7) + 1, r[0], r[2], r[3], r[1]) for i, r in enumerate(rows)]
    assert got == want


def test_day_cursor_skips_rest_of_a_day(spark):
    # Three made-up rows on one day and one on the day before, page size two.
    d1, d0 = dt.date(2024, 3, 2), dt.date(2024, 3, 1)
    rollup = spark.createDataFrame(
        [(d1, "a", "web", 5, None), (d1, "b", "web", 4, None), (d1, "c", "web", 3, None), (d0, "a", "web", 9, None)],
        "day DATE, event_type STRING, source STRING, count BIGINT, updated_at TIMESTAMP",
    )
    day = sorted(tuple(r) for r in reads.daily_counts_cursor(rollup, limit=2).collect())
    assert [(r[0], r[3]) for r in day] == [(1, "a"), (1, "b"), (2, "a")]
    lossless = sorted(tuple(r) for r in reads.daily_counts_lossless_cursor(rollup, limit=2).collect())
    assert [(r[0], r[1], r[3]) for r in lossless] == [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (2, 2, "a")]


def test_limits_are_checked(spark, sf001):
    rollup = jobs._rollup(spark, sf001)
    for bad in (0, 10001):
        try:
            reads.daily_counts_page(rollup, limit=bad)
        except ValueError:
            pass
        else:
            raise AssertionError("limit accepted")


def test_window_rules(spark, sf001):
    raw = jobs._raw(spark, sf001)
    reads.raw_window_filter(raw, since="2024-03-20 14:00:00", until="2024-03-20 15:00:00")
    try:
        reads.raw_window_filter(raw, since="2024-03-20 14:00:00", until="2024-03-20 15:00:01")
    except ValueError:
        pass
    else:
        raise AssertionError("window over an hour accepted")
    assert reads.raw_window_filter(raw, since="2024-03-20 15:00:00", until="2024-03-20 14:00:00").count() == 0


def test_empty_summary(spark, sf001):
    r = reads.events_summary(jobs._rollup(spark, sf001), "1999-01-01", "1999-01-02").first()
    assert (r["total_events"], r["unique_event_types"], r["unique_sources"]) == (0, 0, 0)
    assert r["top_event_types"] == [] and r["top_sources"] == []
