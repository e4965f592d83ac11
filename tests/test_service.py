"""The whole service over made-up request lines: equal to a batch run, also with stops and when live."""

import datetime as dt
import json

import pytest

from eventyard import schemas
from eventyard.functions import ordering
from eventyard.session import run_dir
from eventyard.sources.request_files import write_request_files
from eventyard.streaming import intake


def made_up_requests(spark, lines=30):
    """Made-up request lines: late, future and repeated events, equal bodies, and refused lines."""
    rows = []
    for k in range(lines):
        event = {"event_type": f" kind_{k % 3} ", "actor_id": f"a{k % 4}", "source": "web", "timestamp": "2024-03-02T10:00:00Z"}
        late = event | {"timestamp": "2023-11-05T23:59:59.5+02:00", "attributes": {"line": "a\nb "}}
        ahead = event | {"timestamp": 1999999999, "source": "cron"}
        body = json.dumps({"events": [event, event, late, ahead][: 1 + k % 4]})
        if k % 7 == 3:
            body = body[:-4]  # cut short on purpose
        rows.append((k, "made-up", k, dt.datetime(2024, 3, 2, 11, 0, k, 123456), body))
    return spark.createDataFrame(rows, schemas.BULK_REQUESTS)


def by_key(df):
    return {tuple(r[:3]): r[3] for r in df.select(*schemas.ROLLUP_KEY, "count").collect()}


def test_receipts_of_a_micro_batch_need_no_ranges(spark, monkeypatch):
    out, ranges, real = run_dir(spark, "test-receipts"), [], ordering.range_number
    monkeypatch.setattr(ordering, "range_number", lambda df, lead, n: ranges.append(n) or real(df, lead, n))
    write_request_files(made_up_requests(spark), f"{out}/requests")
    intake.start_intake(spark, f"{out}/requests", f"{out}/log", f"{out}/receipts", f"{out}/checkpoint").awaitTermination()
    assert ranges and set(ranges) == {1}
