"""Physical plans: time windows prune day partitions, limits are top-k, no Python UDFs."""

import pytest

from eventyard import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["raw_range_scan", "daily_type_counts", "actor_history", "events_by_type", "raw_events_latest", "raw_window_filter", "last_24h_summary"])
def test_time_windows_prune_days(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "PartitionFilters: [isnotnull(day" in p
    assert "timestamp" in p.split("PushedFilters:")[1].split("]")[0]


@pytest.mark.parametrize("name", ["actor_history", "events_by_type", "raw_events_latest", "daily_counts_page", "top_event_types"])
def test_limits_are_top_k(spark, sf001, name):
    assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, sf001))


READS = ["daily_rollup", "dedup_events", "attribute_filter", "validate_requests", "event_log_decode", "bulk_request_scan",
         "ingest_reconciliation", "stream_backlog", "rollup_drift_audit", "events_summary", "partition_coverage"]


@pytest.mark.parametrize("name", READS)
def test_no_python_udfs(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in p


def test_projection_reads_only_needed_columns(spark, sf001):
    p = plan(jobs.daily_type_counts(spark, sf001))
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "attributes" not in schema and "actor_id" not in schema
