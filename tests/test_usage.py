"""Usage statements written week by week, and latency percentiles read from the rollup, by brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from eventyard.operators.experiments import EXPERIMENT_RESULTS_SQL, experiment_results
from eventyard.plans import latencies, statements
from eventyard.session import run_dir
from tests.compare import assert_same
from tests.test_actors import sql_over

SINCE, UNTIL = "2024-03-04", "2024-04-01"


def made_up_calls(spark, n=600):
    r = random.Random(8)
    rows = []
    for i in range(n):
        at = dt.datetime(2024, 3, 1) + dt.timedelta(hours=r.randrange(24 * 34), microseconds=r.choice([0, 1]))
        arrived = at + r.choice([dt.timedelta(minutes=1), dt.timedelta(hours=r.randrange(1200))])
        latency = r.choice([0, 0.25, r.randrange(1, 10**6), 10 ** r.uniform(-3, 9)])
        attributes = r.choice([f'{{"latency_ms":{latency}}}', '{"latency_ms":"5"}', '{"latency_ms":-1}', "[1]", '{"ab_variant":"control"}', '{"ab_variant":"b"}', '{"ab_variant":3}'])
        rows.append((r.choice(["api_call", "api_call", "payment_completed"]), r.choice(["hot"] * 5 + [f"a{i % 70}"]), r.choice(["web", "api"]), at, arrived, attributes))
    rows += r.sample(rows, 60)
    rows.append(("api_call", "edge", "web", dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 12), "{}"))  # exactly at the close
    return spark.createDataFrame(rows, "event_type STRING, actor_id STRING, source STRING, timestamp TIMESTAMP, ingested_at TIMESTAMP, attributes STRING")


def test_weekly_runs_equal_one_run_and_change_nothing_written(spark):
    raw = made_up_calls(spark)
    out = run_dir(spark, "test-statements")
    end = dt.datetime(2024, 7, 1)
    once = statements.write_statements(spark, raw, f"{out}/once", SINCE, UNTIL, end)
    assert_same(once, sql_over(events_raw=raw), statements.USAGE_STATEMENTS_SQL)
    before = {}
    for as_of in [dt.datetime(2024, 3, 11), dt.datetime(2024, 3, 19), dt.datetime(2024, 3, 19, 5), dt.datetime(2024, 4, 9), end]:
        seen = {tuple(r[:2]): tuple(r[2:]) for r in statements.write_statements(spark, raw, f"{out}/weekly", SINCE, UNTIL, as_of).collect()}
        assert before.items() <= seen.items()
        assert all(dt.datetime.combine(week, dt.time()) + dt.timedelta(days=8) <= as_of for _, week in seen)
        before = seen
    assert before == {tuple(r[:2]): tuple(r[2:]) for r in once.collect()}


def test_percentiles_within_one_percent_for_any_number_of_runs(spark):
    raw = made_up_calls(spark)
    out = run_dir(spark, "test-latencies")
    for part in range(3):
        latencies.add_latencies(spark, raw.where(F.pmod(F.hash("timestamp"), F.lit(3)) == part), f"{out}/rollup")
    groups = {}
    for r in latencies.latencies(raw).collect():
        if dt.date(2024, 3, 4) <= r["day"] <= dt.date(2024, 3, 31):
            groups.setdefault((r["day"] - dt.timedelta(days=r["day"].weekday()), r["source"]), []).append(r["latency"])
    found = latencies.weekly_percentiles(spark, f"{out}/rollup", "2024-03-04", "2024-03-31").collect()
    assert {(r["week"], r["source"]) for r in found} == groups.keys() and len(found) == len(groups)
    for r in found:
        values = sorted(groups[r["week"], r["source"]])
        assert (r["events"], r["max_ms"]) == (len(values), values[-1])
        for p in (50, 95, 99):
            exact = values[-(-p * len(values) // 100) - 1]
            assert abs(r[f"p{p}_ms"] - exact) <= 0.01 * exact


def test_experiment_equals_reference_on_made_up_exposures(spark):
    raw = made_up_calls(spark)
    assert_same(experiment_results(raw), sql_over(events_raw=raw), EXPERIMENT_RESULTS_SQL)
    without_control = raw.where("attributes not like '%control%'")
    assert_same(experiment_results(without_control), sql_over(events_raw=without_control), EXPERIMENT_RESULTS_SQL)
