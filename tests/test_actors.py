"""Actor analytics and delivery reports over made-up events, one actor holding over a third of them,
against the reference SQL; and the repair of double loads against brute force."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from eventyard import schemas
from eventyard.functions.ordering import percentile_rank, values_at_ranks
from eventyard.operators import actors, attributes, delivery
from eventyard.operators import rollup as R
from eventyard.plans import repair
from eventyard.session import run_dir
from eventyard.sources.tables import read_raw, read_rollup, with_day, write_raw, write_rollup
from tests.compare import assert_same

TYPES = ["page_viewed", "user_signup", "payment_completed", "Page_Viewed", "api_call"]
# Made-up attributes: values of every kind, long and nested ones, and texts that are no objects.
ATTRIBUTES = ['{}', '{"a":null}', '{"a":"x","b":[1],"c d":{"e":1}}', '{"a":true,"b":1.5}', '[1]', 'no json',
              '{"a":"' + "y" * 200 + '"}', '{"a":"' + "y" * 199 + 'z"}', '{"a":"\\u0078"}']


def made_up_events(spark, seed, n=3000):
    r = random.Random(seed)
    rows = []
    for i in range(n):
        actor = "hot" if r.random() < 0.4 else f"actor {r.randrange(40)}"
        at = dt.datetime(2024, 1, 20) + dt.timedelta(minutes=15 * r.randrange(7000), microseconds=r.choice([0, 0, 0, 1]))
        at = r.choice([at] * 40 + [dt.datetime(1969, 12, 31, 23, 50), dt.datetime(2031, 5, 5)])
        message = r.choice([None, f"{1706000000000 + i}-{i}", f"{1706000000000 + i // 3}-0"])
        arrived = max(at, dt.datetime(2024, 1, 20)) + dt.timedelta(minutes=r.choice([0, 5, 90000]))
        rows.append((i + 1, r.choice(TYPES), actor, r.choice(["web", "api"]), at, r.choice(ATTRIBUTES), arrived, message, r.choice([None, i // 50])))
    rows += [(n + i + 1, *r.choice(rows)[1:]) for i in range(n // 10)]  # the same rows again
    return spark.createDataFrame(rows, schemas.EVENTS_RAW)


def sql_over(**tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, df in tables.items():
        con.register(name, df.toArrow())
    return con


@pytest.mark.parametrize("job, sql", [
    (lambda raw: actors.active_actors(raw, "2024-03-01", "2024-03-31"), actors.ACTIVE_ACTORS_SQL),
    (actors.actor_sessions, actors.ACTOR_SESSIONS_SQL),
    (actors.signup_funnel, actors.SIGNUP_FUNNEL_SQL),
    (lambda raw: actors.signup_cohorts(raw, "2024-01-01", "2024-04-01"), actors.SIGNUP_COHORTS_SQL),
    (attributes.attribute_catalog, attributes.ATTRIBUTE_CATALOG_SQL),
])
def test_equals_reference_on_made_up_events(spark, job, sql):
    for raw in (made_up_events(spark, 1), made_up_events(spark, 2, 300), made_up_events(spark, 3, 0)):
        assert_same(job(raw), sql_over(events_raw=raw), sql)


def test_last_value_of_a_repeated_attribute_counts(spark):
    raw = spark.createDataFrame([("t", '{"a":1,"a":"x"}'), ("t", '{"a":"x","a":null}')], "event_type STRING, attributes STRING")
    assert [tuple(r) for r in attributes.attribute_catalog(raw).collect()] == [("t", "a", 2, 1.0, 1, "string", 1)]


def test_delivery_reports_equal_reference_on_made_up_messages(spark):
    raw = made_up_events(spark, 4, 800)
    ids = [r["message_id"] for r in raw.where("message_id is not null").select("message_id").distinct().orderBy("message_id").collect()]
    r = random.Random(5)
    acks = [(m, dt.datetime(2024, 1, 23, 9) + dt.timedelta(seconds=r.randrange(9000)), r.choice([None, r.randrange(20)])) for m in ids if r.random() < 0.8]
    acks += [("1706000999999-7", dt.datetime(2024, 1, 24), 3)]  # acknowledged but stored nowhere
    dead = [(f"{1706000000000 + r.randrange(10**10)}-{i}", m) for i, m in enumerate(r.sample(ids, 60) * 2)]
    flushes = [(b, "w", "copy", dt.datetime(2024, 1, 23), None) for b in range(3, 25)] * 2
    tables = {
        "message_acks": spark.createDataFrame(acks, schemas.MESSAGE_ACKS),
        "event_log": spark.createDataFrame([(m,) for m in ids + ["1706100000000-1"]], "message_id STRING"),
        "events_raw": raw,
        "dead_letters": spark.createDataFrame(dead, "dead_id STRING, _original_id STRING"),
        "batch_flushes": spark.createDataFrame(flushes, schemas.BATCH_FLUSHES),
    }
    con = sql_over(**tables)
    latency = delivery.loader_latency(*[tables[t] for t in ("message_acks", "event_log", "events_raw", "dead_letters")])
    assert_same(latency, con, delivery.LOADER_LATENCY_SQL)
    outcomes = delivery.loader_batch_outcomes(*[tables[t] for t in ("batch_flushes", "events_raw", "dead_letters", "message_acks")])
    assert_same(outcomes, con, delivery.LOADER_BATCH_OUTCOMES_SQL)


def test_values_at_ranks_by_brute_force(spark):
    r = random.Random(6)
    rows = [(g, r.choice([None, r.randrange(50), r.randrange(10**6)])) for g in ["a"] * 700 + ["b"] * 3 + [None] * 10 for _ in (1,)]
    got = values_at_ranks(spark.createDataFrame(rows, "g STRING, v BIGINT"), ["g"], "v", {"p95": percentile_rank(95), "low": "1"})
    want = {}
    for g in ("a", "b", None):
        vs = sorted(v for k, v in rows if k == g and v is not None)
        want[g] = (len(vs), vs[-(-95 * len(vs) // 100) - 1], vs[0])
    assert {r["g"]: (r["n"], r["p95"], r["low"]) for r in got.collect()} == want


def _repair_tables(spark, out):
    raw = made_up_events(spark, 7, 400)
    write_raw(with_day(raw), f"{out}/raw")
    some = R.daily_rollup(with_day(raw)).where(F.pmod(F.hash("day", "source"), F.lit(4)) > 0)
    marks = F.when(F.col("source") == "web", F.lit("2024-02-20 00:00:00").cast("timestamp"))
    stored = some.select(*schemas.ROLLUP_KEY, "count", F.lit("2024-03-01 00:00:00").cast("timestamp").alias("updated_at"), marks.alias("applied_through"))
    write_rollup(stored, f"{out}/rollup", touched_only=False)
    rows = with_day(raw).collect()
    counts = {(r["day"], r["event_type"], r["source"]): r for r in stored.collect()}
    return rows, counts


def _expected_repair(rows, counts):
    first, plan, gone = {}, {}, set()
    for r in sorted(rows, key=lambda r: r["id"]):
        if r["message_id"] is None or first.setdefault(r["message_id"], r["id"]) == r["id"]:
            continue
        gone.add(r["id"])
        key = (r["day"], r["event_type"], r["source"])
        stored = counts.get(key)
        n, c = plan.get(key, (0, 0))
        plan[key] = (n + 1, c + (stored is not None and r["ingested_at"] <= (stored["applied_through"] or stored["updated_at"])))
    return gone, {k: (n, counts[k]["count"] if k in counts else None, c, max(0, counts[k]["count"] - c) if k in counts else None) for k, (n, c) in plan.items()}


@pytest.mark.parametrize("stop_after", [None, "_correct_rollup", "_rewrite_days"])
def test_double_loads_leave_raw_table_and_rollup_once(spark, monkeypatch, stop_after):
    out = run_dir(spark, "test-repair")
    rows, counts = _repair_tables(spark, out)
    gone, plan = _expected_repair(rows, counts)
    args = (spark, f"{out}/raw", f"{out}/rollup", f"{out}/repairs")
    if stop_after:
        real = getattr(repair, stop_after)

        def stopping(*a):
            real(*a)
            raise RuntimeError("stopped on purpose")

        monkeypatch.setattr(repair, stop_after, stopping)
        with pytest.raises(RuntimeError, match="stopped on purpose"):
            repair.double_load_repair(*args)
        monkeypatch.setattr(repair, stop_after, real)
    got = {tuple(r[:3]): tuple(r[3:]) for r in repair.double_load_repair(*args).collect()}
    assert got == ({} if stop_after else plan)  # an unfinished repair is finished, then nothing new is found
    assert repair.double_load_repair(*args).count() == 0
    assert {r["id"] for r in read_raw(spark, f"{out}/raw").collect()} == {r["id"] for r in rows} - gone
    want = {k: plan[k][3] if k in plan else r["count"] for k, r in counts.items()}
    assert {(r["day"], r["event_type"], r["source"]): r["count"] for r in read_rollup(spark, f"{out}/rollup").collect()} == want
    assert spark.read.parquet(f"{out}/repairs/removed").count() == len(gone)
