"""Order-dependent helpers against brute force, with blocks and ranges far smaller than the data."""

import random

from pyspark.sql import functions as F

from eventyard.functions.ordering import running_total, trailing_mean


def test_running_total_across_many_ranges(spark):
    rnd = random.Random(3)
    # Made-up rows with many ties on the leading key, so ranges split mid-order.
    rows = [(rnd.randint(0, 40), i, rnd.randint(0, 9)) for i in range(600)]
    df = spark.createDataFrame(rows, "k INT, tie INT, v INT")
    got = {r["tie"]: r["acc"] for r in running_total(df, ["k", "tie"], F.col("v"), "acc", ranges=13).collect()}
    acc, want = 0, {}
    for k, tie, v in sorted(rows):
        acc += v
        want[tie] = acc
    assert got == want


def test_trailing_mean_across_blocks(spark):
    rnd = random.Random(5)
    vals = [rnd.random() * 100 for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(vals)), "i LONG, v DOUBLE")
    got = {r["i"]: r["m"] for r in trailing_mean(df, "i", "v", 20, "m", block=7).collect()}
    for i in range(500):
        window = vals[max(0, i - 19): i + 1]
        assert abs(got[i] - sum(window) / len(window)) < 1e-9


def test_throughput_baseline_matches_brute_force(spark):
    import datetime as dt

    from eventyard.operators.monitoring import ingest_throughput

    rnd = random.Random(9)
    t0 = dt.datetime(2024, 3, 1)
    flushes, raw = [], []
    for b in range(1, 120):
        start = t0 + dt.timedelta(minutes=b)
        end = None if b % 17 == 0 else start + dt.timedelta(seconds=rnd.choice([0, 1, 2, 5]))
        flushes.append((b, f"w{b % 3}", "copy", start, end))
        raw.extend([(b,)] * rnd.randint(0, 30))
    fdf = spark.createDataFrame(flushes, "batch_id BIGINT, worker STRING, mode STRING, started_at TIMESTAMP, finished_at TIMESTAMP")
    rdf = spark.createDataFrame(raw, "batch_id BIGINT")
    got = {r["batch_id"]: (r["events_per_s"], r["baseline"], r["drop_alert"]) for r in ingest_throughput(fdf, rdf).collect()}
    counts = {}
    for (b,) in raw:
        counts[b] = counts.get(b, 0) + 1
    rates = []
    for b, _, _, start, end in sorted(flushes, key=lambda f: (f[3], f[0])):
        dur = None if end is None else (end - start).total_seconds()
        rate = None if dur is None else (0.0 if dur == 0 else counts.get(b, 0) / dur)
        prev = rates[-20:]
        base = sum(prev) / len(prev) if prev else None
        alert = rate is not None and base is not None and rate < 0.5 * base
        g = got[b]
        assert (g[0] is None) == (rate is None) and (rate is None or abs(g[0] - rate) < 1e-9)
        assert (g[1] is None) == (base is None) and (base is None or abs(g[1] - base) < 1e-9)
        assert g[2] == alert
        if rate is not None:
            rates.append(rate)
