import numpy as np
import pytest
from pyspark.sql import functions as F

from eventyard.llm.hard_negatives import hard_negatives

NAN = float("nan")


def by_brute_force(rows, anchors, window=(50, 95)):
    usable = {i: ([int(np.floor(256 * x)) for x in v], g) for i, v, g in rows}
    found = set()
    for a in anchors:
        x, own = usable[a]
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, g) for i, (y, g) in usable.items() if i != a)
        for s, positive, _ in [r for r in scored if r[2] == own][:5]:
            inside = [(n, i) for n, i, g in scored if g != own and window[0] * -s <= 100 * -n <= window[1] * -s]
            found |= {(a, positive, rank, i, -s, -n) for rank, (n, i) in enumerate(inside[:3], 1)}
    return found


@pytest.mark.parametrize("clusters, sample", [(12, 10_000), (12, 60), (0, 100)])
def test_equals_brute_force(spark, clusters, sample):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(max(clusters, 1), 8))
    points = [(centres[i % clusters] if clusters else 0) + (0.2 if clusters else 1) * rng.normal(size=8) for i in range(400)]
    points += [points[0]] * 30  # equal vectors: ties go to the smaller id
    rows = [(i, p.tolist(), int(rng.integers(3))) for i, p in enumerate(points)]
    odd = [(1000, None, 0), (1050, [1.0, NAN] * 4, 0), (1100, rows[0][1], None), (1150, [1.0, 2.0], 1), (1200, [], 1), (None, rows[0][1], 1), (1250, [1.0, None] * 4, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("data", F.lit(1)).withColumn("id", F.lit(2))
    found = hard_negatives(table, F.col("vec_id") % 50 == 0, halves=8, sample=sample)
    found = [tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_brute_force(rows, range(0, 430, 50))


def test_empty_table_and_no_anchor(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert hard_negatives(none, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0, 1.0], 1), (2, [1.0, 0.5], 2)], "vec_id long, embedding array<double>, label int")
    assert hard_negatives(one, F.lit(False)).count() == 0 and hard_negatives(one, F.lit(True)).count() == 0
