"""Read out A/B tests from raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.functions import variants as V


def experiment_results(raw: DataFrame, attribute: str = "ab_variant", goal: str = "payment_completed", control: str = "control") -> DataFrame:
    """How many actors of each variant reach the goal at or after their first exposure.

    A row exposes its actor to the string at ``attribute``. Actors exposed to several variants are mixed and
    count only as such. Returns variant, actors, mixed, converted, rate, lift (over the control's rate) and
    z_score (of the difference, with the joint rate of both groups); null where a group or a divisor is missing.
    """
    parsed = raw.where(V.may_have_key(F.col("attributes"), attribute)).select("actor_id", "timestamp", V.parse(F.col("attributes")).alias("v"))
    exposed = parsed.select("actor_id", "timestamp", V.as_string(V.member(F.col("v"), attribute)).alias("variant"))
    exposed = exposed.where("variant is not null").groupBy("actor_id", "variant").agg(F.min("timestamp").alias("first"))
    actors = exposed.groupBy("actor_id").agg(F.count(F.lit(1)).alias("variants"), F.min("first").alias("first"))
    # The last time an actor reached the goal tells whether any came after the exposure.
    reached = raw.where(F.col("event_type") == goal).groupBy("actor_id").agg(F.max("timestamp").alias("reached"))
    alone = F.col("variants") == 1
    groups = (
        exposed.select("actor_id", "variant").join(actors, "actor_id").join(reached, "actor_id", "left")
        .groupBy("variant")
        .agg(
            F.count(F.when(alone, 1)).alias("actors"),
            F.count(F.when(~alone, 1)).alias("mixed"),
            F.count(F.when(alone & (F.col("reached") >= F.col("first")), 1)).alias("converted"),
        )
    )
    base = groups.where(F.col("variant") == control).select(F.col("actors").alias("n0"), F.col("converted").alias("c0"))  # one row
    rate = F.try_divide("converted", "actors")
    base_rate = F.try_divide("c0", "n0")
    joint = (F.col("converted") + F.col("c0")) / (F.col("actors") + F.col("n0"))
    spread = F.sqrt(joint * (1 - joint) * (F.try_divide(F.lit(1), "actors") + F.try_divide(F.lit(1), "n0")))
    compared = (F.col("variant") != control) & rate.isNotNull() & base_rate.isNotNull()
    return groups.join(F.broadcast(base), F.lit(True), "left").select(
        "variant", "actors", "mixed", "converted",
        rate.alias("rate"),
        F.when(compared, F.try_divide(rate, base_rate) - 1).alias("lift"),
        F.when(compared, F.try_divide(rate - base_rate, spread)).alias("z_score"),
    )


EXPERIMENT_RESULTS_SQL = """
WITH e AS (SELECT actor_id, attributes ->> '$.ab_variant' AS variant, min("timestamp") AS first FROM events_raw
           WHERE json_valid(attributes) AND json_type(attributes, '$.ab_variant') = 'VARCHAR' GROUP BY ALL),
a AS (SELECT actor_id, count(*) AS variants, min(first) AS first FROM e GROUP BY ALL),
g AS (SELECT variant, count(*) FILTER (WHERE variants = 1) AS actors, count(*) FILTER (WHERE variants > 1) AS mixed,
             count(*) FILTER (WHERE variants = 1 AND EXISTS (FROM events_raw p WHERE p.actor_id = a.actor_id
                              AND p.event_type = 'payment_completed' AND p."timestamp" >= a.first)) AS converted
      FROM e JOIN a USING (actor_id) GROUP BY variant),
r AS (SELECT g.*, converted / nullif(actors, 0) AS rate, c.n AS n0, c.c / nullif(c.n, 0) AS rate0,
             (converted + c.c) / nullif(actors + c.n, 0) AS p
      FROM g LEFT JOIN (SELECT actors AS n, converted AS c FROM g WHERE variant = 'control') c ON true)
SELECT variant, actors, mixed, converted, rate, CASE WHEN variant <> 'control' THEN rate / nullif(rate0, 0) - 1 END AS lift,
       CASE WHEN variant <> 'control' THEN (rate - rate0) / nullif(sqrt(p * (1 - p) * (1 / nullif(actors, 0) + 1 / nullif(n0, 0))), 0) END AS z_score
FROM r
"""
