"""Erase actors on request: their events leave request files, event log, raw table and dead letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.functions import text as T
from eventyard.functions import variants as V
from eventyard.functions.ordering import spread
from eventyard.session import written
from eventyard.sources.tables import read_raw, rewrite_days


def _erased_body(body: Column, is_listed) -> tuple[Column, Column]:
    """(body without the listed actors' events, ids of the events left out); the rest stays equal as JSON."""
    parsed = V.parse(body)
    members = F.when(V.kind(parsed).startswith("OBJECT"), F.try_variant_get(parsed, "$", "map<string,variant>"))
    events = V.array_elements(parsed, "events")
    actor = lambda e: T.strip_ws(V.as_string(V.member(e, "actor_id")))
    gone = F.filter(F.transform(events, actor), is_listed)
    stay = F.filter(events, lambda e: ~F.coalesce(is_listed(actor(e)), F.lit(False)))
    others = F.map_filter(members, lambda k, _: k != "events")
    rest = F.map_concat(others, F.create_map(F.lit("events"), F.parse_json(F.to_json(stay))))
    return F.to_json(rest), F.when(members.isNotNull(), gone)


def forget_actors(
    spark: SparkSession, actor_ids: list[str], requests: DataFrame, log: DataFrame, dead: DataFrame, raw_path: str, out: str
) -> DataFrame:
    """Write ``requests``, ``log`` and ``dead`` below ``out`` without the events of the listed actors, and rewrite
    the days of the raw table at ``raw_path`` that hold some.

    An event belongs to a listed actor if its stripped actor id equals the listed one. Request lines stay, even
    with no event left; bodies that hold nothing to remove stay as they are. Removed events are only counted,
    never kept. Returns table_name, actor_id (as listed) and removed for every table and actor.
    """
    listed = sorted(set(actor_ids))
    is_listed = lambda actor: actor.isin(listed)
    actor = T.strip_ws(F.col("actor_id"))
    theirs = F.coalesce(is_listed(actor), F.lit(False))
    count = lambda rows, name: rows.groupBy("actor_id").agg(F.count(F.lit(1)).alias("removed")).withColumn("table_name", F.lit(name))
    found = []
    for name, table in (("event_log", log), ("dead_letters", dead)):
        found.append(written(count(table.where(theirs).select(actor.alias("actor_id")), name)))
        table.where(~theirs).write.mode("overwrite").parquet(f"{out}/{name}")

    body, gone = _erased_body(F.col("body"), is_listed)
    # Only bodies that can hold a listed id are parsed: it is spelled out or escaped in them.
    possible = F.col("body").contains("\\")
    for a in listed:
        possible = possible | F.col("body").contains(a)
    lines = spread(requests).withColumn("_gone", F.when(possible, gone))
    found.append(written(count(lines.select(F.explode("_gone").alias("actor_id")), "bulk_requests")))
    lines.withColumn("body", F.when(F.size("_gone") > 0, body).otherwise(F.col("body"))).drop("_gone").write.mode("overwrite").parquet(
        f"{out}/bulk_requests"
    )

    raw = read_raw(spark, raw_path, all_days=True)
    per_day = written(raw.where(theirs).groupBy("day", actor.alias("actor_id")).agg(F.count(F.lit(1)).alias("removed")))
    found.append(per_day.groupBy("actor_id").agg(F.sum("removed").alias("removed")).withColumn("table_name", F.lit("events_raw")))
    days = [r["day"] for r in per_day.select("day").distinct().collect()]
    if days:
        rewrite_days(spark, raw_path, days, lambda rows: rows.where(~theirs))
    names = spark.createDataFrame([(t, a) for t in ("bulk_requests", "event_log", "events_raw", "dead_letters") for a in listed], "table_name STRING, actor_id STRING")
    total = found[0]
    for part in found[1:]:
        total = total.unionByName(part)
    return names.join(total, ["table_name", "actor_id"], "left").select(
        "table_name", "actor_id", F.coalesce("removed", F.lit(0)).cast("long").alias("removed")
    )
