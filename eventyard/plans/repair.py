"""Undo double loads: raw rows of messages that were stored more than once, and what they added to the rollup.

The repair is planned before it is carried out. The rows to remove and the counts to store are written
first; then the rollup takes the planned counts, the raw days are rewritten without the rows, and the plan
is marked as done. A run that finds an unfinished plan carries it out again, which changes nothing that was
already changed, before it looks for further double loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard import schemas
from eventyard.operators import rollup as R
from eventyard.plans.loader import exists, line_of
from eventyard.session import written
from eventyard.sources.tables import read_raw, read_rollup, rewrite_days, write_rollup

KEY = schemas.ROLLUP_KEY


def double_loads(raw: DataFrame) -> DataFrame:
    """Raw rows whose message an earlier row (by id) already holds; rows without a message id never count."""
    loaded = raw.where(F.col("message_id").isNotNull())
    first = loaded.groupBy("message_id").agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_loads")).where("_loads > 1")
    # Few messages are loaded more than once. Written first, they are known to be few, and the rows need no shuffle.
    return loaded.join(written(first), "message_id").where(F.col("id") > F.col("_first")).drop("_first", "_loads")


def corrections(removed: DataFrame, rollup: DataFrame) -> DataFrame:
    """Per rollup key of the removed rows: removed, stored_count, counted (those the stored count includes:
    they had arrived when it was last brought up to date) and new_count."""
    upto = F.coalesce("applied_through", "updated_at").alias("_upto")
    stored = rollup.select(*KEY, F.col("count").alias("stored_count"), upto)
    # Few columns meet the rollup, and rows are counted per arrival time before that.
    arrivals = removed.groupBy(*KEY, "ingested_at").agg(F.count(F.lit(1)).alias("n"))
    return (
        arrivals.join(stored, KEY, "left")
        .groupBy(*KEY)
        .agg(
            F.sum("n").alias("removed"),
            F.max("stored_count").alias("stored_count"),
            F.coalesce(F.sum(F.when(F.col("ingested_at") <= F.col("_upto"), F.col("n"))), F.lit(0)).alias("counted"),
        )
        .withColumn("new_count", F.when(F.col("stored_count").isNotNull(), F.greatest(F.col("stored_count") - F.col("counted"), F.lit(0))))
    )


def _correct_rollup(spark: SparkSession, rollup_path: str, planned: DataFrame) -> None:
    """Store the planned counts; only the days they belong to are written."""
    changes = planned.where("counted > 0").select(*KEY, "new_count")
    if changes.isEmpty():
        return
    rollup = R.touched(read_rollup(spark, rollup_path), R.days_of(changes)).join(changes, KEY, "left")
    # The dates of a row stay: its count still covers the arrivals up to then.
    write_rollup(rollup.withColumn("count", F.coalesce("new_count", "count")), rollup_path, touched_only=True)


def _rewrite_days(spark: SparkSession, raw_path: str, removed: DataFrame) -> None:
    """Write the raw days that lose rows again, without these rows."""
    days = [r["day"] for r in removed.select("day").distinct().collect()]
    rewrite_days(spark, raw_path, days, lambda rows: rows.join(removed.select("id"), "id", "left_anti"))


def double_load_repair(spark: SparkSession, raw_path: str, rollup_path: str, repair_path: str) -> DataFrame:
    """Remove double loads from the raw table at ``raw_path`` and take them out of the stored rollup.

    ``repair_path`` keeps the removed rows (``removed``), the plans and which of them are done. Returns the
    new plan: one row per key of the rows removed by this run, so a second run returns none.
    """

    def numbers(name: str) -> set[int]:
        path = f"{repair_path}/{name}"
        if not exists(spark, path):
            return set()
        return {r["repair"] for r in spark.read.schema("repair INT").parquet(path).distinct().collect()}

    planned, done = numbers("plans"), numbers("done")

    def carry_out(number: int) -> DataFrame:
        plan = spark.read.parquet(f"{repair_path}/plans").where(F.col("repair") == number).drop("repair")
        removed = spark.read.parquet(f"{repair_path}/removed").where(F.col("repair") == number)
        _correct_rollup(spark, rollup_path, plan)
        _rewrite_days(spark, raw_path, removed)
        line_of(spark, "repair INT", number).write.mode("append").parquet(f"{repair_path}/done")
        return plan

    for number in sorted(planned - done):
        carry_out(number)
    number = max(planned, default=0) + 1
    found = double_loads(read_raw(spark, raw_path, all_days=True)).withColumn("repair", F.lit(number))
    write = lambda df, name: df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("repair").parquet(
        f"{repair_path}/{name}"
    )
    found = written(found)
    plan = written(corrections(found, read_rollup(spark, rollup_path)))
    if plan.isEmpty():
        return plan
    write(found, "removed")
    write(plan.withColumn("repair", F.lit(number)), "plans")
    return carry_out(number)
