"""Session settings the library relies on, and where jobs keep their working tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC days, last-wins duplicate JSON keys (as Python's parser does),
# micro-second Parquet timestamps (so time statistics can skip row groups), adaptive execution, and
# batches of few rows for Python workers, since a row can hold a long text.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators assume. Safe to call repeatedly."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep staged tables and streaming checkpoints below it. A local session without the
    setting (tests, notebooks) gets a fresh temporary folder; a cluster must set it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        configured = tempfile.mkdtemp(prefix="eventyard-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, below the shared root."""
    return f"{shared_root(spark)}/eventyard/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as a working table below the shared root and read back.

    Cuts the lineage as ``checkpoint()`` does, but computes the rows only once and lets readers skip columns.
    """
    path = run_dir(df.sparkSession, "work")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
