"""Bulk request files as JSON lines: one object per request line, with its key and the body as sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard import schemas

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
LINES_PER_FILE = 500


def write_request_files(requests: DataFrame, path: str, lines_per_file: int = LINES_PER_FILE) -> None:
    """Append request lines to ``path`` as JSON lines, in request_key order within a file."""
    lines = requests.select([F.col(f.name).cast(f.dataType) for f in schemas.BULK_REQUESTS.fields])
    (
        lines.repartitionByRange("request_key")
        .sortWithinPartitions("request_key")
        .write.mode("append")
        .option("timestampFormat", TIME_FORMAT)
        .option("maxRecordsPerFile", lines_per_file)
        .json(path)
    )


def stream_request_files(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Request files as a stream of their lines, ``files_per_trigger`` files per micro-batch."""
    return (
        spark.readStream.schema(schemas.BULK_REQUESTS)
        .option("timestampFormat", TIME_FORMAT)
        .option("maxFilesPerTrigger", files_per_trigger)
        .json(path)
    )
