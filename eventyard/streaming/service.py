"""The whole telemetry service as three chained streams over one folder of tables.

    request files -> intake -> event log -> loader -> raw table by day -> keeper -> daily rollup

Each stream reads the files the one before it wrote and keeps its own checkpoint. What a stopped stream
may have left half done is looked up before it is written again, so every event is stored and counted
once, wherever the stop came and however the input was cut into micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventyard.operators.bulk import MAX_EVENTS
from eventyard.plans.ingest import read_receipts
from eventyard.sources.tables import read_raw, read_rollup
from eventyard.streaming.intake import start_intake
from eventyard.streaming.worker import Worker, finish


@dataclass
class TelemetryService:
    """Runs over ``requests_path``; all tables and checkpoints live below ``root``."""

    spark: SparkSession
    requests_path: str
    root: str
    interval: str | None = None
    rollup_interval: str = "60 seconds"
    max_events: int = MAX_EVENTS
    files_per_trigger: int = 1

    def run(self) -> None:
        """Take in, load and count what is there; with ``interval``, go on until ``stop()``."""
        self.intake = start_intake(
            self.spark,
            self.requests_path,
            f"{self.root}/event_log",
            f"{self.root}/receipts",
            f"{self.root}/checkpoints/intake",
            max_events=self.max_events,
            files_per_trigger=self.files_per_trigger,
            interval=self.interval,
        )
        if self.interval is None:
            self.intake.awaitTermination()
        self.worker = Worker(
            self.spark,
            f"{self.root}/event_log",
            f"{self.root}/raw",
            f"{self.root}/dead_letters",
            f"{self.root}/rollup",
            f"{self.root}/checkpoints",
            interval=self.interval,
            rollup_interval=self.rollup_interval,
            flushes_path=f"{self.root}/flushes",
            sole_loader=True,
        )
        self.worker.run()

    def drain(self) -> None:
        """With ``interval``: wait until everything that has arrived so far is counted."""
        for query in (self.intake, self.worker.loader, self.worker.keeper):
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all streams, each after the micro-batch it is working on."""
        finish(getattr(self, "intake", None))
        if hasattr(self, "worker"):
            self.worker.stop()

    def rollup(self) -> DataFrame:
        return read_rollup(self.spark, f"{self.root}/rollup")

    def raw(self) -> DataFrame:
        return read_raw(self.spark, f"{self.root}/raw")

    def receipts(self) -> DataFrame:
        return read_receipts(self.spark, f"{self.root}/receipts")
