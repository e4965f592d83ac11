"""The loader service: load the log, keep the rollup current and check day coverage, until stopped.

Two streaming queries share the session: the log loader writes the raw table, and the rollup
keeper reads the raw table's new files as a stream. A coverage report of the expected days is
computed after each run. With ``interval`` the queries run until ``stop()``; without it they
drain what is available and the call returns. A micro-batch takes all that waits in the log, up to a
million messages, so the time to catch up follows the messages, not their segments.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventyard.operators.monitoring import partition_coverage
from eventyard.plans.restart import restart_loader
from eventyard.sources.event_log import read_log
from eventyard.sources.tables import read_raw
from eventyard.streaming.loader import start_loader
from eventyard.streaming.rollup import start_rollup_stream, stream_raw


def finish(query) -> None:
    """Stop a streaming query once it has committed the micro-batch it is working on."""
    if query is not None and query.isActive:
        while query.status["isTriggerActive"] and query.isActive:
            time.sleep(0.1)
        query.stop()


# Log segments that one micro-batch takes at most: a million messages, if each segment is full.
SEGMENTS_AT_ONCE = 2000


@dataclass
class Worker:
    spark: SparkSession
    log_path: str
    raw_path: str
    dead_path: str
    rollup_path: str
    checkpoint_root: str
    interval: str | None = None
    rollup_interval: str = "60 seconds"
    start_watermark: object = None
    flushes_path: str | None = None
    sole_loader: bool = False
    pending: DataFrame | None = None
    acks_path: str | None = None
    files_per_trigger: int = SEGMENTS_AT_ONCE

    def run(self) -> None:
        """Settle ``pending`` messages if given, then drain (or, with ``interval``, start) the loader and the
        rollup keeper.

        The loader takes a load number in the raw table first, so even a new table has its folder when
        the keeper starts.
        """
        if self.pending is not None:
            self.settle_pending()
        self.loader = start_loader(
            self.spark,
            self.log_path,
            self.raw_path,
            self.dead_path,
            f"{self.checkpoint_root}/loader",
            files_per_trigger=self.files_per_trigger,
            interval=self.interval,
            loaded_elsewhere=not self.sole_loader,
            flushes_path=self.flushes_path,
        )
        if self.interval is None:
            self.loader.awaitTermination()
        self.keeper = start_rollup_stream(
            self.spark,
            stream_raw(self.spark, self.raw_path),
            self.rollup_path,
            f"{self.checkpoint_root}/rollup",
            start_watermark=self.start_watermark,
            interval=self.rollup_interval if self.interval else None,
        )
        if self.interval is None:
            self.keeper.awaitTermination()

    def settle_pending(self) -> None:
        """Load or set aside the messages that the last run received but did not acknowledge."""
        waiting = self.pending.select("message_id").distinct()
        restart_loader(
            self.spark,
            read_log(self.spark, self.log_path).join(waiting, "message_id", "left_semi"),
            self.pending,
            self.raw_path,
            self.dead_path,
            self.acks_path or f"{self.checkpoint_root}/acks",
            self.flushes_path or f"{self.checkpoint_root}/flushes",
        )

    def stop(self) -> None:
        """Stop both queries after the micro-batch they are working on."""
        finish(getattr(self, "loader", None))
        finish(getattr(self, "keeper", None))

    def coverage(self, as_of, lookahead: int = 7) -> DataFrame:
        return partition_coverage(read_raw(self.spark, self.raw_path), as_of, lookahead)
