"""eventyard: telemetry event analytics on Apache Spark.

Bulk JSON requests are validated and appended to an event log, a loader moves log messages
into a day-partitioned raw table (dead-lettering what cannot load), and a daily count rollup is
kept from the raw rows through late arrivals, retries and backfills. On those tables the library
answers summary, top-N, trend, paging and recent-event queries and runs retention and
pipeline-health jobs. Every operator is a function from DataFrames to a DataFrame; jobs that
write take their target paths as arguments.
"""

__version__ = "0.1.0"
