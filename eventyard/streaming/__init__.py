"""Structured Streaming jobs: the log loader, the rollup keeper, stream deduplication, the worker."""
