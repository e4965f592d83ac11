"""Readers and writers for the library's tables: Parquet files with explicit schemas."""
