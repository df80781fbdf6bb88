"""Sinks: date-partitioned Parquet tables, per-topic record folders, dead letters."""
