"""Jobs: each reads the stored tables of one folder and returns a DataFrame.

A job takes ``(spark, tables_dir)``; ``tables_dir`` holds one Parquet table per
name (``event_messages.parquet``, ``feed_pages.parquet`` and so on).  Batch jobs
are in :mod:`tidewater.plans.batch`, jobs that run Structured Streaming
queries and return what those wrote are in :mod:`tidewater.plans.streams`.
"""
