"""Stored Parquet tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored Parquet table by name."""
    return spark.read.parquet(table_path(folder, name))


def parquet_scan(
    spark: SparkSession,
    path: str,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
) -> DataFrame:
    """Load a stored event table, optionally only an inclusive date range.

    The range is a plain filter on ``date``: on a date-partitioned folder
    Catalyst prunes partitions, on a single file it becomes a pushed
    Parquet row-group filter.  Null dates never satisfy a range.
    """
    df = spark.read.parquet(path)
    if date_from is not None:
        df = df.filter(F.col("date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        df = df.filter(F.col("date") <= F.lit(date_to).cast("date"))
    return df


def is_folder(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a folder in whatever file system it names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(found).isDirectory()
