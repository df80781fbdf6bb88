"""Ordered scans that stay distributed when one partition key is very large."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_value_before(
    rows: DataFrame,
    group: str,
    order: str,
    value: str,
    out: str,
    bucket_size: int = 4096,
) -> DataFrame:
    """Add ``out``: ``value`` of the latest earlier row (by ``order``) of the same
    ``group`` whose ``value`` is not null; null when there is none.

    ``order`` is an integer column, unique within a group.  A window partitioned
    by ``group`` alone would put a whole group into one task, and one feed may
    hold a third of all rows.  Rows are therefore cut into buckets of
    ``bucket_size`` consecutive ``order`` values: the scan inside a bucket is a
    window over at most ``bucket_size`` rows, and the value carried in from
    earlier buckets comes from a window over one row per bucket.
    """
    with_bucket = rows.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_size)))
    inside = Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = with_bucket.withColumn(
        "_inside", F.last(F.col(value), ignorenulls=True).over(inside)
    )
    # Derived from the scanned rows, which are already clustered by bucket, so
    # the per-bucket summary needs no exchange of its own.
    per_bucket = scanned.groupBy(group, "_bucket").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias("_last")
    )
    across = Window.partitionBy(group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = per_bucket.select(
        group, "_bucket", F.last("_last", ignorenulls=True).over(across).alias("_prev")
    )
    return (
        scanned.join(carried, on=[group, "_bucket"], how="left")
        .withColumn(out, F.coalesce(F.col("_inside"), F.col("_prev")))
        .drop("_bucket", "_inside", "_prev")
    )
