"""Merge rows into a stored table in which each key stands once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import run_folder
from tidewater.sinks.files import stored_rows


def first_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """For each ``key``, the row that comes first by ``order``; copies are combined before the shuffle."""
    whole = F.struct(*rows.columns)
    return rows.groupBy(F.col(key).alias("_key")).agg(F.min_by(whole, F.struct(*order)).alias("_row")).select("_row.*")


def _in_partitions(column: str, values: list) -> Column:
    """Rows of the given partitions, as a filter that prunes all others."""
    known = [v for v in values if v is not None]
    found = F.col(column).isin(known)
    return found | F.col(column).isNull() if len(known) < len(values) else found


def merge_first(rows: DataFrame, table: str, schema: T.StructType, key: str, order: Sequence[str], partition: str) -> int:
    """Merge ``rows`` into ``table``, which keeps for each ``key`` the row that is first by ``order``.

    The result does not depend on how rows are divided into merges or in which order these come: a
    row that is merged late replaces a stored one if it is before it.  Merging rows again changes
    nothing and writes nothing, so a merge that failed is mended by running it again.

    Only partitions that gain or lose a row are written anew, each in one step; of the others only the
    key and order columns are read.  ``order`` must tell any two different rows of a key apart.
    Returns how many partitions were written.
    """
    spark = rows.sparkSession
    names = [f.name for f in schema.fields]
    new = _kept(first_per_key(rows.select(*names), key, order), "merge-new")
    stored = stored_rows(spark, table, schema)
    if stored is None:
        stored = spark.createDataFrame([], schema)
    facts = [key, F.struct(*order).alias("_order"), partition]
    met = stored.select(*facts).join(new.select(key), key, "left_semi")
    best = met.groupBy(key).agg(
        F.min("_order").alias("_first"), F.count("*").alias("_rows"), F.collect_set(partition).alias("_in"),
        F.bool_or(F.col(partition).isNull()).alias("_in_null"),
    )
    joined = new.join(best, key, "left")
    earlier = F.col("_first").isNull() | (F.struct(*order) < F.col("_first"))
    # A merge cut short may have left a row in its old partition beside the one that replaced it.
    unfinished = (F.col("_rows") > 1) & (F.struct(*order) == F.col("_first"))
    changed = _kept(joined.where(earlier | unfinished), "merge-changed")
    touched = {r[0] for r in changed.select(partition).distinct().collect()}
    touched |= {r[0] for r in changed.select(F.explode("_in")).distinct().collect()}
    if not changed.where("_in_null").isEmpty():
        touched.add(None)
    if not touched:
        return 0
    here = stored.where(_in_partitions(partition, list(touched))).select(*names)
    merged = _kept(here.join(changed.select(key), key, "left_anti").select(*names).unionAll(changed.select(*names)), "merge-result")
    # What moves to another partition is written there first, so a merge cut short loses no key.
    merged.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition
    ).parquet(table)
    left = {r[0] for r in merged.select(partition).distinct().collect()}
    for value in touched - left:
        none = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != partition]))
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        none.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{table}/{partition}={folder}")
    return len(touched)


def _kept(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return _read(df.sparkSession, path, df.schema)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
