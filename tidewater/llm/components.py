"""Connected components of a graph whose edges only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import run_folder


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (the least node it is linked with) for all nodes of edges ``a, b``.

    Alternates two steps until nothing changes: every node hands its larger, then its smaller
    neighbours on to its least one.  The number of rounds grows with the logarithm of the longest
    path, edges never become more, and each round is written to the checkpoint folder, so a lost
    executor costs one round.  A node with very many neighbours is a skewed join key, which Spark
    splits.
    """
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    now = _stored(edges.where("a <> b").select(*pair).distinct(), "components")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _stored(large.where("a <> b").distinct(), "components")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(joined.select("a", F.col("m").alias("b")))
        now = _stored(small.where("a <> b").distinct(), "components")
