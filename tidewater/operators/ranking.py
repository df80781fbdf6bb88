"""Per-hour rankings of repositories: exact top-k and a sketch-based approximation."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.timefmt import floor_time


def top_repos_per_hour(hourly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` repositories with most events in each finished hourly window.

    Input: rows of ``events_by_repo_1h``.  Ties are broken by name in binary
    order.  ``row_number() <= k`` over a window partitioned by hour is planned
    with a partial group limit before the shuffle, so each task forwards at
    most ``k`` rows per hour.
    """
    order = Window.partitionBy("window_start").orderBy(
        F.desc("events_count"), F.asc("repo_name")
    )
    ranked = hourly.filter(F.col("repo_name").isNotNull()).withColumn(
        "rank", F.row_number().over(order)
    )
    return ranked.filter(F.col("rank") <= k).select(
        "window_start", "window_end", "repo_name", "events_count", "rank"
    )


def _reduce(counts: pd.DataFrame, counters: int) -> pd.DataFrame:
    """Misra-Gries reduction per window: subtract the (counters+1)-th largest
    weight of the window from all its weights and keep the positive ones."""
    counts = counts.sort_values(["w", "weight"], ascending=[True, False])
    counts["_rn"] = counts.groupby("w").cumcount()
    cut = counts[counts["_rn"] == counters].set_index("w")["weight"]
    counts["weight"] = counts["weight"] - counts["w"].map(cut).fillna(0).astype("int64")
    return counts[(counts["_rn"] < counters) & (counts["weight"] > 0)].drop(columns="_rn")


def _partition_summaries(counters: int, flush_at: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = pd.DataFrame({"w": pd.Series(dtype="int64"), "r": pd.Series(dtype="object"),
                            "weight": pd.Series(dtype="int64")})
        for b in batches:
            b = b.dropna(subset=["w", "r"])
            if b.empty:
                continue
            part = b.groupby(["w", "r"], sort=False).size().rename("weight").reset_index()
            acc = pd.concat([acc, part]).groupby(["w", "r"], sort=False)["weight"].sum().reset_index()
            if len(acc) > flush_at:
                acc = _reduce(acc, counters)
        if not acc.empty:
            yield _reduce(acc, counters)

    return summarise


def approx_top_repos_per_hour(
    events: DataFrame, k: int = 10, counters: int = 999, flush_at: int = 200_000
) -> DataFrame:
    """Approximate top-``k`` repositories per hour from mergeable frequency summaries.

    Each task keeps a Misra-Gries summary of at most ``counters`` repositories
    per hour (compacting whenever it holds more than ``flush_at`` entries), so
    per-repository counts are never shuffled: only the summaries are, and they
    are merged by summing and reducing again.  Estimates never exceed the true
    count and fall short of it by at most N / (counters + 1) for an hour of N
    events, so with 999 counters every repository whose count beats the exact
    tenth-largest by more than 0.002 N is returned, each within 0.001 N.  Ranks
    up to 1000 are also as many as Spark cuts per task before it shuffles an hour
    to be ranked (``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    keyed = events.select(
        F.when(F.col("id").isNotNull(), F.unix_micros(floor_time(F.col("event_ts"), 3600))).alias("w"),
        F.col("repo_name").alias("r"),
    )
    summaries = keyed.mapInPandas(
        _partition_summaries(counters, flush_at), "w bigint, r string, weight bigint"
    )
    merged = summaries.groupBy("w", "r").agg(F.sum("weight").alias("weight"))
    order = Window.partitionBy("w").orderBy(F.desc("weight"), F.asc("r"))
    ranked = merged.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") <= counters + 1)
    cut = F.max(F.when(F.col("_rn") == counters + 1, F.col("weight"))).over(Window.partitionBy("w"))
    est = ranked.withColumn("est", F.col("weight") - F.coalesce(cut, F.lit(0)))
    top = est.filter((F.col("_rn") <= k) & (F.col("est") > 0))
    start = F.timestamp_micros(F.col("w"))
    return top.select(
        start.alias("window_start"),
        (start + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.col("r").alias("repo_name"),
        F.col("est").cast("bigint").alias("est"),
        F.col("_rn").cast("int").alias("rank"),
    )
