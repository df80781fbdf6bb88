"""Report summaries over the stored event table.

Every summary is an aggregation with a partial (map-side) step; the ranking
and share windows run on the aggregated rows (one per type or repository),
never on the events.  A missing column gives an empty or zero summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.timefmt import floor_time, utc_minute_text
from tidewater.operators import sentiment as SE


def _empty(df: DataFrame, ddl: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], ddl)


def table_profile(df: DataFrame) -> DataFrame:
    """One row: the row count and the column names in table order."""
    return df.agg(F.count("*").alias("rows")).select(
        "rows", F.array(*[F.lit(c) for c in df.columns]).alias("columns")
    )


def _ranked_counts(df: DataFrame, key: str, count_name: str) -> DataFrame:
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(count_name))
    order = Window.orderBy(F.desc(count_name), F.asc(key))
    return counts.withColumn("rank", F.row_number().over(order))


def type_distribution(df: DataFrame) -> DataFrame:
    """Rows per non-null type, largest first, with share and rank (ties by type)."""
    if "type" not in df.columns:
        return _empty(df, "type string, count bigint, share double, rank int")
    ranked = _ranked_counts(df, "type", "count")
    total = F.sum("count").over(Window.partitionBy())
    return ranked.select("type", "count", (F.col("count") / total).alias("share"), "rank")


def commit_total(df: DataFrame) -> DataFrame:
    """One row: the number of commit elements over all rows (null arrays count 0)."""
    if "commits" not in df.columns:
        return df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("commits"))
    return df.agg(
        F.coalesce(F.sum(F.array_size("commits")), F.lit(0)).cast("bigint").alias("commits")
    )


def events_per_minute(df: DataFrame) -> DataFrame:
    """Rows per minute of event time (UTC); untimed rows are left out."""
    if "event_ts" not in df.columns:
        return _empty(df, "minute timestamp, count bigint")
    return (
        df.filter(F.col("event_ts").isNotNull())
        .groupBy(floor_time(F.col("event_ts"), 60).alias("minute"))
        .agg(F.count("*").alias("count"))
    )


def top_repos(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` non-null repositories with most rows; ties by name (binary order)."""
    if "repo_name" not in df.columns:
        return _empty(df, "repo_name string, events bigint, rank int")
    counts = df.filter(F.col("repo_name").isNotNull()).groupBy("repo_name").agg(
        F.count("*").alias("events")
    )
    top = counts.orderBy(F.desc("events"), F.asc("repo_name")).limit(k)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("events"), F.asc("repo_name")))
    )


def archive_commits(df: DataFrame) -> DataFrame:
    """One row per commit element of stored rows, with a unique row key."""
    keyed = SE.with_row_key(df.select("commits"))
    return keyed.select(
        "_row", F.posexplode("commits").alias("pos", "commit")
    ).select("_row", "pos", F.col("commit.message").alias("message"))


def sentiment_distribution(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Commit rows per sentiment label, largest first, with rank (ties by label)."""
    if "commits" not in df.columns:
        return _empty(df, "sentiment string, count bigint, rank int")
    labelled = SE.labelled_commits(archive_commits(df), lexicon, ["_row", "pos"])
    return _ranked_counts(labelled, "sentiment", "count")


def report_tables(df: DataFrame, k: int = 10) -> DataFrame:
    """All report data as (section, key, value) rows.

    Sections: rows, column, top_repos, event_types, commits_count, sentiment
    (rows per label) and events_per_minute (minutes as ``yyyy-MM-dd HH:mm`` UTC).  A section whose
    column is missing gives no rows; commits_count then gives 0.
    """
    parts = [
        df.agg(F.count("*").alias("value")).select(
            F.lit("rows").alias("section"), F.lit(None).cast("string").alias("key"), "value"
        ),
        df.sparkSession.range(1).select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit("column").alias("section"),
                            F.lit(c).alias("key"),
                            F.lit(i + 1).cast("bigint").alias("value"),
                        )
                        for i, c in enumerate(df.columns)
                    ]
                )
            )
        ),
        commit_total(df).select(
            F.lit("commits_count").alias("section"),
            F.lit(None).cast("string").alias("key"),
            F.col("commits").alias("value"),
        ),
    ]
    if "repo_name" in df.columns:
        parts.append(
            top_repos(df, k).select(
                F.lit("top_repos").alias("section"), F.col("repo_name").alias("key"),
                F.col("events").alias("value"),
            )
        )
    if "type" in df.columns:
        parts.append(
            type_distribution(df).select(
                F.lit("event_types").alias("section"), F.col("type").alias("key"),
                F.col("count").alias("value"),
            )
        )
    if "sentiment" in df.columns:
        labels = df.filter(F.col("sentiment").isNotNull()).groupBy(F.col("sentiment").alias("key"))
        parts.append(labels.agg(F.count("*").alias("value")).select(F.lit("sentiment").alias("section"), "key", "value"))
    if "event_ts" in df.columns:
        parts.append(
            events_per_minute(df).select(
                F.lit("events_per_minute").alias("section"),
                utc_minute_text(F.col("minute")).alias("key"),
                F.col("count").alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
