"""The six tumbling-window metrics over event time.

Each returns ``window_start, window_end, <key>, <count>, date`` and runs on a
batch or on a stream with a watermark on ``event_ts``.  Windows are half-open
and aligned to the epoch in UTC; ``date`` is the UTC date of the window start,
the partition column of every metric output.  Counts count a column, not rows,
so a group whose values are all null shows 0.  The aggregation plans as a
partial (map-side) count followed by a final count, so a hot key costs one
partial row per task, not one row per event.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.timefmt import floor_time, utc_date


def windowed_count(
    df: DataFrame,
    seconds: int,
    key: Column | str,
    key_name: str,
    counted: str,
    count_name: str,
    time_col: str = "event_ts",
) -> DataFrame:
    """Count non-null ``counted`` per (tumbling window of ``seconds``, key).

    On a stream the window is Spark's ``window`` so the watermark on
    ``time_col`` closes windows and evicts their state.  On a batch the window
    start is the time floored on epoch microseconds (the same windows), and the
    group of untimed rows is dropped with HAVING ``min(time) IS NOT NULL``:
    ``window`` would add a not-null filter that Catalyst pushes below the
    projections that parse the message, parsing each record several times.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    if df.isStreaming:
        grouped = df.filter(F.col(time_col).isNotNull()).groupBy(
            F.window(time_col, f"{seconds} seconds").alias("window"),
            key_col.alias(key_name),
        )
        agg = grouped.agg(F.count(counted).alias(count_name))
        start, end = F.col("window.start"), F.col("window.end")
    else:
        grouped = df.groupBy(
            floor_time(F.col(time_col), seconds).alias("window_start"),
            key_col.alias(key_name),
        )
        agg = grouped.agg(
            F.count(counted).alias(count_name), F.min(time_col).alias("_t")
        ).filter(F.col("_t").isNotNull())
        start = F.col("window_start")
        end = start + F.make_dt_interval(secs=F.lit(seconds))
    return agg.select(
        start.alias("window_start"),
        end.alias("window_end"),
        key_name,
        count_name,
        utc_date(start).alias("date"),
    )


HOUR = 3600
DAY = 86400


def events_by_repo_1h(events: DataFrame) -> DataFrame:
    """Events (non-null ids) per repository per hour."""
    return windowed_count(events, HOUR, "repo_name", "repo_name", "id", "events_count")


def types_1h(events: DataFrame) -> DataFrame:
    """Events (non-null ids) per event type per hour."""
    return windowed_count(events, HOUR, "type", "type", "id", "count")


def types_24h(events: DataFrame) -> DataFrame:
    """Events (non-null ids) per event type per UTC day."""
    return windowed_count(events, DAY, "type", "type", "id", "count")


def commits_1h(commits: DataFrame) -> DataFrame:
    """Non-null commit messages per repository per hour."""
    return windowed_count(commits, HOUR, "repo_name", "repo_name", "message", "commits")


def tz_24h(events: DataFrame) -> DataFrame:
    """Events per ``timezone`` per UTC day; events that carry no such column count under null."""
    timezone = F.col("timezone") if "timezone" in events.columns else F.lit(None).cast("string")
    return windowed_count(events, DAY, timezone, "timezone", "id", "count")


def sentiment_1h(labelled_commits: DataFrame) -> DataFrame:
    """Non-null commit messages per sentiment label per hour."""
    return windowed_count(
        labelled_commits, HOUR, "sentiment", "sentiment", "message", "count"
    )


EVENTS, COMMITS, LABELLED_COMMITS = "events", "commits", "labelled commits"


@dataclass(frozen=True)
class Metric:
    """A metric's name, its builder, the rows that it reads, and its columns."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    source: str
    key: str
    count: str

    @property
    def schema(self) -> T.StructType:
        """Columns of the metric's output table."""
        return T.StructType(
            [
                T.StructField("window_start", T.TimestampType()),
                T.StructField("window_end", T.TimestampType()),
                T.StructField(self.key, T.StringType()),
                T.StructField(self.count, T.LongType()),
                T.StructField("date", T.DateType()),
            ]
        )


METRICS = [
    Metric("events_by_repo_1h", events_by_repo_1h, EVENTS, "repo_name", "events_count"),
    Metric("types_1h", types_1h, EVENTS, "type", "count"),
    Metric("types_24h", types_24h, EVENTS, "type", "count"),
    Metric("commits_1h", commits_1h, COMMITS, "repo_name", "commits"),
    Metric("tz_24h", tz_24h, EVENTS, "timezone", "count"),
    Metric("sentiment_1h", sentiment_1h, LABELLED_COMMITS, "sentiment", "count"),
]


def as_metric_rows(metric: Metric, rows: DataFrame) -> DataFrame:
    """A metric's rows in the common long layout used for fan-out and backfill."""
    return rows.select(
        F.lit(metric.name).alias("metric"),
        "window_start",
        "window_end",
        F.col(metric.key).cast("string").alias("key"),
        F.col(metric.count).alias("count"),
        "date",
    )


def from_metric_rows(metric: Metric, rows: DataFrame) -> DataFrame:
    """One metric's rows of the long layout, under the column names of its own output."""
    return rows.filter(F.col("metric") == F.lit(metric.name)).select(
        "window_start",
        "window_end",
        F.col("key").alias(metric.key),
        F.col("count").alias(metric.count),
        "date",
    )


def all_metrics(events: DataFrame, commits: DataFrame, labelled_commits: DataFrame) -> DataFrame:
    """Union of the six metrics in the long layout (metric, window, key, count, date).

    Only the sentiment metric reads ``labelled_commits``, so no other one pays for the scoring.
    """
    sources = {EVENTS: events, COMMITS: commits, LABELLED_COMMITS: labelled_commits}
    parts = [as_metric_rows(m, m.build(sources[m.source])) for m in METRICS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def backfill_inputs(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events and commit rows of stored flat events, for recomputing metrics.

    Stored rows have no natural key (rows stored twice count twice), so each
    gets a unique row id before its commits are exploded.
    """
    events = archive.select("id", "type", "repo_name", "event_ts")
    keyed = archive.select("repo_name", "event_ts", "commits").withColumn(
        "_row", F.monotonically_increasing_id()
    )
    commits = keyed.select(
        "_row", "repo_name", "event_ts", F.posexplode("commits").alias("pos", "commit")
    ).select("_row", "pos", "repo_name", F.col("commit.message").alias("message"), "event_ts")
    return events, commits


def active_actors_1h(events: DataFrame) -> DataFrame:
    """Events (non-null ids) per actor login per hour, to find the most active developers."""
    return windowed_count(events, HOUR, "actor_login", "actor_login", "id", "events")


def fork_bursts_1h(events: DataFrame, min_forks: int = 3) -> DataFrame:
    """Repository-hours with at least ``min_forks`` fork events: mass forking worth a look."""
    forks = events.filter(F.col("type") == F.lit("ForkEvent"))
    hourly = windowed_count(forks, HOUR, "repo_name", "repo_name", "id", "forks")
    return hourly.filter(F.col("repo_name").isNotNull() & (F.col("forks") >= F.lit(min_forks)))


def language_trends_24h(events: DataFrame, languages: DataFrame) -> DataFrame:
    """Events (non-null ids) per repository language per UTC day, to show which ones are trending.

    A repository without a known language counts under null.  Events are counted per repository
    before the languages are joined, so a hot repository is one row per day in the join.
    """
    return _per_language(windowed_count(events, DAY, "repo_name", "repo_name", "id", "count"), languages)


def language_trends_of_hours(hourly: DataFrame, languages: DataFrame) -> DataFrame:
    """:func:`language_trends_24h` from stored windows of :func:`events_by_repo_1h`."""
    start = floor_time(F.col("window_start"), DAY)
    daily = hourly.groupBy(start.alias("window_start"), "repo_name").agg(F.sum("events_count").alias("count"))
    end = F.timestamp_micros(F.unix_micros("window_start") + DAY * 1_000_000)
    return _per_language(daily.withColumns({"window_end": end, "date": utc_date(F.col("window_start"))}), languages)


def _per_language(daily: DataFrame, languages: DataFrame) -> DataFrame:
    known = languages.groupBy("repo_name").agg(F.max("language").alias("language"))
    return (
        daily.join(known, "repo_name", "left")
        .groupBy("window_start", "window_end", "language", "date")
        .agg(F.sum("count").alias("count"))
        .select("window_start", "window_end", "language", "count", "date")
    )
