"""Start, run and finish the streaming queries of the pipeline.

Layout of one deployment (every path is an argument):

* the topic stream is parsed once into the **event table** (date-partitioned
  Parquet, exactly-once file sink);
* the six windowed metrics, the **commit table** and the **span table** each
  run as their own query over the event table, with their own checkpoint;
  only ``sentiment_1h`` reads the commit table.

Windowed metrics run in append mode with a watermark on ``event_ts``: a window
is written once, after it closes, and rows arriving later than the allowance
are dropped and counted in the query progress.  For a bounded replay,
:func:`flush_open_windows` writes the windows still open at the end of input
from the aggregation state, which Spark exposes through its state-store reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tidewater import schemas
from tidewater.functions.timefmt import utc_date
from tidewater.operators import events as E
from tidewater.operators import metrics as M
from tidewater.operators import sentiment as SE
from tidewater.operators import tracing as TR
from tidewater.sinks.files import start_table_stream, stored_rows, write_batch_once, write_batch_partition

DEFAULT_ALLOWANCE = "10 minutes"
DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
ONCE = {"availableNow": True}

EVENT_TABLE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("actor_login", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("commits", T.ArrayType(schemas.COMMIT)),
        T.StructField("created_at", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("headers", T.ArrayType(schemas.HEADER)),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("date", T.DateType()),
    ]
)

COMMIT_TABLE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("sha", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)


#: Commit table as stored: with the micro-batch that each row came in.
STORED_COMMITS = T.StructType([*COMMIT_TABLE.fields, T.StructField("batch", T.LongType())])
#: Stored events per language and day.
LANGUAGE_TRENDS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("language", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)
#: Batch number of the windows that the end of input closed.
END_OF_INPUT = -1
#: Most files of a stored table that one micro-batch takes.
FILES_PER_BATCH = 1000
#: State partitions of a query for its whole life; more for metrics with many keys.
STATE_PARTITIONS = 16


@contextmanager
def state_partitions(spark: SparkSession, partitions: int = STATE_PARTITIONS) -> Iterator[None]:
    """Start streaming queries with ``partitions`` state (shuffle) partitions.

    A stream fixes its number of state partitions in its checkpoint when it
    first starts, copying the session setting; queries started inside this
    block use ``partitions`` and the session setting is restored on exit, so
    later queries are not affected.  Start only queries that keep state in it:
    the work that others do in their micro-batches would be held to as many tasks.
    """
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries that are started inside this block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stream the rows a file sink has committed to ``path``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(path)


def start_event_table(
    records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Parse topic records once into the flat, date-partitioned event table."""
    rows = E.event_rows(records)
    return start_table_stream(rows, table, checkpoint, "date", trigger or DEFAULT_TRIGGER, "event_table")


def start_commit_table(
    events: DataFrame,
    lexicon: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    scorer: SE.Scorer = SE.score_rows,
) -> StreamingQuery:
    """Store one sentiment-labelled row per commit, partitioned by date.

    Each micro-batch of stored events is scored as a static table, so no commit waits for a
    watermark or is dropped by one, however late its record came.  The rows of a batch appear at once,
    and a batch that is run again adds nothing, so streams may read the table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = SE.labelled_commits(E.explode_commits(batch).drop("author_name"), lexicon, scorer=scorer)
        labelled = rows.select(
            *SE.COMMIT_KEY, "repo_name", "sha", "message", "event_ts", "sentiment",
            utc_date(F.col("event_ts")).alias("date"),
        )
        write_batch_once(labelled, table, batch_id, ("date",))

    return (
        events.writeStream.foreachBatch(write)
        .queryName("commit_table")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def start_span_table(
    events: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write one processing span per record, partitioned by event date."""
    spans = TR.trace_spans(events).withColumn("date", utc_date(F.col("event_ts")))
    return start_table_stream(spans, table, checkpoint, "date", trigger or DEFAULT_TRIGGER, "trace_spans")


def start_metric(
    source: DataFrame,
    metric: M.Metric,
    output: str,
    checkpoint: str,
    allowance: str = DEFAULT_ALLOWANCE,
    trigger: dict | None = None,
    partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Append a metric's finished windows to its folder, by date and micro-batch.

    ``source`` is the event table, also for a metric of commits, or the commit table for one of
    labelled commits.  The query keeps its state in ``partitions`` partitions.  A micro-batch that is run again after a failure replaces its own partitions, so each window
    is stored once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, output, batch_id, ("date",))

    timed = source.withWatermark("event_ts", allowance)
    if metric.source == M.COMMITS:
        timed = E.explode_commits(timed)
    writer = (
        metric.build(timed)
        .writeStream.foreachBatch(write)
        .outputMode("append")
        .queryName(metric.name)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    with state_partitions(source.sparkSession, partitions):
        return writer.start()


def read_metric(spark: SparkSession, metric: M.Metric, output: str) -> DataFrame:
    """The stored windows of a metric, whether a stream, its flush or a backfill wrote them."""
    return spark.read.schema(metric.schema).parquet(output).select(*metric.schema.names)


def flush_open_windows(spark: SparkSession, metric: M.Metric, checkpoint: str, output: str) -> None:
    """Write the windows still open in a metric query's state.

    Only for a bounded input that has been fully processed (for example an
    available-now replay): the end of input closes every window.  They go to
    partitions of their own beside those of the micro-batches, which a second
    flush replaces.
    """
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except Exception as exc:  # an input without records leaves no state
        if "COMMITTED_BATCH_UNAVAILABLE" not in str(exc):
            raise
        # Writing no rows makes the folder, so that the empty metric can be read.
        write_batch_partition(spark.createDataFrame([], metric.schema), output, END_OF_INPUT, ("date",))
        return
    start = F.col("key.window.start")
    key_fields = state.schema["key"].dataType.fieldNames()
    # A constant grouping key (tz_24h's null timezone) is not kept in the state.
    key = (
        F.col(f"key.{metric.key}")
        if metric.key in key_fields
        else F.lit(None).cast("string")
    )
    rows = state.select(
        start.alias("window_start"),
        F.col("key.window.end").alias("window_end"),
        key.alias(metric.key),
        F.col("value.count").alias(metric.count),
        utc_date(start).alias("date"),
    )
    write_batch_partition(rows, output, END_OF_INPUT, ("date",))


def store_language_trends(hourly: DataFrame, languages: DataFrame, table: str) -> None:
    """Store events per language and day, by date, from finished hourly windows per repository.

    The days that ``hourly`` holds are replaced and all others stay, so a day may be stored again once
    more of its hours are finished, or after a failure.  Pass whole days.
    """
    M.language_trends_of_hours(hourly, languages).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("date").parquet(table)


def seconds_for_all(events: DataFrame) -> int:
    """The lateness allowance that admits each of ``events``, in whatever order they come."""
    first, last = F.unix_seconds(F.min("event_ts")), F.unix_seconds(F.max("event_ts"))
    span = events.agg((last - first).alias("span")).first()["span"]
    return (span or 0) + 1


def allowance_for_all(events: DataFrame) -> str:
    """:func:`seconds_for_all` as a watermark's delay."""
    return f"{seconds_for_all(events)} seconds"


def rows_dropped_as_late(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as too late, over its recent progress."""
    return sum(
        op.get("numRowsDroppedByWatermark", 0)
        for p in query.recentProgress
        for op in p.get("stateOperators", [])
    )


class LateRowCounts(StreamingQueryListener):
    """Stores how many rows each micro-batch of a session's metric streams dropped as too late.

    Add it to ``spark.streams`` before the queries start.  ``folder`` holds one row for each query and
    micro-batch that dropped any; read it with :func:`late_row_counts`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def onQueryStarted(self, event) -> None: ...

    def onQueryIdle(self, event) -> None: ...

    def onQueryTerminated(self, event) -> None: ...

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        dropped = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
        if dropped:
            row = self._spark.createDataFrame([(progress.name, dropped)], "query string, dropped long")
            write_batch_partition(row, self._folder, progress.batchId, ("query",))


def late_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``query, batch, dropped`` as :class:`LateRowCounts` stored them; no rows if none was dropped."""
    schema = T.StructType(
        [T.StructField("query", T.StringType()), T.StructField("batch", T.LongType()), T.StructField("dropped", T.LongType())]
    )
    found = stored_rows(spark, folder, schema)
    return spark.createDataFrame([], schema) if found is None else found.select("query", "batch", "dropped")


def start_live_activity(
    records: DataFrame,
    lexicon: DataFrame,
    folder: str,
    allowance: str = DEFAULT_ALLOWANCE,
    trigger: dict | None = None,
    scorer: SE.Scorer = SE.score_rows,
) -> dict[str, StreamingQuery]:
    """Keep event table, commit table, spans and the six metrics under ``folder`` up to date.

    ``records`` is a topic stream, from Kafka or files.  Each output is a folder of its own name
    and resumes from its own checkpoint when the job is started again on the same folder.  Rows that a
    metric drops as too late are counted in ``late_rows`` (:func:`late_row_counts`).  Hand
    the queries to :func:`await_all`, which stops all and raises as soon as one fails.  They come
    in an order in which every query follows the one whose table it reads.
    """
    spark = records.sparkSession

    def checkpoint(name: str) -> str:
        return f"{folder}/checkpoints/{name}"

    event_table, commit_table = f"{folder}/event_table", f"{folder}/commit_table"
    # A stream can only read a folder that exists; writing no rows makes it and changes nothing in it.
    for table, schema in ((event_table, EVENT_TABLE), (commit_table, COMMIT_TABLE)):
        write_batch_partition(spark.createDataFrame([], schema), table, 0, ("date",))
    spark.streams.addListener(LateRowCounts(spark, f"{folder}/late_rows"))
    queries = {"event_table": start_event_table(records, event_table, checkpoint("event_table"), trigger)}
    try:
        events = read_table_stream(spark, event_table, EVENT_TABLE)
        queries["commit_table"] = start_commit_table(
            events, lexicon, commit_table, checkpoint("commit_table"), trigger, scorer
        )
        queries["spans"] = start_span_table(events, f"{folder}/spans", checkpoint("spans"), trigger)
        commits = read_table_stream(spark, commit_table, STORED_COMMITS)
        for m in M.METRICS:
            source = commits if m.source == M.LABELLED_COMMITS else events
            queries[m.name] = start_metric(source, m, f"{folder}/{m.name}", checkpoint(m.name), allowance, trigger)
    except Exception:
        for q in queries.values():
            q.stop()
        raise
    return queries


def await_all(queries: Iterable[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query has ended; the first failure stops the others at once and is raised."""
    queries = list(queries)
    try:
        while running := [q for q in queries if q.isActive]:
            if any(q.exception() is not None for q in queries):
                break
            running[0].awaitTermination(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
