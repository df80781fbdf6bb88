"""Jobs that run Structured Streaming queries and return what they wrote.

Each job gets a fresh folder under the session's checkpoint root, runs its
queries until the input is exhausted (available-now triggers) and reads the
outputs back.  In production the same runners are started with processing
time triggers over a Kafka source (:mod:`tidewater.sources.topics`).
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import DEFAULT_TOPIC_PREFIX, schemas
from tidewater.functions.headers import outgoing_trace_headers
from tidewater.operators import events as E
from tidewater.operators import ingest as I
from tidewater.operators import metrics as M
from tidewater.operators import recovery as R
from tidewater.operators import summary as SUM
from tidewater.plans import batch as B
from tidewater.operators import wire as W
from tidewater.session import run_folder
from tidewater.sinks import files as S
from tidewater.sources import feeds
from tidewater.sources.tables import is_folder, read_table, table_path
from tidewater.sources.topics import file_record_stream, topic_records
from tidewater.streaming import jobs, replay, sessions
from tidewater.streaming import runners as RUN

DEAD_LETTER_TOPIC = f"{DEFAULT_TOPIC_PREFIX}_dlq"

# About how many files a log is landed in to be replayed, and the most records of one.
REPLAY_FILES = 200
MOST_RECORDS_PER_FILE = 100_000

# Columns that tell where a feed element or a topic record came from.
ELEMENT = "feed string, poll_seq long, pos int"
RECORD = "topic string, partition int, offset long"
RECORD_POSITION = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)


def _record_stream(spark: SparkSession, tables_dir: str, table: str = "event_messages") -> DataFrame:
    """A stored broker log, read as a stream.

    A table is a folder of Parquet files, or one file, which a file stream finds in its folder.
    """
    path = table_path(tables_dir, table)
    if is_folder(spark, path):
        return file_record_stream(spark, path, max_files_per_trigger=RUN.FILES_PER_BATCH)
    return file_record_stream(spark, tables_dir, file_glob=f"{table}.parquet")


def _topic_stream(spark: SparkSession, tables_dir: str, table: str = "event_messages") -> DataFrame:
    """The event topics of a stored broker log as a stream."""
    return topic_records(_record_stream(spark, tables_dir, table))


def _page_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feed pages as a stream that takes them all in one micro-batch.

    Files of a stored table come in no order of time, which the feed cursors need between batches.
    """
    path = table_path(tables_dir, "feed_pages")
    if is_folder(spark, path):
        return replay.page_stream(spark, path, None)
    return replay.page_stream(spark, tables_dir, None, file_glob="feed_pages.parquet")


def ingest_feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the feed ingest over the stored pages; the records and dead letters that it wrote.

    Records go to a folder per topic, dead letters to a table of their own, and the cursor of each
    feed is stored, so a restart publishes nothing twice.
    """
    work = run_folder(spark, "feed_ingest")
    jobs.start_feed_ingest(
        _page_stream(spark, tables_dir), f"{work}/records", f"{work}/dead_letters", f"{work}/cursors",
        f"{work}/ckpt", trigger=RUN.ONCE,
    ).awaitTermination()
    routed = spark.read.schema(f"{ELEMENT}, topic string, key binary, value string").parquet(f"{work}/records")
    dead = spark.read.schema(f"{ELEMENT}, topic string, original string, reason string").parquet(f"{work}/dead_letters")
    return routed.select(*I.ELEMENT_KEY, "topic", "key", "value", F.lit(None).cast("string").alias("reason")).unionByName(
        dead.select(*I.ELEMENT_KEY, "topic", F.lit(None).cast("binary").alias("key"),
                    F.col("original").alias("value"), "reason")
    )


def exactly_once_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the JSON and the framed topics into one event table; each event as it was first delivered."""
    work, catalog = run_folder(spark, "exactly_once"), read_table(spark, tables_dir, "schema_catalog")

    def from_json(batch: DataFrame) -> DataFrame:
        return E.event_rows(batch).withColumn("framed", F.lit(False))

    def from_frames(batch: DataFrame) -> DataFrame:
        events = W.framed_events(W.decode_framed(batch, catalog))
        return events.withColumns({"commits": F.lit(None).cast(T.ArrayType(schemas.COMMIT)), "framed": F.lit(True)})

    for table, to_rows in (("event_messages", from_json), ("framed_messages", from_frames)):
        jobs.start_event_merge(
            _topic_stream(spark, tables_dir, table), f"{work}/events", f"{work}/ckpt/{table}", to_rows, RUN.ONCE
        ).awaitTermination()
    return S.read_table(spark, f"{work}/events", jobs.MERGED_EVENTS).drop("framed")


def dead_letter_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the events of the stored dead-letter topic once each; what became of every record."""
    work = run_folder(spark, "dead_letter_replay")
    dead = _record_stream(spark, tables_dir).where(F.col("topic") == DEAD_LETTER_TOPIC)
    jobs.start_dead_letter_replay(
        dead, f"{work}/records", f"{work}/rejected", f"{work}/ledger", f"{work}/ckpt", trigger=RUN.ONCE
    ).awaitTermination()
    ledger = S.stored_rows(spark, f"{work}/ledger", R.LEDGER)
    outcomes = spark.createDataFrame([], R.LEDGER) if ledger is None else ledger
    return outcomes.select("partition", "offset", "outcome", "topic", "key", "value")


def dead_letters_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run feed ingest and framed consume; the dead letters that they published, unwrapped."""
    work = run_folder(spark, "dead_letters_to_topic")
    feed_dead, framed_dead = f"{work}/feed/topics", f"{work}/framed/topics"
    RUN.await_all([
        jobs.start_feed_ingest(
            _page_stream(spark, tables_dir), f"{work}/feed/records", f"{work}/feed/dead", f"{work}/feed/cursors",
            f"{work}/feed/ckpt", trigger=RUN.ONCE, dead_letter_records_out=feed_dead,
        ),
        jobs.start_framed_consume(
            _topic_stream(spark, tables_dir, "framed_messages"), read_table(spark, tables_dir, "schema_catalog"),
            f"{work}/framed/events", f"{work}/framed/dead", f"{work}/framed/ckpt", RUN.ONCE,
            dead_letter_records_out=framed_dead,
        ),
    ])
    published = S.read_topic_folders(spark, feed_dead).unionAll(S.read_topic_folders(spark, framed_dead))
    return R.unwrapped(published)


def first_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored pages and write each feed event once, where it was first seen."""
    work = run_folder(spark, "first_sightings")
    jobs.start_first_sightings(
        _page_stream(spark, tables_dir), f"{work}/events", f"{work}/ckpt", trigger=RUN.ONCE
    ).awaitTermination()
    return S.read_table(spark, f"{work}/events", jobs.SIGHTINGS).select("id", *I.ELEMENT_KEY)


def publish_framed_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-encode the stored JSON topics as framed Avro; the records and failures that were written."""
    work = run_folder(spark, "framed_publish")
    jobs.start_framed_publish(
        _topic_stream(spark, tables_dir), read_table(spark, tables_dir, "schema_catalog"), f"{work}/records",
        f"{work}/dead_letters", f"{work}/ckpt", RUN.ONCE,
    ).awaitTermination()
    good = spark.read.schema(f"{RECORD}, schema_id long, format string, value binary").parquet(f"{work}/records")
    dead = spark.read.schema(f"{RECORD}, schema_id long, reason string").parquet(f"{work}/dead_letters")
    return good.select(
        *E.RECORD_KEY, "schema_id", "format", "value", F.lit(None).cast("string").alias("error")
    ).unionByName(
        dead.select(*E.RECORD_KEY, "schema_id", F.lit(None).cast("string").alias("format"),
                    F.lit(None).cast("binary").alias("value"), F.col("reason").alias("error"))
    )


def consume_framed_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the stored framed topics into an event table, failures to dead letters; the table."""
    work = run_folder(spark, "framed_consume")
    jobs.start_framed_consume(
        _topic_stream(spark, tables_dir, "framed_messages"), read_table(spark, tables_dir, "schema_catalog"),
        f"{work}/events", f"{work}/dead_letters", f"{work}/ckpt", RUN.ONCE,
    ).awaitTermination()
    return spark.read.schema(
        f"{RECORD}, id string, type string, actor_login string, repo_name string, created_at string, "
        "ingest_ts timestamp, event_ts timestamp, date date"
    ).parquet(f"{work}/events").drop("batch")


def _build_event_table(spark: SparkSession, tables_dir: str, work: str) -> str:
    table = f"{work}/events"
    RUN.start_event_table(_topic_stream(spark, tables_dir), table, f"{work}/ckpt/events", RUN.ONCE).awaitTermination()
    return table


def event_table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every event-topic record into the date-partitioned event table."""
    work = run_folder(spark, "event_table")
    return S.read_table(spark, _build_event_table(spark, tables_dir, work), RUN.EVENT_TABLE)


def commit_table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the event table into the sentiment-labelled commit table."""
    work = run_folder(spark, "commit_table")
    events = RUN.read_table_stream(spark, _build_event_table(spark, tables_dir, work), RUN.EVENT_TABLE)
    lexicon = read_table(spark, tables_dir, "sentiment_lexicon")
    RUN.start_commit_table(
        events, lexicon, f"{work}/commits", f"{work}/ckpt/commits", trigger=RUN.ONCE
    ).awaitTermination()
    return S.read_table(spark, f"{work}/commits", RUN.COMMIT_TABLE).select(*RUN.COMMIT_TABLE.names)


def labelled_commit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytics report over the stored commit table, with its commits per sentiment label."""
    return SUM.report_tables(commit_table_sink(spark, tables_dir))


def _run_metrics(
    spark: SparkSession,
    tables_dir: str,
    work: str,
    metrics: list[M.Metric],
    runs: int = 1,
    with_spans: bool = False,
) -> dict[str, str]:
    """Run metric queries over the event (and commit) table; flush at end of input.

    After the event table, every query that reads it (commit table, span table
    and all metrics but one) runs at the same time; the sentiment metric follows
    once the commit table is complete.  Later runs resume from the checkpoints.
    """
    event_table = _build_event_table(spark, tables_dir, work)
    commit_table = f"{work}/commits"
    outputs = {m.name: f"{work}/metrics/{m.name}" for m in metrics}
    on_events = [m for m in metrics if m.source != M.LABELLED_COMMITS]
    on_commits = [m for m in metrics if m.source == M.LABELLED_COMMITS]
    allowance = RUN.allowance_for_all(S.read_table(spark, event_table, RUN.EVENT_TABLE))

    def start(m: M.Metric, table: str, schema: T.StructType):
        src = RUN.read_table_stream(spark, table, schema)
        return RUN.start_metric(src, m, outputs[m.name], f"{work}/ckpt/{m.name}", allowance, RUN.ONCE)

    for _ in range(runs):
        first = [start(m, event_table, RUN.EVENT_TABLE) for m in on_events]
        if on_commits:
            lexicon = read_table(spark, tables_dir, "sentiment_lexicon")
            events = RUN.read_table_stream(spark, event_table, RUN.EVENT_TABLE)
            first.append(
                RUN.start_commit_table(events, lexicon, commit_table, f"{work}/ckpt/commits", trigger=RUN.ONCE)
            )
        if with_spans:
            events = RUN.read_table_stream(spark, event_table, RUN.EVENT_TABLE)
            first.append(RUN.start_span_table(events, f"{work}/spans", f"{work}/ckpt/spans", RUN.ONCE))
        RUN.await_all(first)
        RUN.await_all([start(m, commit_table, RUN.STORED_COMMITS) for m in on_commits])
    for m in metrics:
        RUN.flush_open_windows(spark, m, f"{work}/ckpt/{m.name}", outputs[m.name])
    return outputs


def metric_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """events_by_repo_1h appended by a stream, stopped and restarted, then read back."""
    work = run_folder(spark, "metric_sink")
    metric = M.METRICS[0]
    out = _run_metrics(spark, tables_dir, work, [metric], runs=2)[metric.name]
    return RUN.read_metric(spark, metric, out)


def language_trends_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per language and day, stored by date from the hourly windows that a stream closed."""
    work = run_folder(spark, "language_trends")
    metric = M.METRICS[0]
    hourly = RUN.read_metric(spark, metric, _run_metrics(spark, tables_dir, work, [metric])[metric.name])
    languages = read_table(spark, tables_dir, "repo_languages")
    RUN.store_language_trends(hourly, languages, f"{work}/trends")
    return S.read_table(spark, f"{work}/trends", RUN.LANGUAGE_TRENDS)


def metric_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six metrics from one parsed stream, each to its own output, as one long table."""
    work = run_folder(spark, "metric_fanout")
    _run_metrics(spark, tables_dir, work, list(M.METRICS), with_spans=True)
    return _stored_metrics(spark, f"{work}/metrics")


def _stored_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The six metric outputs under ``folder`` as one long table."""
    parts = [M.as_metric_rows(m, RUN.read_metric(spark, m, f"{folder}/{m.name}")) for m in M.METRICS]
    return reduce(DataFrame.unionByName, parts)


def live_activity_job(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """Run the live job over the stored topics until all is processed; a ledger of what it stored.

    One row per output and date: stored rows, and for a metric the sum of its counts.
    """
    work = run_folder(spark, "live_activity")
    queries = RUN.start_live_activity(
        _topic_stream(spark, tables_dir), read_table(spark, tables_dir, "sentiment_lexicon"), work,
        RUN.allowance_for_all(B.events_table(spark, tables_dir)), trigger or {"processingTime": "1 second"},
    )
    try:
        for query in queries.values():
            query.processAllAvailable()
    finally:
        for query in queries.values():
            query.stop()
    for m in M.METRICS:
        RUN.flush_open_windows(spark, m, f"{work}/checkpoints/{m.name}", f"{work}/{m.name}")
    return _ledger(spark, work)


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    """``output, date, rows, total`` of the outputs that the live job keeps under ``folder``."""
    no_total = F.lit(None).cast("long")
    parts = [
        (S.read_table(spark, f"{folder}/event_table", RUN.EVENT_TABLE), "event_table_sink", F.col("date"), no_total),
        (S.read_table(spark, f"{folder}/commit_table", RUN.COMMIT_TABLE), "commit_table_sink", F.col("date"), no_total),
        (spark.read.schema("trace_id string, date date").parquet(f"{folder}/spans"), "trace_spans",
         F.lit(None).cast("date"), no_total),
    ] + [
        (RUN.read_metric(spark, m, f"{folder}/{m.name}"), m.name, F.col("date"), F.col(m.count)) for m in M.METRICS
    ]
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("output"), date.alias("date"), total.alias("total"))
        .groupBy("output", "date").agg(F.count("*").alias("rows"), F.sum("total").alias("total"))
        for rows, name, date, total in parts
    ])


def checkpoint_resume(spark: SparkSession, tables_dir: str, first_batches: int = 3) -> DataFrame:
    """events_by_repo_1h over a replay stopped after some micro-batches and resumed.

    Both runs share one checkpoint; the second resumes where the first
    committed and runs until the input is exhausted.  The first takes one landed file per micro-batch,
    the second as many as a stream over a stored table does.
    """
    work = run_folder(spark, "checkpoint_resume")
    landing, records = f"{work}/landing", read_table(spark, tables_dir, "event_messages")
    per_file = min(max(records.count() // REPLAY_FILES, 500), MOST_RECORDS_PER_FILE)
    replay.land_for_replay(records, landing, per_file)
    table, table_ckpt = f"{work}/events", f"{work}/ckpt/events"
    metric = M.METRICS[0]
    out, ckpt = f"{work}/metrics/{metric.name}", f"{work}/ckpt/{metric.name}"
    allowance = RUN.allowance_for_all(B.events_table(spark, tables_dir))

    def run(trigger: dict, files_per_batch: int, stop_after: int | None) -> None:
        stream = replay.replay_stream(spark, landing, files_per_batch=files_per_batch)
        events_q = RUN.start_event_table(stream, table, table_ckpt, trigger)
        if stop_after is None:
            events_q.awaitTermination()
        else:
            _stop_after_batches(events_q, stop_after)
        src = RUN.read_table_stream(spark, table, RUN.EVENT_TABLE)
        RUN.start_metric(src, metric, out, ckpt, allowance, RUN.ONCE).awaitTermination()

    run({"processingTime": "2 seconds"}, 1, first_batches)
    run(RUN.ONCE, RUN.FILES_PER_BATCH, None)
    RUN.flush_open_windows(spark, metric, ckpt, out)
    return RUN.read_metric(spark, metric, out)


def _stop_after_batches(query, batches: int, timeout_s: float = 600.0) -> None:
    """Stop a running query once it has committed ``batches`` micro-batches, or
    earlier when it has caught up with its input."""
    deadline = time.monotonic() + timeout_s
    while query.isActive and time.monotonic() < deadline:
        done = (query.lastProgress or {}).get("batchId", -1) + 1
        status = query.status
        between_batches = not status["isTriggerActive"]
        caught_up = not status["isDataAvailable"] and between_batches
        # Stop between micro-batches, so no batch is cut off half-way.
        if (done >= batches and between_batches) or (done > 0 and caught_up):
            break
        time.sleep(0.1)
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def bounded_intake(spark: SparkSession, tables_dir: str, max_records: int = 200, lanes: int = 8) -> DataFrame:
    """Every event-topic record, taken at most ``max_records`` per micro-batch.

    Each micro-batch takes one landed file, and no file holds more than ``max_records``.  The backlog is
    dealt over ``lanes`` streams that run side by side, so no more than ``lanes`` micro-batches are in
    work at any time and the rest waits.
    """
    work = run_folder(spark, "bounded_intake")
    landed = replay.land_in_lanes(read_table(spark, tables_dir, "event_messages"), f"{work}/landing", max_records, lanes)
    if not landed:
        return spark.createDataFrame([], RECORD_POSITION)
    RUN.await_all([
        replay.replay_stream(spark, folder).select("topic", "partition", "offset")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/ckpt/{lane}")
        .trigger(**RUN.ONCE)
        .start(f"{work}/out/{lane}")
        for lane, folder in enumerate(landed)
    ])
    parts = [S.read_table(spark, f"{work}/out/{lane}", RECORD_POSITION) for lane in range(len(landed))]
    return reduce(DataFrame.unionAll, parts)


def developer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the session job over the stored topics; every developer's sessions."""
    work = run_folder(spark, "developer_sessions")
    allowance = RUN.seconds_for_all(B.events_table(spark, tables_dir))
    sessions.start_sessions(
        E.event_rows(_topic_stream(spark, tables_dir)), f"{work}/sessions", f"{work}/ckpt", allowance, trigger=RUN.ONCE
    ).awaitTermination()
    return sessions.read_sessions(spark, f"{work}/sessions")


def topic_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed feed records written to one folder per topic, read back."""
    work = run_folder(spark, "topic_sink")
    pages = B.page_table(spark, tables_dir)
    routed = I.feed_to_topics(feeds.page_elements(pages)).filter(F.col("reason").isNull())
    traced = routed.withColumn(
        "headers", outgoing_trace_headers(F.col("feed"), F.col("poll_seq"), F.col("pos"))
    )
    S.topic_sink_files(traced, f"{work}/topics", headers_col="headers")
    return S.read_topic_folders(spark, f"{work}/topics")


def dead_letter_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters of the feed ingest and of the framed-Avro consumer, read back."""
    work = run_folder(spark, "dead_letters")
    pages = B.page_table(spark, tables_dir)
    feed_dead = I.not_object_dead_letters(feeds.page_elements(pages)).select("original", "reason")
    framed = B.framed_table(spark, tables_dir)
    catalog = read_table(spark, tables_dir, "schema_catalog")
    framed_dead = W.framed_dead_letters(W.decode_framed(framed, catalog))
    S.write_dead_letters_batch(feed_dead.unionByName(framed_dead), f"{work}/dlq", 0)
    return S.read_table(spark, f"{work}/dlq", S.DEAD_LETTER_BATCHES).select("original", "reason", "ts")


def metric_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute all metrics from the stored event table, replace their dates, read back."""
    from tidewater.plans.backfill import backfill_job, write_backfill

    work = run_folder(spark, "metric_backfill")
    write_backfill(backfill_job(spark, tables_dir), f"{work}/metrics")
    return _stored_metrics(spark, f"{work}/metrics").select(
        "metric", "window_start", "window_end", "key", "count", "date"
    )
