"""Streams give the batch answer; restarts add nothing; late rows are dropped and counted."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

from builders import records
from compare import spark_rows
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from tidewater.operators import metrics as M
from tidewater.plans import batch, streams
from tidewater.sinks.files import write_records
from tidewater.sources.topics import file_topic_stream
from tidewater.streaming import runners as RUN

W1 = M.METRICS[0]


def _values(times):
    return ['{"id":"%d","type":"PushEvent","repo":{"name":"k"},"created_at":"2024-01-01T%s:00Z"}' % (i, t)
            for i, t in enumerate(times)]


def test_late_rows_across_two_runs(spark):
    work = tempfile.mkdtemp(prefix="tidewater-late-")
    landing, table, out = f"{work}/landing", f"{work}/events", f"{work}/w1"
    base = dt.datetime(2024, 1, 1, 13, 0, tzinfo=dt.timezone.utc)

    def run(times, offset0):
        recs = records(spark, _values(times), times=[base + dt.timedelta(minutes=offset0 + i) for i in range(3)])
        recs = recs.withColumn("offset", recs["offset"] + offset0)
        write_records(recs, landing, mode="append")
        RUN.start_event_table(file_topic_stream(spark, landing), table, f"{work}/c_events", RUN.ONCE).awaitTermination()
        q = RUN.start_metric(RUN.read_table_stream(spark, table, RUN.EVENT_TABLE), W1, out, f"{work}/c_w1",
                             "10 minutes", RUN.ONCE)
        q.awaitTermination()
        rows = sorted((r.window_start.hour, r.events_count) for r in spark.read.parquet(out).collect())
        return rows, RUN.rows_dropped_as_late(q)

    assert run(["10:05", "10:50", "11:20"], 0) == ([(10, 2)], 0)
    assert run(["10:30", "11:01", "12:30"], 10) == ([(10, 2), (11, 2)], 1)


def test_table_sinks_equal_batch(spark, sf0001):
    cols = ["topic", "partition", "offset", "id", "type", "actor_login", "repo_name", "commits",
            "created_at", "ingest_ts", "headers", "event_ts", "date"]
    assert spark_rows(streams.event_table_sink(spark, sf0001).select(*cols)) == spark_rows(
        batch.event_table_rows(spark, sf0001).select(*cols))
    assert spark_rows(streams.commit_table_sink(spark, sf0001)) == spark_rows(
        batch.commit_table_rows(spark, sf0001))


def test_bounded_intake_and_resume(spark, sf0001):
    # More micro-batches than a query keeps the progress of.
    got = spark_rows(streams.bounded_intake(spark, sf0001, max_records=spark.read.parquet(
        f"{sf0001}/event_messages.parquet").count() // 110))
    want = spark_rows(batch.topic_source(spark, sf0001).select("topic", "partition", "offset"))
    assert got == want
    resumed = spark_rows(streams.checkpoint_resume(spark, sf0001, first_batches=1))
    assert resumed == spark_rows(batch.events_by_repo_1h(spark, sf0001))


class _Batches(StreamingQueryListener):
    """Records read by each micro-batch, by query."""

    def __init__(self):
        self.running, self.read = set(), {}

    def onQueryStarted(self, event):
        self.running.add(str(event.runId))

    def onQueryProgress(self, event):
        if event.progress.numInputRows:
            self.read.setdefault(str(event.progress.runId), []).append(event.progress.numInputRows)

    def onQueryIdle(self, event): ...

    def onQueryTerminated(self, event):
        self.running.discard(str(event.runId))


def _batches_of(spark, job):
    """Run ``job``; the sizes of the micro-batches of each of its queries."""
    seen = _Batches()
    spark.streams.addListener(seen)
    try:
        job()
        deadline = time.monotonic() + 30
        while seen.running and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(seen)
    return list(seen.read.values())


def test_backlog_is_shared_by_streams_that_keep_the_cap(spark, sf0001):
    cap, total = 10, spark.read.parquet(f"{sf0001}/event_messages.parquet").count()
    sizes = _batches_of(spark, lambda: streams.bounded_intake(spark, sf0001, max_records=cap))
    assert max(map(max, sizes)) <= cap
    assert max(map(len, sizes)) < total / cap / 2


def test_resumed_run_takes_many_files_per_batch(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tidewater-resume-")
    log = spark.read.parquet(f"{sf0001}/event_messages.parquet")
    many = log.crossJoin(spark.range(8000 // log.count() + 1)).withColumn("offset", F.expr("offset + id * 1000000"))
    many.drop("id").coalesce(1).write.parquet(f"{folder}/event_messages.parquet")
    found = []
    sizes = _batches_of(spark, lambda: found.append(streams.checkpoint_resume(spark, folder, first_batches=1)))
    assert spark_rows(found[0]) == spark_rows(batch.events_by_repo_1h(spark, folder))
    assert max(map(len, sizes)) < 8


def test_fanout_equals_batch_metrics(spark, sf0001):
    assert spark_rows(streams.metric_fanout(spark, sf0001)) == spark_rows(batch.metric_rows(spark, sf0001))

