"""Streams over folder tables, commits across micro-batches, visible failures, strict JSON."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import pytest
from builders import records
from compare import spark_rows
from pyspark.sql import functions as F

from tidewater.functions.jsontext import parse_json_value
from tidewater.operators.events import parse_events
from tidewater.plans import batch, streams
from tidewater.schemas import RECORD
from tidewater.sinks.files import write_records
from tidewater.sources.topics import file_topic_stream
from tidewater.streaming import runners as RUN


def _folder_copy(spark, tables, rows=None):
    folder = tempfile.mkdtemp(prefix="tidewater-folder-")
    for name in ("event_messages", "sentiment_lexicon"):
        table = spark.read.parquet(f"{tables}/{name}.parquet")
        if rows is not None and name == "event_messages":
            table = rows
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_folder_tables_give_the_batch_answer(spark, sf0001):
    folder = _folder_copy(spark, sf0001)
    assert streams.event_table_sink(spark, folder).count() == batch.topic_source(spark, sf0001).count()
    assert spark_rows(streams.commit_table_sink(spark, folder)) == spark_rows(batch.commit_table_rows(spark, sf0001))
    assert spark_rows(streams.metric_sink(spark, folder)) == spark_rows(batch.events_by_repo_1h(spark, sf0001))


def test_table_without_records_gives_no_rows(spark, sf0001):
    folder = _folder_copy(spark, sf0001, spark.createDataFrame([], RECORD))
    assert streams.metric_sink(spark, folder).count() == 0


def test_commits_of_overlapping_batches_are_all_stored_once(spark):
    # Made-up pushes: the second batch holds records with earlier broker times than the first.
    work = tempfile.mkdtemp(prefix="tidewater-commits-")
    lexicon = spark.createDataFrame([("good", 2.0)], "token string, valence double")
    base = dt.datetime(2024, 1, 1, 13, 0, tzinfo=dt.timezone.utc)
    for run, minutes in enumerate(([0, 10, 20], [5, 15, 25])):
        values = [
            '{"id":"%d","type":"PushEvent","repo":{"name":"k"},"created_at":"2024-01-01T12:00:00Z",'
            '"payload":{"commits":[{"sha":"s%d%d","message":"good"}]}}' % (i, run, i) for i in range(3)
        ]
        rows = records(spark, values, times=[base + dt.timedelta(minutes=m) for m in minutes])
        write_records(rows.withColumn("offset", rows["offset"] + 10 * run), f"{work}/landing", mode="append")
        for _ in range(2):  # the second start has nothing new and must add nothing
            RUN.start_event_table(file_topic_stream(spark, f"{work}/landing"), f"{work}/events", f"{work}/c1", RUN.ONCE).awaitTermination()
            events = RUN.read_table_stream(spark, f"{work}/events", RUN.EVENT_TABLE)
            RUN.start_commit_table(events, lexicon, f"{work}/commits", f"{work}/c2", RUN.ONCE).awaitTermination()
    found = [r.sha for r in spark.read.parquet(f"{work}/commits").collect()]
    assert sorted(found) == ["s00", "s01", "s02", "s10", "s11", "s12"]


def test_failed_output_is_seen_while_another_runs(spark):
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def start(column, name):
        out = ticks.select(column).writeStream.format("noop").queryName(name)
        return out.option("checkpointLocation", tempfile.mkdtemp(prefix="tidewater-fail-")).start()

    queries = [start(F.col("value"), "healthy"), start(F.raise_error(F.lit("disk full")), "failing")]
    began = time.monotonic()
    with pytest.raises(Exception, match="disk full"):
        RUN.await_all(queries)
    assert time.monotonic() - began < 60 and not any(q.isActive for q in queries)


def test_only_one_whole_json_value_parses(spark):
    texts = ['{"a":1}', '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", "1],[2", "", None, '{"a":']
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in rows.select(F.to_json(parse_json_value(F.col("t")))).collect()]
    assert found == ['{"a":1}', None, None, None, "[1]", None, None, None, None]
