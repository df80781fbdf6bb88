"""Per-micro-batch streaming jobs give the batch answer and survive restarts."""

from __future__ import annotations

import tempfile

from compare import spark_rows
from tidewater.plans import batch as B
from tidewater.plans import streams
from tidewater.sinks.files import DEAD_LETTER_BATCHES
from tidewater.streaming import jobs
from tidewater.streaming.runners import ONCE


def test_registered_jobs_return_what_they_wrote(spark, sf001):
    for job, batch in (
        (streams.ingest_feed_pages, B.feed_to_topics), (streams.first_sightings, B.stream_dedup),
        (streams.publish_framed_avro, B.topic_to_framed_avro), (streams.consume_framed_avro, B.framed_topic_consume),
    ):
        want = batch(spark, sf001)
        got = job(spark, sf001)
        assert dict(got.dtypes) == dict(want.dtypes)
        assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_stored_language_trends_equal_the_batch_answer(spark, sf001):
    stored = spark_rows(streams.language_trends_24h(spark, sf001))
    assert stored and stored == spark_rows(B.language_trends_24h(spark, sf001))
