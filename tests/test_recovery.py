"""Dead letters reach their topic whole, and their events are published again once each."""

from __future__ import annotations

import datetime as dt
import json

from builders import records
from pyspark.sql import functions as F
from tidewater.operators import recovery as R
from tidewater.operators import wire as W
from tidewater.plans import batch, streams
from tidewater.sinks import files
from tidewater.sources.topics import file_record_stream
from tidewater.streaming import jobs
from tidewater.streaming.runners import ONCE

#: Made-up dead-letter values.
VALUES = [
    '{"original":{"id":"1","type":"PushEvent","more":[1,null]},"reason":"x","ts":1}',
    '{"original":{"id":"1","type":"Other"},"reason":"x","ts":1}',
    '{"original":{"id":7},"reason":"x"}', '{"original":{"id":""}}', '{"original":"text"}', "{oops", None, "[1]", '{"original":null}',
]
OUTCOMES = ["replayed", "duplicate", "replayed", *["rejected"] * 6]


def test_outcomes_of_dead_letters(spark):
    found = R.replay_outcomes(records(spark, VALUES)).orderBy("offset").collect()
    assert [r.outcome for r in found] == OUTCOMES
    assert [(r.topic, r.key and bytes(r.key), r.value and json.loads(r.value)) for r in found[:3]] == [
        ("dev_events.PushEvent", b"PushEvent", {"id": "1", "type": "PushEvent", "more": [1, None]}),
        (None, None, None),
        ("dev_events.unknown", b"unknown", {"id": 7}),
    ]
    assert [r.dead_letter for r in found[3:]] == VALUES[3:]


def test_a_retried_or_later_batch_replays_nothing_twice(spark, tmp_path):
    landing, out, ledger = (str(tmp_path / name) for name in ("landing", "out", "ledger"))

    def run(checkpoint: str) -> list[str]:
        stream = file_record_stream(spark, landing)
        jobs.start_dead_letter_replay(
            stream, out, str(tmp_path / "rejected"), ledger, str(tmp_path / checkpoint), trigger=ONCE
        ).awaitTermination()
        return sorted(r.value for r in spark.read.parquet(out).collect())

    files.write_records(records(spark, VALUES), landing)
    first = run("a")
    assert len(first) == 2
    # A stop after the ledger was written and before the stream's own commit: batch 0 comes again.
    assert run("b") == first
    later = records(spark, [VALUES[0], '{"original":{"id":"8"}}']).withColumn("offset", F.col("offset") + 100)
    files.write_records(later, landing, mode="append")
    assert run("b") == sorted([*first, '{"id":"8"}'])
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == 6


def test_envelopes_hold_the_original(spark):
    texts = ['{"a":"ü \\" "}', "[1,2]", '"quoted"', None]
    dead = spark.createDataFrame([(t, "why") for t in texts], "original string, reason string")
    as_json = R.unwrapped(files.dead_letter_records(dead, "t", is_json=True)).collect()
    assert [(r.topic, r.key, r.original, r.reason) for r in as_json] == [("t", None, t, "why") for t in texts]
    assert all(r.ts > 1_600_000_000 for r in as_json)
    as_text = R.unwrapped(files.dead_letter_records(dead, "t", is_json=False)).collect()
    assert [r.original and json.loads(r.original) for r in as_text] == texts


def test_ingest_and_consume_publish_their_dead_letters(spark, sf001):
    feed = batch.feed_to_topics(spark, sf001).where("reason is not null").count()
    decoded = W.decode_framed(batch.framed_table(spark, sf001), batch.catalog(spark, sf001))
    framed = W.framed_dead_letters(decoded).count()
    found = streams.dead_letters_to_topic(spark, sf001)
    assert found.count() == feed + framed > 0
    assert {r.topic for r in found.collect()} == {"dev_events_dlq"}
