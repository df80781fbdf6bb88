"""Brute-force and round-trip checks for jobs without reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter, defaultdict
from pyspark.sql import functions as F
from tidewater.operators import ranking as R
from tidewater.operators import tracing as TR
from tidewater.operators import wire as W
from tidewater.plans import batch, streams


def test_top_repos_per_hour_brute_force(spark, sf001):
    hourly = batch.events_by_repo_1h(spark, sf001)
    by_hour = defaultdict(list)
    for r in hourly.filter(F.col("repo_name").isNotNull()).collect():
        by_hour[r.window_start].append((-r.events_count, r.repo_name.encode("utf-8"), r.repo_name, r.events_count))
    want = set()
    for w, rows in by_hour.items():
        for rank, (_, _, name, n) in enumerate(sorted(rows)[:10], start=1):
            want.add((w, name, n, rank))
    got = {(r.window_start, r.repo_name, r.events_count, r.rank) for r in R.top_repos_per_hour(hourly).collect()}
    assert got == want


def test_mixed_format_types_brute_force(spark, sf001):
    want = Counter()
    for r in batch.types_1h(spark, sf001).collect():
        want[(r.window_start, r.type)] += r["count"]
    framed = W.framed_events(W.decode_framed(spark.read.parquet(f"{sf001}/framed_messages.parquet"),
                                             spark.read.parquet(f"{sf001}/schema_catalog.parquet")))
    for r in framed.filter(F.col("event_ts").isNotNull()).collect():
        key = (r.event_ts.replace(minute=0, second=0, microsecond=0), r.type)
        want[key] += 1 if r.id is not None else 0
        want.setdefault(key, 0)
    got = {(r.window_start, r.type): r["count"] for r in batch.mixed_format_types_1h(spark, sf001).collect()}
    assert got == dict(want)


def test_trace_coverage_brute_force(spark, sf001):
    spans = TR.trace_spans(batch.events_table(spark, sf001)).collect()
    records, traced = Counter(), Counter()
    for s in spans:
        if s.event_ts is None:
            continue
        hour = s.event_ts.replace(minute=0, second=0, microsecond=0)
        records[hour] += 1
        traced[hour] += s.trace_id is not None
    got = {r.window_start: (r.records, r.traced, r.share) for r in batch.trace_coverage_1h(spark, sf001).collect()}
    assert got == {h: (n, traced[h], traced[h] / n) for h, n in records.items()}


def test_topic_sink_round_trip(spark, sf001):
    routed = batch.feed_to_topics(spark, sf001).filter(F.col("reason").isNull()).collect()
    back = streams.topic_sink(spark, sf001).collect()
    want = Counter((r.topic, bytes(r.key), json.dumps(json.loads(r.value), sort_keys=True)) for r in routed)
    got = Counter((r.topic, bytes(r.key), json.dumps(json.loads(bytes(r.value)), sort_keys=True)) for r in back)
    assert got == want
    assert all(h.key == "traceparent" for r in back for h in r.headers)


def test_dead_letter_sink_once_each(spark, sf001):
    back = streams.dead_letter_sink(spark, sf001)
    feed_dead = batch.dead_letter_split(spark, sf001).count()
    framed_dead = batch.decode_framed(spark, sf001).filter(F.col("reason").isNotNull()).count()
    assert back.count() == feed_dead + framed_dead
    assert back.filter(F.col("ts").isNull()).count() == 0
