"""Lateness, lag quantiles, approximate top-k, redelivery and dead-letter counts."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

from builders import records
from pyspark.sql import functions as F

from tidewater.operators import events as E
from tidewater.operators import metrics as M
from tidewater.operators import monitoring as MON
from tidewater.operators import ranking as R
from tidewater.sources.topics import read_topic_table
from tidewater.streaming.runners import settings


def test_late_data_brute_force(spark, sf001):
    events = E.event_rows(read_topic_table(spark, f"{sf001}/event_messages.parquet"))
    rows = events.filter(F.col("event_ts").isNotNull()).select(
        "topic", "partition", "offset", "ingest_ts", "event_ts").collect()
    rows.sort(key=lambda r: (r.ingest_ts, r.topic, r.partition, r.offset))
    allowance = dt.timedelta(minutes=10)
    late, seen = set(), None
    for r in rows:
        if seen is not None:
            end = r.event_ts.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
            if end <= seen - allowance:
                late.add((r.topic, r.partition, r.offset))
        seen = r.event_ts if seen is None else max(seen, r.event_ts)
    # Small stretches stay apart, so that the maximum is carried from one to the next.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        got = {(r.topic, r.partition, r.offset) for r in MON.late_data(events).collect()}
    assert got == late and late


def test_lag_quantiles_within_rank_tolerance(spark, sf001):
    events = E.event_rows(read_topic_table(spark, f"{sf001}/event_messages.parquet"))
    lags = defaultdict(list)
    for r in events.filter(F.col("event_ts").isNotNull()).select("ingest_ts", "event_ts", "date").collect():
        lags[r.date].append((r.ingest_ts - r.event_ts).total_seconds())
    for q in MON.ingest_lag_quantiles(events).collect():
        values = sorted(lags[q.date])
        assert q.records == len(values) and math.isclose(q.max_lag, values[-1], abs_tol=1e-6)
        for p, got in ((0.5, q.p50), (0.99, q.p99)):
            target = math.ceil(p * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, got, abs_tol=1e-6)]
            assert any(abs(k - target) <= 0.01 * len(values) + 1e-9 for k in ranks)


def test_approx_top_repos_bounds(spark, sf001):
    events = E.event_rows(read_topic_table(spark, f"{sf001}/event_messages.parquet"))
    exact = M.events_by_repo_1h(events).filter(F.col("repo_name").isNotNull()).collect()
    counts = defaultdict(dict)
    for r in exact:
        counts[r.window_start][r.repo_name] = r.events_count
    totals = {w: sum(c.values()) for w, c in counts.items()}
    approx = defaultdict(dict)
    for r in R.approx_top_repos_per_hour(events, counters=4, flush_at=8).collect():
        approx[r.window_start][r.repo_name] = r.est
    for w, c in counts.items():
        n = totals[w]
        tenth = sorted(c.values(), reverse=True)[9] if len(c) >= 10 else 0
        for repo, est in approx[w].items():
            assert est <= c[repo] and c[repo] - est <= n / 5  # 4 counters: error at most n / 5
        for repo, v in c.items():
            if v > tenth + 2 * n / 5:
                assert repo in approx[w]


def test_approx_is_exact_for_small_hours(spark, sf001):
    events = E.event_rows(read_topic_table(spark, f"{sf001}/event_messages.parquet"))
    # Repositories seen only on records without an id count 0 and need not be returned.
    top = R.top_repos_per_hour(M.events_by_repo_1h(events)).select(
        "window_start", "repo_name", F.col("events_count").alias("n"), "rank").filter("n > 0")
    approx = R.approx_top_repos_per_hour(events).select(
        "window_start", "repo_name", F.col("est").alias("n"), "rank")
    assert sorted(top.collect()) == sorted(approx.collect())


def test_redelivered_brute_force(spark, sf001):
    recs = spark.read.parquet(f"{sf001}/event_messages.parquet")
    groups = Counter()
    for r in recs.collect():
        key = (r.topic, None if r.key is None else bytes(r.key), None if r.value is None else bytes(r.value),
               None if r.headers is None else tuple(None if h is None else (h.key, None if h.value is None else bytes(h.value)) for h in r.headers))
        groups[key] += 1
    want = sorted(n for n in groups.values() if n >= 2)
    got = sorted(r.copies for r in MON.redelivered_records(recs).collect())
    assert got == want and want


def test_dead_letter_reasons(spark):
    values = ['{"original":"x","reason":"processing_exception","ts":1717000000}',
              '{"original":"x","reason":"processing_exception","ts":1717000001.5}',
              '{"reason":"serialization_failed","ts":"1717000000"}', "{oops", None]
    recs = records(spark, values, topic="dev_events_dlq")
    got = sorted(((r.hour, r.reason, r["count"]) for r in MON.dead_letter_reasons(recs).collect()), key=repr)
    hour = dt.datetime(2024, 5, 29, 16, 0)
    assert got == sorted([(hour, "processing_exception", 2), (None, "serialization_failed", 1),
                          (None, None, 2)], key=repr)


def test_ingest_throughput_running_total(spark, sf001):
    recs = read_topic_table(spark, f"{sf001}/event_messages.parquet")
    rows = MON.ingest_throughput(recs).orderBy("window_start").collect()
    assert rows[-1].running_total == recs.count()
    assert all(r.per_second == r["count"] / 30 for r in rows)
