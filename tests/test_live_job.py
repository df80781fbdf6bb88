"""Retried micro-batches, late rows and partition numbers of the live job; the collaboration network."""

from __future__ import annotations

import numpy as np
import pytest
from builders import records
from pyspark.sql import functions as F

from tidewater.operators import metrics as M
from tidewater.operators.collaboration import collaboration_rank
from tidewater.sinks.files import write_batch_once, write_records
from tidewater.sources.topics import file_topic_stream
from tidewater.streaming import runners as RUN


def _pushes(times: list[str]) -> list[str]:
    # Made-up pushes with one commit each.
    return [
        '{"id":"%d","type":"PushEvent","repo":{"name":"k"},"created_at":"2024-01-01T%s:00Z",'
        '"payload":{"commits":[{"sha":"s%d","message":"good"}]}}' % (i, t, i)
        for i, t in enumerate(times)
    ]


def test_a_batch_retried_after_its_write_is_counted_once(spark, tmp_path, monkeypatch):
    lexicon = spark.createDataFrame([("good", 2.0)], "token string, valence double")
    landing, events, commits, out = (str(tmp_path / n) for n in ("landing", "events", "commits", "sentiment"))
    write_records(records(spark, _pushes(["10:05", "10:50", "11:20"])), landing)
    RUN.start_event_table(file_topic_stream(spark, landing), events, str(tmp_path / "c1"), RUN.ONCE).awaitTermination()
    metric = next(m for m in M.METRICS if m.source == M.LABELLED_COMMITS)

    def label() -> None:
        stream = RUN.read_table_stream(spark, events, RUN.EVENT_TABLE)
        RUN.start_commit_table(stream, lexicon, commits, str(tmp_path / "c2"), RUN.ONCE).awaitTermination()

    def count() -> None:
        stream = RUN.read_table_stream(spark, commits, RUN.STORED_COMMITS)
        RUN.start_metric(stream, metric, out, str(tmp_path / "c3"), "1 day", RUN.ONCE).awaitTermination()

    def write_then_fail(*args: object) -> None:
        write_batch_once(*args)
        raise RuntimeError("stopped after the write")

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped after the write"):
        patched.setattr(RUN, "write_batch_once", write_then_fail)
        label()
    count()
    label()
    count()
    RUN.flush_open_windows(spark, metric, str(tmp_path / "c3"), out)
    assert RUN.read_metric(spark, metric, out).agg(F.sum("count")).first()[0] == 3


def test_micro_batches_use_the_partitions_of_the_session(spark, tmp_path, monkeypatch):
    seen = []
    monkeypatch.setattr(
        RUN, "write_batch_once", lambda df, *a: seen.append(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    write_records(records(spark, _pushes(["10:05"])), str(tmp_path / "landing"))
    lexicon = spark.createDataFrame([("good", 2.0)], "token string, valence double")
    with RUN.settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        topics = file_topic_stream(spark, str(tmp_path / "landing"))
        RUN.start_event_table(topics, str(tmp_path / "events"), str(tmp_path / "c1"), RUN.ONCE).awaitTermination()
        events = RUN.read_table_stream(spark, str(tmp_path / "events"), RUN.EVENT_TABLE)
        RUN.start_commit_table(events, lexicon, str(tmp_path / "out"), str(tmp_path / "c2"), RUN.ONCE).awaitTermination()
    assert seen == ["11"]


def test_late_rows_are_counted_beyond_the_progress_history(spark, tmp_path):
    listener = RUN.LateRowCounts(spark, str(tmp_path / "late"))
    landing, events = str(tmp_path / "landing"), str(tmp_path / "events")
    spark.streams.addListener(listener)
    try:
        with RUN.settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "1"}):
            # Each run but the first brings one row that is hours late.
            for run, times in enumerate((["10:05", "15:00"], ["10:10", "16:00"], ["10:20", "17:00"])):
                rows = records(spark, _pushes(times)).withColumn("offset", F.col("offset") + 10 * run)
                write_records(rows, landing, mode="append")
                RUN.start_event_table(file_topic_stream(spark, landing), events, str(tmp_path / "c1"), RUN.ONCE).awaitTermination()
                stream = RUN.read_table_stream(spark, events, RUN.EVENT_TABLE)
                RUN.start_metric(stream, M.METRICS[0], str(tmp_path / "out"), str(tmp_path / "c2"), trigger=RUN.ONCE).awaitTermination()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    finally:
        spark.streams.removeListener(listener)
    found = RUN.late_row_counts(spark, str(tmp_path / "late")).collect()
    assert [r.dropped for r in found] == [1, 1] and {r.query for r in found} == {"events_by_repo_1h"}
    assert RUN.late_row_counts(spark, str(tmp_path / "none")).count() == 0


def test_rank_is_within_its_error_bound(spark):
    rng = np.random.default_rng(7)
    links = {(f"d{d}", f"r{r}") for d, r in rng.integers(0, 60, (150, 2)).tolist()} | {(f"d{i}", "hot") for i in range(50)}
    rows = [*links, *links, (None, "r1"), ("d1", None)]
    found = collaboration_rank(spark.createDataFrame(rows, "actor_login string, repo_name string")).collect()
    names = [(r.kind, r.name) for r in found]
    at = {name: i for i, name in enumerate(names)}
    step = np.zeros((len(names), len(names)))
    for d, r in links:
        step[at["developer", d], at["repository", r]] = step[at["repository", r], at["developer", d]] = 1
    assert [r.links for r in found] == step.sum(axis=0).tolist()
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * step / step.sum(axis=0), np.full(len(names), 0.15 / len(names)))
    assert np.abs(np.array([r.score for r in found]) / exact - 1).max() < 0.005
    assert collaboration_rank(spark.createDataFrame([], "actor_login string, repo_name string")).count() == 0
