"""The command line lists jobs and runs one into a Parquet folder."""

from __future__ import annotations

import tempfile

import pytest
from builders import records

from tidewater import __main__ as cli
from tidewater.__main__ import jobs, main
from tidewater.sinks.files import write_records
from tidewater.sources.topics import file_topic_stream
from tidewater.streaming import runners


def test_list_has_the_jobs(capsys):
    assert main(["list"]) == 0
    listed = set(capsys.readouterr().out.split())
    assert {"events_by_repo_1h", "feed_to_topics", "metric_fanout", "report_tables"} <= listed
    assert "topic_table" not in listed and set(jobs()) == listed


def test_run_writes_parquet(spark, sf0001):
    out = tempfile.mkdtemp(prefix="tidewater-cli-") + "/types"
    assert main(["run", "types_24h", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_live_starts_all_outputs_on_the_topics_and_ends_with_a_failure(spark, sf0001, tmp_path, monkeypatch):
    # Files stand in for the broker; the made-up failure ends the job, which else runs on.
    write_records(records(spark, ['{"id":"1","type":"PushEvent","created_at":"2024-01-01T10:00:00Z"}']), str(tmp_path / "in"))
    asked = []

    def topics(session, *options):
        asked.append(options)
        return file_topic_stream(session, str(tmp_path / "in"))

    def stop_when_stored(queries):
        queries = list(queries)
        for query in queries:
            query.processAllAvailable()
        queries[0].stop()
        for query in queries:
            query.stop()
        assert len(queries) == 9
        raise RuntimeError("a query failed")

    monkeypatch.setattr(cli, "kafka_topic_stream", topics)
    monkeypatch.setattr(runners, "await_all", stop_when_stored)
    with pytest.raises(RuntimeError, match="a query failed"):
        main(["live", "--servers", "broker:9092", "--lexicon", f"{sf0001}/sentiment_lexicon.parquet",
              "--folder", str(tmp_path / "live"), "--max-records", "500"])
    assert asked == [("broker:9092", "dev_events", "latest", 500)]
    assert spark.read.parquet(str(tmp_path / "live" / "event_table")).count() == 1
