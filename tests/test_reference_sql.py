"""Each job with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest
from compare import diff, duckdb_rows, spark_rows

from tidewater.plans import batch, reference_sql, streams

TABLES = [
    "event_messages", "event_archive", "feed_pages", "framed_messages",
    "schema_catalog", "sentiment_lexicon", "repo_languages",
]


# Jobs whose result another statement states: job -> statement.
SHARED = {
    "checkpoint_resume": "events_by_repo_1h",
    "metric_sink": "events_by_repo_1h",
    "bounded_intake": "event_topic_positions",
}


def job(name: str):
    return getattr(batch, name, None) or getattr(streams, name)


@pytest.mark.parametrize("name", [n for n in reference_sql.available() if n not in SHARED.values()
                                  or hasattr(batch, n)])
def test_job_matches_reference_sql(spark, sf001, name):
    got = spark_rows(job(name)(spark, sf001))
    want = duckdb_rows(reference_sql.statement(name), sf001, TABLES)
    assert got == want, diff(got, want)
