"""Physical plan checks: pushdown, pruning, one parse per record, no Python in metrics."""

from __future__ import annotations

import tempfile

from tidewater.plans import batch
from tidewater.sources.tables import parquet_scan


def executed(df) -> str:
    """The final adaptive plan, after the query has run."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_metric_plan_parses_once_and_pushes_topic_filter(spark, sf001):
    plan = executed(batch.events_by_repo_1h(spark, sf001))
    assert plan.count("parseJson") == 1
    assert "StringStartsWith(topic,dev_events.)" in plan
    assert "Python" not in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_sentiment_metric_has_no_python(spark, sf001):
    plan = executed(batch.sentiment_1h(spark, sf001))
    assert "Python" not in plan and "BroadcastHashJoin" in plan


def test_date_range_prunes_partitions(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tidewater-archive-") + "/t"
    spark.read.parquet(f"{sf001}/event_archive.parquet").write.partitionBy("date").parquet(folder)
    df = parquet_scan(spark, folder, "2025-06-03", "2025-06-04")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    dates = {r.date.isoformat() for r in df.select("date").distinct().collect()}
    assert dates == {"2025-06-03", "2025-06-04"}


def test_date_range_on_stored_file(spark, sf001):
    path = f"{sf001}/event_archive.parquet"
    every = spark.read.parquet(path).collect()
    lo, hi = "2025-06-03", "2025-06-05"
    want = sum(1 for r in every if r.date is not None and lo <= r.date.isoformat() <= hi)
    assert parquet_scan(spark, path, lo, hi).count() == want
    assert parquet_scan(spark, path).count() == len(every)


def test_approximate_ranking_is_cut_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in executed(batch.approx_top_repos_per_hour(spark, sf001))


def test_redelivery_scans_once(spark, sf001):
    assert executed(batch.redelivered_records(spark, sf001)).count("FileScan") == 1
