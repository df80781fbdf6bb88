"""Upkeep signs, language trends, leaked credentials, scorers and the live job, against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from compare import spark_rows
from pyspark.sql import functions as F
from tidewater.operators.upkeep import credential_leaks
from tidewater.plans import batch, streams


def test_credential_leaks(spark):
    # Made-up credentials.
    texts = [
        "token=abcdefgh12345678", "\U0001f600 My_API-Key : 'abcd/efgh+1234.5678' and Password=\n\"aaaaaaaaaaaaaaa1\"",
        "secret=abcdefghijklmnopqrst", "secret=short1", "token=secret=abcdefgh12345678token=x", "", None,
        "apikey:token0123456789abcdef apikey==abcdefgh12345678", "token " + "x" * 50, "tokentoken=0123456789abcdeF\u00e9",
    ]
    pattern = re.compile(
        r"(?=(token|secret|password|apikey|api_key|api-key)[ \t\r\n]*[=:][ \t\r\n]*[\"']?([A-Za-z0-9_\-./+]{16,}))",
        re.IGNORECASE | re.ASCII)
    want = sorted(
        (i, m.start(), m[1].lower(), m[2][:4], len(m[2]))
        for i, t in enumerate(texts) for m in pattern.finditer(t or "")
        if re.search("[A-Za-z]", m[2]) and re.search("[0-9]", m[2]))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, credential_leaks(rows, "doc_id", "text").collect())) == want
    assert len(want) == 6


def test_dependency_health(spark, sf001):
    ids, times = defaultdict(lambda: defaultdict(set)), defaultdict(lambda: defaultdict(list))
    events = batch.events_table(spark, sf001).select("repo_name", "id", "type", "actor_login", "event_ts")
    for r in events.collect():
        if r.repo_name is None or not r.id:
            continue
        ids[r.repo_name][r.type].add(r.id)
        if r.type == "PushEvent" and r.actor_login is not None:
            ids[r.repo_name]["pushers"].add(r.actor_login)
        if r.event_ts is not None:
            times[r.repo_name][r.type].append(r.event_ts)
    got = {r.repo_name: r for r in batch.dependency_health(spark, sf001).collect()}
    assert got.keys() == ids.keys()
    for repo, r in got.items():
        mine, when = ids[repo], times[repo]
        assert (r.pushes, r.pushers, r.releases) == tuple(len(mine[k]) for k in ("PushEvent", "pushers", "ReleaseEvent"))
        assert r.last_push == max(when["PushEvent"], default=None)
        assert r.last_activity == max((t for ts in list(when.values()) for t in ts), default=None)
        assert r.issues_opened + r.issues_closed <= 2 * len(mine["IssuesEvent"])


def test_language_trends(spark, sf001):
    language = {r.repo_name: r.language for r in spark.read.parquet(f"{sf001}/repo_languages.parquet").collect()}
    want = Counter()
    for r in batch.events_table(spark, sf001).filter("event_ts is not null").collect():
        want[r.date, language.get(r.repo_name)] += r.id is not None
    got = batch.language_trends_24h(spark, sf001).collect()
    assert {(r.date, r.language): r["count"] for r in got} == dict(want) and len(got) == len(want)


def test_live_job_holds_the_batch_rows(spark, sf0001):
    metrics = batch.metric_rows(spark, sf0001).groupBy(F.col("metric").alias("output"), "date").agg(
        F.count("*").alias("rows"), F.sum("count").alias("total"))
    want = metrics
    for name, rows in (("event_table_sink", batch.event_table_rows(spark, sf0001)),
                       ("commit_table_sink", batch.commit_table_rows(spark, sf0001)),
                       ("trace_spans", batch.trace_spans(spark, sf0001).select(F.lit(None).cast("date").alias("date")))):
        want = want.unionByName(rows.groupBy("date").agg(F.count("*").alias("rows")).withColumns(
            {"output": F.lit(name), "total": F.lit(None).cast("long")}))
    columns = ["output", "date", "rows", "total"]
    assert spark_rows(streams.live_activity_job(spark, sf0001).select(*columns)) == spark_rows(want.select(*columns))
