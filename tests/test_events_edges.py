"""Edge events through parsing, the six windowed metrics and the summaries."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import records
from pyspark.sql import functions as F

from tidewater.operators import events as E
from tidewater.operators import metrics as M
from tidewater.operators import summary as SUM

EDGE_VALUES = [
    '{"id":"101","type":"PushEvent","repo":{"name":"a/x"},"created_at":"2024-01-01T10:00:00Z",'
    '"payload":{"commits":[{"message":"good fix"},{"message":"bad crash"},{"message":null}]}}',
    '{"id":"102","type":"PushEvent","repo":{"name":"a/x"},"created_at":"2024-01-01T10:59:59Z",'
    '"payload":{"commits":[]}}',
    '{"id":103,"type":"WatchEvent","repo":{"name":"a/x"},"created_at":"2024-01-01T11:00:00Z","extra":true}',
    '{"type":"WatchEvent","repo":{"name":"b/y"},"created_at":"2024-01-01T11:30:00Z"}',
    '{"id":"105","type":"PushEvent","created_at":"2024-01-01T23:30:00-03:00","payload":{"commits":[{"sha":"f"}]}}',
    '{"id":"106","type":"ForkEvent","repo":{"name":"b/y"},"created_at":"nope"}',
    "{oops",
]
LEXICON = [("good", 2.0), ("fix", 1.0), ("bad", -2.5), ("crash", -1.5)]


def h(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


@pytest.fixture(scope="module")
def events(spark):
    return E.event_rows(records(spark, EDGE_VALUES))


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "token string, valence double")


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_parse_keeps_bad_records_and_numbers_as_text(spark):
    parsed = E.parse_events(records(spark, EDGE_VALUES + ["", "[1]", '"x"'])).orderBy("offset").collect()
    assert [r.bad for r in parsed] == [False] * 6 + [True] * 4
    assert parsed[2].id == "103"
    assert parsed[3].id is None and parsed[3].repo.name == "b/y"
    assert all(r.type is None for r in parsed[6:])


def test_wrong_kind_nulls_only_that_field(spark):
    value = ('{"id":"1","repo":"a/x","actor":{"display_login":{"k":1}},'
             '"payload":{"commits":[{"message":"m","author":"x"},"s"],"ref":"r"}}')
    row = E.parse_events(records(spark, [value])).collect()[0]
    assert row.repo is None
    assert row.actor.display_login == '{"k":1}'
    assert row.payload.ref == "r"
    assert row.payload.commits[0].message == "m" and row.payload.commits[0].author is None
    assert row.payload.commits[1] is None


def test_event_time_rules(spark):
    texts = ["2025-06-02T10:00:00Z", "2025-06-02T10:00:00.123456+05:30", "2025-06-02T10:00:00.1234567Z",
             "2025-02-30T10:00:00Z", "2025-06-02t10:00:00z", "2025-06-02 10:00:00Z", "", None]
    values = ['{"id":"1","created_at":%s}' % ("null" if t is None else '"%s"' % t) for t in texts]
    got = E.event_time(records(spark, values)).orderBy("offset").collect()
    assert got[0].event_ts.replace(tzinfo=None) == dt.datetime(2025, 6, 2, 10, 0)
    assert got[1].date == dt.date(2025, 6, 2)
    assert [r.event_ts for r in got[2:]] == [None] * 6


def test_event_time_ignores_session_zone(spark):
    values = ['{"id":"1","created_at":"2024-01-01T23:30:00-03:00"}']
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = E.event_time(records(spark, values)).select(F.unix_micros("event_ts"), "date").collect()
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = E.event_time(records(spark, values)).select(F.unix_micros("event_ts"), "date").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tokyo == utc
    assert utc[0][1] == dt.date(2024, 1, 2)


def test_events_by_repo_1h(events):
    got = rows(M.events_by_repo_1h(events), "window_start", "repo_name", "events_count")
    want = [(h(1, 10), "a/x", 2), (h(1, 11), "a/x", 1), (h(1, 11), "b/y", 0), (h(2, 2), None, 1)]
    assert got == sorted(want, key=repr)


def test_types_1h_and_24h(events):
    assert rows(M.types_1h(events), "window_start", "type", "count") == sorted(
        [(h(1, 10), "PushEvent", 2), (h(1, 11), "WatchEvent", 1), (h(2, 2), "PushEvent", 1)], key=repr)
    assert rows(M.types_24h(events), "window_start", "type", "count", "date") == sorted(
        [(h(1, 0), "PushEvent", 2, dt.date(2024, 1, 1)), (h(1, 0), "WatchEvent", 1, dt.date(2024, 1, 1)),
         (h(2, 0), "PushEvent", 1, dt.date(2024, 1, 2))], key=repr)


def test_commits_and_tz(events):
    commits = E.explode_commits(events)
    assert rows(M.commits_1h(commits), "window_start", "repo_name", "commits") == sorted(
        [(h(1, 10), "a/x", 2), (h(2, 2), None, 0)], key=repr)
    assert rows(M.tz_24h(events), "window_start", "timezone", "count") == sorted(
        [(h(1, 0), None, 3), (h(2, 0), None, 1)], key=repr)


def test_hourly_types_sum_to_daily(events):
    hourly = M.types_1h(events).groupBy("date", "type").agg(F.sum("count").alias("n"))
    daily = M.types_24h(events).select("date", "type", F.col("count").alias("n"))
    assert rows(hourly, "date", "type", "n") == rows(daily, "date", "type", "n")


@pytest.fixture(scope="module")
def stored(events):
    return events.select("id", "type", "actor_login", "repo_name", "commits", "created_at",
                         "ingest_ts", "event_ts", "date")


def test_summaries(stored, lexicon):
    assert SUM.table_profile(stored).collect()[0].rows == 7
    assert SUM.commit_total(stored).collect()[0].commits == 4
    assert rows(SUM.type_distribution(stored), "type", "count", "rank") == sorted(
        [("PushEvent", 3, 1), ("WatchEvent", 2, 2), ("ForkEvent", 1, 3)], key=repr)
    assert rows(SUM.sentiment_distribution(stored, lexicon), "sentiment", "count") == sorted(
        [("neutral", 2), ("negative", 1), ("positive", 1)], key=repr)
    minutes = [r.minute for r in SUM.events_per_minute(stored).orderBy("minute").collect()]
    assert minutes == [h(1, 10), h(1, 10, 59), h(1, 11), h(1, 11, 30), h(2, 2, 30)]
    assert rows(SUM.top_repos(stored), "repo_name", "events", "rank") == [("a/x", 3, 1), ("b/y", 2, 2)]


def test_missing_columns_give_empty_or_zero(stored):
    assert SUM.commit_total(stored.drop("commits")).collect()[0].commits == 0
    assert SUM.type_distribution(stored.drop("type")).count() == 0
    report = SUM.report_tables(stored.drop("commits", "type"))
    sections = {r.section for r in report.collect()}
    assert "event_types" not in sections and "commits_count" in sections
