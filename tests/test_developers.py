"""Sessions over several micro-batches, time zones of small examples, and the fields of events."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from compare import spark_rows
from pyspark.sql import functions as F

from tidewater.operators import developers as D
from tidewater.operators import fields as FI
from tidewater.operators import metrics as M
from tidewater.plans import batch
from tidewater.streaming import runners as RUN
from tidewater.streaming import sessions as SS

NOON = dt.datetime(2025, 6, 2, 12)
EVENT = "id string, actor_login string, repo_name string, event_ts timestamp"


def _event(i: str | None, who: str | None, repo: str | None, minutes: float | None) -> tuple:
    return i, who, repo, None if minutes is None else NOON + dt.timedelta(minutes=minutes)


def test_sessions_are_appended_once_over_batches_and_restarts(spark, tmp_path):
    steps = [
        [_event("1", "ann", "r", 0), _event("2", "ann", "s", 29.9), _event("1", "bob", None, 5), _event("", "bob", "r", 6)],
        [_event("3", "ann", "s", 59.9), _event("2", "ann", "s", 29.9), _event("4", None, "r", 61), _event("5", "bob", "r", None)],
        [_event("6", "bob", "r", 200), _event("0", "ann", "r", -10), _event(None, "bob", "r", 201)],
        [_event("7", "bob", "r", 400), _event("8", "ann", "r", 100)],  # the last one is 300 minutes late
    ]
    finished = []

    def at(minutes: float) -> dt.datetime:
        return NOON + dt.timedelta(minutes=minutes)

    for rows in steps:
        spark.createDataFrame(rows, EVENT).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(EVENT).parquet(str(tmp_path / "in"))
        SS.start_sessions(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), 90 * 60, trigger=RUN.ONCE).awaitTermination()
        finished.append(spark.read.schema(SS.SESSIONS).parquet(str(tmp_path / "out/finished")).count())
    assert finished == [0, 0, 3, 4]
    got = {(r.actor_login, r.session_start, r.session_end, r.events, r.repos) for r in SS.read_sessions(spark, str(tmp_path / "out")).collect()}
    assert got == {("bob", at(5), at(5), 1, 0), ("ann", at(-10), at(29.9), 3, 2), ("ann", at(59.9), at(59.9), 1, 1),
                   ("bob", at(200), at(200), 1, 1), ("bob", at(400), at(400), 1, 1)}


def test_time_zones_of_regular_and_restless_developers(spark):
    rows = [("east", d, 6) for d in range(10)] + [("west", d, 23) for d in range(10)] + [("half", d, 11.5) for d in range(10)]
    rows += [("restless", d, 2.4 * d) for d in range(10)] + [("new", d, 6) for d in range(9)] + [("new", 8, 6), (None, 1, 1)]
    events = spark.createDataFrame(
        [(str(i), who, dt.datetime(2025, 6, 1 + d) + dt.timedelta(hours=h)) for i, (who, d, h) in enumerate(rows)],
        "id string, actor_login string, event_ts timestamp")
    zones = D.developer_timezones(events)
    assert {r.actor_login: (r.active_times, r.timezone) for r in zones.collect()} == {
        "east": (10, "UTC+09:00"), "west": (10, "UTC-08:00"), "half": (10, "UTC+04:00"), "restless": (10, None), "new": (9, None)}
    daily = M.tz_24h(D.with_timezone(events, zones)).groupBy("timezone").agg(F.sum("count").alias("n")).collect()
    assert {r.timezone: r.n for r in daily} == {"UTC+09:00": 10, "UTC-08:00": 10, "UTC+04:00": 10, None: 21}


def test_paths_and_kinds():
    value = {"a": {"b.c": [], "": 1}, "l": [[{"x": None}], 2, "t"], "o": {}, "yes": True}
    assert FI.paths_and_kinds(json.dumps(value)) == {
        ("a", "object"), ("a.b.c", "array"), ("a.", "number"), ("l", "array"), ("l[]", "array"), ("l[][]", "object"),
        ("l[][].x", "null"), ("l[]", "number"), ("l[]", "string"), ("o", "object"), ("yes", "boolean")}


def _walk(value, path: str):
    inner = value.items() if isinstance(value, dict) else [(None, v) for v in value]
    for name, v in inner:
        here = f"{path}[]" if name is None else f"{path}.{name}" if path else name
        yield here, {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(v), "number")
        if isinstance(v, (dict, list)):
            yield from _walk(v, here)


def test_field_drift_equals_a_walk_over_every_record(spark, sf001):
    good = batch.parse_events(spark, sf001).where("not bad").select("topic", "partition", "offset", "type")
    records = good.join(batch.topic_table(spark, sf001), ["topic", "partition", "offset"]).collect()
    seen = defaultdict(list)
    for r in records:
        for found in set(_walk(json.loads(r.value), "")):
            seen[(r.type, *found)].append(r.timestamp)
    want = {(*k, len(v), min(v), max(v)) for k, v in seen.items()}
    assert {tuple(r) for r in batch.field_drift(spark, sf001).collect()} == want
    assert FI.field_drift(batch.topic_table(spark, sf001).where("value is null")).isEmpty()
