"""Topic selection: a prefix, a literal dot, then at least one more character."""

from __future__ import annotations

import re

from builders import records

from tidewater.sources.topics import topic_pattern, topic_records

TOPICS = ["dev_events.PushEvent", "dev_events.", "dev_events_dlq", "dev_eventsXPushEvent",
          "Dev_events.PushEvent", "dev_events.None", "dev_events.a.b", "other.dev_events.x"]
KEPT = {"dev_events.PushEvent", "dev_events.None", "dev_events.a.b"}


def test_subscription_pattern():
    pattern = topic_pattern("dev_events")
    assert {t for t in TOPICS if re.fullmatch(pattern, t)} == KEPT
    assert re.fullmatch(topic_pattern("a.b"), "aXb.c") is None  # the prefix is quoted


def test_file_form_keeps_the_same_topics(spark):
    frames = [records(spark, ['{"id":"1"}'], topic=t) for t in TOPICS]
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    assert {r.topic for r in topic_records(df).collect()} == KEPT
