"""Small record tables built inside the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewater.schemas import RECORD

T0 = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def records(spark: SparkSession, values: list[str | None], topic: str = "dev_events.PushEvent",
            headers: list | None = None, times: list[dt.datetime] | None = None) -> DataFrame:
    """Topic records whose values are the given texts, at offsets 0, 1, 2, ..."""
    rows = []
    for i, v in enumerate(values):
        ts = times[i] if times else T0 + dt.timedelta(seconds=i)
        rows.append((
            None if v is None else b"PushEvent",
            None if v is None else v.encode("utf-8"),
            topic, 0, i, ts, 0,
            headers[i] if headers else None,
        ))
    return spark.createDataFrame(rows, RECORD)
