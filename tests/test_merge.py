"""A table in which each event stands once, whatever the order and division of deliveries."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from compare import spark_rows
from pyspark.sql import types as T

from tidewater.plans import batch, streams
from tidewater.sinks.merge import merge_first

SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("at", T.IntegerType()), T.StructField("note", T.StringType()),
     T.StructField("date", T.DateType())]
)


def _deliveries(rng: random.Random) -> list[tuple]:
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(4)] + [None]
    return [(f"e{rng.randint(0, 40)}", at, rng.choice(["a", None, "ü"]), rng.choice(days)) for at in range(120)]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_merges_gives_the_first_deliveries(spark, tmp_path, seed):
    rng = random.Random(seed)
    rows = _deliveries(rng)
    want = {}
    for row in rows:  # in the order of delivery
        want.setdefault(row[0], row)
    rng.shuffle(rows)
    table = str(tmp_path / "table")
    for part in (rows[:50], rows[50:51], rows[51:]):
        merge_first(spark.createDataFrame(part, SCHEMA), table, SCHEMA, "id", ["at"], "date")
    found = sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(table).collect())
    assert found == sorted(want.values())
    # Repeated rows change nothing, and write nothing.
    assert merge_first(spark.createDataFrame(rows, SCHEMA), table, SCHEMA, "id", ["at"], "date") == 0


def test_only_touched_dates_are_written(spark, tmp_path):
    table, day = str(tmp_path / "table"), dt.date(2024, 1, 1)
    rows = [(str(i), 10, None, day + dt.timedelta(days=i % 3)) for i in range(9)]
    assert merge_first(spark.createDataFrame(rows, SCHEMA), table, SCHEMA, "id", ["at"], "date") == 3
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "table" / "date=2024-01-02").glob("part-*")}
    # Event 0 was delivered earlier, with another date: it moves, and the date between is left alone.
    moved = spark.createDataFrame([("0", 5, "moved", day + dt.timedelta(days=2))], SCHEMA)
    assert merge_first(moved, table, SCHEMA, "id", ["at"], "date") == 2
    assert {f: f.stat().st_mtime_ns for f in (tmp_path / "table" / "date=2024-01-02").glob("part-*")} == before
    found = spark.read.schema(SCHEMA).parquet(table).where("id = '0'").collect()
    assert [tuple(r) for r in found] == [("0", 5, "moved", day + dt.timedelta(days=2))]


def test_both_formats_merge_into_one_table(spark, sf0001):
    merged = streams.exactly_once_events(spark, sf0001)
    ids = {r.id for r in batch.event_table_rows(spark, sf0001).select("id").collect()}
    ids |= {r.id for r in batch.framed_topic_consume(spark, sf0001).select("id").collect()}
    found = [r.id for r in merged.select("id").collect()]
    assert sorted(found) == sorted(i for i in ids if i)
    # The events that only the JSON topics hold are stored as these topics give them first.
    json_rows = spark_rows(batch.event_table_rows(spark, sf0001).select("id", "type", "created_at"))
    framed = spark_rows(batch.framed_topic_consume(spark, sf0001).select("id", "type", "created_at"))
    assert not spark_rows(merged.select("id", "type", "created_at")) - json_rows - framed
