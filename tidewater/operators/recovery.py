"""Take failed events out of dead-letter records and tell which to publish again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import DEFAULT_TOPIC_PREFIX
from tidewater.functions.jsontext import (
    allow_duplicate_keys,
    parse_json_value,
    starts_as_object,
    utf8_text,
    variant_string,
    variant_text,
)

REPLAYED, DUPLICATE, REJECTED = "replayed", "duplicate", "rejected"

#: What became of each dead-letter record, as stored; the outcome, not the event itself.
LEDGER = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)


def replay_outcomes(records: DataFrame, prefix: str = DEFAULT_TOPIC_PREFIX, ledger: DataFrame | None = None) -> DataFrame:
    """One row per dead-letter record: partition, offset, outcome, id, topic, key, value and dead_letter.

    A record's value should be a JSON object whose field ``original`` is the failed event.  Without
    that, or without an id in the event, it is rejected.  Of the others with one id the first, by
    broker time, partition and offset, is replayed, unless ``ledger`` has replayed the id before:
    ``topic`` and ``key`` follow from the event's type, and ``value`` is its JSON text.
    ``dead_letter`` is the whole value of a rejected record.
    """
    allow_duplicate_keys(records.sparkSession)
    text = utf8_text(F.col("value"))
    # Out of a generator, so that the value is parsed once however its fields are used.
    parsed = F.inline(F.array(F.struct(
        F.when(starts_as_object(text), F.try_variant_get(parse_json_value(text), "$.original", "variant")).alias("_event")
    )))
    event = records.select("partition", "offset", F.col("timestamp").alias("_at"), text.alias("_whole"), parsed)
    body = variant_text(F.col("_event"))
    is_object = body.startswith("{")
    with_id = event.select(
        "*",
        body.alias("_body"),
        F.when(is_object, F.nullif(variant_string(F.col("_event"), "$.id"), F.lit(""))).alias("id"),
        F.coalesce(F.when(is_object, variant_string(F.col("_event"), "$.type")), F.lit("unknown")).alias("_type"),
    ).drop("_event")
    place = F.struct("_at", "partition", "offset")
    first = with_id.where("id is not null").groupBy("id").agg(F.min(place).alias("_first"))
    if ledger is not None:
        first = first.join(ledger.where(F.col("outcome") == REPLAYED).select("id"), "id", "left_anti")
    joined = with_id.join(first, "id", "left")
    again = F.coalesce(F.col("_first") == place, F.lit(False))
    return joined.select(
        "partition",
        "offset",
        F.when(F.col("id").isNull(), REJECTED).when(again, REPLAYED).otherwise(DUPLICATE).alias("outcome"),
        "id",
        F.when(again, F.concat(F.lit(f"{prefix}."), "_type")).alias("topic"),
        F.when(again, F.encode("_type", "UTF-8")).alias("key"),
        F.when(again, F.col("_body")).alias("value"),
        F.when(F.col("id").isNull(), F.col("_whole")).alias("dead_letter"),
    )


def unwrapped(records: DataFrame) -> DataFrame:
    """``topic, key, original, reason, ts, headers`` of dead-letter records; the original as JSON text."""
    allow_duplicate_keys(records.sparkSession)
    parsed = F.inline(F.array(F.struct(parse_json_value(utf8_text(F.col("value"))).alias("_envelope"))))
    return records.select("topic", "key", "headers", parsed).select(
        "topic",
        "key",
        variant_text(F.try_variant_get("_envelope", "$.original", "variant")).alias("original"),
        F.try_variant_get("_envelope", "$.reason", "string").alias("reason"),
        F.try_variant_get("_envelope", "$.ts", "bigint").alias("ts"),
        "headers",
    )
