"""From topic records to typed, flat and timed events, and to commit rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.functions.jsontext import allow_duplicate_keys, parse_json_value, starts_as_object, utf8_text
from tidewater.functions.timefmt import parse_event_time, utc_date

RECORD_KEY = ["topic", "partition", "offset"]

_FIELDS = [
    ("id", "$.id", "string"),
    ("type", "$.type", "string"),
    ("actor", "$.actor", schemas.ACTOR_DDL),
    ("repo", "$.repo", schemas.REPO_DDL),
    ("payload", "$.payload", schemas.PAYLOAD_DDL),
    ("created_at", "$.created_at", "string"),
]


def parse_records(records: DataFrame, more: tuple[tuple[str, str, str], ...] = ()) -> DataFrame:
    """Parse every record's value as one JSON event; all record columns are kept.

    The value is parsed once into a VARIANT and each schema field is cast out
    of it.  Casting a VARIANT nulls just the field (or array element) of the
    wrong kind, leaves other fields intact, turns non-string scalars into their
    JSON text and ignores unknown fields.  ``bad`` marks a null, empty, invalid
    or non-object value; its parsed fields are all null.  ``more`` adds fields
    outside the event schema, each as (column, JSON path, type).
    """
    allow_duplicate_keys(records.sparkSession)
    text = utf8_text(F.col("value"))
    # The parse comes out of a one-row generator: Catalyst never pushes filters
    # on generated columns below the generator, so however the parsed fields
    # are filtered later (bad records, ids, join keys), the value is parsed once.
    parsed = F.inline(
        F.array(
            F.struct(
                parse_json_value(text).alias("_json"),
                F.coalesce(starts_as_object(text), F.lit(False)).alias("_object"),
            )
        )
    )
    with_variant = records.select("*", parsed).withColumn(
        "bad", F.col("_json").isNull() | ~F.col("_object")
    )
    fields = [
        F.when(~F.col("bad"), F.try_variant_get(F.col("_json"), path, ddl)).alias(name)
        for name, path, ddl in (*_FIELDS, *more)
    ]
    return with_variant.select(*records.columns, "bad", *fields)


def parse_events(records: DataFrame) -> DataFrame:
    """Typed events: topic, partition, offset, ingest_ts, bad and the event fields."""
    return parse_records(records).select(
        *RECORD_KEY,
        F.col("timestamp").alias("ingest_ts"),
        "bad",
        *[name for name, _, _ in _FIELDS],
    )


def flatten(parsed: DataFrame) -> DataFrame:
    """Lift nested fields of parsed records into the flat event row."""
    return parsed.select(
        *RECORD_KEY,
        "id",
        "type",
        F.col("actor.display_login").alias("actor_login"),
        F.col("repo.name").alias("repo_name"),
        F.col("payload.commits").alias("commits"),
        "created_at",
        F.col("timestamp").alias("ingest_ts"),
        "headers",
    )


def flatten_events(records: DataFrame) -> DataFrame:
    """Flat events from topic records, keeping ingest time and headers."""
    return flatten(parse_records(records))


def with_event_time(flat: DataFrame) -> DataFrame:
    """Add ``event_ts`` (created_at as an instant) and its UTC ``date``."""
    return flat.withColumn("event_ts", parse_event_time(F.col("created_at"))).withColumn(
        "date", utc_date(F.col("event_ts"))
    )


def event_time(records: DataFrame) -> DataFrame:
    """topic, partition, offset, created_at, event_ts and date of each record."""
    return with_event_time(flatten_events(records)).select(
        *RECORD_KEY, "created_at", "event_ts", "date"
    )


def event_rows(records: DataFrame) -> DataFrame:
    """The stored flat event row: flat fields plus event_ts and date."""
    return with_event_time(flatten_events(records))


def explode_commits(events: DataFrame) -> DataFrame:
    """One row per element of ``commits``; null or empty arrays give none.

    ``posexplode_outer`` followed by a filter on the position yields the same
    rows as ``posexplode`` but keeps every event flowing through the plan, so
    a watermark on ``event_ts`` advances on events without commits too.
    """
    exploded = events.select(
        *[c for c in RECORD_KEY if c in events.columns],
        "repo_name",
        "event_ts",
        F.posexplode_outer("commits").alias("pos", "commit"),
    ).filter(F.col("pos").isNotNull())
    return exploded.select(
        *[c for c in RECORD_KEY if c in events.columns],
        F.col("pos").cast("int").alias("pos"),
        "repo_name",
        F.col("commit.sha").alias("sha"),
        F.col("commit.message").alias("message"),
        F.col("commit.author.name").alias("author_name"),
        "event_ts",
    )
