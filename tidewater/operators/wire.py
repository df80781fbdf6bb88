"""Avro wire formats: schema lookup, encoding, schema-id framing and decoding.

Everything except the Avro body codec is a Spark expression: the schema
catalog is joined by type or by id (a small reference table that Catalyst
broadcasts when its size estimate allows), and framing reads the magic byte
and the big-endian schema id with ``substring``/``hex``/``conv``.  The body
codec runs in Arrow-batched pandas UDFs on only the rows that need it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tidewater.functions import avro
from tidewater.functions.jsontext import utf8_text
from tidewater.functions.timefmt import parse_event_time, utc_date
from tidewater.operators.events import RECORD_KEY, parse_records

BAD_MAGIC = "bad_magic"
DECODE_FAILED = "decode_failed"
UNKNOWN_SCHEMA = "unknown_schema"
SERIALIZATION_FAILED = "serialization_failed"

# Decoded columns and the path of each in the writer schema's record.
DECODED_FIELDS = [
    ("id", ("id",), "string"),
    ("type", ("type",), "string"),
    ("created_at", ("created_at",), "string"),
    ("actor_login", ("actor", "display_login"), "string"),
    ("repo_name", ("repo", "name"), "string"),
    ("size", ("payload", "size"), "int"),
    ("ref", ("payload", "ref"), "string"),
    ("ref_type", ("payload", "ref_type"), "string"),
]
_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType()}
DECODED = T.StructType(
    [T.StructField(n, _SPARK_TYPES[t]) for n, _, t in DECODED_FIELDS]
    + [T.StructField("failed", T.BooleanType())]
)
ENCODED = T.StructType(
    [T.StructField("body", T.BinaryType()), T.StructField("error", T.StringType())]
)


def latest_schemas(catalog: DataFrame) -> DataFrame:
    """type, schema_id and schema_json of the highest version per event type."""
    return catalog.groupBy("type").agg(
        F.max_by("schema_id", "version").alias("schema_id"),
        F.max_by("schema_json", "version").alias("schema_json"),
    )


def schema_by_type(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """topic, partition, offset, type and the schema_id serving that type (or null)."""
    latest = latest_schemas(catalog).select(
        F.col("type").alias("_schema_type"), "schema_id"
    )
    joined = events.join(latest, events["type"] == latest["_schema_type"], "left")
    return joined.select(*RECORD_KEY, "type", "schema_id")


def magic_byte(value: Column) -> Column:
    """First byte of a binary value, as an unsigned integer."""
    return F.conv(F.hex(F.substring(value, 1, 1)), 16, 10).cast("int")


def framed_schema_id(value: Column) -> Column:
    """Bytes 2 to 5 of a framed value as an unsigned big-endian integer."""
    return F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")


def framed_body(value: Column) -> Column:
    """The Avro body after the five-byte frame header."""
    return F.substring(value, 6, 2_147_483_647)


def frame(schema_id: Column, body: Column) -> Column:
    """Zero magic byte, 4-byte big-endian schema id, then the body."""
    return F.concat(F.unhex(F.lit("00")), F.unhex(F.lpad(F.hex(schema_id), 8, "0")), body)


def _is_framed(value: Column) -> Column:
    return (F.length(value) >= 5) & (magic_byte(value) == 0)


def schema_by_id(frames: DataFrame, catalog: DataFrame) -> DataFrame:
    """For values with a frame header: schema_id, whether the catalog has it, its type."""
    heads = frames.filter(_is_framed(F.col("value"))).select(
        *RECORD_KEY, framed_schema_id(F.col("value")).alias("schema_id")
    )
    cat = catalog.select(F.col("schema_id").alias("_cat_id"), F.col("type"))
    joined = heads.join(cat, heads["schema_id"] == cat["_cat_id"], "left")
    return joined.select(
        *RECORD_KEY, "schema_id", F.col("_cat_id").isNotNull().alias("found"), "type"
    )


@pandas_udf(DECODED)
def _decode_bodies(body: pd.Series, schema_json: pd.Series) -> pd.DataFrame:
    """Decode Avro bodies; rows with a null body give nulls and failed = false."""
    names = [n for n, _, _ in DECODED_FIELDS]
    columns: dict[str, list] = {n: [] for n in names}
    failed: list[bool] = []
    for b, s in zip(body, schema_json):
        rec = None
        bad = False
        if b is not None and s is not None:
            try:
                rec = avro.decode_record(avro.compile_schema(s), bytes(b))
            except (avro.Truncated, avro.UnsupportedSchema):
                bad = True
        failed.append(bad)
        for name, path, _ in DECODED_FIELDS:
            v: object = rec
            for step in path:
                v = v.get(step) if isinstance(v, dict) else None
            columns[name].append(v)
    out = {n: pd.Series(columns[n], dtype="object") for n in names}
    out["size"] = pd.Series(pd.array(columns["size"], dtype="Int32"))
    out["failed"] = pd.Series(failed, dtype="bool")
    return pd.DataFrame(out, index=range(len(failed)))


def decode_framed(frames: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decode schema-id-framed values; a bad record gets a reason, the rest go on.

    Checks, in order: null or empty value (no reason, nothing decoded), first
    byte not 0 (bad_magic), fewer than 5 bytes (decode_failed), schema id not
    in the catalog (unknown_schema), body shorter than the record
    (decode_failed).  Failed rows carry the value as upper-case hex.
    """
    value = F.col("value")
    empty = value.isNull() | (F.length(value) == 0)
    has_header = ~empty & (magic_byte(value) == 0) & (F.length(value) >= 5)
    heads = frames.select(
        *RECORD_KEY,
        "value",
        (F.col("timestamp") if "timestamp" in frames.columns else F.lit(None).cast("timestamp")).alias("timestamp"),
        F.when(has_header, framed_schema_id(value)).alias("schema_id"),
        F.when(empty, F.lit(None))
        .when(magic_byte(value) != 0, F.lit(BAD_MAGIC))
        .when(F.length(value) < 5, F.lit(DECODE_FAILED))
        .alias("_early_reason"),
    )
    cat = catalog.select(F.col("schema_id").alias("_cat_id"), "schema_json")
    joined = heads.join(cat, heads["schema_id"] == cat["_cat_id"], "left")
    needs_decode = has_header & F.col("_cat_id").isNotNull()
    decoded = joined.withColumn(
        "_d",
        _decode_bodies(
            F.when(needs_decode, framed_body(value)), F.when(needs_decode, F.col("schema_json"))
        ),
    )
    reason = (
        F.when(F.col("_early_reason").isNotNull(), F.col("_early_reason"))
        .when(has_header & F.col("_cat_id").isNull(), F.lit(UNKNOWN_SCHEMA))
        .when(F.col("_d.failed"), F.lit(DECODE_FAILED))
    )
    with_reason = decoded.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return with_reason.select(
        *RECORD_KEY,
        "schema_id",
        *[F.when(ok, F.col(f"_d.{n}")).alias(n) for n, _, _ in DECODED_FIELDS],
        "reason",
        F.when(~ok, F.upper(F.hex(value))).alias("original_hex"),
        F.col("timestamp").alias("ingest_ts"),
        empty.alias("empty"),
    )


def decode_framed_rows(frames: DataFrame, catalog: DataFrame) -> DataFrame:
    """decode_framed with its public columns only."""
    return decode_framed(frames, catalog).drop("ingest_ts", "empty")


def framed_events(decoded: DataFrame) -> DataFrame:
    """Flat events from successfully decoded framed records, with event time."""
    good = decoded.filter(F.col("reason").isNull() & ~F.col("empty"))
    event_ts = parse_event_time(F.col("created_at"))
    return good.select(
        *RECORD_KEY,
        "id",
        "type",
        "actor_login",
        "repo_name",
        "created_at",
        "ingest_ts",
        event_ts.alias("event_ts"),
        utc_date(event_ts).alias("date"),
    )


def framed_dead_letters(decoded: DataFrame) -> DataFrame:
    """Dead letters (original hex, reason) of framed records that failed."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        F.col("original_hex").alias("original"), "reason"
    )


@pandas_udf(ENCODED)
def _encode_bodies(value: pd.Series, schema_json: pd.Series) -> pd.DataFrame:
    """Encode JSON event texts with their writer schemas."""
    bodies: list[bytes | None] = []
    errors: list[str | None] = []
    for text, s in zip(value, schema_json):
        body, error = None, None
        if text is not None and s is not None:
            try:
                body = avro.encode_record(avro.compile_schema(s), avro.loads_keeping_numbers(text))
            except (avro.EncodeError, avro.UnsupportedSchema, ValueError):
                error = SERIALIZATION_FAILED
        bodies.append(body)
        errors.append(error)
    return pd.DataFrame(
        {"body": pd.Series(bodies, dtype="object"), "error": pd.Series(errors, dtype="object")},
        index=range(len(bodies)),
    )


def encode_texts(df: DataFrame, text: str, type_col: str, catalog: DataFrame) -> DataFrame:
    """Add ``schema_id``, ``format``, ``body`` and ``error`` for JSON event texts.

    With a catalog schema for the type the text is encoded as bare Avro
    (format avro), or fails with serialization_failed (format null); without
    one it stays JSON (format json, body null).
    """
    latest = latest_schemas(catalog).select(
        F.col("type").alias("_schema_type"), "schema_id", "schema_json"
    )
    joined = df.join(latest, df[type_col] == latest["_schema_type"], "left").drop("_schema_type")
    has_schema = F.col("schema_id").isNotNull()
    encoded = joined.withColumn(
        "_e",
        _encode_bodies(F.when(has_schema, F.col(text)), F.when(has_schema, F.col("schema_json"))),
    )
    failed = F.col("_e.error").isNotNull()
    return encoded.withColumn(
        "format", F.when(~has_schema, F.lit("json")).when(~failed, F.lit("avro"))
    ).withColumn("body", F.col("_e.body")).withColumn("error", F.col("_e.error")).drop(
        "_e", "schema_json"
    )


def encode_avro(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Encode JSON-object records as bare Avro when their type has a schema, else JSON.

    Columns: topic, partition, offset, schema_id, format (avro, json, or null on
    error), value, error (serialization_failed or null).  Expects the columns
    of :func:`tidewater.operators.events.parse_records` with ``bad`` false.
    """
    texts = records.select(*RECORD_KEY, "type", "value", utf8_text(F.col("value")).alias("_text"))
    encoded = encode_texts(texts, "_text", "type", catalog)
    return encoded.select(
        *RECORD_KEY,
        "schema_id",
        "format",
        F.when(F.col("format") == "json", F.col("value"))
        .when(F.col("format") == "avro", F.col("body"))
        .alias("value"),
        "error",
    )


def encode_framed(encoded: DataFrame) -> DataFrame:
    """Frame the Avro rows of :func:`encode_avro`: topic, partition, offset, schema_id, value."""
    return encoded.filter(F.col("format") == "avro").select(
        *RECORD_KEY, "schema_id", frame(F.col("schema_id"), F.col("value")).alias("value")
    )


def topic_to_framed_avro(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Re-encode JSON topic events as framed Avro where a schema exists, else keep JSON.

    Only records whose value is a JSON object with a present, non-empty id
    take part.  Columns: topic, partition, offset, schema_id, format, value, error.
    """
    parsed = parse_records(records)
    usable = parsed.filter(~F.col("bad") & F.col("id").isNotNull() & (F.col("id") != ""))
    encoded = encode_avro(usable, catalog)
    is_avro = F.col("format") == "avro"
    return encoded.select(
        *RECORD_KEY,
        "schema_id",
        "format",
        F.when(is_avro, frame(F.col("schema_id"), F.col("value")))
        .otherwise(F.col("value"))
        .alias("value"),
        "error",
    )
