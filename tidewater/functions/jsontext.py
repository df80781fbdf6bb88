"""Helpers for JSON text held in string or binary columns."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let the session parse objects that repeat a key; the last value counts.

    By default Spark takes such a text for invalid JSON, and one repeated key would cost a feed
    page all of its events.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def utf8_text(value: Column) -> Column:
    """Binary message value read as UTF-8 text."""
    return value.cast("string")


def parse_json_value(text: Column) -> Column:
    """VARIANT of a JSON text; null when the text is null, empty or not exactly one JSON value.

    The parser stops after the first value, so the text is parsed as the first of two array
    elements: anything after it in the text leaves the second one out of place.  The second is a hash
    of the text, which the text itself cannot hold.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n,"), mark.cast("string"), F.lit("]")))
    alone = F.transform(
        F.array(F.try_variant_get(pair, "$", "array<variant>")),
        lambda v: F.when((F.size(v) == 2) & (F.try_variant_get(F.get(v, F.lit(1)), "$", "bigint") == mark), F.get(v, F.lit(0))),
    )
    return alone[0]


def starts_as_object(text: Column) -> Column:
    """True when the first non-blank character is '{'.

    Combined with a successful parse this tells a JSON object from any other
    JSON value without walking the document.
    """
    return text.rlike(r"^\s*\{")


def variant_text(v: Column) -> Column:
    """JSON text of a VARIANT value; a JSON null gives SQL null."""
    return F.when(~F.is_variant_null(v), F.to_json(v))


def variant_is_object(v: Column) -> Column:
    """True when a VARIANT holds a JSON object."""
    return F.schema_of_variant(v).startswith("OBJECT")


def variant_string(v: Column, path: str) -> Column:
    """Text at ``path``: strings as text, other scalars as their JSON text."""
    return F.try_variant_get(v, path, "string")
