"""Record headers and W3C trace context, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# version 00, 32 lower-case hex trace id, 16 hex parent span id, 2 hex flags.
TRACEPARENT = r"^00-([0-9a-f]{32})-([0-9a-f]{16})-([0-9a-f]{2})\z"
TRACEPARENT_KEY = "traceparent"


def headers_to_map(headers: Column) -> Column:
    """Header list to a string map.

    A null or empty list gives an empty map; null elements and null keys are
    skipped; for a repeated key the last occurrence wins; a value that is null
    or not valid UTF-8 maps to null.  Shadowed entries are removed before
    ``map_from_entries``, which would reject duplicate keys.
    """
    usable = F.filter(
        F.coalesce(headers, F.array().cast("array<struct<key:string,value:binary>>")),
        lambda h: h.isNotNull() & h["key"].isNotNull(),
    )
    last_only = F.filter(
        usable,
        lambda h, i: ~F.exists(
            F.slice(usable, i + F.lit(2), F.size(usable)),
            lambda later: later["key"] == h["key"],
        ),
    )
    entries = F.transform(
        last_only,
        lambda h: F.struct(
            h["key"].alias("key"),
            F.try_validate_utf8(h["value"].cast("string")).alias("value"),
        ),
    )
    return F.map_from_entries(entries)


def map_to_header_entries(m: Column) -> Column:
    """A string map to header entries (key, UTF-8 bytes); null values stay null."""
    return F.transform(
        F.map_entries(m),
        lambda e: F.struct(e["key"].alias("key"), F.encode(e["value"], "UTF-8").alias("value")),
    )


def traceparent_part(m: Column, group: int) -> Column:
    """Part ``group`` (1 trace id, 2 parent span id, 3 flags) of a valid traceparent."""
    tp = F.element_at(m, F.lit(TRACEPARENT_KEY))
    return F.when(tp.rlike(TRACEPARENT), F.regexp_extract(tp, TRACEPARENT, group))


def outgoing_trace_headers(*identity: Column) -> Column:
    """Header entries carrying a W3C ``traceparent`` for an outgoing record.

    The trace id and span id are taken from a SHA-256 of the record's identity
    (for example feed, poll and position), so a retried write produces the
    same headers.
    """
    digest = F.sha2(F.concat_ws("\u0000", *[c.cast("string") for c in identity]), 256)
    traceparent = F.concat(
        F.lit("00-"), F.substring(digest, 1, 32), F.lit("-"), F.substring(digest, 33, 16), F.lit("-01")
    )
    return map_to_header_entries(F.create_map(F.lit(TRACEPARENT_KEY), traceparent))
