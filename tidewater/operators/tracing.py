"""Trace context carried in record headers, as tables rather than exports.

Spans are built as rows of a span table next to the metric outputs, so no
micro-batch is ever collected into one process to be exported span by span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import headers as H
from tidewater.functions.timefmt import floor_time
from tidewater.operators.events import RECORD_KEY

SPAN_NAME = "process.event"


def headers_to_map(records: DataFrame) -> DataFrame:
    """topic, partition, offset and the record's headers as a text map."""
    return records.select(*RECORD_KEY, H.headers_to_map(F.col("headers")).alias("headers_map"))


def map_to_headers(mapped: DataFrame) -> DataFrame:
    """One row per map entry: topic, partition, offset, key, value (UTF-8 bytes)."""
    return mapped.select(
        *RECORD_KEY, F.explode(H.map_to_header_entries(F.col("headers_map"))).alias("h")
    ).select(*RECORD_KEY, F.col("h.key").alias("key"), F.col("h.value").alias("value"))


def trace_spans(events: DataFrame) -> DataFrame:
    """One ``process.event`` span per record, parented on its traceparent header.

    Input: flat event rows with headers.  A missing or malformed traceparent
    leaves trace_id, parent_span_id and trace_flags null; bad records still
    get a span.
    """
    m = H.headers_to_map(F.col("headers"))
    spans = events.select(*RECORD_KEY, m.alias("_m"), "id", "type", "repo_name", *(
        ["event_ts"] if "event_ts" in events.columns else []
    ))
    return spans.select(
        *RECORD_KEY,
        F.lit(SPAN_NAME).alias("name"),
        H.traceparent_part(F.col("_m"), 1).alias("trace_id"),
        H.traceparent_part(F.col("_m"), 2).alias("parent_span_id"),
        H.traceparent_part(F.col("_m"), 3).alias("trace_flags"),
        F.col("id").alias("event_id"),
        F.col("type").alias("event_type"),
        F.col("repo_name").alias("repo"),
        *(["event_ts"] if "event_ts" in events.columns else []),
    )


def trace_coverage_1h(spans: DataFrame) -> DataFrame:
    """Per hour of event time: records, traced records and their share."""
    hourly = spans.groupBy(floor_time(F.col("event_ts"), 3600).alias("window_start")).agg(
        F.count("*").alias("records"),
        F.count("trace_id").alias("traced"),
        F.min("event_ts").alias("_t"),
    )
    # HAVING drops the untimed group without pushing a filter into the parse.
    return hourly.filter(F.col("_t").isNotNull()).select(
        "window_start", "records", "traced", (F.col("traced") / F.col("records")).alias("share")
    )
