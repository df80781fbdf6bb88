"""Operational views of the topics: throughput, lag, lateness, redelivery, dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater import DEFAULT_DEAD_LETTER_TOPIC
from tidewater.functions.jsontext import allow_duplicate_keys, parse_json_value, utf8_text
from tidewater.functions.timefmt import epoch_seconds_to_hour, floor_time, utc_date
from tidewater.operators.events import RECORD_KEY
from tidewater.session import run_folder

NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def ingest_throughput(records: DataFrame, seconds: int = 30) -> DataFrame:
    """Records per interval of broker time, with rate and running total.

    The running total is a window over the aggregated intervals (one row per
    busy interval), not over the records.
    """
    per = records.groupBy(floor_time(F.col("timestamp"), seconds).alias("window_start")).agg(
        F.count("*").alias("count")
    )
    running = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        "window_start",
        (F.col("window_start") + F.make_dt_interval(secs=F.lit(seconds))).alias("window_end"),
        "count",
        (F.col("count") / F.lit(float(seconds))).alias("per_second"),
        F.sum("count").over(running).alias("running_total"),
    )


def dead_letter_reasons(records: DataFrame, topic: str = DEFAULT_DEAD_LETTER_TOPIC) -> DataFrame:
    """Dead-letter records per (hour of their ``ts``, reason)."""
    allow_duplicate_keys(records.sparkSession)
    dlq = records.filter(F.col("topic") == F.lit(topic))
    v = parse_json_value(utf8_text(F.col("value")))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    ts = F.try_variant_get(v, "$.ts", "variant")
    ts_is_number = F.coalesce(F.schema_of_variant(ts).rlike(NUMBER_KINDS), F.lit(False))
    seconds = F.floor(F.try_variant_get(v, "$.ts", "double"))
    # A time outside the years 1 to 9999 has no timestamp; its hour is null.
    in_range = seconds.between(-62_135_596_800, 253_402_300_799)
    hour = F.when(is_object & ts_is_number & in_range, epoch_seconds_to_hour(seconds))
    reason = F.when(is_object, F.try_variant_get(v, "$.reason", "string"))
    return dlq.groupBy(hour.alias("hour"), reason.alias("reason")).agg(F.count("*").alias("count"))


def ingest_lag_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC date of event time: records, exact max lag and approximate p50/p99.

    ``lag`` is broker time minus event time in seconds.  ``percentile_approx``
    keeps a bounded sketch per date and returns stored values with rank error
    at most records / ``accuracy``.
    """
    lag = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / F.lit(1e6)
    grouped = events.groupBy(utc_date(F.col("event_ts")).alias("date")).agg(
        F.count(lag).alias("records"),
        F.max(lag).alias("max_lag"),
        F.percentile_approx(lag, [0.5, 0.99], accuracy).alias("_q"),
    )
    # Untimed records form the group with no lag; HAVING drops it.
    return grouped.filter(F.col("records") > 0).select(
        "date", "records", "max_lag", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")
    )


def redelivered_records(records: DataFrame) -> DataFrame:
    """Groups of identical records (topic, key, value, headers; nulls equal).

    Records are told apart by topic and a SHA-256 digest of the rest, so one aggregation over one
    scan finds the groups and neither values nor headers are shuffled.
    """
    digest = F.sha2(
        F.to_json(
            F.struct(
                F.hex("key").alias("k"), F.hex("value").alias("v"), F.col("headers").alias("h")
            )
        ),
        256,
    )
    groups = records.groupBy("topic", digest.alias("_digest")).agg(
        F.min("offset").alias("first_offset"),
        F.count("*").alias("copies"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return groups.filter(F.col("copies") >= 2).drop("_digest")


def late_data(events: DataFrame, allowance: str = "10 minutes") -> DataFrame:
    """Records an hourly windowed metric would drop as late under ``allowance``.

    Records are ordered by broker time, then topic, partition, offset.  The
    watermark before a record is the largest earlier event time minus the
    allowance; a record is late when its hour window ends at or before it.
    The running maximum is computed in two levels: within stretches of equally
    many records, then carried across over one row per stretch, so neither all
    records nor a burst of them is left to one task.  Both levels read the times
    from a stored copy, so the messages are parsed once.
    """
    spark, path = events.sparkSession, run_folder(events.sparkSession, "record-times")
    times = events.select(*RECORD_KEY, "ingest_ts", "event_ts").repartitionByRange("ingest_ts", *RECORD_KEY)
    times.withColumn("_b", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    inside = Window.partitionBy("_b").orderBy("ingest_ts", *RECORD_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = rows.withColumn("_inside", F.max("event_ts").over(inside))
    per_bucket = scanned.groupBy("_b").agg(F.max("event_ts").alias("_bmax"))
    across = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_b", F.max("_bmax").over(across).alias("_before"))
    joined = scanned.join(carried, "_b", "left")
    seen = F.greatest(F.col("_inside"), F.col("_before"))
    watermark = seen - F.expr(f"INTERVAL {allowance}")
    window_end = floor_time(F.col("event_ts"), 3600) + F.expr("INTERVAL 1 HOUR")
    flagged = joined.withColumn("watermark", watermark)
    return flagged.filter(window_end <= F.col("watermark")).select(
        *RECORD_KEY, "event_ts", "watermark"
    )
