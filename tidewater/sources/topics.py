"""Topic records: from a Kafka broker, or replayed from files of the same schema.

Every streaming job starts here.  Topics are selected by a prefix followed by a
literal dot, so the dead-letter topic ``<prefix>_dlq`` is never read as events.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import DEFAULT_TOPIC_PREFIX
from tidewater.schemas import RECORD


def topic_pattern(prefix: str = DEFAULT_TOPIC_PREFIX) -> str:
    """Regular expression for ``<prefix>.<anything>``, with the prefix quoted."""
    return re.escape(prefix) + r"\..+"


def matches_prefix(topic: Column, prefix: str = DEFAULT_TOPIC_PREFIX) -> Column:
    """True for topics named ``<prefix>.`` plus at least one character.

    ``startswith`` is pushed into the Parquet scan as a string-prefix filter.
    """
    head = prefix + "."
    return topic.startswith(head) & (F.length(topic) > F.lit(len(head)))


def kafka_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    prefix: str = DEFAULT_TOPIC_PREFIX,
    starting_offsets: str = "latest",
    max_records_per_trigger: int | None = None,
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream all ``<prefix>.*`` topics from Kafka, headers included."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribePattern", topic_pattern(prefix))
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
        .option("failOnDataLoss", "true")
    )
    if max_records_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_records_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def file_topic_stream(
    spark: SparkSession,
    folder: str,
    prefix: str = DEFAULT_TOPIC_PREFIX,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Stream the records of all ``<prefix>.*`` topics (see :func:`file_record_stream`)."""
    records = file_record_stream(spark, folder, max_files_per_trigger, file_glob)
    return records.filter(matches_prefix(F.col("topic"), prefix))


def file_record_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Stream topic records landed as Parquet files with the Kafka record schema.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch (see :func:`tidewater.sinks.files.write_records`, which writes
    files of a bounded number of records).
    """
    reader = spark.readStream.schema(RECORD)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def topic_records(df: DataFrame, prefix: str = DEFAULT_TOPIC_PREFIX) -> DataFrame:
    """Keep the records of ``<prefix>.*`` topics from a record table or stream."""
    return df.filter(matches_prefix(F.col("topic"), prefix))


def read_topic_table(
    spark: SparkSession, path: str, prefix: str = DEFAULT_TOPIC_PREFIX
) -> DataFrame:
    """Batch read of a stored record table, keeping ``<prefix>.*`` topics."""
    return topic_records(spark.read.parquet(path), prefix)
