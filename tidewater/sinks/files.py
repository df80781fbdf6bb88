"""File sinks for tables, metrics, topic records and dead letters."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.schemas import RECORD


def write_records(
    records: DataFrame,
    folder: str,
    records_per_file: int | None = None,
    mode: str = "errorifexists",
    partition_by: tuple[str, ...] = (),
) -> None:
    """Land topic records (Kafka record schema) as Parquet files, oldest first.

    Every task sorts its records by broker time, and each file holds at most ``records_per_file`` records, so a file stream over the
    folder with ``maxFilesPerTrigger`` takes a bounded number per micro-batch.  ``partition_by`` names
    further columns, whose values get folders of their own.
    """
    writer = (
        records.select(*[f.name for f in RECORD.fields], *partition_by)
        .sortWithinPartitions(*partition_by, "timestamp", "topic", "partition", "offset")
        .write.mode(mode)
        .partitionBy(*partition_by)
    )
    if records_per_file is not None:
        writer = writer.option("maxRecordsPerFile", records_per_file)
    writer.parquet(folder)


def topic_sink_files(routed: DataFrame, folder: str, headers_col: str | None = None) -> None:
    """Write routed records to one folder per topic (``topic=<name>``).

    The batch form of publishing when no broker is reachable; each record
    keeps its key, value (bytes) and headers.
    """
    headers = (
        F.col(headers_col)
        if headers_col
        else F.array().cast("array<struct<key:string,value:binary>>")
    )
    routed.select("topic", "key", F.col("value").cast("binary").alias("value"), headers.alias("headers")).write.mode(
        "errorifexists"
    ).partitionBy("topic").parquet(folder)


def topic_sink_kafka(routed: DataFrame, bootstrap_servers: str) -> None:
    """Publish routed records to Kafka; each row goes to the topic in its row.

    Delivery failures surface as task failures and are retried by Spark.
    """
    (
        routed.select("topic", "key", F.col("value").cast("binary").alias("value"), "headers")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("includeHeaders", "true")
        .save()
    )


TOPIC_FOLDERS = T.StructType(
    [f for f in RECORD.fields if f.name in ("key", "value", "headers")]
    + [T.StructField("topic", T.StringType())]
)


def read_topic_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read back a folder written by :func:`topic_sink_files`."""
    return read_table(spark, folder, TOPIC_FOLDERS).select("topic", "key", "value", "headers")


def start_table_stream(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: str = "date",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table partitioned by ``partition_by``.

    The file sink commits each micro-batch through its metadata log, so the
    table receives every row exactly once across restarts.
    """
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy(partition_by)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


def write_batch_partition(df: DataFrame, folder: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write rows of one micro-batch under ``batch=<id>``, replacing an earlier attempt."""
    (
        df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch")
        .parquet(folder)
    )


def write_batch_once(df: DataFrame, folder: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write rows of one micro-batch to ``batch=<id>``, which appears whole or not at all.

    For tables that other streams read: a micro-batch that is run again after its rows have appeared
    writes nothing, so no reader meets them twice.  An attempt that failed leaves its files in a
    folder that readers skip.
    """
    spark = df.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    done, staged = path(f"{folder}/batch={batch_id}"), path(f"{folder}/_attempts/{uuid.uuid4().hex}")
    files = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(done):
        return
    df.write.partitionBy(*partition_by).parquet(staged.toString())
    if not files.rename(staged, done):
        raise OSError(f"could not rename {staged.toString()} to {done.toString()}")


def stored_rows(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame | None:
    """The table in ``folder``, or None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with its known schema, so an empty output reads as empty."""
    return spark.read.schema(schema).parquet(path)


def dead_letter_envelopes(dead: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep``, original, reason and ts (epoch seconds at write time)."""
    return dead.select(
        *keep,
        F.col("original").cast("string").alias("original"),
        "reason",
        F.unix_seconds(F.current_timestamp()).alias("ts"),
    )


DEAD_LETTER_BATCHES = T.StructType(
    [
        T.StructField("original", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


def write_dead_letters_batch(dead: DataFrame, folder: str, batch_id: int, keep: tuple[str, ...] = ()) -> None:
    """Write one micro-batch of dead letters; a retried batch replaces its own output.

    ``keep`` names columns to store besides, such as those that tell where the failed record stood.
    """
    (
        dead_letter_envelopes(dead, keep)
        .withColumn("batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(folder)
    )


#: What a dead-letter record's value holds besides the original.
ENVELOPE = "reason string, ts long"


def dead_letter_records(dead: DataFrame, topic: str, is_json: bool) -> DataFrame:
    """Dead letters as records of ``topic``: no key, and an envelope of original, reason and ts as value.

    An original that ``is_json`` stands in the envelope as that JSON value, any other as a string.
    """
    text = F.coalesce("original", F.lit("null"))
    if not is_json:
        # A JSON string is what stands between the brackets of an array of it.
        quoted = F.to_json(F.array("original"))
        text = F.when(F.col("original").isNull(), "null").otherwise(F.substr(quoted, F.lit(2), F.length(quoted) - 2))
    rest = F.to_json(F.struct("reason", F.unix_seconds(F.current_timestamp()).alias("ts")))
    return dead.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.concat(F.lit('{"original":'), text, F.lit(","), F.substr(rest, F.lit(2))), "UTF-8").alias("value"),
        F.array().cast("array<struct<key:string,value:binary>>").alias("headers"),
    )
