"""Schemas shared by the sources, operators and sinks."""

from pyspark.sql import types as T

# The record layout of Spark's Kafka source, also used for file replays.
HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])
RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])

COMMIT_DDL = "struct<sha:string,message:string,author:struct<name:string>>"
COMMITS_DDL = f"array<{COMMIT_DDL}>"
ACTOR_DDL = "struct<id:string,display_login:string,url:string>"
REPO_DDL = "struct<id:string,name:string,url:string>"
PAYLOAD_DDL = f"struct<commits:{COMMITS_DDL},ref:string>"

# The fixed event schema read from each JSON message value.
EVENT_DDL = (
    f"id string, type string, actor {ACTOR_DDL}, repo {REPO_DDL}, "
    f"payload {PAYLOAD_DDL}, created_at string"
)

FEED_PAGE = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("poll_seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

DEAD_LETTER = T.StructType([
    T.StructField("original", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("ts", T.LongType()),
])

# Columns of the stored flat event table, in table order.
ARCHIVE_COLUMNS = [
    "id", "type", "actor_login", "repo_name", "commits", "created_at",
    "ingest_ts", "event_ts", "date",
]

COMMIT = T.StructType([
    T.StructField("sha", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("author", T.StructType([T.StructField("name", T.StringType())])),
])
