"""Streaming ingest, publish and consume jobs that write per micro-batch.

Each job uses ``foreachBatch``: a micro-batch is processed as a static
DataFrame and written into partitions named by its batch id with dynamic
partition overwrite, so a retried micro-batch replaces exactly its own output
(idempotent, exactly-once per batch id) and other batches are untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater import DEFAULT_TOPIC_PREFIX
from tidewater.operators import ingest as I
from tidewater.operators import recovery as R
from tidewater.operators import wire as W
from tidewater.operators.events import RECORD_KEY
from tidewater.functions.headers import outgoing_trace_headers
from tidewater.functions.timefmt import utc_date
from tidewater.sinks.files import (
    dead_letter_records,
    start_table_stream,
    stored_rows,
    topic_sink_kafka,
    write_batch_once,
    write_batch_partition,
    write_dead_letters_batch,
)
from tidewater.sinks.merge import merge_first
from tidewater.sources import feeds
from tidewater.streaming.runners import EVENT_TABLE, settings

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Stored events of which each id stands once; ``framed`` tells the format it was delivered in.
MERGED_EVENTS = T.StructType(
    [f for f in EVENT_TABLE.fields if f.name != "headers"] + [T.StructField("framed", T.BooleanType())]
)
#: What orders the deliveries of an event; of two equal ones the JSON record is first.
FIRST_DELIVERY = ("ingest_ts", "topic", "partition", "offset", "framed")

CURSORS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("cursor", T.StringType()),
        T.StructField("last_poll", T.LongType()),
    ]
)
#: First sightings as stored, by the day of the page.
SIGHTINGS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("poll_seq", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("date", T.DateType()),
    ]
)


#: Reason of dead letters from a page that came after a later page of its feed.
LATE_PAGE = "late_page"
#: Polls of a feed whose keys share a folder.
POLLS_PER_BLOCK = 1000
PAGES = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("poll_seq", T.LongType()),
        T.StructField("block", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


def cursors_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """Each feed's cursor and last poll before ``batch_id``; every micro-batch stores those of all feeds."""
    return stored_rows(spark, f"{folder}/feeds/batch={batch_id - 1}", CURSORS)


def _new_pages(batch: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """The pages of a micro-batch that no earlier one held, and their keys stored for later ones.

    Only the keys of polls near those of the batch are read, however many there are.
    """
    block = F.floor(F.col("poll_seq") / POLLS_PER_BLOCK)
    keys = batch.select("feed", "poll_seq", block.alias("block")).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        known = stored_rows(batch.sparkSession, folder, PAGES)
        write_batch_partition(keys, folder, batch_id, ("block",))
        if known is None:
            return batch
        blocks = [r[0] for r in keys.select("block").distinct().collect()]
        earlier = known.where(F.col("block").isin(blocks) & (F.col("batch") < batch_id))
        return batch.join(earlier.select("feed", "poll_seq"), ["feed", "poll_seq"], "left_anti")
    finally:
        keys.unpersist()


def start_feed_ingest(
    pages: DataFrame,
    records_out: str,
    dead_letters_out: str,
    cursors_out: str,
    checkpoint: str,
    prefix: str = DEFAULT_TOPIC_PREFIX,
    order: str = I.NUMERIC,
    trigger: dict | None = None,
    kafka_servers: str | None = None,
    dead_letter_records_out: str | None = None,
) -> StreamingQuery:
    """Publish new events of a stream of landed pages, one folder per topic.

    A response landed twice is processed once, however far apart its copies come.  The per-feed cursor
    is stored per micro-batch in ``cursors_out``; each micro-batch starts from the cursors of the
    batches before it, so a restart after a stop resumes the cursor and re-emits nothing.

    A page that comes in a later micro-batch than a later poll of its feed cannot be told apart by the
    cursor any more: some of its events may have been published from other pages.  All its elements
    with an id become dead letters with the reason ``late_page``; :func:`start_dead_letter_replay`
    publishes such events once each.

    Dead letters are also published as envelopes to the topic ``<prefix>_dlq`` if
    ``dead_letter_records_out`` names a folder for its records.  With ``kafka_servers`` all records are
    also published to the broker, each to the topic in its row, with trace-context headers (at least
    once: a retried micro-batch publishes again).
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = _new_pages(batch, f"{cursors_out}/pages", batch_id)
        elements = feeds.page_elements(fresh).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            seeds, late = cursors_before(spark, cursors_out, batch_id), None
            on_time = elements
            if seeds is not None:
                last = seeds.select("feed", "last_poll")
                placed = elements.join(last, "feed", "left")
                behind = F.coalesce(F.col("poll_seq") < F.col("last_poll"), F.lit(False))
                on_time, late = placed.where(~behind).drop("last_poll"), placed.where(behind).drop("last_poll")
            routed = I.feed_to_topics(on_time, prefix, order=order, seeds=seeds)
            if late is not None:
                routed = routed.unionByName(I.as_dead_letters(late, LATE_PAGE, prefix))
            good = routed.filter(F.col("reason").isNull())
            write_batch_partition(good.drop("reason"), records_out, batch_id, ("topic",))
            dead = routed.filter(F.col("reason").isNotNull()).withColumnRenamed("value", "original")
            write_dead_letters_batch(dead, dead_letters_out, batch_id, keep=("topic", *I.ELEMENT_KEY))
            envelopes = dead_letter_records(dead, f"{prefix}_dlq", is_json=True)
            if dead_letter_records_out:
                write_batch_partition(envelopes, dead_letter_records_out, batch_id, ("topic",))
            if kafka_servers:
                traced = good.withColumn(
                    "headers", outgoing_trace_headers(F.col("feed"), F.col("poll_seq"), F.col("pos"))
                )
                topic_sink_kafka(traced, kafka_servers)
                topic_sink_kafka(envelopes, kafka_servers)
            write_batch_partition(I.next_cursors(on_time, seeds), f"{cursors_out}/feeds", batch_id)
        finally:
            elements.unpersist()

    writer = pages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def start_framed_consume(
    frames: DataFrame,
    catalog: DataFrame,
    events_out: str,
    dead_letters_out: str,
    checkpoint: str,
    trigger: dict | None = None,
    dead_letter_records_out: str | None = None,
    dead_letter_topic: str = f"{DEFAULT_TOPIC_PREFIX}_dlq",
) -> StreamingQuery:
    """Decode framed-Avro records into the date-partitioned event table.

    Undecodable records become dead letters (upper-case hex original and
    reason); one bad record never stops the rest.  They are also published as
    envelopes if ``dead_letter_records_out`` names a folder for such records.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = W.decode_framed(batch, catalog).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch_partition(W.framed_events(decoded), events_out, batch_id, ("date",))
            dead = W.framed_dead_letters(decoded)
            write_dead_letters_batch(dead, dead_letters_out, batch_id)
            if dead_letter_records_out:
                envelopes = dead_letter_records(dead, dead_letter_topic, is_json=False)
                write_batch_partition(envelopes, dead_letter_records_out, batch_id, ("topic",))
        finally:
            decoded.unpersist()

    writer = frames.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def start_framed_publish(
    records: DataFrame,
    catalog: DataFrame,
    records_out: str,
    dead_letters_out: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Re-encode JSON topic records as framed Avro (or JSON) under their own topics.

    Records the schema cannot take are written as ``serialization_failed``
    dead letters instead.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        encoded = W.topic_to_framed_avro(batch, catalog).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = encoded.filter(F.col("error").isNull())
            write_batch_partition(good.drop("error"), records_out, batch_id, ("topic",))
            originals = batch.select(
                "topic", "partition", "offset", F.col("value").cast("string").alias("original")
            )
            failed = encoded.filter(F.col("error").isNotNull()).select(
                *RECORD_KEY, "schema_id", F.col("error").alias("reason")
            )
            dead = failed.join(originals, RECORD_KEY)
            write_dead_letters_batch(dead, dead_letters_out, batch_id, keep=(*RECORD_KEY, "schema_id"))
        finally:
            encoded.unpersist()

    writer = records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def _earliest_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The earliest copy of each id in a task's rows.

    Rows are gathered until they outnumber the copies kept so far, so each is sorted a few times only.
    """
    kept, more = None, []
    for batch in batches:
        more.append(batch)
        if kept is None or sum(b.num_rows for b in more) >= kept.num_rows:
            kept, more = _earliest(kept, more), []
    if more:
        kept = _earliest(kept, more)
    if kept is not None:
        yield from kept.to_batches(max_chunksize=10_000)


def _earliest(kept: pa.Table | None, more: list[pa.RecordBatch]) -> pa.Table:
    rows = pa.Table.from_batches(more)
    rows = rows if kept is None else pa.concat_tables([kept, rows])
    rows = rows.sort_by(
        [("fetched_at", "ascending"), ("poll_seq", "ascending"), ("pos", "descending"), ("feed", "ascending")]
    )
    numbered = pa.table({"id": rows["id"], "row": pa.array(range(rows.num_rows), pa.int64())})
    return rows.take(numbered.group_by("id").aggregate([("row", "min")])["row_min"])


def start_first_sightings(
    pages: DataFrame, out: str, checkpoint: str, days: int = 7, trigger: dict | None = None, partitions: int = 16
) -> StreamingQuery:
    """Write the first sighting of each publishable id once, however many pages carry it.

    A micro-batch may hold any number of pages in any order; its earliest copy of each id counts,
    unless an earlier micro-batch held the id.  The copies within a micro-batch are compared in as many
    tasks as the session has shuffle partitions.  The ids seen are keyed state in RocksDB, in
    ``partitions`` partitions.  An id is forgotten ``days`` days after it arrived, by the clock; no page
    is ever too late.
    """
    spark = pages.sparkSession
    copies = feeds.landed_ids(pages).withColumn("date", utc_date(F.col("fetched_at")))
    earliest = copies.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "id").mapInArrow(
        _earliest_copies, copies.schema
    )
    # State is kept for the watermark's delay after the watermark has reached a row: twice the delay in all.
    first = (
        earliest.withColumn("arrived", F.current_timestamp())
        .withWatermark("arrived", f"{days * 12} hours")
        .dropDuplicatesWithinWatermark(["id"])
        .select(*SIGHTINGS.names)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions), STATE_STORE: ROCKSDB}):
        return start_table_stream(first, out, checkpoint, "date", trigger)


def start_event_merge(
    events: DataFrame, table: str, checkpoint: str, to_rows: Callable[[DataFrame], DataFrame], trigger: dict | None = None
) -> StreamingQuery:
    """Keep a table in which each event stands once, from a stream of topic records.

    ``to_rows`` turns the records of a micro-batch into rows of :data:`MERGED_EVENTS`.  Several streams
    may feed one table, one after the other; a repeated micro-batch changes nothing.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = to_rows(batch).where("id is not null and id <> ''")
        merge_first(rows, table, MERGED_EVENTS, "id", FIRST_DELIVERY, "date")

    writer = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def start_dead_letter_replay(
    records: DataFrame,
    records_out: str,
    rejected_out: str,
    ledger: str,
    checkpoint: str,
    prefix: str = DEFAULT_TOPIC_PREFIX,
    trigger: dict | None = None,
    kafka_servers: str | None = None,
) -> StreamingQuery:
    """Publish the events of dead-letter records to the topics they were meant for, once each.

    ``ledger`` tells what became of each record (:func:`tidewater.operators.recovery.replay_outcomes`)
    and thereby which ids were published.  It is written last: a micro-batch that is run again after
    that does nothing, and one that failed before replaces its own records.  Only a stop between the
    broker's answer and the ledger can publish to the broker twice.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = stored_rows(spark, ledger, R.LEDGER)
        if known is not None and not known.where(F.col("batch") == batch_id).isEmpty():
            return
        outcomes = R.replay_outcomes(batch, prefix, known).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            replayed = outcomes.where(F.col("outcome") == R.REPLAYED)
            write_batch_partition(replayed.select("topic", "key", "value"), records_out, batch_id, ("topic",))
            rejected = outcomes.where(F.col("outcome") == R.REJECTED).select("partition", "offset", "dead_letter")
            write_batch_partition(rejected, rejected_out, batch_id)
            if kafka_servers:
                topic_sink_kafka(replayed.withColumn("headers", F.lit(None).cast("array<struct<key:string,value:binary>>")), kafka_servers)
            write_batch_once(outcomes.select(*[n for n in R.LEDGER.names if n != "batch"]), ledger, batch_id)
        finally:
            outcomes.unpersist()

    writer = records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
