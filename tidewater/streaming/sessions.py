"""Developer sessions from a stream of events."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import developers as D
from tidewater.sinks.files import read_table, stored_rows, write_batch_once, write_batch_partition

OPEN_EVENTS = "actor_login string, id string, repo_name string, event_ts timestamp"
SESSIONS = "actor_login string, session_start timestamp, session_end timestamp, events long, repos long, date date"


def start_sessions(
    events: DataFrame, folder: str, checkpoint: str, allowance: int, pause: int = D.SESSION_PAUSE, trigger: dict | None = None
) -> StreamingQuery:
    """Append each developer's sessions to ``folder/finished`` once no more events can join them.

    Events may come up to ``allowance`` seconds later than the newest one; later ones are dropped.
    The events of sessions that are not finished are stored with each micro-batch and taken up by the
    next, so a micro-batch reads what it holds and what is open.  A micro-batch that is run again
    stores the same rows in the same place.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("actor_login is not null and event_ts is not null and id <> ''").select(
            "actor_login", "id", "repo_name", "event_ts"
        )
        waiting = stored_rows(batch.sparkSession, f"{folder}/open/batch={batch_id - 1}", OPEN_EVENTS)
        if waiting is not None:
            # The newest event of all is always in an open session.
            rows = rows.where(F.unix_micros("event_ts") >= _closed_until(waiting, allowance)).unionAll(waiting)
        rows = rows.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            started = D.with_session_start(rows, pause)
            ends = started.groupBy("actor_login", "session_start").agg(F.max("event_ts").alias("_end"))
            over = F.unix_micros("_end") + pause * 1_000_000 <= _closed_until(rows, allowance)
            judged = started.join(ends.select("actor_login", "session_start", over.alias("_over")), ["actor_login", "session_start"])
            still_open = judged.where("not _over").select("actor_login", "id", "repo_name", "event_ts")
            write_batch_partition(still_open, f"{folder}/open", batch_id)
            write_batch_once(D.sessions(judged.where("_over")), f"{folder}/finished", batch_id, ("date",))
        finally:
            rows.unpersist()

    writer = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def _closed_until(rows: DataFrame, allowance: int) -> int:
    """The time, in microseconds, before which no more events are taken."""
    newest = rows.agg(F.max(F.unix_micros("event_ts"))).first()[0]
    return (newest or 0) - allowance * 1_000_000


def read_sessions(spark: SparkSession, folder: str, pause: int = D.SESSION_PAUSE) -> DataFrame:
    """All finished sessions, and the open ones as they stand after the last micro-batch."""
    finished = read_table(spark, f"{folder}/finished", SESSIONS).select(*[c.split()[0] for c in SESSIONS.split(", ")])
    waiting = stored_rows(spark, f"{folder}/open", f"{OPEN_EVENTS}, batch long")
    if waiting is None:
        return finished
    last = waiting.agg(F.max("batch")).first()[0]
    return finished.unionByName(D.sessions(D.with_session_start(waiting.where(F.col("batch") == last), pause)))
