"""How developers work: their sessions, time zones and languages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewater.functions.timefmt import MICROS_PER_DAY, utc_date

#: A pause of so many seconds ends a session.
SESSION_PAUSE = 1800
#: Local hour that is taken for the middle of a developer's activity.
MIDDLE_OF_DAY = 15
#: Fewer points in time than this, or a weaker daily rhythm, tell no time zone.
LEAST_TIMES, LEAST_RHYTHM = 10, 0.2


def with_session_start(events: DataFrame, pause: int = SESSION_PAUSE) -> DataFrame:
    """Add ``session_start``, the first time of the session that each timed event belongs to.

    Events of a developer within one slot of ``pause`` seconds are always of one session, so only
    the slots of a developer are put in order, never all events of a busy one.
    """
    width = pause * 1_000_000
    slotted = events.withColumn("_slot", F.floor(F.unix_micros("event_ts") / F.lit(width)))
    slots = slotted.groupBy("actor_login", "_slot").agg(F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"))
    by_time = W.partitionBy("actor_login").orderBy("_slot")
    since = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_time))
    starts = slots.withColumn("_start", F.when(since.isNull() | (since >= width), F.col("_first"))).select(
        "actor_login", "_slot", F.last("_start", ignorenulls=True).over(by_time).alias("session_start")
    )
    return slotted.join(starts, ["actor_login", "_slot"]).drop("_slot")


def sessions(events: DataFrame) -> DataFrame:
    """One row per session of events with ``session_start``; redelivered events count once."""
    return events.groupBy("actor_login", "session_start").agg(
        F.max("event_ts").alias("session_end"),
        F.count_distinct("id").alias("events"),
        F.count_distinct("repo_name").alias("repos"),
    ).withColumn("date", utc_date(F.col("session_start")))


def developer_timezones(events: DataFrame) -> DataFrame:
    """The time zone that fits the hours at which each developer is active.

    The distinct times of a developer are points on a circle of 24 hours.  The direction of their sum
    is the middle of the developer's activity, taken to be 15:00 local time.  ``timezone`` is null for
    fewer than ten times, or when these are spread over the day too evenly.
    """
    timed = events.where("actor_login is not null and event_ts is not null").select("actor_login", "event_ts").distinct()
    angle = F.pmod(F.unix_micros("event_ts"), F.lit(MICROS_PER_DAY)) * (2 * F.pi() / MICROS_PER_DAY)
    sums = timed.groupBy("actor_login").agg(
        F.count("*").alias("active_times"), F.sum(F.cos(angle)).alias("x"), F.sum(F.sin(angle)).alias("y")
    )
    # Rounding keeps the order in which Spark adds from deciding a tie.
    hour = F.pmod(F.atan2("y", "x") * 12 / F.pi(), F.lit(24.0))
    nearest = F.floor(F.round(MIDDLE_OF_DAY - hour, 9) + 0.5).cast("int")
    offset = F.when(nearest > 12, nearest - 24).otherwise(nearest)
    rhythm = F.round(F.hypot("x", "y") / F.col("active_times"), 9)
    known = (F.col("active_times") >= LEAST_TIMES) & (rhythm >= LEAST_RHYTHM)
    text = F.format_string("UTC%s%02d:00", F.when(offset < 0, "-").otherwise("+"), F.abs(offset))
    return sums.select("actor_login", "active_times", F.when(known, text).alias("timezone"))


def with_timezone(events: DataFrame, timezones: DataFrame) -> DataFrame:
    """Events with their developer's ``timezone``, by which the daily time-zone metric then counts."""
    return events.join(timezones.select("actor_login", "timezone"), "actor_login", "left")


def developer_skills(events: DataFrame, languages: DataFrame) -> DataFrame:
    """The languages that each developer pushes to, and the developer's place in each.

    ``place`` is one more than the number of developers with more pushes in the language.  It comes
    from the number of developers for each count of pushes, so a language's developers are never
    sorted in one task.
    """
    known = languages.where("language is not null").groupBy("repo_name").agg(F.max("language").alias("language"))
    pushes = events.where("type = 'PushEvent' and actor_login is not null and id <> ''").select(
        "id", "actor_login", "repo_name", "event_ts"
    )
    skills = pushes.join(known, "repo_name").groupBy("actor_login", "language").agg(
        F.count_distinct("id").alias("pushes"),
        F.count_distinct("repo_name").alias("repos"),
        F.count_distinct(utc_date(F.col("event_ts"))).alias("active_days"),
        F.max("event_ts").alias("last_push"),
    )
    ahead = W.partitionBy("language").orderBy(F.desc("pushes")).rowsBetween(W.unboundedPreceding, -1)
    places = skills.groupBy("language", "pushes").agg(F.count("*").alias("_equal")).select(
        "language", "pushes", (F.coalesce(F.sum("_equal").over(ahead), F.lit(0)) + 1).alias("place")
    )
    return skills.join(places, ["language", "pushes"]).select(
        "actor_login", "language", "pushes", "repos", "active_days", "last_push", "place"
    )
