"""What the events tell about the care that repositories get: upkeep and leaked credentials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import events as E

CREDENTIAL_NAME = r"(?i)token|secret|password|api[_-]?key"
_ASSIGNED = r"[ \t\r\n]*+[=:][ \t\r\n]*+[\"']?+"
_VALUE = r"[A-Za-z0-9_\-./+]"


def dependency_health(records: DataFrame) -> DataFrame:
    """Signs of upkeep per repository: pushes, people who push, releases, issues and last dates.

    Counts are of distinct event ids, so redelivered records count once.  Records without an id or
    a repository are left out; a sign that never occurs is 0, or null for a time.
    """
    parsed = E.parse_records(records, (("action", "$.payload.action", "string"),))
    events = E.with_event_time(
        parsed.select("id", "type", "created_at", "action", F.col("repo.name").alias("repo_name"),
                      F.col("actor.display_login").alias("actor_login"))
    ).filter("repo_name is not null and id <> ''")
    push, release = F.col("type") == "PushEvent", F.col("type") == "ReleaseEvent"
    issue = F.col("type") == "IssuesEvent"
    return events.groupBy("repo_name").agg(
        F.count_distinct(F.when(push, F.col("id"))).alias("pushes"),
        F.count_distinct(F.when(push, F.col("actor_login"))).alias("pushers"),
        F.count_distinct(F.when(release, F.col("id"))).alias("releases"),
        F.count_distinct(F.when(issue & (F.col("action") == "opened"), F.col("id"))).alias("issues_opened"),
        F.count_distinct(F.when(issue & (F.col("action") == "closed"), F.col("id"))).alias("issues_closed"),
        F.max(F.when(push, F.col("event_ts"))).alias("last_push"),
        F.max(F.when(release, F.col("event_ts"))).alias("last_release"),
        F.max("event_ts").alias("last_activity"),
    )


def credential_leaks(messages: DataFrame, key: str, text: str, least: int = 16) -> DataFrame:
    """Credentials assigned in texts: where, under which name, the first four characters, the length.

    A leak is a name such as ``token`` or ``api_key``, ``=`` or ``:``, and a value of at least
    ``least`` letters, digits and ``_-./+`` with a letter and a digit among them.  Values
    themselves are never returned.  ``pos`` counts code points from 0.
    """
    # The pattern only looks ahead, so names inside a value are found as well, and the same
    # pattern splits the text exactly where its matches begin.
    leak = rf"(?=((?:{CREDENTIAL_NAME}){_ASSIGNED}{_VALUE}{{{least},}}+))"
    found = messages.select(key, F.col(text).alias("_text")).filter(F.col("_text").rlike(leak)).select(
        key,
        F.regexp_extract_all("_text", F.lit(leak), 1).alias("_found"),
        F.transform(F.split("_text", leak, -1), lambda part: F.length(part)).alias("_lengths"),
    )
    # Text before the first leak is a part of its own, unless a leak begins the text.
    before = F.size("_lengths") - F.size("_found")
    sums = F.aggregate(
        "_lengths",
        F.array(F.lit(0)),
        lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)),
    )
    leaks = found.withColumn("_starts", F.slice(sums, before + 1, F.size("_found"))).select(
        key, F.inline(F.arrays_zip(F.col("_starts").alias("pos"), F.col("_found").alias("leak")))
    )
    value = F.regexp_extract("leak", rf"({_VALUE}+)$", 1)
    return leaks.filter(value.rlike("[A-Za-z]") & value.rlike("[0-9]")).select(
        key, "pos", F.lower(F.regexp_extract("leak", f"^({CREDENTIAL_NAME})", 1)).alias("name"),
        F.substring(value, 1, 4).alias("hint"), F.length(value).alias("length"),
    )
