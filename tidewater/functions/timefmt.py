"""Time expressions that do not depend on the session time zone.

Spark stores TIMESTAMP values as microseconds since the epoch in UTC, so
flooring and date extraction done on those microseconds give the same
answer whatever ``spark.sql.session.timeZone`` says.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# created_at must look like 2025-06-02T10:00:00, with an optional fraction of
# one to six digits, and end in Z or a +HH:MM / -HH:MM offset.
CREATED_AT_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
CREATED_AT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

MICROS_PER_DAY = 86_400_000_000


def parse_event_time(text: Column) -> Column:
    """Instant of an ISO-8601 time with a zone, or null when it does not parse.

    The shape check is case-sensitive and exact; the strict parser then rejects
    out-of-range calendar and clock fields, returning null instead of failing.
    """
    return F.when(
        text.rlike(CREATED_AT_SHAPE),
        F.try_to_timestamp(text, F.lit(CREATED_AT_PATTERN)),
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def floor_time(ts: Column, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def epoch_seconds_to_hour(seconds: Column) -> Column:
    """Epoch seconds floored to the UTC hour, as a timestamp."""
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def utc_minute_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` of a timestamp in UTC, whatever the session zone."""
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    hour = F.floor(of_day / F.lit(3_600_000_000)).cast("int")
    minute = F.floor(F.pmod(of_day, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")
    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.lit(" "),
        F.lpad(hour.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(minute.cast("string"), 2, "0"),
    )
