"""Event-time parsing agrees with Python's datetime rules on generated timestamps."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.timefmt import parse_event_time, utc_date

SHAPE = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})")

# Fields are drawn partly out of range, so invalid dates and clocks are generated too.
stamp = st.builds(
    lambda y, mo, d, h, mi, s, frac, off, sep, zsign: (
        f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}"
        + (f".{frac}" if frac else "")
        + ("Z" if off is None else f"{zsign}{off[0]:02d}:{off[1]:02d}")
    ),
    st.integers(1970, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 24),
    st.integers(0, 60), st.integers(0, 60),
    st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=7)),
    st.one_of(st.none(), st.tuples(st.integers(0, 14), st.integers(0, 59))),
    st.sampled_from(["T", "T", "T", " ", "t"]), st.sampled_from(["+", "-"]),
)


def expected(text: str) -> dt.datetime | None:
    if not SHAPE.fullmatch(text):
        return None
    date, clock = text[:10], text[11:]
    zone = dt.timezone.utc
    if not clock.endswith("Z"):
        sign = 1 if clock[-6] == "+" else -1
        zone = dt.timezone(sign * dt.timedelta(hours=int(clock[-5:-3]), minutes=int(clock[-2:])))
        clock = clock[:-6]
    else:
        clock = clock[:-1]
    main, _, frac = clock.partition(".")
    try:
        y, mo, d = (int(x) for x in date.split("-"))
        h, mi, s = (int(x) for x in main.split(":"))
        micros = int((frac + "000000")[:6]) if frac else 0
        return dt.datetime(y, mo, d, h, mi, s, micros, tzinfo=zone).astimezone(dt.timezone.utc)
    except ValueError:
        return None


@settings(max_examples=3, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.large_base_example,
                                 HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(stamp, min_size=200, max_size=200))
def test_parse_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    ts = parse_event_time(F.col("c"))
    rows = df.select("c", F.unix_micros(ts).alias("us"), utc_date(ts).alias("d")).collect()
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    for r in rows:
        want = expected(r.c)
        got = None if r.us is None else epoch + dt.timedelta(microseconds=r.us)
        assert got == want, r.c
        assert r.d == (None if want is None else want.date()), r.c
