"""Words of a text as Spark columns, and small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = " \t\n\u000b\f\r"
SEPARATOR_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for a null or wordless text."""
    inner = F.btrim(text, F.lit(SEPARATORS))
    return F.when(F.length(inner) > 0, F.split(inner, SEPARATOR_RUN)).otherwise(
        F.array().cast("array<string>")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]
