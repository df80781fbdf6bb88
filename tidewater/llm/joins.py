"""Joins with a side that is broadcast only up to a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of ids or other small numbers (8 to 16 bytes each) up to this number are broadcast.
BROADCAST_ROWS = 2_000_000


def small_side(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` with a broadcast hint if ``count`` is within the bound; more are joined by a shuffle."""
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows
