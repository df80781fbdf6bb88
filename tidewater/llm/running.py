"""Running totals that never put one key's rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Ranges into which the rows of each key are cut by the top bits of a 64-bit hash.
HASH_RANGES = 256


def hash_range(hashed: Column) -> Column:
    """The range, from 0 to 255, of a signed 64-bit hash; it rises with the hash."""
    return F.shiftright(hashed, 56).cast("int") + HASH_RANGES // 2


def with_running_total(
    rows: DataFrame, key: str, part: str, order: list[str], amount: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the earlier rows of the same ``key``.

    Rows of a key are ordered by ``part`` and then by ``order``.  Each (key, part) is summed on its
    own and the totals of the parts before it are added, so a key with a third of all rows is
    spread over as many tasks as it has parts.  ``rows`` is read twice: store it first if it is
    costly.  Null keys count as one key.
    """
    before = W.partitionBy(key, part).orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    parts = W.partitionBy("_key").orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    bases = (
        rows.groupBy(F.col(key).alias("_key"), F.col(part).alias("_part"))
        .agg(F.sum(amount).alias("_total"))
        .select("_key", "_part", F.coalesce(F.sum("_total").over(parts), F.lit(0)).alias("_base"))
    )
    summed = rows.withColumn("_within", F.coalesce(F.sum(amount).over(before), F.lit(0)))
    joined = summed.join(bases, F.col(key).eqNullSafe(F.col("_key")) & (F.col(part) == F.col("_part")))
    return joined.withColumn(name, F.col("_base") + F.col("_within")).drop(
        "_key", "_part", "_base", "_within"
    )
