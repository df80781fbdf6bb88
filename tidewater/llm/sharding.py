"""Balanced shards: vector bin packing of groups of equal texts by bytes, words and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.running import hash_range, with_running_total
from tidewater.session import run_folder

SHARDS = 24
#: Light groups are bundled so that a shard is filled by about so many units.
UNITS_PER_SHARD = 64
DIMENSIONS = ("size", "words", "copies")


def pack(loads: list[tuple[float, ...]], bins: int) -> list[int]:
    """The bin of each load: heaviest first, each where its dot product with the room left is highest.

    Loads are vectors of shares of the whole, so every bin has room for 1/bins in each dimension.
    Bytes, the first one, come before balance in the others: bins without room for a load's bytes
    are left out, and if none has room, the one with most takes it.  Ties go to the lower bin.
    """
    room = [[1.0 / bins] * len(DIMENSIONS) for _ in range(bins)]
    placed = [0] * len(loads)
    for i in sorted(range(len(loads)), key=lambda i: (-max(loads[i]), i)):
        load = loads[i]
        free = [b for b in range(bins) if room[b][0] >= load[0]] or [max(range(bins), key=lambda b: room[b][0])]
        best = max(free, key=lambda b: sum(x * y for x, y in zip(load, room[b], strict=True)))
        placed[i] = best
        room[best] = [y - x for x, y in zip(load, room[best], strict=True)]
    return placed


def _measured(docs: DataFrame) -> DataFrame:
    """Numbers only, from one reading of the texts; stored, as several passes follow."""
    body = F.coalesce(F.col("text"), F.lit(""))
    path = run_folder(docs.sparkSession, "shard-sizes")
    docs.select(
        "doc_id",
        (F.octet_length(body) + 8).cast("long").alias("size"),
        F.regexp_count(body, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        F.xxhash64("text").alias("same_text"),
        F.xxhash64("doc_id").alias("spread"),
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def pack_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal bytes, words and rows.

    Documents with equal texts stay in one shard, unless together they would take more than half
    of a shard; such a group is cut by a hash of ``doc_id`` into pieces of at most about half a
    shard.  Groups too light to matter alone are bundled by hash, so that the number of units to
    place is bounded by ``shards`` and not by the data.

    Returns one row per document: ``doc_id, size`` (UTF-8 bytes plus 8), ``words, text_crc32,
    shard`` and ``slot``, the gapless position in the shard in an order shuffled by hash.  A null
    text counts as empty in size and checksum; null texts form one group.
    """
    spark, rows = docs.sparkSession, _measured(docs)
    totals = rows.agg(F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("copies")).first()
    whole = [float(totals[d] or 1) for d in DIMENSIONS]

    groups = rows.groupBy("same_text").agg(F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("copies"))
    share = F.greatest(*[F.col(d) / F.lit(w) for d, w in zip(DIMENSIONS, whole, strict=True)])
    # At most 3 * shards * UNITS_PER_SHARD groups can be heavy, whatever the number of documents.
    heavy = groups.where(share * shards * UNITS_PER_SHARD > 1).select(
        "same_text", F.greatest(F.lit(1), F.ceil(share * shards * 2)).cast("int").alias("pieces")
    )
    alone = F.col("pieces").isNotNull()
    bundle = F.pmod(F.xxhash64("same_text"), F.lit(shards * UNITS_PER_SHARD))
    units = rows.join(F.broadcast(heavy), "same_text", "left").select(
        "doc_id", "size", "words", "text_crc32", "spread",
        F.when(alone, F.col("same_text")).otherwise(bundle).alias("unit"),
        F.when(alone, F.pmod("spread", F.col("pieces")).cast("int")).otherwise(-1).alias("piece"),
    )
    loads = units.groupBy("unit", "piece").agg(F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("copies"))
    listed = sorted(loads.collect(), key=lambda r: (r["unit"], r["piece"]))
    placed = pack([tuple(r[d] / w for d, w in zip(DIMENSIONS, whole, strict=True)) for r in listed], shards)
    places = spark.createDataFrame(
        [(r["unit"], r["piece"], shard) for r, shard in zip(listed, placed, strict=True)],
        "unit long, piece int, shard int",
    )
    sharded = units.join(F.broadcast(places), ["unit", "piece"]).withColumn("part", hash_range(F.col("spread")))
    numbered = with_running_total(sharded, "shard", "part", ["spread", "doc_id"], F.lit(1), "slot")
    return numbered.select("doc_id", "size", "words", "text_crc32", "shard", "slot")
