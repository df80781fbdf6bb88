"""Mixing sources to target weights with a low-discrepancy schedule of equal blocks of words.

The words of a source, its documents shuffled by a hash, form one endless line that repeats after
its last document and is cut into blocks of equally many words.  The schedule has one slot for each
block to take.  Slot n holds the van der Corput point of n (its bits reversed), and the cumulative
block counts of the sources say which source owns that point; so every stretch of the schedule carries
the sources in proportion.  The slots of a source are ranked, and rank k takes block k of its line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.running import hash_range, with_running_total
from tidewater.llm.words import words
from tidewater.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
#: Slots made from one row of the schedule's plan, so that a large source is spread over many tasks.
SLOTS_PER_STRETCH = 1 << 16


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` (words; null: 0) and a shuffling hash, stored for several passes."""
    path = run_folder(docs.sparkSession, "mix-sizes")
    docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id").alias("spread"),
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def plan_shares(sizes: DataFrame, weights: list[float], wanted: float, most_repeats: float) -> DataFrame:
    """Targets by weight that add up to ``wanted`` times all words, as a stored table of sources.

    Sources are numbered by ``line`` in code point order, null last, and take ``weights`` in turn.  A
    target stops at ``most_repeats`` times its source's size; what is above goes to the others by
    weight, until none is above.  Returns ``line, source, line_size, target``; any number of sources
    will do.
    """
    spark = sizes.sparkSession
    found, ranked = run_folder(spark, "mix-sources"), run_folder(spark, "mix-weights")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("line_size")).withColumn("unnamed", F.col("source").isNull())
    # Parts of a range partitioning rise with the source; writing them fixes them.
    sources.repartitionByRange("unnamed", "source").select(
        "*", F.spark_partition_id().alias("part"), F.lit(0).alias("mix")
    ).write.parquet(found)
    numbered = with_running_total(spark.read.parquet(found), "mix", "part", ["unnamed", "source"], F.lit(1), "line")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("line") % len(weights)).cast("int"))
    numbered.select(
        "line", "source", "line_size", weight.alias("weight"), (F.col("line_size") * float(most_repeats)).alias("most")
    ).write.parquet(ranked)
    shares = spark.read.parquet(ranked)
    level = F.lit(_level(shares, wanted))
    target = F.when(_is_full(level), F.col("most")).otherwise(level * F.col("weight"))
    path = run_folder(spark, "mix-shares")
    shares.select("line", "source", "line_size", target.alias("target")).write.parquet(path)
    return spark.read.parquet(path)


def _is_full(level: Column) -> Column:
    return level * F.col("weight") >= F.col("most")


def _level(shares: DataFrame, wanted: float) -> float:
    """The words for each unit of weight at which the targets, each at most ``most``, add up.

    The level only rises from step to step, as each step hands on what full sources cannot take.
    """
    level, full_before = 0.0, -1
    while True:
        full = _is_full(F.lit(level))
        now = shares.agg(
            F.count_if(full).alias("full"),
            F.sum("line_size").alias("words"),
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)).alias("given"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if now.full == full_before or not now.weight:
            return level
        level, full_before = (wanted * now.words - now.given) / now.weight, now.full


def with_shares(sizes: DataFrame, shares: DataFrame) -> DataFrame:
    """Add each document's source totals: ``line`` (source number), ``line_size`` and ``target``."""
    # Few sources are broadcast by their stored size; many are joined by a shuffle.
    named = shares.withColumnRenamed("source", "line_source")
    return sizes.join(named, F.col("source").eqNullSafe(F.col("line_source"))).drop("line_source")


def schedule(shares: DataFrame, block: int) -> DataFrame:
    """Slots in mixing order: ``slot, line`` and ``block``, the rank among the source's slots.

    Each source owns a stretch of points as long as its blocks, and the slot of a point is the point
    with its bits reversed.  Slots whose point no source owns are left out.
    """
    blocks = F.ceil(F.floor("target") / block).cast("long")
    lines = shares.select("line", blocks.alias("blocks"), F.lit(0).alias("mix"), F.expr("line div 4096").alias("part"))
    total = lines.agg(F.sum("blocks")).first()[0] or 0
    bits = max(8, (max(total, 1) - 1).bit_length())
    owned = with_running_total(lines, "mix", "part", ["line"], F.col("blocks"), "first").where("blocks > 0")
    stretches = owned.select(
        "line", (F.col("first") + F.col("blocks")).alias("end"),
        F.explode(F.expr(f"sequence(first, first + blocks - 1, {SLOTS_PER_STRETCH}L)")).alias("begin"),
    ).repartition(int(shares.sparkSession.conf.get("spark.sql.shuffle.partitions")), "begin")
    points = stretches.select(
        "line", F.explode(F.expr(f"sequence(begin, least(end, begin + {SLOTS_PER_STRETCH}) - 1)")).alias("point")
    )
    slot = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    slots = points.select("line", slot.alias("slot")).withColumn("part", F.shiftright("slot", bits - 8).cast("int"))
    return with_running_total(slots, "line", "part", ["slot"], F.lit(1), "block").select("slot", "line", "block")


def mix(sizes: DataFrame, shares: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The mix as pieces of documents: ``slot, doc_id, turn, first_word, n_words``.

    ``turn`` counts the times the source's line has been gone through, ``first_word`` is the
    piece's first word in its document, from 0.  Sorted by ``slot`` the pieces are the training
    order.  Each source gives its target, rounded down, to the word; no document is taken more
    often than the target goes through its source.  Documents without words give no piece.
    """
    lined = with_running_total(
        with_shares(sizes, shares).where("size > 0").withColumn("part", hash_range(F.col("spread"))),
        "line", "part", ["spread", "doc_id"], F.col("size"), "start",
    )
    end = F.floor("target")
    turns = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.try_divide(end, F.col("line_size"))).cast("int") - 1))
    taken = (
        lined.select("*", F.explode(turns).alias("turn"))
        .withColumn("begin", F.col("start") + F.col("turn") * F.col("line_size"))
        .withColumn("stop", F.least(F.col("begin") + F.col("size"), end))
        .where("begin < stop")
        .select("*", F.explode(F.sequence(F.expr(f"begin div {block}"), F.expr(f"(stop - 1) div {block}"))).alias("block"))
    )
    first, last = F.greatest("begin", F.col("block") * block), F.least("stop", (F.col("block") + 1) * block)
    pieces = taken.select(
        "line", "block", "doc_id", "turn", (first - F.col("begin")).alias("first_word"), (last - first).alias("n_words")
    )
    return schedule(shares, block).join(pieces, ["line", "block"]).select(
        "slot", "doc_id", "turn", "first_word", "n_words"
    )


def mixed_documents(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The texts of a mix, with the columns of ``docs``: one row per document and turn.

    A document taken whole keeps its text; of one that a target cuts short, the words taken are
    joined by single spaces.
    """
    turns = pieces.groupBy("doc_id", "turn").agg(
        F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words")
    ).select(F.col("doc_id").alias("_id"), "first_word", "n_words")
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    joined = source.join(turns, F.col("doc.doc_id") == F.col("_id"))
    text, count = F.col("doc.text"), F.col("n_words")
    whole = F.regexp_count(text, F.lit(WORD)) == count
    part = F.array_join(F.slice(words(text), F.col("first_word").cast("int") + 1, count.cast("int")), " ")
    return joined.withColumn("doc", F.col("doc").withField("text", F.when(whole, text).otherwise(part))).select("doc.*")
