"""Corpus jobs over stored tables: each takes ``(spark, tables_dir)`` and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    boilerplate_lines,
    contamination,
    fill_in_middle,
    language,
    mixing,
    near_duplicates,
    periodic_runs,
    quality,
    repeated_passages,
    sharding,
    token_counts,
    tokens,
    urls,
)
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

MIX_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5
MIX_REPEATS = 2.0
CONTEXT_TOKENS = 1024
URL_RULES = [
    urls.UrlRule("allow", "com", "/"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
]


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to weighted source targets; how many words of each document are taken."""
    sizes = mixing.document_sizes(read_table(spark, tables_dir, "documents"))
    shares = mixing.plan_shares(sizes, MIX_WEIGHTS, MIX_SHARE, MIX_REPEATS)
    taken = mixing.mix(sizes, shares).groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return mixing.with_shares(sizes, shares).join(taken, "doc_id", "left").select(
        "doc_id", "size", F.col("line_size").alias("source_size"), "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that repeat anywhere; a digest of what each document keeps."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def remove_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines that stand on many sites; a digest of what each document keeps."""
    cut = boilerplate_lines.remove_widespread_lines(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def decontaminate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find benchmark questions in all documents, with a digest of the questions found."""
    found = contamination.find_benchmark(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated",
    )


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and read them back, with a checksum of each document's ids."""
    return written_token_ids(spark, read_table(spark, tables_dir, "documents"))


def written_token_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token ids and read the files back: position, number and checksum of the ids."""
    path = run_folder(spark, "token-store")
    tokens.write_token_store(docs, path)
    decoded = tokens.read_token_ids(spark, path).select(
        "doc_id", "part", "chunk", "offset",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
    )
    return decoded.join(tokens.chunk_starts(spark, path), ["part", "chunk"]).select(
        "doc_id", (F.col("chunk_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 24 shards of near equal bytes, equal texts together where they fit."""
    packed = sharding.pack_shards(read_table(spark, tables_dir, "documents"))
    return packed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents, learning from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_pieces(language.word_counts(docs.where(~held_out)), language.vocabulary())
    return language.predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block the URL of every page."""
    model = urls.train_url_model(urls.labelled_urls(spark))
    return urls.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES, model)


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of all documents, and whether the quality rules keep them."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return quality.judge_quality(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def rearrange_for_filling_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the middle of all documents to their end; digests of what it gives and of the text restored from it."""
    moved = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    restored = fill_in_middle.restored_text(F.col("text"), F.col("form"))
    return moved.select(
        "doc_id", F.col("n_units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"), F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of all documents, and tell which do not fit a context of 1,024."""
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of each document, with digests of all its runs and of its collapsed text."""
    found = periodic_runs.collapse_periodic_runs(docs)
    # The greatest of these is the longest run; of equally long ones the first, then that of the least period.
    order = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run")))
    longest = F.array_max(order)["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("*", longest.alias("longest"), F.array_join(lines, "").alias("listed")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
