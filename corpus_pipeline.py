"""Prepare stored documents for training: filter, de-duplicate, decontaminate, mix and tokenise.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  ``run`` writes what a stage
returns as Parquet under the checkpoint folder and hands the written table to the next one, so a
lost executor never costs more than the stage it was lost in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import contamination, mixing, near_duplicates, quality, queries
from tidewater.session import run_folder
from tidewater.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the base limits or a learned quality rule.

    Null and wordless texts fail the limits.  Repeated rows are judged alike.
    """
    return quality.keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the least id, of each class of near duplicates.

    Rows with one id are one document; rows without an id, and texts without words, stay.
    """
    return near_duplicates.keep_first_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is text of benchmark questions; null texts are clean."""
    return contamination.keep_clean_documents(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or cut documents so that each source has its target share of words.

    The order of training is a table of its own in a folder ``mix-schedule-...`` beside the job's other
    outputs: ``slot`` by slot, which words of which document come next, and in which of its turns.
    Documents without words are in no mix.
    """
    sizes = mixing.document_sizes(docs)
    shares = mixing.plan_shares(sizes, queries.MIX_WEIGHTS, queries.MIX_SHARE, queries.MIX_REPEATS)
    path = run_folder(spark, "mix-schedule")
    mixing.mix(sizes, shares).write.parquet(path)
    mixed = mixing.mixed_documents(docs, spark.read.parquet(path))
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def write_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the mix as token ids; where each document's ids are, and their checksum."""
    return queries.written_token_ids(spark, docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
