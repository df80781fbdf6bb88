"""Line de-duplication by spread: remove lines that stand on many distinct sites.

How often a line occurs says little: a page may repeat its own heading.  What marks boilerplate is
the number of sites that carry it.  A HyperLogLog sketch of the sites is kept for each line, and
sketches merge as Spark aggregates; only lines whose estimate is near the limit get an exact
distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.joins import small_side
from tidewater.session import run_folder

#: A line on so many sites is boilerplate.
MIN_SITES = 10
#: 2**10 registers: a standard error of about 3 %, while "near" reaches from half the limit to twice.
SKETCH_BITS = 10
_BLANK = " \t\u000b\f\r"


def _line_hash(line: Column) -> Column:
    """Hash of a line without white space at its ends; null for a blank line."""
    inner = F.btrim(line, F.lit(_BLANK))
    return F.when(F.length(inner) > 0, F.xxhash64(inner))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line``: hashes that occur with at least ``min_sites`` distinct values of ``site``."""
    sketched = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"))
    about = _stored(
        sketched.select("line", F.hll_sketch_estimate("sites").alias("sites")).where(F.col("sites") * 2 >= min_sites),
        "line-spread",
    )
    near = about.where(F.col("sites") <= 2 * min_sites).select("line")
    exact = (
        lines.join(near, "line", "left_semi").distinct()
        .groupBy("line").agg(F.count("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return about.where(F.col("sites") > 2 * min_sites).select("line").unionAll(exact.select("line"))


def remove_widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``doc_id, n_lines, n_removed, text``: each document without lines found on many sites.

    The site is the column ``source``; a null one is no site.  Lines are cut at line feeds and
    compared without white space at their ends.  Blank lines are neither counted nor removed.  A
    null text stays null, with counts of 0.  ``doc_id`` must be unique.
    """
    hashes = F.transform(F.split("text", "\n"), _line_hash)
    lines = _stored(
        docs.select("doc_id", F.col("source").alias("site"), F.explode(hashes).alias("line")).where("line is not null"),
        "line-hashes",
    )
    spread = _stored(widespread_lines(lines.select("line", "site"), min_sites), "lines-widespread")
    hits = _stored(
        lines.join(small_side(spread, spread.count()), "line", "left_semi")
        .groupBy("doc_id").agg(F.collect_set("line").alias("gone")),
        "lines-removed",
    )
    most = hits.agg(F.coalesce(F.sum(F.size("gone") + 4), F.lit(0))).first()[0]
    joined = docs.select("doc_id", "text").join(small_side(hits, most), "doc_id", "left")
    every = F.split("text", "\n")
    left = F.filter(every, lambda line: ~F.coalesce(F.array_contains("gone", _line_hash(line)), F.lit(False)))
    kept = joined.select(
        "doc_id",
        F.coalesce(F.size(F.filter(hashes, lambda h: h.isNotNull())), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), F.lit(0)).otherwise(F.size(every) - F.size(left)).cast("long").alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
    )
    return kept.withColumn("n_lines", F.greatest("n_lines", F.lit(0)))
