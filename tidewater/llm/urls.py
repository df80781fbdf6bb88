"""URL filters: explicit host and path rules first, then a logistic regression on n-grams.

The regression reads hashed character n-grams of host and path.  It is trained from a small
labelled table of URLs with Spark's own machine-learning library, so both training and scoring run
as DataFrame operations.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.url_examples import LABELLED_URLS

GRAM_LENGTHS = (3, 4, 5)
BUCKETS = 1 << 16
#: Host up to the first of / ? #, path from there up to ? or #, after the first "://".
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null URL or one without ``://``."""
    host = F.translate(F.regexp_extract(url, URL_PARTS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _grams(host: Column, path: Column) -> Column:
    """Distinct character n-grams, marked by the part they come from."""

    def of(part: Column, mark: str, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(part) - (n - 1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(part, i, F.lit(n))))

    marked = [(F.concat(F.lit("^"), host, F.lit("$")), "h:"), (path, "p:")]
    return F.array_distinct(F.concat(*[of(part, mark, n) for part, mark in marked for n in GRAM_LENGTHS]))


def _with_features(urls: DataFrame) -> DataFrame:
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True)
    return hashing.transform(urls.withColumn("grams", _grams(F.col("host"), F.col("path"))))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small labelled table that comes with the library: ``url, blocked``."""
    rows = [F.struct(F.lit(url).alias("url"), F.lit(blocked).alias("blocked")) for url, blocked in LABELLED_URLS]
    return spark.range(1).select(F.inline(F.array(*rows)))


def train_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the regression to ``url, blocked`` (0 or 1) rows; rows with a null are left out."""
    host, path = url_parts(F.col("url"))
    rows = labelled.dropna(subset=["url", "blocked"]).select(
        host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("label")
    )
    fit = LogisticRegression(regParam=0.01, maxIter=50, standardization=False)
    return fit.fit(_with_features(rows))


def judge_urls(pages: DataFrame, rules: list[UrlRule], model: LogisticRegressionModel) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the model's ``block_score`` for every page.

    The longest fitting rule decides and is named in ``rule``; where none fits, ``rule`` is null and
    the page is blocked if the model's probability is above one half.  Empty hosts and paths are
    judged like all others.  Other columns of ``pages`` are neither read nor returned.
    """
    host, path = url_parts(F.col("url"))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"))
    named, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = rule.fits(F.col("host"), F.col("path"))
        named = F.when(fits, F.lit(rule.name)).otherwise(named)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    scored = model.transform(_with_features(parted))
    judged = F.when(F.col("prediction") > 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select(
        "page_id", "host", "path", named.alias("rule"),
        F.coalesce(verdict, judged).alias("verdict"),
        vector_to_array("probability")[1].alias("block_score"),
    )
