"""Made-up documents for the tests: near and exact copies, shared passages, odd and empty rows."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Extra columns carry names that the operators also use for their own.
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, size string, kept string, part string"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def document_rows(seed: int = 5) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghié", k=rng.randint(2, 7))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    passage, base = prose(50), prose(160).split(" ")
    texts: list[str | None] = [prose(rng.randint(1, 260)) for _ in range(60)]
    texts += [prose(30) + "\n" + passage + "\t" + prose(40) for _ in range(6)]
    for changes in (0, 0, 1, 2, 3, 4, 5, 6, 8, 12):
        copy = list(base)
        for at in rng.sample(range(len(copy)), changes):
            copy[at] = "changed"
        texts.append(" ".join(copy))
    texts += [None, "", " \n\t ", "one", "one", "one  two", "a b c d", "a b c d", "go " * 300, "go " * 290]
    texts += [prose(9_000), "x" * 5_000, "Ünïcode \u2003 wide \x1c odd \x85 marks, <|endoftext|> and 'tis 12.5%"]
    return [(i, t, "en", rng.choice(["a", "b", None, "é"]), "x", "y", "z", "p") for i, t in enumerate(texts)]


def documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(document_rows(), SCHEMA).repartition(4)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
