"""Quality rules: text statistics, fixed base limits and a learned decision list.

The list is learned by sequential covering.  Each rule is a conjunction of thresholds on the
statistics that is grown on two thirds of the labelled documents, pruned on the remaining third,
and kept only if it is precise there; the documents it covers are then set aside and the next rule
is grown on the rest.  Every count comes from a Spark aggregation that returns one row per
statistic and threshold, and the finished list is one conditional Spark expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import let, words
from tidewater.session import run_folder

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: At most so many labelled documents, chosen by a hash of their id, are used to learn the rules.
MAX_LABELLED = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXTRA_COUNTS = ("n_lines", "n_upper")


def _repeat_words(ws: Column) -> Column:
    """Words inside three-word windows that occur at least twice among the words ``ws``."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(ws) - 3),
        lambda i: F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)),
    )

    def covered(ordered: Column) -> Column:
        repeated = F.filter(
            ordered,
            lambda e, j: (F.get(ordered, j - 1)["h"] == e["h"])
            | (F.get(ordered, j + 1)["h"] == e["h"]),
        )
        positions = F.transform(repeated, lambda e: F.array(e["i"], e["i"] + 1, e["i"] + 2))
        return F.size(F.array_distinct(F.flatten(positions)))

    def count(hs: Column) -> Column:
        pairs = F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0)).otherwise(
            let(F.sort_array(pairs), covered)
        )

    return F.when(F.size(ws) < 3, F.lit(0)).otherwise(let(hashes, count))


def text_counts(text: Column) -> Column:
    """The counts of one text as a struct of longs; all 0 for a null or wordless text."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\u000b\f\r"))) > 0)

    def line_counts(ls: Column) -> Column:
        return F.struct(
            F.size(ls).alias("n_lines"), (F.size(ls) - F.size(F.array_distinct(ls))).alias("n_dup")
        )

    def word_counts(ws: Column) -> Column:
        return F.struct(
            F.size(ws).alias("n_words"),
            F.length(F.array_join(ws, "")).alias("n_chars"),
            _repeat_words(ws).alias("n_repeat"),
        )

    by_word, by_line = let(words(body), word_counts), let(lines, line_counts)
    return let(
        F.struct(by_word.alias("w"), by_line.alias("l")),
        lambda c: F.struct(
            c["w"]["n_words"].cast("long").alias("n_words"),
            c["w"]["n_chars"].cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            c["l"]["n_dup"].cast("long").alias("n_dup_lines"),
            c["w"]["n_repeat"].cast("long").alias("n_repeat_words"),
            c["l"]["n_lines"].cast("long").alias("n_lines"),
            F.regexp_count(body, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        ),
    )


def document_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of each document's whole text."""
    # A one-row generator keeps the struct from being computed again for each of its fields.
    return docs.select("doc_id", F.inline(F.array(text_counts(F.col("text")))))


def base_failed() -> Column:
    """The fixed limits: too few words, or too many of them in repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def features() -> dict[str, Column]:
    """The statistics that rules may test, from the count columns."""

    def share(part: Column, whole: str) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), F.col(whole)), F.lit(0.0))

    return {
        "words": F.col("n_words").cast("double"),
        "word_length": share(F.col("word_chars"), "n_words"),
        "symbols": share(F.col("n_symbols"), "word_chars"),
        "upper": share(F.col("n_upper"), "word_chars"),
        "dup_lines": share(F.col("n_dup_lines"), "n_lines"),
        "repeats": share(F.col("n_repeat_words"), "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``feature <= threshold`` where ``above`` is false."""

    feature: str
    above: bool
    threshold: float

    def column(self, value: Column) -> Column:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule, values: dict[str, Column]) -> Column:
    held = F.lit(True)
    for condition in rule:
        held = held & condition.column(values[condition.feature])
    return held


def rejected_by(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that a row of counts meets; null if it meets none."""
    found, values = F.lit(None).cast("int"), features()
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(_holds(rule, values), F.lit(number)).otherwise(found)
    return found


def labelled_counts(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """Features and ``bad`` of at most ``most`` labelled documents, stored for repeated passes."""
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    # ``most`` rows of two numbers at most: small enough to broadcast at any corpus size.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counted = texts.select("doc_id", "quality", F.inline(F.array(text_counts(F.col("text")))))
    path = run_folder(docs.sparkSession, "quality-labelled")
    counted.where(~base_failed()).select(
        (F.col("quality") == 0).alias("bad"),
        (F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0).alias("held_back"),
        *[value.alias(name) for name, value in features().items()],
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _thresholds(rows: DataFrame, names: list[str], cuts: int) -> dict[str, list[float]]:
    at = [i / cuts for i in range(cuts + 1)]
    found = rows.groupBy("bad").agg(
        *[F.percentile_approx(name, at, 10_000).alias(name) for name in names]
    )
    # Two rows (bad and good documents), so that rare bad documents get thresholds of their own.
    both = found.collect()
    seen = {name: sorted({t for row in both for t in row[name] or []}) for name in names}
    return {name: [(a + b) / 2 for a, b in pairwise(values)] for name, values in seen.items()}


def _cuts_below(value: Column, cuts: list[float]) -> Column:
    return F.size(F.filter(F.lit(cuts).cast("array<double>"), lambda cut: value > cut))


def _tally(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[str, list[tuple[int, int]]]:
    """For each feature, (bad, good) rows by the number of its thresholds below the value."""
    binned = F.array(
        *[
            F.struct(
                F.lit(name).alias("feature"),
                _cuts_below(F.col(name), ts).alias("bin"),
            )
            for name, ts in cuts.items()
        ]
    )
    out = {name: [(0, 0)] * (len(ts) + 1) for name, ts in cuts.items()}
    counted = rows.select("bad", F.inline(binned)).groupBy("feature", "bin")
    for r in counted.agg(F.count_if("bad").alias("b"), F.count_if(~F.col("bad")).alias("g")).collect():
        out[r["feature"]][r["bin"]] = (r["b"], r["g"])
    return out


def _best_condition(tally: dict[str, list[tuple[int, int]]], cuts: dict[str, list[float]]) -> Condition | None:
    """The threshold with the largest information gain on bad documents; ties go to the first."""
    best, best_gain = None, 1e-9
    for name, bins in tally.items():
        bad, good = sum(b for b, _ in bins), sum(g for _, g in bins)
        if not bad or not good:
            return None
        before, low_b, low_g = math.log2(bad / (bad + good)), 0, 0
        for (b, g), threshold in zip(bins, cuts[name], strict=False):
            low_b, low_g = low_b + b, low_g + g
            for above, p, n in ((False, low_b, low_g), (True, bad - low_b, good - low_g)):
                gain = p * (math.log2(p / (p + n)) - before) if p else 0.0
                if gain > best_gain:
                    best, best_gain = Condition(name, above, threshold), gain
    return best


def _prune(rule: Rule, held_back: DataFrame) -> tuple[Rule, float, int]:
    """The start of ``rule`` that does best on held-back rows, its precision and its coverage."""
    values = {name: F.col(name) for name in features()}
    starts = [rule[:k] for k in range(1, len(rule) + 1)]
    sums = []
    for k, start in enumerate(starts):
        held = _holds(start, values)
        sums += [F.count_if(held & F.col("bad")).alias(f"b{k}"), F.count_if(held & ~F.col("bad")).alias(f"g{k}")]
    row = held_back.agg(*sums).first()

    def worth(k: int) -> float:
        b, g = row[f"b{k}"], row[f"g{k}"]
        return (b - g) / (b + g) if b + g else -1.0

    k = max(range(len(starts)), key=lambda k: (worth(k), -k))
    b, g = row[f"b{k}"], row[f"g{k}"]
    return starts[k], b / (b + g) if b + g else 0.0, b


def learn_rules(
    labelled: DataFrame,
    max_rules: int = 8,
    max_conditions: int = 4,
    min_precision: float = 0.97,
    cuts: int = 32,
) -> list[Rule]:
    """An ordered list of rules that find bad documents among ``labelled`` rows.

    A rule counts only if at least ``min_precision`` of what it covers among held-back rows is
    bad, so clean documents stay.  Without bad or good rows, or where no threshold helps, the list
    is empty.
    """
    names = list(features())
    thresholds = _thresholds(labelled, names, cuts)
    values, rules = {name: F.col(name) for name in names}, []
    if not any(thresholds.values()):
        return rules
    left = labelled
    while len(rules) < max_rules:
        rule: Rule = ()
        growing = left.where(~F.col("held_back"))
        while len(rule) < max_conditions:
            found = _best_condition(_tally(growing.where(_holds(rule, values)), thresholds), thresholds)
            if found is None or found in rule:
                break
            rule += (found,)
        if not rule:
            break
        rule, precision, covered = _prune(rule, left.where("held_back"))
        if precision < min_precision or not covered:
            break
        rules.append(rule)
        left = left.where(~_holds(rule, values))
    return rules


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document: its counts, ``base_failed``, ``rule`` and ``kept``.

    ``rule`` is the number of the learned rule that rejects the document (null if none does);
    ``kept`` is false if the base limits or a rule reject it.  A null, empty or wordless text has
    counts of 0 and fails the base limits.  Documents without a label are judged like all others;
    labels without a document, and null labels, are not used.  Other columns of ``docs`` are
    neither read nor returned.
    """
    rules = learn_rules(labelled_counts(docs, labels))
    return (
        document_counts(docs)
        .withColumn("base_failed", base_failed())
        .withColumn("rule", F.when(~F.col("base_failed"), rejected_by(rules)))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base limits and the learned rules, with all their columns."""
    rules = learn_rules(labelled_counts(docs, labels))
    judged = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.inline(F.array(text_counts(F.col("text")))))
    return judged.where(~base_failed() & rejected_by(rules).isNull()).select("doc.*")
