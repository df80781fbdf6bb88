"""Near duplicates, repeated passages and widespread lines against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from texts import document_rows, documents, no_documents, words

from tidewater.llm import near_duplicates, repeated_passages, shingles
from tidewater.llm.boilerplate_lines import remove_widespread_lines
from tidewater.llm.components import connected_components


def _true_classes() -> dict[int, int]:
    bags = {}
    for doc, text, *_ in document_rows():
        w = words(text)
        if w:
            bags[doc] = Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))
    label = {doc: doc for doc, *_ in document_rows()}
    for a in bags:
        for b in bags:
            if a < b and label[a] != label[b]:
                if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                    old, new = max(label[a], label[b]), min(label[a], label[b])
                    label = {d: new if x == old else x for d, x in label.items()}
    return label


@pytest.mark.parametrize("blocks", [False, True])
def test_near_duplicate_classes(spark, monkeypatch, blocks):
    if blocks:  # buckets and families too large for one task
        monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 2)
        monkeypatch.setattr(near_duplicates, "FAMILY_WORDS", 400)
    found = near_duplicates.near_duplicate_classes(documents(spark)).collect()
    assert {r.doc_id: r.class_id for r in found} == _true_classes()
    assert len(found) == len(document_rows())


def test_repeated_rows_are_one_document(spark):
    docs = documents(spark)
    again = docs.unionByName(docs.where("doc_id % 3 = 0")).unionByName(docs.where("doc_id = 62").withColumn("text", F.lit("")))
    found = near_duplicates.near_duplicate_classes(again).collect()
    assert {r.doc_id: r.class_id for r in found} == _true_classes() and len(found) == len(document_rows())
    kept = near_duplicates.keep_first_of_each_class(again)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(_true_classes().values()))


def test_no_documents(spark):
    assert near_duplicates.near_duplicate_classes(no_documents(spark)).count() == 0
    assert repeated_passages.remove_repeated_passages(no_documents(spark)).count() == 0
    assert remove_widespread_lines(no_documents(spark)).count() == 0


def test_signatures_estimate_weighted_similarity_without_bias():
    rng, errors = np.random.default_rng(1), []
    for _ in range(200):
        base = rng.integers(0, 2**63, 40).astype(np.uint64)
        a, b = (np.repeat(base, rng.integers(0, 9, 40)) for _ in range(2))
        signed = shingles.bag_signatures(np.concatenate((a, b)), np.array([0, len(a), len(a) + len(b)]))
        errors.append((signed[0] == signed[1]).mean() - shingles.similarity(shingles.as_set(a), shingles.as_set(b)))
    assert abs(np.mean(errors)) < 0.012 and np.std(errors) < 0.06


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)} | {200: 200, 300: 200}
    assert {r.node: r.component for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("cells", [1 << 20, 1 << 9])  # a roomy sketch and one that is full
def test_repeated_passages(spark, cells):
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(documents(spark), cells=cells).collect()}
    texts = {doc: words(text) for doc, text, *_ in document_rows()}
    count = Counter(tuple(w[i : i + 35]) for w in texts.values() for i in range(len(w) - 34))
    assert len(found) == len(texts)
    for doc, w in texts.items():
        gone = {i + k for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for k in range(35)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (found[doc].n_words, found[doc].n_removed, found[doc].text) == (len(w), len(gone), kept)


def test_rows_without_an_id_and_with_equal_ids_are_documents_of_their_own(spark):
    long, other = (" ".join(f"{k}{i}" for i in range(60)) for k in "ab")
    rows = [(None, long), (1, long), (2, other), (2, "c " + other[::-1]), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert Counter((r.doc_id, r.n_removed) for r in found) == Counter([(None, 60), (1, 60), (2, 0), (2, 0), (3, 0), (3, 0)])


def test_a_common_passage_makes_no_large_group(spark, monkeypatch):
    whole = repeated_passages.whole_groups

    def watched(batches, column):
        for table in whole(batches, column):
            most = np.unique(table[column].to_numpy(), return_counts=True)[1].max()
            assert most <= 1000, f"{most} rows for one {column}"
            yield table

    monkeypatch.setattr(repeated_passages, "whole_groups", watched)
    passage = " ".join(f"shared{k}" for k in range(40))
    own = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(30)), lambda k: F.concat_ws("-", "id", k)), " ")
    docs = spark.range(2500).select(F.col("id").alias("doc_id"), F.concat(own, F.lit(f" {passage} "), F.reverse(own)).alias("text"))
    found = repeated_passages.remove_repeated_passages(docs.repartition(4)).groupBy("n_words", "n_removed").count().collect()
    assert [tuple(r) for r in found] == [(100, 40, 2500)]


def test_widespread_lines(spark):
    rows = [(i, f"menu\nown line {i}\n\n  menu \nrare", f"site{i % 12}") for i in range(24)]
    rows += [(100 + i, f"loud\nnear {i % 2}", f"site{i % 9}") for i in range(40)] + [(200, None, "a"), (201, "menu", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in remove_widespread_lines(docs).collect()}
    sites = defaultdict(set)
    for _, text, source in rows:
        for line in (text or "").split("\n"):
            sites[line.strip()] |= {source} - {None}
    for doc, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not x.strip() or len(sites[x.strip()]) < 10]
        want = None if text is None else "\n".join(kept)
        got = found[doc]
        assert (got.n_lines, got.n_removed, got.text) == (sum(bool(x.strip()) for x in lines), len(lines) - len(kept), want)
