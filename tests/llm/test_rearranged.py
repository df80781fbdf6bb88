"""Fill-in-middle forms and periodic runs against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from texts import document_rows, documents, no_documents, words

from tidewater.llm import periodic_runs, queries
from tidewater.llm.boundaries import BoundarySet
from tidewater.llm.fill_in_middle import fill_in_middle, restored_text


def test_boundary_set_finds_every_position():
    rng = np.random.default_rng(4)
    few = np.sort(rng.choice(60_000, 50, replace=False))
    many = 65_536 + np.sort(rng.choice(65_536, 30_000, replace=False))
    runs = np.concatenate((np.arange(5 * 65_536 - 700, 5 * 65_536 + 9), np.arange(400_000, 400_900)))
    positions = np.concatenate((few, many, runs))
    found = BoundarySet(positions)
    assert {type(c).__name__ for c in found.containers} == {"_Few", "_Bitmap", "_Runs"}
    assert len(found) == len(positions)
    assert [found.select(n) for n in range(len(positions))] == positions.tolist()


def test_middle_moves_to_the_end_and_back(spark):
    marked = [(900, "has <S> inside"), (901, "日本語 ünï 💩" * 9), (None, "no id"), (901, "日本語 ünï 💩" * 9)]
    docs = documents(spark).select("doc_id", "text").unionAll(spark.createDataFrame(marked, "doc_id long, text string"))
    moved = fill_in_middle(docs).withColumn("restored", restored_text(F.col("text"), F.col("form")))
    want = Counter()
    for doc, text in [(r[0], r[1] or "") for r in document_rows()] + marked:
        digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
        h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        row = (doc, len(text), "plain", None, None, text, text)
        if text and "<S>" not in text and h[2] % 100 < 90:
            prefix, middle, suffix = text[:a], text[a:b], text[b:]
            spm = h[3] % 100 < 20
            out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
            row = (doc, len(text), "spm" if spm else "psm", a, b - a, out, text)
        want[row] += 1
    assert Counter(map(tuple, moved.collect())) == want
    assert len({row[2] for row in want}) == 3
    assert fill_in_middle(no_documents(spark)).count() == 0


@pytest.mark.parametrize(("unit", "n"), [("word", 5), ("line", 3)])
def test_words_and_lines_stay_whole(spark, unit, n):
    text = " one two\nthree  four\nfive "
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    moved = fill_in_middle(docs, unit, plain_percent=0).withColumn("restored", restored_text(F.col("text"), F.col("form")))
    for r in moved.collect():
        assert r.restored == text and r.n_units == n
        parts = [p for mark in "PSM" for p in [r.text.split(f"<{mark}>")[1].split("<")[0]] if p]
        assert all(p[-1] == "\n" or p.endswith("five ") if unit == "line" else p[-1].isspace() for p in parts)


def _runs(w: list[str], least: int, repeats: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(w) // repeats + 1):
        start = 0
        for i in range(len(w) - period + 1):
            if i + period == len(w) or w[i] != w[i + period]:
                if i + period - start >= max(least, repeats * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_of_random_and_periodic_texts():
    rng, texts = random.Random(6), [None, "", " \n"]
    for _ in range(600):
        w = rng.choices("abcdefgh"[: rng.choice([1, 2, 3, 8])], k=rng.randint(1, 70))
        if rng.random() < 0.4:
            w = w[: rng.randint(0, 9)] + w[: rng.randint(1, 5)] * rng.randint(2, 12) + w[-rng.randint(1, 5) :]
        texts.append(" ".join(w))
    for least, repeats in ((6, 4), (2, 2)):
        split, starts = periodic_runs.words_in(pa.array(texts))
        start, end, period = periodic_runs.find_runs(split.indices.to_numpy().astype(np.int64), starts, least, repeats)
        for i, text in enumerate(texts):
            own = (start >= starts[i]) & (start < starts[i + 1])
            got = list(zip(start[own] - starts[i], (end - start)[own], period[own], strict=True))
            assert got == _runs(words(text), least, repeats), text


def test_documents_are_collapsed(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "_LOOKS", 1000)
    found = periodic_runs.collapse_periodic_runs(documents(spark)).collect()
    assert len(found) == len(document_rows())
    by_id, digests = {r.doc_id: r for r in found}, {r.doc_id: r for r in queries.periodic_run_digests(documents(spark)).collect()}
    for doc, text, *_ in document_rows():
        w, got = words(text), by_id[doc]
        runs = _runs(w, 6, 4)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (got.n_words, list(map(tuple, got.runs)), got.text) == (len(w), runs, kept)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(digests[doc]) == (
            doc, len(runs), *longest, 1000 * longest[1] // longest[2] if runs else None,
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest(),
        )
    assert periodic_runs.collapse_periodic_runs(no_documents(spark)).count() == 0
