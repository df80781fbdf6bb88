"""Benchmark decontamination: find test questions inside documents with one Aho-Corasick automaton.

Questions and documents are normalised alike: A-Z in lower case, and every run of other ASCII
characters than letters and digits is one separator.  The automaton holds each window of 13
consecutive words of every question, and goes through a document's text once.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.joins import small_side
from tidewater.session import run_folder

WINDOW = 13
#: Characters of windows per automaton (about 40 bytes of memory each). A larger benchmark is
#: scanned for in several passes over the documents.
AUTOMATON_CHARACTERS = 4_000_000

# Bytes: A-Z to a-z; a-z, 0-9 and all bytes of non-ASCII characters stay; the rest are separators.
_WORD_BYTES = (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b in _WORD_BYTES else 32 for b in range(256)
)
_WORD = re.compile(rb"[^ ]+")
#: What the passes over a document find.
FOUND = ("n_words", "hits", "items", "spans")


def normalised(text: str | None) -> bytes:
    """``text`` as UTF-8 with separators as spaces; every byte stays in its place."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL)


def item_windows(text: str | None, window: int = WINDOW) -> set[str]:
    """The windows of one question; a shorter one is one window, one without words has none."""
    words = normalised(text).decode("latin-1").split(" ")
    words = [w for w in words if w]
    return {" ".join(words[i : i + window]) for i in range(max(1, len(words) - window + 1))} if words else set()


def window_table(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``window, ids``: every window with the ids of its questions, stored; a question without an id adds none."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(found, item) for item, text in zip(batch["item_id"], batch["text"], strict=True)
                    for found in item_windows(text, window)]
            yield pd.DataFrame(rows, columns=["window", "item_id"])

    name = F.col("item_id").cast("string").alias("item_id")
    windows = benchmark.select(name, "text").mapInPandas(run, "window string, item_id string")
    ids = F.collect_set(F.col("item_id").cast(benchmark.schema["item_id"].dataType))
    path = run_folder(benchmark.sparkSession, "benchmark-windows")
    windows.groupBy("window").agg(ids.alias("ids"), F.xxhash64("window").alias("spread")).write.parquet(path)
    return benchmark.sparkSession.read.parquet(path)


def build_automaton(windows: dict[str, list[int]]) -> ahocorasick.Automaton:
    """Windows with a space at both ends, so that only whole words match."""
    automaton = ahocorasick.Automaton()
    for found, ids in windows.items():
        automaton.add_word(f" {found} ", (len(found), ids))
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, np.ndarray, set]:
    """The number of words in the text, the numbers of the hit words, and the items found."""
    words = normalised(text).split()
    none = np.empty(0, np.int64)
    if not len(automaton) or not words:
        return len(words), none, set()
    line = f" {b' '.join(words).decode('latin-1')} "
    found = list(automaton.iter(line))
    if not found:
        return len(words), none, set()
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    ends = np.array([end for end, _ in found])
    starts = ends - np.array([length for _, (length, _) in found]) - 1
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.searchsorted(spaces, starts), 1)
    np.add.at(edges, np.searchsorted(spaces, ends), -1)
    hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    return len(words), hit, {i for _, (_, ids) in found for i in ids}


def _character_spans(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Neighbouring hit words as one span each, in characters of the original text."""
    spans = np.array([m.span() for m in _WORD.finditer(normalised(text))], np.int64)[hit]
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    at = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    joined: list[tuple[int, int]] = []
    plain = normalised(text)
    for start, end in spans:
        if joined and not plain[joined[-1][1] : start].strip():
            joined[-1] = (joined[-1][0], int(end))
        else:
            joined.append((int(start), int(end)))
    return [(int(at[a]), int(at[b])) for a, b in joined]


def _scanned(rows: DataFrame, windows: dict[str, list], last: bool) -> DataFrame:
    """One pass over documents with one automaton, built once in each task; adds to what earlier ones found.

    The last pass does not return the texts.
    """
    columns = [c for c in rows.columns if c != "text" or not last]
    shared = rows.sparkSession.sparkContext.broadcast(windows)  # bounded by AUTOMATON_CHARACTERS

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(shared.value)
        for batch in batches:
            found = []
            for text, hits, items in zip(batch["text"], batch["hits"], batch["items"], strict=True):
                n, hit, more = scan(text, automaton)
                hit = np.union1d(np.array(hits, np.int64), hit)
                spans = _character_spans(text, hit) if len(hit) else []
                found.append((n, hit.tolist(), sorted(more.union(items)), [{"start": a, "end": b} for a, b in spans]))
            lists = dict(zip(FOUND, map(list, zip(*found, strict=True)), strict=True)) if found else {}
            yield batch.assign(**lists)[columns]

    return rows.mapInPandas(run, rows.select(*columns).schema)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Mark the words of each document that lie in an occurrence of a window of a question.

    Returns ``doc_id, n_words, n_hit, items`` (sorted ids of the questions found), ``spans`` (the
    hit passages, as character offsets in the original text) and ``contaminated``: at least one
    word in twenty is hit.  A null or wordless text has no words and is clean; questions without
    words are not looked for, and one without an id is, but not listed.  With an empty benchmark every
    document is clean.  Every row gives one row, whatever its ``doc_id`` (also null or repeated).

    The windows are a Spark table, of which the driver holds AUTOMATON_CHARACTERS at a time.  A larger
    benchmark takes several passes over the documents, with the same result.
    """
    windows = window_table(benchmark, window)
    total = windows.agg(F.coalesce(F.sum(F.length("window")), F.lit(0))).first()[0]
    passes = max(1, -(-total // AUTOMATON_CHARACTERS))
    kinds = ("long", "array<long>", f"array<{benchmark.schema['item_id'].dataType.simpleString()}>", "array<struct<start:long,end:long>>")
    nothing = [(F.lit(0) if kind == "long" else F.array()).cast(kind).alias(name) for name, kind in zip(FOUND, kinds, strict=True)]
    found = docs.select("doc_id", "text", *nothing)
    for number in range(passes):
        if number:
            path = run_folder(docs.sparkSession, "benchmark-pass")
            found.write.parquet(path)
            found = docs.sparkSession.read.parquet(path)
        block = windows.where(F.pmod("spread", F.lit(passes)) == number).select("window", "ids").toLocalIterator()
        found = _scanned(found, {r["window"]: r["ids"] for r in block}, number == passes - 1)
    hit = F.size("hits").cast("long")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), "items", "spans",
        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"),
    )


def keep_clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the contaminated documents; their ids alone are joined, not their texts."""
    path = run_folder(docs.sparkSession, "contaminated")
    find_benchmark(docs, benchmark, window).where("contaminated").select("doc_id").write.parquet(path)
    dirty = docs.sparkSession.read.parquet(path)
    return docs.join(small_side(dirty, dirty.count()), "doc_id", "left_anti")
