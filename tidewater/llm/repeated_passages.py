"""Substring de-duplication: remove passages of 35 words or more that also stand elsewhere.

A first pass counts, in a count-min sketch, in how many documents each *anchor* occurs: the least
hash among the 18-word parts of a window.  Equal windows have equal anchors, so the sketch never
underestimates how often a window occurs, and there are ten times fewer anchors than windows.  Each
task fills a sketch of its own; merged, they tell which anchors may occur twice.  A second pass
sends only windows with such an anchor to an exact grouping, each distinct window once per slice of
text.  Windows are grouped by anchor, many to a row.  Windows that reach over the ends of a common
passage differ in each document but share anchors inside it, so windows whose anchor has many rows
are grouped by their own hash.  That way a passage found in a third of all documents makes no large
group.

The sketch has a fixed size.  On a corpus so large that it fills up, it lets more windows through
to the exact grouping, about two bytes for each byte of text, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import text_slices, whole_groups
from tidewater.llm.joins import small_side
from tidewater.llm.shingles import mixed, window_hashes, word_hashes
from tidewater.session import run_folder

WINDOW = 35
#: Cells in each of the sketch's rows. A cell counts 0, 1, or 2 and more, in two bits.
CELLS = 1 << 27
DEPTH = 2
_PARTS = 64
#: An anchor that may have more rows than this has its windows grouped by their own hashes.
GROUP_ROWS = 1000
#: Counters for the rows of anchors. Anchors that share one count together, which only splits more groups.
COUNTERS = 1 << 22


def _anchored(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, hash, anchor) of all full windows of some texts."""
    words, starts = word_hashes(texts)
    sizes = np.maximum(np.diff(starts) - window + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    first = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = first + starts[:-1][text]
    everything = np.array([0, len(words)])
    if not len(at):
        return text, first, np.empty(0, np.uint64), np.empty(0, np.uint64)
    hashes = window_hashes(words, everything, window)[0][at]
    parts = window - window // 2  # so many parts of ``window // 2 + 1`` words are in a window
    least = window_hashes(words, everything, window // 2 + 1)[0]
    width = 1
    while width < parts:  # the least of ``width`` parts from here on
        step = min(width, parts - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return text, first, hashes, least[at]


def _cells(anchors: np.ndarray, cells: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Byte and bit of each anchor's cell, for each row of the sketch."""
    for row in range(DEPTH):
        cell = mixed(anchors + np.uint64(row)) % np.uint64(cells)
        yield (cell >> np.uint64(3)).astype(np.int64), np.uint8(1) << (cell & np.uint64(7)).astype(np.uint8)


def _counter(anchors: np.ndarray) -> np.ndarray:
    return (mixed(anchors + np.uint64(DEPTH)) % np.uint64(COUNTERS)).astype(np.int64)


def _add(once: np.ndarray, twice: np.ndarray, byte: np.ndarray, bit: np.ndarray) -> None:
    cell = np.unique(byte * 8 + np.log2(bit).astype(np.int64), return_counts=True)
    byte, bit = cell[0] >> 3, np.uint8(1) << (cell[0] & 7).astype(np.uint8)
    again = (cell[1] > 1) | ((once[byte] & bit) > 0)
    np.bitwise_or.at(twice, byte[again], bit[again])
    np.bitwise_or.at(once, byte, bit)


def _repeated_anchors(docs: DataFrame, window: int, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The merged sketch as bits: cells counted at least twice, one row for each of DEPTH.

    With it, for each of COUNTERS, whether it counted more than GROUP_ROWS rows.
    """
    size = DEPTH * cells // 8

    def parts(*sketches: np.ndarray) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1)
        for k, split in enumerate(zip(*(np.split(x, _PARTS) for x in sketches), strict=True)):
            if any(x.any() for x in split):
                packed = {c: [pack.compress(x.tobytes())] for c, x in zip(("once", "twice", "rows"), split, strict=True)}
                yield pa.RecordBatch.from_pydict({"sketch_part": [k]} | packed)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice, rows = np.zeros(size, np.uint8), np.zeros(size, np.uint8), np.zeros(COUNTERS, np.uint16)
        for batch in batches:
            for part in text_slices(batch):
                text, _, _, anchors = _anchored(part["text"], window)
                new = np.ones(len(text), bool)  # neighbouring windows mostly share their anchor
                new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
                for row, (byte, bit) in enumerate(_cells(anchors[new], cells)):
                    _add(once, twice, byte + row * cells // 8, bit)
                at, more = np.unique(_counter(anchors[new]), return_counts=True)
                rows[at] = np.minimum(rows[at] + more, GROUP_ROWS + 1)
        yield from parts(once, twice, rows)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, sums = zstandard.ZstdDecompressor(), {}
        for batch in batches:
            for row in batch.to_pylist():
                a, b = (np.frombuffer(unpack.decompress(row[c]), np.uint8) for c in ("once", "twice"))
                c = np.frombuffer(unpack.decompress(row["rows"]), np.uint16)
                once, twice, rows = sums.get(row["sketch_part"], (np.zeros_like(a), np.zeros_like(b), np.zeros_like(c)))
                sums[row["sketch_part"]] = (once | a, twice | b | (once & a), np.minimum(rows + c, GROUP_ROWS + 1))
        pack = zstandard.ZstdCompressor(level=1)
        for k, (_, twice, rows) in sums.items():
            many = pack.compress((rows > GROUP_ROWS).tobytes())
            yield pa.RecordBatch.from_pydict({"sketch_part": [k], "twice": [pack.compress(twice.tobytes())], "many": [many]})

    filled = docs.select("text").mapInArrow(sketch, "sketch_part long, once binary, twice binary, rows binary")
    merged = filled.repartition(_PARTS, "sketch_part").mapInArrow(merge, "sketch_part long, twice binary, many binary")
    bits, crowded = np.zeros((_PARTS, size // _PARTS), np.uint8), np.zeros((_PARTS, COUNTERS // _PARTS), bool)
    unpack = zstandard.ZstdDecompressor()
    for row in merged.collect():  # DEPTH * cells bits and COUNTERS bytes in all, whatever the corpus
        bits[row["sketch_part"]] = np.frombuffer(unpack.decompress(row["twice"]), np.uint8)
        crowded[row["sketch_part"]] = np.frombuffer(unpack.decompress(row["many"]), bool)
    return bits.reshape(DEPTH, -1), crowded.reshape(-1)


def _runs(*same: np.ndarray) -> np.ndarray:
    """Edges of runs in which the first array rises by one and the others stay equal."""
    if not len(same[0]):
        return np.zeros(1, np.int64)
    new = np.diff(same[0]) != 1
    for values in same[1:]:
        new |= values[1:] != values[:-1]
    return np.concatenate(([0], np.flatnonzero(new) + 1, [len(same[0])]))


_SENT = ["key", "doc_id", "first", "count", "windows"]


def _candidates(part: pa.RecordBatch, bits: np.ndarray, crowded: np.ndarray, window: int) -> Iterator[pa.RecordBatch]:
    """What one slice of documents sends on.

    Windows that repeat within the slice are known to be repeated: they go as runs without hashes,
    keyed by document, as they need no group.  Of each distinct window with a possibly repeated
    anchor, the first goes with its hash, keyed by the anchor or, if that is crowded, by the hash.
    """
    text, first, hashes, anchors = _anchored(part["text"], window)
    ids = part["doc_id"].to_numpy(zero_copy_only=False)
    _, earliest, which, copies = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    known = np.flatnonzero(copies[which] > 1)
    edges = _runs(first[known], text[known])
    begin = known[edges[:-1]]
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids[text[begin]]), pa.array(ids[text[begin]]), pa.array(first[begin]),
         pa.array(np.diff(edges)), pa.array([[]] * len(begin), pa.list_(pa.int64()))],
        _SENT,
    )
    maybe = np.ones(len(earliest), bool)
    for row, (byte, bit) in zip(bits, _cells(anchors[earliest], 8 * bits.shape[1]), strict=True):
        maybe &= (row[byte] & bit) > 0
    sent = np.sort(earliest[maybe])
    keys = np.where(crowded[_counter(anchors[sent])], hashes[sent], anchors[sent])
    edges = _runs(first[sent], text[sent], keys)
    begin = sent[edges[:-1]]
    yield pa.RecordBatch.from_arrays(
        [pa.array(keys[edges[:-1]].view(np.int64)), pa.array(ids[text[begin]]), pa.array(first[begin]),
         pa.array(np.diff(edges)),
         pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(hashes[sent].view(np.int64)))],
        _SENT,
    )


def _spans(ids: np.ndarray, first: np.ndarray, count: np.ndarray, window: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(first), pa.array(first + count + window - 1)], ["doc_id", "begin", "stop"])


def _grouped(table: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    """Spans of words in windows that occur more than once among the rows of a key."""
    lists = table["windows"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    ids, first, count = (table[c].to_numpy() for c in ("doc_id", "first", "count"))
    known = sizes == 0
    yield _spans(ids[known], first[known], count[known], window)
    row = np.repeat(np.arange(len(sizes)), sizes)
    hashes, key = lists.flatten().to_numpy(), table["key"].to_numpy()[row]
    order = np.lexsort((hashes, key))
    same = (np.diff(hashes[order]) == 0) & (np.diff(key[order]) == 0)
    twice = np.zeros(len(order), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    place = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row, place = row[twice], place[twice]
    edges = _runs(place, row)
    yield _spans(ids[row[edges[:-1]]], place[edges[:-1]], np.diff(edges), window)


def _merged(table: pa.Table) -> pa.RecordBatch:
    """Overlapping and touching spans of each document as one; rows come sorted by document and begin."""
    ids, begin, stop = (table[c].to_numpy() for c in ("doc_id", "begin", "stop"))
    document = np.concatenate(([0], np.cumsum(ids[1:] != ids[:-1])))
    far = int(stop.max()) + 1  # shifts each document's words past those of the one before
    reach = np.maximum.accumulate(stop + document * far)
    new = np.concatenate(([True], begin[1:] + document[1:] * far > reach[:-1]))
    new[1:] |= document[1:] != document[:-1]
    at = np.flatnonzero(new)
    ends = reach[np.append(at[1:], len(ids)) - 1] - document[at] * far
    owner = np.concatenate(([0], np.flatnonzero(np.diff(document[at])) + 1, [len(at)])).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(begin[at]), pa.array(ends)], ["begin", "stop"])
    return pa.RecordBatch.from_arrays([pa.array(ids[at[owner[:-1]]]), pa.ListArray.from_arrays(pa.array(owner), spans)], ["doc_id", "spans"])


def repeated_spans(docs: DataFrame, window: int = WINDOW, cells: int = CELLS) -> DataFrame:
    """``doc_id, spans``: words (from 0, ``stop`` excluded) in windows that occur more than once.

    Documents without such words have no row. Occurrences in one document count like others.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text").where("text is not null")
    sketch = spark.sparkContext.broadcast(_repeated_anchors(texts, window, cells))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield from _candidates(part, *sketch.value, window)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            yield from _grouped(table, window)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_merged, whole_groups(batches, "doc_id"))

    sent = texts.mapInArrow(send, "key long, doc_id long, first long, count long, windows array<long>")
    spans = sent.repartition("key").sortWithinPartitions("key").mapInArrow(group, "doc_id long, begin long, stop long")
    return (
        spans.repartition("doc_id").sortWithinPartitions("doc_id", "begin")
        .mapInArrow(merge, "doc_id long, spans array<struct<begin:long,stop:long>>")
    )


def _kept(text: str | None, spans: list[dict[str, int]] | None) -> tuple[int, int, str]:
    words = (text or "").encode("utf-8", "replace").split()  # bytes split at ASCII white space only
    kept, at = [], 0
    for span in spans or []:
        kept += words[at : span["begin"]]
        at = span["stop"]
    kept += words[at:]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, cells: int = CELLS) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each document without its repeated passages.

    A word goes if a window of ``window`` words that covers it also starts anywhere else, in the
    same document or another; all copies go.  ``text`` is what is left, joined by single spaces.  A
    null or wordless text has no words and gives an empty one.  ``cells``, a power of two from 512
    on, sets the size of the sketch and not the result.  Every row gives one row and counts as a
    document of its own, whatever its ``doc_id`` (also null or repeated).  Other columns of ``docs`` are
    neither read nor returned.
    """
    path = run_folder(docs.sparkSession, "repeated-spans")
    # Rows with equal id and text lose the same words, so they may share a key.
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    repeated_spans(keyed.select(F.col("row").alias("doc_id"), "text"), window, cells).write.parquet(path)
    spans = docs.sparkSession.read.parquet(path)
    most = spans.agg(F.coalesce(F.sum(F.size("spans") + 4), F.lit(0))).first()[0]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = [_kept(t.as_py(), s.as_py()) for t, s in zip(part["text"], part["spans"], strict=True)]
                counts, removed, texts = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    spans = spans.withColumnRenamed("doc_id", "row")
    joined = keyed.join(small_side(spans, most), "row", "left").select("doc_id", "text", "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, text string")
