"""Near-duplicate documents: BagMinHash signatures, bands, and verified multiset overlap.

1. Documents with the same words in the same order are one text from here on.
2. Each text gets a BagMinHash signature of its five-word shingles with their counts.  Texts that
   agree in a whole band of registers meet in a bucket, where signatures are compared; texts whose
   estimate is near the limit or above are linked, and linked texts form a family.
3. The texts of a family meet once, and the exact overlap of their shingles decides.

Both comparisons skip pairs that are already in one class, so a group of thousands of copies costs
little more than its size, and only links that join classes are written.  Buckets and families
beyond a fixed size are cut into blocks of random members, which are linked inside each block, twice
with other blocks.  That joins nearly all of a large group; what is still apart from its largest class
then meets all blocks (``_all_links``).  No pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import text_slices, whole_groups
from tidewater.llm.components import connected_components
from tidewater.llm.joins import small_side
from tidewater.llm.shingles import (
    SHINGLE_WORDS,
    as_set,
    bag_signatures,
    band_keys,
    mixed,
    similarity,
    window_hashes,
    word_hashes,
)
from tidewater.session import run_folder

SIMILARITY = 0.8
#: Signature estimates scatter by 0.036 about a similarity of 0.8; lower ones are no candidates.
ESTIMATE = 0.65
BUCKET_ROWS = 16_384
FAMILY_WORDS = 4_000_000


def _signed(docs: DataFrame) -> DataFrame:
    """Signature, bands and a 128-bit hash of the word sequence, for each document with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, starts = word_hashes(part["text"])
                windows, edges = window_hashes(words, starts, SHINGLE_WORDS)
                some = np.flatnonzero(np.diff(starts))
                signature = bag_signatures(windows, edges)[some]
                whole, other = (_sequence_hashes(mixed(words + np.uint64(k)), starts)[some] for k in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array(some)),
                        pa.array(np.diff(starts)[some]),
                        pa.array(whole.view(np.int64)),
                        pa.array(other.view(np.int64)),
                        pa.array([s.tobytes() for s in signature.astype(np.uint8)], pa.binary()),
                        pa.array(list(band_keys(signature).view(np.int64)), pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_words", "h1", "h2", "signature", "bands"],
                )

    path = run_folder(docs.sparkSession, "near-signatures")
    docs.select("doc_id", "text").where("text is not null and doc_id is not null").mapInArrow(
        run, "doc_id long, n_words long, h1 long, h2 long, signature binary, bands array<long>"
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _sequence_hashes(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each text's words in order."""
    longest = int(np.diff(starts).max(initial=1))
    return window_hashes(words, starts, max(1, longest))[0][
        np.cumsum(np.diff(starts) > 0) - 1
    ]


def _block(salt: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64("member", F.lit(salt)), blocks).cast("int")


def _all_links(rows: DataFrame, most: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``a, b``: links that join all members whose ``group`` is equal and whom ``compare`` links.

    ``rows`` has ``group, member, load``.  ``compare`` takes ``meeting, member, class`` and gives links
    between members that share a meeting and not a class; no meeting has much more load than ``most``.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        path = run_folder(df.sparkSession, name)
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    sizes = rows.groupBy("group").agg(F.ceil(F.sum("load") / most).cast("int").alias("blocks"), F.count("*").alias("rows"))
    sized = stored(rows.join(sizes.where("rows > 1").drop("rows"), "group"), "near-groups")
    alone = sized.withColumn("class", F.col("member"))
    links = stored(compare(alone.withColumn("meeting", F.xxhash64("group", _block("first", F.col("blocks"))))), "near-links")
    large = sized.where("blocks > 1")
    if large.isEmpty():
        return links

    def with_classes(found: DataFrame) -> DataFrame:
        classes = connected_components(found).withColumnRenamed("node", "member")
        joined = large.join(classes, "member", "left").withColumn("class", F.coalesce("component", "member"))
        return stored(joined.drop("component"), "near-classes")

    again = with_classes(links).withColumn("meeting", F.xxhash64("group", _block("second", F.col("blocks"))))
    links = links.unionAll(stored(compare(again), "near-links"))
    classed = with_classes(links)
    loads = classed.groupBy("group", "class").agg(F.sum("load").alias("load")).groupBy("group").agg(
        F.max_by("class", "load").alias("main"), F.max("load").alias("main_load"), F.sum("load").alias("all_load")
    )
    apart = loads.where("main_load < all_load").select(
        "group", "main", F.ceil(F.col("main_load") / most).cast("int").alias("mains"),
        F.ceil((F.col("all_load") - F.col("main_load")) / most).cast("int").alias("others"),
    )
    own, mains, others = F.col("own"), F.col("mains"), F.col("others")
    placed = classed.join(apart, "group").withColumn(
        "own", F.when(F.col("class") == F.col("main"), _block("main", mains)).otherwise(_block("other", others))
    )

    def upto(count: Column, place: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), count - 1), place)

    with_main = upto(mains, lambda j: F.xxhash64("group", j, own))
    with_others = upto(others, lambda j: F.xxhash64("group", F.lit("others"), F.least(own, j), F.greatest(own, j)))
    meetings = F.when(F.col("class") == F.col("main"), upto(others, lambda j: F.xxhash64("group", own, j))).otherwise(
        F.when(others > 1, F.concat(with_main, with_others)).otherwise(with_main)
    )
    last = stored(compare(placed.withColumn("meeting", F.explode(meetings))), "near-links")
    return links.unionAll(last)


def _links(
    keys: np.ndarray, classes: np.ndarray, signatures: np.ndarray, linked: Callable[[int, int], bool]
) -> Iterator[tuple[int, int]]:
    """Pairs of rows with equal keys that ``linked`` confirms and that join two classes.

    Candidates are pairs whose signatures agree in a share of ESTIMATE at least.
    """
    edges = np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]))
    least = ESTIMATE * signatures.shape[1]
    sizes = np.diff(edges)
    pairs = edges[:-1][sizes == 2]
    pairs = pairs[classes[pairs] != classes[pairs + 1]]
    for a in pairs[(signatures[pairs] == signatures[pairs + 1]).sum(axis=1) >= least]:
        if linked(a, a + 1):
            yield a, a + 1
    for start, stop in zip(edges[:-1][sizes > 2], edges[1:][sizes > 2], strict=True):
        label = classes[start:stop].copy()
        for gap in range(1, stop - start):
            a = np.flatnonzero(label[:-gap] != label[gap:])
            if not len(a):
                if (label == label[0]).all():
                    break
                continue
            i = a + start
            for at in a[(signatures[i] == signatures[i + gap]).sum(axis=1) >= least]:
                one, other = label[at], label[at + gap]
                if one != other and linked(start + at, start + at + gap):
                    label[label == max(one, other)] = min(one, other)
                    yield start + at, start + at + gap


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(len(values), -1)


def _edges(table: pa.Table, found: list[tuple[int, int]]) -> pa.RecordBatch:
    ids = table["member"].to_numpy()
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def _families(texts: DataFrame) -> DataFrame:
    """``node, component``: texts linked by signature estimates over shared buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "meeting"):
            keys, classes = table["meeting"].to_numpy(), table["class"].to_numpy()
            yield _edges(table, list(_links(keys, classes, _matrix(table["signature"]), lambda a, b: True)))

    def compare(met: DataFrame) -> DataFrame:
        rows = met.select("meeting", "member", "class").join(texts.select("member", "signature"), "member")
        return rows.repartition("meeting").sortWithinPartitions("meeting", "member").mapInArrow(run, "a long, b long")

    buckets = texts.select("member", F.explode("bands").alias("group"), F.lit(1).alias("load"))
    return connected_components(_all_links(buckets, BUCKET_ROWS, compare))


def _shingle_sets(texts: pa.RecordBatch) -> list[np.ndarray]:
    """The shingles of each text; only they are kept, and few texts are hashed at a time."""
    sets = []
    for part in text_slices(texts):
        windows, edges = window_hashes(*word_hashes(part["text"]), SHINGLE_WORDS)
        sets += [as_set(windows[a:b]) for a, b in pairwise(edges)]
    return sets


def _verified(docs: DataFrame, texts: DataFrame, families: DataFrame) -> DataFrame:
    """``a, b``: texts of one family whose shingle overlap reaches SIMILARITY."""
    bodies = docs.select(F.col("doc_id").alias("member"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "meeting"):
            sets = [s for batch in table.to_batches() for s in _shingle_sets(batch)]

            def linked(a: int, b: int) -> bool:
                return similarity(sets[a], sets[b]) >= SIMILARITY

            keys, classes = table["meeting"].to_numpy(), table["class"].to_numpy()
            yield _edges(table, list(_links(keys, classes, _matrix(table["signature"]), linked)))

    def compare(met: DataFrame) -> DataFrame:
        path = run_folder(docs.sparkSession, "near-meetings")
        met.select("meeting", "member", "class").join(texts.select("member", "signature"), "member").write.parquet(path)
        met = docs.sparkSession.read.parquet(path)
        rows = bodies.join(small_side(met, 16 * met.count()), "member").repartition("meeting")
        return rows.sortWithinPartitions("meeting", "member").mapInArrow(run, "a long, b long")

    rows = families.select(F.col("node").alias("member"), F.col("component").alias("group"))
    return _all_links(
        rows.join(texts.select("member", F.col("n_words").alias("load")), "member"), FAMILY_WORDS, compare
    )


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each ``doc_id``: the one with the greatest text in byte order.

    Only the rows of repeated ids are grouped.  Rows with a null ``doc_id`` all stay.
    """
    path = run_folder(docs.sparkSession, "near-repeated-ids")
    counted = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows"))
    counted.where("rows > 1").select("doc_id").write.parquet(path)
    repeated = docs.sparkSession.read.parquet(path)
    count = repeated.count()
    if not count:
        return docs
    side = small_side(repeated, count)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    greatest = docs.join(side, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.max_by(row, F.coalesce("text", F.lit(""))).alias("_row")
    )
    return docs.join(side, "doc_id", "left_anti").select(*docs.columns).unionByName(greatest.select("_row.*"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id``: the least ``doc_id`` of all documents linked with it, directly or not.

    Two documents are linked if the weighted Jaccard similarity of their five-word shingles, with
    their counts, is 0.8 or more; a text of one to four words is one shingle.  A document without
    words (null, empty or only white space) is linked to none.  ``doc_id`` must be an integer; rows
    with a null ``doc_id`` are left out.  Rows with equal ``doc_id`` are one document and give one
    row (``one_row_per_id``).  A pair at exactly 0.8 meets in no bucket with a chance of 1 in 20,000.
    """
    docs = one_row_per_id(docs.select("doc_id", "text"))
    signed = _signed(docs)
    same = signed.groupBy("h1", "h2").agg(F.min("doc_id").alias("member"))
    path = run_folder(docs.sparkSession, "near-texts")
    signed.select("doc_id", "h1", "h2").join(same, ["h1", "h2"]).select("doc_id", "member").write.parquet(path)
    members = docs.sparkSession.read.parquet(path)
    firsts = members.where("doc_id = member").select("member").distinct()
    texts = signed.withColumnRenamed("doc_id", "member").join(firsts, "member", "left_semi")
    linked = connected_components(_verified(docs, texts, _families(texts)))
    classed = members.join(linked, F.col("member") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "member").alias("class_id")
    )
    return (
        docs.select("doc_id").where("doc_id is not null")
        .join(classed, "doc_id", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    )


def keep_first_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that have a near duplicate with a smaller ``doc_id``.

    Of rows with equal ``doc_id`` one stays (``one_row_per_id``).  Rows with a null one all stay.
    """
    docs = one_row_per_id(docs)
    path = run_folder(docs.sparkSession, "near-copies")
    near_duplicate_classes(docs).where("class_id <> doc_id").select("doc_id").write.parquet(path)
    copies = docs.sparkSession.read.parquet(path)
    return docs.join(small_side(copies, copies.count()), "doc_id", "left_anti")
