"""Token ids of a corpus as compact binary chunks with an index.

Documents are encoded in ascending ``doc_id`` order and packed into chunks of whole documents.  A
chunk is a row of a Parquet table: which documents it holds and how many ids each has (the index),
and the ids themselves in blocks.  A block is a fixed number of 32-bit ids, transposed into its four
byte planes, each compressed with zstandard: high bytes, nearly all equal, almost vanish.  Readers
that need only the index never touch the blocks.  As Spark writes the table, a task that is run
again replaces its own output, and any storage that Spark reaches will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.batches import text_slices
from tidewater.llm.encoding import shared_encoder, tokenizer_file
from tidewater.llm.running import with_running_total

BLOCK_IDS = 65_536
CHUNK_IDS = 4 * BLOCK_IDS
END_ID = 2
_LEVEL = 3


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The four byte planes of one block of ids, lowest byte first, each compressed."""
    pack = zstandard.ZstdCompressor(level=_LEVEL)
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return [pack.compress(np.ascontiguousarray(p).tobytes()) for p in planes]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids of one block."""
    unpack = zstandard.ZstdDecompressor()
    found = [np.frombuffer(unpack.decompress(p), np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(found, axis=1)).view("<u4").reshape(-1)


def _chunks(batches: Iterator[pa.RecordBatch], path: str, end: bytes, least: int = CHUNK_IDS) -> Iterator[tuple[list, list[bytes]]]:
    """(doc ids, their encoded ids) of each chunk: whole documents, at least ``least`` ids but for the last."""
    encoder, docs, ids, held = shared_encoder(path), [], [], 0
    for batch in batches:
        for part in text_slices(batch):
            found, starts = encoder.encode(part["text"])
            for name, start, stop in zip(part["doc_id"].to_pylist(), starts, starts[1:], strict=False):
                docs.append(name)
                ids.append(found[start:stop].tobytes() + end)
                held += len(ids[-1]) // 4
                if held >= least:
                    yield docs, ids
                    docs, ids, held = [], [], 0
    if docs:
        yield docs, ids


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    block_ids: int = BLOCK_IDS,
    chunk_ids: int = CHUNK_IDS,
) -> None:
    """Encode every whole text, append ``end_id`` to each document, and write the chunks to ``path``.

    Documents stand in ascending ``doc_id`` order over the whole table.  A null text has only the
    end id.  Rows with equal ``doc_id`` all stay, next to each other.
    """
    file, end = tokenizer_file(tokenizer), np.array([end_id], "<u4").tobytes()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, (names, ids) in enumerate(_chunks(batches, file, end, chunk_ids)):
            flat = np.frombuffer(b"".join(ids), "<u4")
            blocks = [to_planes(flat[i : i + block_ids]) for i in range(0, len(flat), block_ids)]
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "chunk": number, "n_ids": len(flat), "doc_ids": names, "counts": [len(x) // 4 for x in ids], "blocks": blocks}],
                schema=pa.schema([
                    ("part", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int64()),
                    ("doc_ids", pa.list_(names_type)), ("counts", pa.list_(pa.int64())),
                    ("blocks", pa.list_(pa.list_(pa.binary()))),
                ]),
            )

    names_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(
        run,
        f"part int, chunk int, n_ids long, doc_ids array<{kind}>, counts array<long>, blocks array<array<binary>>",
    ).write.option("compression", "none").parquet(path)


def chunk_starts(spark: SparkSession, path: str) -> DataFrame:
    """``part, chunk`` and ``chunk_start``: the ids in all chunks before it. Reads the index only."""
    chunks = spark.read.parquet(path).select("part", "chunk", "n_ids", F.lit(0).alias("store"))
    return with_running_total(chunks, "store", "part", ["chunk"], F.col("n_ids"), "chunk_start").select(
        "part", "chunk", "chunk_start"
    )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ids, decoded: ``doc_id, part, chunk, offset`` (in its chunk) and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, the end id last.
    """
    stored = spark.read.parquet(path).select("part", "chunk", "doc_ids", "counts", "blocks")
    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                counts = np.array(row["counts"][0].as_py(), np.int64)
                raw = np.concatenate([from_planes(b) for b in row["blocks"][0].as_py()]).tobytes()
                ends = np.cumsum(counts)
                starts = ends - counts
                names = row["doc_ids"].flatten()
                yield pa.RecordBatch.from_arrays(
                    [
                        names,
                        pa.array(np.full(len(names), row["part"][0].as_py(), np.int32)),
                        pa.array(np.full(len(names), row["chunk"][0].as_py(), np.int32)),
                        pa.array(starts),
                        pa.array([raw[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "part", "chunk", "offset", "ids"],
                )

    return stored.mapInArrow(run, f"doc_id {kind}, part int, chunk int, offset long, ids binary")
