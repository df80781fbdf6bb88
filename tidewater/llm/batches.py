"""Arrow batches cut to a bounded amount of text, or gathered into whole groups of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 4_000_000


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most about ``most`` bytes of text each, or one longer text."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:], strict=False):
        yield batch.slice(start, end - start)


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Tables in which every group of equal ``column`` is whole; the rows must come sorted by it."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        key = table[column].to_numpy()
        cut = int(np.flatnonzero(key != key[-1])[-1]) + 1 if key[0] != key[-1] else 0
        if held and held[-1][column][-1].as_py() != key[0]:
            yield pa.concat_tables(held).combine_chunks()
            held = []
        if cut:
            yield pa.concat_tables([*held, table.slice(0, cut)]).combine_chunks()
            held = []
        held.append(table.slice(cut))
    if held:
        yield pa.concat_tables(held).combine_chunks()
