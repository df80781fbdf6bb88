"""Rearrange documents so that a model learns to fill in a missing middle part."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import text_slices
from tidewater.llm.boundaries import BoundarySet
from tidewater.llm.encoding import utf8
from tidewater.llm.words import SEPARATORS, let

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_SEPARATOR = np.isin(np.arange(256), list(SEPARATORS.encode()))


def _character_starts(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _word_starts(data: np.ndarray) -> np.ndarray:
    solid = ~_SEPARATOR[data]
    return solid & ~np.concatenate(([False], solid[:-1]))


def _line_starts(data: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], data[:-1] == ord("\n")))


#: Where a unit starts in UTF-8 bytes.
UNITS = {"character": _character_starts, "word": _word_starts, "line": _line_starts}


def boundaries(data: np.ndarray, unit: str) -> BoundarySet:
    """All places where ``data`` may be cut: between units, at its beginning and at its end.

    White space stays with the word before it, or with the first word.
    """
    if not len(data):
        return BoundarySet(np.zeros(1, np.int64))
    return BoundarySet(np.concatenate(([0], np.flatnonzero(UNITS[unit](data))[1:], [len(data)])))


def fill_in_middle(
    docs: DataFrame, unit: str = "character", plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1
) -> DataFrame:
    """``doc_id, n_units, form, prefix_units, middle_units, text``: each document with its middle moved to the end.

    A text is cut at two places into prefix, middle and suffix, any of which may be empty.  Every place
    between two units (characters, words or lines) is as likely.  Its form is ``psm`` (prefix, suffix,
    middle), for ``suffix_first_percent`` of the rest ``spm`` (suffix, prefix, middle), each part behind
    its marker, or ``plain``: ``plain_percent`` of the texts, empty ones and those that hold a marker stay as
    they are.  :func:`restored_text` undoes it.

    Places and form depend on ``seed`` and ``doc_id`` alone, so a repeated run gives the same, and so do
    rows with equal ``doc_id`` and text.  A null ``doc_id`` counts as an empty one, a null text as empty.
    Every row gives one row; other columns are not read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.conv(F.substring("_digest", i * 8 + 1, 8), 16, 10).cast("long"))
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def parts(data: np.ndarray, a: int, b: int, c: int, d: int) -> tuple[int, str, int | None, int | None, bytes]:
        cuts, whole = boundaries(data, unit), data.tobytes()
        n = len(cuts) - 1
        if not whole or c % 100 >= 100 - plain_percent or any(m in whole for m in markers):
            return n if whole else 0, "plain", None, None, whole
        first, last = sorted((a % (n + 1), b % (n + 1)))
        begin, end = cuts.select(first), cuts.select(last)
        p, s, m = markers[0] + whole[:begin], markers[1] + whole[end:], markers[2] + whole[begin:end]
        spm = d % 100 < suffix_first_percent
        return n, "spm" if spm else "psm", first, last - first, (s + p if spm else p + s) + m

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, starts = utf8(part["text"])
                drawn = part["draws"].flatten().to_numpy().reshape(-1, 4).tolist()
                rows = [parts(data[a:b], *h) for a, b, h in zip(starts, starts[1:], drawn, strict=False)]
                n, form, prefix, middle, text = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(text, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_units", "form", "prefix_units", "middle_units", "text"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    drawn = docs.select("doc_id", "text", digest.alias("_digest")).select("doc_id", "text", draws.alias("draws"))
    return drawn.mapInArrow(
        run, f"doc_id {kind}, n_units long, form string, prefix_units long, middle_units long, text string"
    )


def restored_text(text: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``text``."""
    def joined(*order: int) -> Column:
        return let(F.split(text, "<[PSM]>", -1), lambda parts: F.concat(*[parts[i] for i in order]))

    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(text)
