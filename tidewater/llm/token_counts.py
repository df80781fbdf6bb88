"""How many tokens each document has, without keeping a token."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidewater.llm.encoding import shared_encoder, tokenizer_file


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every whole text, as the tokenizer file's own library counts.

    ``tokenizer`` is a ``.json`` or sentencepiece ``.model`` file that every executor can read.  No
    token for the beginning or end is added, and nothing is cut off.  Texts are encoded in batches of
    equal bytes, which begin and end at places where cutting a text changes no token, so the longest
    text needs no more memory for its tokens than the others (:mod:`tidewater.llm.encoding`).  Only the
    numbers leave the tasks.

    A null or empty text has 0 bytes and 0 tokens.  Every row gives one row, whatever its ``doc_id``
    (also null or repeated); other columns are not read.
    """
    path = tokenizer_file(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(path)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], sizes, pa.array(encoder.count(batch["text"]))], ["doc_id", "n_bytes", "n_tokens"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
