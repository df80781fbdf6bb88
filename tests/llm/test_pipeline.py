"""The whole corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tidewater.llm import encoding


def test_pipeline_keeps_clean_documents_once_and_writes_their_ids(spark, tmp_path):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(2000)]
    texts = {i: " ".join(rng.choices(vocabulary, k=rng.randint(120, 200))) for i in range(30)}
    question = " ".join(rng.choices(vocabulary, k=20))
    clean = dict(texts)
    texts[100] = texts[3]  # an exact copy
    texts[101] = texts[4] + " more"  # a near copy
    texts[102] = " ".join(rng.choices(vocabulary, k=100)) + " " + question.upper()
    texts[103] = "too short"
    texts[104], texts[105] = None, ""
    docs = [(i, t, "en", "site", len(t or "")) for i, t in texts.items()]
    tables = {
        "documents": spark.createDataFrame([*docs, docs[5]], "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": spark.createDataFrame([(1, question), (2, None)], "item_id long, text string"),
        "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    library, written = Tokenizer.from_file(encoding.tokenizer_file()), {}
    for r in found:
        written.setdefault(r.doc_id, set()).add((r.n_tokens, r.ids_crc32))
    assert set(written) == set(clean)
    for doc, text in clean.items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (len(ids), zlib.crc32(ids.tobytes())) in written[doc]
    # One source is mixed to one and a half times its size.
    assert 1.4 < sum(r.n_tokens for r in found) / sum(n for doc in written for n, _ in [max(written[doc])]) < 1.6
    assert sorted(r.start for r in found)[0] == 0
