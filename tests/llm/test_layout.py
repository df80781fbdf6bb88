"""Mixing, sharding and the token store."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from texts import document_rows, documents, no_documents, words
from tokenizers import Tokenizer

from tidewater.llm import encoding, mixing, sharding, token_counts, tokens


def _targets(sizes: dict[str | None, int], weights: list[float], wanted: float, repeats: float) -> dict:
    """Targets by exact fractions, sharing out again until none is above its source's limit."""
    names = sorted(n for n in sizes if n is not None) + [None] * (None in sizes)
    weight = {n: Fraction(weights[i % len(weights)]) for i, n in enumerate(names)}
    targets, left = {}, Fraction(wanted) * sum(sizes.values())
    while len(targets) < len(names):
        rest = sum(weight[n] for n in names if n not in targets)
        level = left / rest
        above = [n for n in names if n not in targets and level * weight[n] >= repeats * sizes[n]]
        targets |= {n: Fraction(repeats) * sizes[n] for n in above}
        if not above:
            return targets | {n: level * weight[n] for n in names if n not in targets}
        left -= sum(Fraction(repeats) * sizes[n] for n in above)
    return targets


def _planned(spark, sizes: dict[str | None, int], *limits) -> list:
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    return mixing.plan_shares(rows, *limits).orderBy("line").collect()


def test_targets_stop_at_the_cap_and_pass_on_the_rest(spark):
    rng = random.Random(2)
    many = {f"site{i}": int(rng.paretovariate(0.8)) for i in range(20_000)} | {None: 7}
    for sizes, wanted in (({"b": 100, None: 1000, "a": 10, "é": 0}, 1.5), ({"a": 5}, 1.5), ({"a": 5, "b": 9}, 3.0), (many, 1.5)):
        shares, expected = _planned(spark, sizes, [3, 1, 2], wanted, 2.0), _targets(sizes, [3, 1, 2], wanted, 2)
        assert [(s.line, s.source) for s in shares] == list(
            enumerate(sorted(n for n in sizes if n is not None) + [None] * (None in sizes)))
        assert all(s.line_size == sizes[s.source] for s in shares)
        assert all(s.target == pytest.approx(float(expected[s.source]), rel=1e-9) for s in shares)


def test_mix_takes_each_target_to_the_word(spark):
    docs = documents(spark)
    sizes = mixing.document_sizes(docs)
    shares = mixing.plan_shares(sizes, [3, 1, 2], 1.5, 2.0)
    pieces = mixing.mix(sizes, shares, block=64)
    taken, texts = defaultdict(int), {r[0]: r for r in document_rows()}
    for r in pieces.collect():
        taken[r.doc_id] += r.n_words
        assert 0 <= r.first_word and r.first_word + r.n_words <= len(words(texts[r.doc_id][1]))
    planned = shares.collect()
    for s in planned:
        assert sum(n for d, n in taken.items() if texts[d][3] == s.source) == int(s.target)
    assert all(n <= 2 * len(words(texts[d][1])) for d, n in taken.items())
    mixed = mixing.mixed_documents(docs, pieces)
    assert mixed.columns == docs.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == sum(int(s.target) for s in planned)
    nothing = mixing.document_sizes(no_documents(spark))
    assert mixing.mix(nothing, mixing.plan_shares(nothing, [3], 1.5, 2.0)).count() == 0


def test_schedule_spreads_sources_evenly(spark):
    shares = spark.createDataFrame([(0, "a", 3000, 3000.0), (1, "b", 1000, 1000.0)], "line long, source string, line_size long, target double")
    slots = [r.line for r in mixing.schedule(shares, 1).orderBy("slot").collect()]
    assert slots.count(0) == 3000 and slots.count(1) == 1000
    running = np.cumsum(np.array(slots) == 1) - 0.25 * np.arange(1, 4001)
    assert np.abs(running).max() < 8


def test_shards_are_balanced_and_keep_equal_texts_together(spark):
    rows = [(i, f"text {i} " + "word " * (i % 50)) for i in range(3000)]
    rows += [(10_000 + i, "many copies of this") for i in range(1500)] + [(20_000 + i, "three copies") for i in range(3)]
    rows += [(30_000, None), (30_001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in sharding.pack_shards(docs, 8).collect()}
    assert len(found) == len(rows) and len({found[20_000 + i].shard for i in range(3)}) == 1
    load, slots = defaultdict(int), defaultdict(list)
    for r in found.values():
        load[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert max(load.values()) < 1.05 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.pack_shards(no_documents(spark), 8).count() == 0


def test_token_store_round_trip(spark, tmp_path):
    tokenizer, path = Tokenizer.from_file(encoding.tokenizer_file()), str(tmp_path / "store")
    tokens.write_token_store(documents(spark), path, block_ids=64, chunk_ids=500)
    starts = tokens.chunk_starts(spark, path)
    found = tokens.read_token_ids(spark, path).join(starts, ["part", "chunk"]).orderBy("doc_id").collect()
    assert len(found) == len(document_rows())
    at = 0
    for r, (doc, text, *_) in zip(found, document_rows(), strict=True):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [tokens.END_ID]
        assert (r.doc_id, r.chunk_start + r.offset) == (doc, at)
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        at += len(want)
    tokens.write_token_store(no_documents(spark), str(tmp_path / "empty"))
    assert tokens.read_token_ids(spark, str(tmp_path / "empty")).count() == 0


def test_planes_round_trip():
    ids = np.random.default_rng(0).integers(0, 2**32, 1000, dtype=np.uint32)
    assert (tokens.from_planes(tokens.to_planes(ids)) == ids).all()


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("batch", [64, 4_000_000])
def test_encoder_gives_what_the_library_gives_for_whole_texts(monkeypatch, file, batch):
    monkeypatch.setattr(encoding, "BATCH_BYTES", batch)
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], file), random.Random(3)
    parts = [*" \n\t\r 　\x1c'abstrelmZ09.,-<|>é日💩́", "  ", "'s", "<|endoftext|>", " the", " \n", "ing"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000)), "word " * 100 + " "]
    if file.endswith(".model"):
        library = SentencePieceProcessor(model_file=path)
        want = [library.encode(t or "") for t in texts]
    else:
        library = Tokenizer.from_file(path)
        want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    encoder = encoding.Encoder(path)
    ids, starts = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in pairwise(starts)] == want
    assert encoder.count(pa.array(texts)).tolist() == list(map(len, want))


def test_token_counts(spark):
    tokenizer = Tokenizer.from_file(encoding.tokenizer_file())
    docs = documents(spark)
    found = token_counts.count_tokens(docs.unionByName(docs.where("doc_id < 3").withColumn("doc_id", F.lit(None).cast("long"))))
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t, *_ in document_rows()]
    assert Counter(map(tuple, found.collect())) == Counter([*want, *((None, *w[1:]) for w in want[:3])])
    assert token_counts.count_tokens(no_documents(spark)).count() == 0
