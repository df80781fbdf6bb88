"""Language identification with unigram pieces, summed over all ways to cut a word.

The pieces come from a fixed public vocabulary.  Each language has a probability for every piece; a
word's probability in a language is the sum over all its segmentations into pieces, found with the
forward algorithm, and a text's is the product over its words.  The piece probabilities are learned
by expectation maximisation from word counts of labelled documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Labelled documents used for each language, chosen by a hash of their id.
DOCUMENTS_PER_LANGUAGE = 500
#: Distinct words used for each language, the most frequent first.
WORDS_PER_LANGUAGE = 30_000
LONGEST_PIECE = 8
ROUNDS = 4
NOT_A_LETTER = r"[^\p{L}]+"
UNKNOWN = "und"
_UNSEEN_CHARACTER = 1e-7
_BATCH_CHARACTERS = 8_000_000


def vocabulary(path: str | None = None) -> list[str]:
    """Distinct lower-case letter pieces of a sentencepiece model file, word starts marked by ``▁``.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``.
    """
    import sentencepiece

    file = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if 0 < len(p) <= LONGEST_PIECE and p.lstrip("▁").isalpha() and "▁" not in p[1:])


# Substrings are looked up by a 64-bit polynomial hash of their characters.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(LONGEST_PIECE, _BASE, np.uint64))


def _prefix_hashes(words: list[str]) -> np.ndarray:
    """Hashes of all starts of equally long words, from the empty one."""
    length = len(words[0])
    codes = np.array(words, dtype=f"<U{length}").view(np.uint32).reshape(len(words), length)
    codes = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    out = np.zeros((length + 1, len(words)), np.uint64)
    for j in range(length):
        out[j + 1] = out[j] * _BASE + codes[:, j]
    return out


def _by_length(words: list[str]) -> Iterator[np.ndarray]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    return iter(np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1)) if len(words) else iter(())


@dataclass(frozen=True)
class PieceModel:
    """Piece hashes in order, and a row of probabilities (one for each language) for each piece.

    Two rows follow the last piece: a single unknown character, and an unknown longer piece (0).
    """

    languages: tuple[str, ...]
    hashes: np.ndarray
    probability: np.ndarray

    def rows(self, prefixes: np.ndarray, end: int, length: int) -> np.ndarray:
        """Row of the piece of ``length`` characters that ends at ``end``, for each word."""
        hashed = prefixes[end] - prefixes[end - length] * _POWERS[length - 1]
        at = np.minimum(np.searchsorted(self.hashes, hashed), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashed, at, len(self.hashes) + (length > 1))

    def score(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, over all its segmentations."""
        out = np.zeros((len(words), len(self.languages)))
        for group in _by_length(words):
            prefixes = _prefix_hashes([words[i] for i in group])
            forward = [np.ones((len(group), len(self.languages)))]  # of the last LONGEST_PIECE ends
            for end in range(1, len(prefixes)):
                total = 0.0
                for length in range(1, min(end, LONGEST_PIECE) + 1):
                    total = total + forward[-length] * self.probability[self.rows(prefixes, end, length)]
                forward = [*forward[1 - LONGEST_PIECE :], total]
                if end % 8 == 0:  # keeps long words within the range of doubles
                    scale = total.max(axis=1, keepdims=True)
                    forward = [f / scale for f in forward]
                    out[group] += np.log(scale)
            out[group] += np.log(forward[-1])
        return out


def _expected(words: list[str], counts: np.ndarray, model: PieceModel) -> np.ndarray:
    """Expected uses of each piece in ``words`` under a model of one language."""
    uses = np.zeros(len(model.probability))
    p = model.probability[:, 0]
    for group in _by_length(words):
        prefixes = _prefix_hashes([words[i] for i in group])
        n = len(prefixes)
        arcs = {(e, k): model.rows(prefixes, e, k) for e in range(1, n) for k in range(1, min(e, LONGEST_PIECE) + 1)}
        forward, backward = np.zeros((n, len(group))), np.zeros((n, len(group)))
        forward[0], backward[-1] = 1.0, 1.0
        for (e, k), rows in arcs.items():
            forward[e] += forward[e - k] * p[rows]
        for (e, k), rows in reversed(arcs.items()):
            backward[e - k] += p[rows] * backward[e]
        weight = counts[group] / forward[-1]
        for (e, k), rows in arcs.items():
            uses += np.bincount(rows, forward[e - k] * p[rows] * backward[e] * weight, len(uses))
    return uses


def fit_pieces(counts: dict[str, dict[str, int]], pieces: list[str], rounds: int = ROUNDS) -> PieceModel:
    """Learn piece probabilities from word counts of each language.

    Pieces that a language does not use keep a small probability, so no word is impossible.
    """
    hashes = np.concatenate([_prefix_hashes([pieces[i] for i in g])[-1] for g in _by_length(pieces)])
    hashes = np.unique(hashes)
    columns = []
    for found in counts.values():
        words, uses = list(found), np.fromiter(found.values(), float, len(found))
        p = np.full(len(hashes) + 2, 1 / len(hashes))
        for _ in range(rounds):
            p[-2:] = _UNSEEN_CHARACTER, 0.0
            p = _expected(words, uses, PieceModel(("",), hashes, p[:, None])) + 0.05
            p /= p[:-2].sum()
        p[-2:] = _UNSEEN_CHARACTER, 0.0
        columns.append(p)
    return PieceModel(tuple(counts), hashes, np.stack(columns, axis=1))


def word_counts(labelled: DataFrame) -> dict[str, dict[str, int]]:
    """Lower-case words of each language, marked by ``▁``, from a bounded sample of labelled documents.

    At most DOCUMENTS_PER_LANGUAGE documents and WORDS_PER_LANGUAGE words of a language come to
    Spark's driver.
    """
    chance = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    common = W.partitionBy("lang").orderBy(F.desc("n"), "word")
    usable = labelled.where("text is not null and lang is not null")
    chosen = (
        usable.select("doc_id", "lang", F.row_number().over(chance).alias("at"))
        .where(F.col("at") <= DOCUMENTS_PER_LANGUAGE)
        .select("doc_id")
    )
    words = (
        usable.join(F.broadcast(chosen), "doc_id", "left_semi")  # DOCUMENTS_PER_LANGUAGE ids a language
        .select("lang", F.explode(F.split(F.lower("text"), NOT_A_LETTER)).alias("word"))
        .where("word <> '' and length(word) < 40")
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n"))
        .withColumn("at", F.row_number().over(common))
        .where(F.col("at") <= WORDS_PER_LANGUAGE)
    )
    out: dict[str, dict[str, int]] = {}
    for r in sorted(words.select("lang", "word", "n").collect()):
        out.setdefault(r["lang"], {})["▁" + r["word"]] = r["n"]
    return out


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of at most about _BATCH_CHARACTERS of text, or one document."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // _BATCH_CHARACTERS
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, end in zip(edges, edges[1:], strict=False):
        yield batch.slice(start, end - start)


def _judge(texts: pa.Array, model: PieceModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language number, its probability, and whether there is a letter, for each text."""
    lists = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), NOT_A_LETTER)
    coded = lists.flatten().dictionary_encode()
    words = coded.dictionary.to_pylist()
    scores = np.zeros((len(words), len(model.languages)))
    real = np.array([bool(w) for w in words], bool)
    scores[real] = model.score(["▁" + w for w in words if w])
    which = coded.indices.to_numpy()
    ends = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))))
    letters = np.diff(np.concatenate(([0], np.cumsum(real[which])))[ends]) > 0
    total = np.stack([np.diff(np.concatenate(([0.0], np.cumsum(s[which])))[ends]) for s in scores.T], axis=1)
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    return total.argmax(axis=1), odds.max(axis=1) / odds.sum(axis=1), letters


def predict_language(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, lang_pred`` and ``score`` (its probability among the learned languages).

    Whole texts are read, and nothing but the text.  A text that is null or has no letter, and
    every text if the model has learned no language, gets ``und`` and 0.  Ties go to the language
    first in code point order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in _slices(batch):
                if model.languages and part.num_rows:
                    best, score, letters = _judge(part["text"], model)
                else:
                    best = np.zeros(part.num_rows, int)
                    score, letters = np.zeros(part.num_rows), np.zeros(part.num_rows, bool)
                chosen = names[np.where(letters, best, len(model.languages))]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(chosen, pa.string()), pa.array(np.where(letters, score, 0.0))],
                    ["doc_id", "lang_pred", "score"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
