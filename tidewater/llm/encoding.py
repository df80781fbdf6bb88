"""Token ids of texts, the same as a tokenizer gives for each whole text, at a fraction of the work.

A byte-level tokenizer first splits a text into words, numbers, marks and white space, and never
merges across them.  So texts may be cut at such places.  All texts of a batch are cut at once on
their UTF-8 bytes, equal pieces are counted as one, and only pieces not met lately are handed to the
library.  Batches hold equal amounts of bytes, wherever texts begin and end, so one very long text
costs no more memory than many short ones.

Other tokenizers get whole texts; only very long ones are cut, between two plain words, where a
trial shows that the parts give the ids of the whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Bytes of text that are cut and encoded at a time.
BATCH_BYTES = 4_000_000
#: Pieces that each of the two generations of the cache holds.
CACHED_PIECES = 250_000
_ASK = 10_000

_OTHER, _SPACE, _WHITE, _LETTER, _DIGIT, _MARK, _QUOTE = range(7)


def _kinds() -> np.ndarray:
    """The kind of each byte; bytes of non-ASCII characters and control characters are _OTHER."""
    kind = np.zeros(256, np.uint8)
    kind[0x21:0x7F] = _MARK
    for first, last, name in ((" ", " ", _SPACE), ("\t", "\r", _WHITE), ("0", "9", _DIGIT), ("A", "Z", _LETTER),
                              ("a", "z", _LETTER), ("'", "'", _QUOTE)):
        kind[ord(first) : ord(last) + 1] = name
    return kind


def _cuts() -> np.ndarray:
    """Whether a text may be cut between two bytes of given kinds.

    A single space joins what follows, and an apostrophe may take letters with it ('s, 'll), so neither
    is cut from what comes after.  Before a word, the last of several white-space characters stands alone.
    """
    cut = np.zeros((8, 8), bool)
    solid = [_LETTER, _DIGIT, _MARK, _QUOTE]
    cut[np.ix_(solid, [_SPACE, _WHITE])] = True
    cut[np.ix_([_WHITE], solid)] = True
    cut[_LETTER, [_DIGIT, _MARK, _QUOTE]] = cut[_DIGIT, [_LETTER, _MARK, _QUOTE]] = cut[_MARK, [_LETTER, _DIGIT]] = True
    return cut.ravel()


_KIND, _CUT = _kinds(), _cuts()


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each starts, with the end; nulls are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings_between(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The parts of ``data`` between neighbouring ``edges`` as an array of binary values, without a copy."""
    edges = np.ascontiguousarray(edges, np.int64)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]
    )


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class Encoder:
    """The ids or the number of ids of whole texts, from a ``.json`` or a sentencepiece ``.model`` file.

    Strings of special tokens inside a text are handled as the library does by default.  Nothing is
    added at the beginning or end.
    """

    def __init__(self, path: str) -> None:
        self._new: dict[bytes, bytes] = {}
        self._old: dict[bytes, bytes] = {}
        self._special = None
        self._by_piece = False
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            library = SentencePieceProcessor(model_file=path)
            self._ask = lambda texts: (_packed(ids) for ids in library.encode(texts, num_threads=1))
        else:
            library = Tokenizer.from_file(path)
            library.no_truncation()
            library.no_padding()
            self._ask = lambda texts: (_packed(e.ids) for e in library.encode_batch_fast(texts, add_special_tokens=False))
            plan = json.loads(library.to_str())
            first, added = plan.get("pre_tokenizer") or {}, plan.get("added_tokens") or []
            self._by_piece = (
                first.get("type") == "ByteLevel"
                and first.get("use_regex", True)
                and not first.get("add_prefix_space")
                and not plan.get("normalizer")
                and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
            )
            if added:
                names = sorted((t["content"].encode() for t in added), key=len, reverse=True)
                self._special = re.compile(b"|".join(map(re.escape, names)))
        self._joint = None if self._by_piece else self._safe_joint()

    def _safe_joint(self) -> str | None:
        """What the second part starts with when a text is cut at a space between two plain words."""
        for joint in (" ", ""):
            tries = [("the", "cat"), ("A", "b"), ("x1", "2y"), ("nation", "al")]
            whole = list(self._ask([f"{a} {b}" for a, b in tries]))
            parts = list(self._ask([p for a, b in tries for p in (a, joint + b)]))
            if whole == [x + y for x, y in zip(parts[::2], parts[1::2], strict=True)]:
                return joint
        return None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and where each text's start, with the end."""
        if not self._by_piece:
            found = list(map(self._whole, texts.to_pylist()))
            return np.frombuffer(b"".join(found), np.uint32), np.cumsum([0, *map(len, found)]) // 4
        ids, counts = [np.empty(0, np.uint32)], np.zeros(len(texts), np.int64)
        for first, piece, lengths, known, edges in self._pieces(texts):
            table, size = np.frombuffer(b"".join(known), np.uint32), lengths[piece]
            begin = np.cumsum(lengths) - lengths
            ids.append(table[np.arange(size.sum()) + np.repeat(begin[piece] - (np.cumsum(size) - size), size)])
            _add(counts, first, size, edges)
        return np.concatenate(ids), np.concatenate(([0], np.cumsum(counts)))

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        if not self._by_piece:
            return np.array([len(self._whole(t)) // 4 for t in texts.to_pylist()], np.int64)
        counts = np.zeros(len(texts), np.int64)
        for first, piece, lengths, _, edges in self._pieces(texts):
            _add(counts, first, lengths[piece], edges)
        return counts

    def _whole(self, text: str | None) -> bytes:
        """The ids of one text; a text longer than a batch is encoded in parts."""
        text, parts = text or "", []
        while self._joint is not None and len(text) > BATCH_BYTES:
            at = re.compile(r"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])").search(text, BATCH_BYTES)
            if at is None:
                break
            parts.append(text[: at.start()])
            text = self._joint + text[at.end() :]
        return b"".join(self._ask([*parts, text]))

    def _pieces(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[bytes], np.ndarray]]:
        """For each batch of bytes: its first text, the number of the distinct piece that each piece is,
        the lengths and ids of the distinct ones, and how many pieces come before each text's start or end."""
        data, starts = utf8(texts)
        for begin, edges in cut_pieces(data, starts, self._special):
            found = strings_between(data, edges).dictionary_encode()
            known = self._ids(found.dictionary.to_pylist())
            lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
            stop = int(np.searchsorted(starts, edges[-1], "left"))
            yield begin, found.indices.to_numpy(), lengths, known, np.searchsorted(edges, starts[begin + 1 : stop])

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of distinct pieces.  What was met lately is known: pieces found in the old
        generation move to the new one, which takes its place once it is full."""
        found = list(map(self._new.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        unknown = []
        for i in missing:
            found[i] = self._old.get(pieces[i])
            if found[i] is None:
                unknown.append(i)
        for at in range(0, len(unknown), _ASK):
            part = unknown[at : at + _ASK]
            for i, ids in zip(part, self._ask([pieces[i].decode() for i in part]), strict=True):
                found[i] = ids
        for i in missing:
            if len(self._new) >= CACHED_PIECES:
                self._old, self._new = self._new, {}
            if len(pieces[i]) <= 64:
                self._new[pieces[i]] = found[i]
        return found


def _add(counts: np.ndarray, first: int, sizes: np.ndarray, edges: np.ndarray) -> None:
    """Add the sizes of a batch's pieces to their texts: the batch begins in text ``first``."""
    total = np.concatenate(([0], np.cumsum(sizes)))
    marks = total[np.concatenate(([0], edges, [len(sizes)]))]
    counts[first : first + len(marks) - 1] += np.diff(marks)


def cut_pieces(
    data: np.ndarray, starts: np.ndarray, special: re.Pattern[bytes] | None, most: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """For each batch of about ``most`` bytes: the text it begins in, and the edges of its pieces.

    Texts and special tokens are always cut from their surroundings; a special token is one piece.
    """
    most = most or BATCH_BYTES
    fixed, inside = starts, []
    if special is not None and len(data):
        inside = [m.span() for m in special.finditer(data)]
        inside = [(a, b) for a, b in inside if starts[np.searchsorted(starts, a, "right")] >= b]
        fixed = np.unique(np.concatenate((starts, np.array(inside, np.int64).ravel())))
    spans = np.array(inside, np.int64).reshape(-1, 2)
    at, width = 0, most
    while at < len(data):
        stop = min(at + width, len(data))
        # One byte more tells whether the last white space stands before a word.
        kind = _KIND.take(data[at : stop + 1])
        cut = np.zeros(len(kind) + 1, bool)
        cut[1:-1] = _CUT.take((kind[:-1] << 3) | kind[1:])
        solid = kind > _WHITE
        here = fixed[np.searchsorted(fixed, at) : np.searchsorted(fixed, stop, "right")] - at
        solid[here[here < len(solid)]] = False
        white = (kind == _SPACE) | (kind == _WHITE)
        cut[:-2] |= white[:-1] & solid[1:]
        for a, b in spans[(spans[:, 1] > at) & (spans[:, 0] < stop)] - at:
            cut[max(a, 0) : b] = False
        cut[here] = True
        cut[0] = True
        edges = np.flatnonzero(cut[: stop - at + 1])
        if stop < len(data):
            edges = edges[edges < stop - at]
            if len(edges) < 2:
                width *= 2
                continue
        width = most
        yield int(np.searchsorted(starts, at, "right")) - 1, edges + at
        at += int(edges[-1])


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or else ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """One vocabulary and one cache for all tasks that a Python worker runs."""
    return Encoder(path)
