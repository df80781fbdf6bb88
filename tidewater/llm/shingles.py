"""Word shingles of many texts at once, and their BagMinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewater.llm.words import SEPARATORS

SHINGLE_WORDS = 5
BANDS, ROWS = 25, 5
REGISTERS = BANDS * ROWS

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SEPARATOR = np.isin(np.arange(256), list(SEPARATORS.encode()))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random number for each byte.
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _prefixes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of ``values[i] * BASE**i``, and the inverse powers that shift a part to 0."""
    powers = np.full(len(values) + 1, _BASE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=total[1:])
    powers = np.full(len(values) + 1, _INVERSE)
    powers[0] = 1
    return total, np.cumprod(powers, out=powers)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts in order, and where each text's start (and end).

    Works on the UTF-8 bytes of the whole array at once; a null text has no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    edges = offsets - offsets[0]
    inner = edges[edges < len(data)]
    solid = ~_SEPARATOR[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    first[inner] = solid[inner]
    last[:-1] &= ~solid[1:]
    inner = inner[inner > 0]
    last[inner - 1] = solid[inner - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    total, shift = _prefixes(_BYTES[data])
    return mixed((total[end] - total[begin]) * shift[begin]), np.searchsorted(begin, edges)


def window_hashes(words: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words within one text, and where each text's start.

    A text with fewer words, but not none, is one window.
    """
    sizes = np.diff(starts)
    counts = np.where(sizes == 0, 0, np.maximum(sizes - width + 1, 1))
    edges = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(edges[-1]) + np.repeat(starts[:-1] - edges[:-1], counts)
    stop = np.minimum(at + width, np.repeat(starts[1:], counts))
    total, shift = _prefixes(words)
    return mixed((total[stop] - total[at]) * shift[at]), edges


def as_set(windows: np.ndarray) -> np.ndarray:
    """A multiset of hashes as a sorted set: the n-th copy of a hash becomes a hash of its own."""
    ordered = np.sort(windows)
    first = np.searchsorted(ordered, ordered)
    copy = (np.arange(len(ordered)) - first).astype(np.uint64)
    return np.sort(ordered + copy * np.uint64(0xD6E8FEB86659FD93))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets in the form of ``as_set``."""
    both = np.concatenate((a, b))
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return shared / max(1, len(both) - shared)


def _weighted(windows: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, hash) with the number of copies."""
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    order = np.lexsort((windows, text))
    text, windows = text[order], windows[order]
    new = np.ones(len(windows), bool)
    new[1:] = (windows[1:] != windows[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], windows[at], np.diff(np.append(at, len(windows)))


def bag_signatures(windows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """BagMinHash registers, REGISTERS for each text: equal with the weighted Jaccard probability.

    A window's weight is its number of copies.  Weights are cut into the levels [0, 1), [1, 2),
    [2, 4), [4, 8) and so on, and each (window, level) has a Poisson process whose rate is the
    level's width and whose points fall on random registers and random weights in the level.  A
    text takes the points below its own weight, and each register keeps its earliest.  A process
    ends once it is later than all registers of its text, so a weight of thousands costs no more
    than a few points.
    """
    n = len(edges) - 1
    registers = np.full(n * REGISTERS, np.inf)
    text, hashed, weight = _weighted(windows, edges)
    level = np.ceil(np.log2(weight)).astype(np.int64)  # the highest level that a weight reaches
    repeat = np.repeat(np.arange(len(text)), level + 1)
    step = np.arange(len(repeat)) - np.repeat(np.cumsum(level + 1) - (level + 1), level + 1)
    low = np.where(step == 0, 0, 2.0 ** (step - 1))
    rate = np.maximum(low, 1.0)
    text, room = text[repeat], weight[repeat] - low
    state = mixed(hashed[repeat] + step.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    time, bound, rounds, due = np.zeros(len(text)), np.full(n, np.inf), 0, 1
    while len(text):
        state = state + np.uint64(0x9E3779B97F4A7C15)
        chance, place = mixed(state), mixed(state ^ np.uint64(0x5851F42D4C957F2D))
        time = time - np.log(((chance >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / rate
        live = time < bound[text]
        if not live.all():
            text, room, rate, state, time, place = (x[live] for x in (text, room, rate, state, time, place))
        register = (place & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS)
        inside = (place >> np.uint64(32)).astype(float) * 2.0**-32 * rate < room
        np.minimum.at(registers, (text * REGISTERS + register.astype(np.int64))[inside], time[inside])
        rounds += 1
        if rounds >= due:
            bound, due = registers.reshape(n, REGISTERS).max(axis=1), rounds + 1 + rounds // 4
    # Rounded, so that the last digit of a logarithm cannot tell two machines apart.
    return mixed(registers.astype(np.float32).view(np.uint32).astype(np.uint64)).reshape(n, REGISTERS)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of ROWS registers."""
    keys = np.zeros((len(signatures), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for r in range(ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + signatures[:, r::ROWS])
    return keys
