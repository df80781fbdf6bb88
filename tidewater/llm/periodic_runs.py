"""Stretches of text that repeat a short passage over and over, found with an enhanced suffix array.

A run is a maximal stretch of words with a period: words that many places apart are equal.  Its last
square (the passage twice in a row) cannot be shifted to the right, so the suffixes at its two halves
part exactly after one period.  They are thus neighbours in the suffix array in the interval whose
common prefix is as long as the period, and in different children of it.  For each interval, the
suffixes of the smaller child look one period ahead and back: if that suffix stands in the other
child, there is such a square.  Shifting it to the left as far as words stay equal gives the run.

No text is longer than its batch, and a period never crosses a text, so all texts of a batch share one
suffix array, built by prefix doubling.  The ranks of each doubling step are kept: they tell in one
look whether two blocks of 1, 2, 4, ... words are equal, which gives common prefixes and left shifts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidewater.llm.batches import text_slices
from tidewater.llm.encoding import strings_between, utf8
from tidewater.llm.words import SEPARATORS

LEAST_WORDS = 6
LEAST_REPEATS = 4
SLICE_BYTES = 2_000_000
#: Suffixes that look for their partner at a time.
_LOOKS = 1 << 21
_SEPARATOR = np.isin(np.arange(256), list(SEPARATORS.encode()))


def words_in(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, as a dictionary array, and where each text's start, with the end."""
    data, edges = utf8(texts)
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~_SEPARATOR[data]
    turn = solid[1:] != solid[:-1]  # a word begins or ends before this byte
    inner = edges[(edges > 0) & (edges < len(data))]
    joined = np.unique(inner[solid[inner] & solid[inner + 1]])  # a word ends where the next text's begins
    spans = np.sort(np.concatenate((np.flatnonzero(turn), joined, joined)))
    starts = np.searchsorted(spans[::2], edges)
    if not len(spans):
        return pa.array([], pa.large_binary()).dictionary_encode(), starts
    parts = strings_between(data, spans).dictionary_encode()
    return pa.DictionaryArray.from_arrays(pa.array(parts.indices.to_numpy()[::2]), parts.dictionary), starts


def suffix_array(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Suffixes of all texts in order, the place of each, and the ranks of blocks of 1, 2, 4, ... symbols.

    Texts are sorted one by one.  Two blocks of a size are equal if their ranks are; a block that is cut
    short by the end of its text equals no other.
    """
    n = len(symbols)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    stop = starts[1:][text] if n else text
    key = text * (int(symbols.max(initial=0)) + 1) + symbols
    order = np.argsort(key, kind="stable")
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    places, ranks, size = np.arange(n), [], 1
    ordered = key[order]
    while True:
        # ``places`` are the places that are sorted anew; ranks are the place of the first equal block.
        new = np.ones(len(places), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        rank[order[places]] = places[np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))]
        alone = new & np.append(new[1:], True)
        places = places[~alone]
        ranks.append(rank.astype(np.int32 if n < 2**31 else np.int64))
        if not len(places):
            break
        at = order[places]
        ahead = np.minimum(at + size, n)
        ordered = rank[at] * (n + 2) + np.where(ahead < stop[at], rank[ahead] + 1, 0)
        by = np.argsort(ordered, kind="stable")
        order[places], ordered = at[by], ordered[by]
        size *= 2
    place = np.empty(n + 1, np.int64)
    place[order], place[n] = np.arange(n), -1
    return order, place, ranks


def _common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in the order."""
    shared = np.zeros(len(order), np.int64)
    at = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    a, b = order[at - 1].copy(), order[at].copy()
    for level in range(len(ranks) - 1, -1, -1):
        step = (ranks[level][a] == ranks[level][b]).astype(np.int64) << level
        a, b = a + step, b + step
    shared[at] = b - order[at]
    return shared


def _nearest_below(heights: np.ndarray, at: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """The last place before each of ``at`` whose height is below ``limit``; the first place has height -1.

    Looks at ever larger blocks to the left by their minimum, then into the block that has a lower one.
    """
    lows = [heights]
    while len(lows[-1]) > 1:
        last = lows[-1]
        lows.append(np.minimum(last[0 : len(last) // 2 * 2 : 2], last[1::2]))
    end, found, todo = at.copy(), np.full(len(at), -1), np.arange(len(at))
    for level, low in enumerate(lows):
        odd = (end[todo] >> level) & 1 == 1
        hit = odd.copy()
        hit[odd] = low[(end[todo[odd]] >> level) - 1] < limit[todo[odd]]
        found[todo[hit]] = level
        end[todo[odd & ~hit]] -= 1 << level
        todo = todo[~hit]
        if not len(todo):
            break
    for level in range(int(found.max(initial=0)) - 1, -1, -1):
        inside = np.flatnonzero(found > level)
        end[inside] -= (lows[level][(end[inside] >> level) - 1] >= limit[inside]).astype(np.int64) << level
    return end - 1


def _last_squares(order: np.ndarray, place: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that cannot be shifted to the right."""
    n = len(order)
    node = np.flatnonzero(shared)
    depth = shared[node]
    heights = shared.copy()
    heights[:1] = -1
    left = _nearest_below(heights, node, depth)
    mirrored = np.concatenate(([-1], shared[:0:-1])) if n else shared
    right = n - _nearest_below(mirrored, n - node, depth + 1)
    few = np.minimum(node - left, right - node)
    on_left = node - left <= right - node
    begin = np.where(on_left, left, node)
    low, high = np.where(on_left, node, left), np.where(on_left, right, node)  # the other child
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    total = np.cumsum(few)
    cuts = np.searchsorted(total, np.arange(_LOOKS, int(total[-1]) if len(total) else 0, _LOOKS))
    for a, b in pairwise([0, *np.unique(cuts[cuts > 0]), len(node)]):
        each = np.repeat(np.arange(a, b), few[a:b])
        nth = np.arange(len(each)) - np.repeat(np.cumsum(few[a:b]) - few[a:b], few[a:b])
        suffix, period = order[begin[each] + nth], depth[each]
        for partner in (suffix + period, suffix - period):
            where = place[np.where((partner >= 0) & (partner < n), partner, n)]
            hit = (where >= low[each]) & (where < high[each])
            found.append((np.minimum(suffix, partner)[hit], period[hit]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def find_runs(
    symbols: np.ndarray, starts: np.ndarray, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs, by start and then period.

    A run has ``least`` symbols and ``repeats`` periods (2 or more) at least.
    """
    order, place, ranks = suffix_array(symbols, starts)
    start, period = _last_squares(order, place, _common_prefixes(order, ranks))
    end = start + 2 * period
    for level in range(len(ranks) - 1, -1, -1):
        before = start - (1 << level)
        some = np.flatnonzero(before >= 0)
        equal = ranks[level][before[some]] == ranks[level][before[some] + period[some]]
        start[some[equal]] = before[some[equal]]
    long = end - start >= np.maximum(least, repeats * period)
    start, end, period = start[long], end[long], period[long]
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    # A stretch has its period's multiples as periods too.
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[first], end[first], period[first]
    by = np.lexsort((period, start))
    return start[by], end[by], period[by]


def collapse_periodic_runs(docs: DataFrame, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> DataFrame:
    """``doc_id, n_words, runs, text``: the runs of each document, and its text with one period of each.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of every maximal stretch of
    ``least`` words and ``repeats`` periods at least, by start and period.  A word is dropped from the text
    if a run holds it after the run's first period; the words that stay are joined by single spaces.

    A null text has no words, no runs and an empty text.  Every row gives one row, whatever its ``doc_id``
    (also null or repeated); other columns are not read.  Texts are searched whole: one text takes about
    100 bytes of memory for each of its words, and up to 4 more for each doubling of its longest repeat.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, most=SLICE_BYTES):
                words, starts = words_in(part["text"])
                start, end, period = find_runs(words.indices.to_numpy().astype(np.int64), starts, least, repeats)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
                texts = pa.LargeListArray.from_arrays(
                    np.searchsorted(kept, starts), words.dictionary.take(words.indices.take(pa.array(kept)))
                )
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - starts[np.searchsorted(starts, start, "right") - 1]), pa.array(end - start), pa.array(period)],
                    ["start", "length", "period"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array(np.diff(starts)),
                        pa.ListArray.from_arrays(np.searchsorted(start, starts).astype(np.int32), runs),
                        pc.binary_join(texts, pa.scalar(b" ", pa.large_binary())).cast(pa.string()),
                    ],
                    ["doc_id", "n_words", "runs", "text"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"
    )
