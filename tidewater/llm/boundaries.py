"""Positions at which a text may be cut, as a compressed set that answers which is the n-th.

Positions are kept in containers of 65,536 each, in the form that takes the least room: a sorted
array of the few there are, a bitmap of many, or runs of neighbours.  Running totals over containers,
and within a bitmap and over runs, lead to the n-th position without a scan.
"""

from __future__ import annotations

import numpy as np

WIDTH = 1 << 16
_BITMAP_BYTES = WIDTH // 8


class _Few:
    def __init__(self, low: np.ndarray) -> None:
        self.low = low.astype(np.uint16)

    def select(self, n: int) -> int:
        return int(self.low[n])


class _Bitmap:
    def __init__(self, low: np.ndarray) -> None:
        marks = np.zeros(WIDTH, bool)
        marks[low] = True
        self.bytes = np.packbits(marks)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.bytes), dtype=np.int64)))

    def select(self, n: int) -> int:
        at = int(np.searchsorted(self.before, n, "right")) - 1
        return 8 * at + int(np.flatnonzero(np.unpackbits(self.bytes[at : at + 1]))[n - self.before[at]])


class _Runs:
    def __init__(self, low: np.ndarray, first: np.ndarray) -> None:
        self.start, self.before = low[first].astype(np.uint16), first

    def select(self, n: int) -> int:
        at = int(np.searchsorted(self.before, n, "right")) - 1
        return int(self.start[at]) + n - int(self.before[at])


class BoundarySet:
    """A set of positions, given in ascending order."""

    def __init__(self, positions: np.ndarray) -> None:
        high = positions >> 16
        edges = np.flatnonzero(np.diff(high, prepend=-1)) if len(positions) else np.empty(0, np.int64)
        self.high = high[edges]
        #: Positions in all containers before each, and in all.
        self.before = np.append(edges, len(positions))
        self.containers = [
            _container(positions[a:b] & (WIDTH - 1)) for a, b in zip(self.before, self.before[1:], strict=False)
        ]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, n: int) -> int:
        """The position with ``n`` smaller ones in the set."""
        at = int(np.searchsorted(self.before, n, "right")) - 1
        return (int(self.high[at]) << 16) + self.containers[at].select(n - int(self.before[at]))


def _container(low: np.ndarray) -> _Few | _Bitmap | _Runs:
    first = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    if 4 * len(first) <= min(2 * len(low), _BITMAP_BYTES):
        return _Runs(low, first)
    return _Few(low) if 2 * len(low) <= _BITMAP_BYTES else _Bitmap(low)
