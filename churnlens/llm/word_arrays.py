"""Words of a text as arrays of 64-bit hashes, and hashes of any run of successive words."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
SLICE = 1 << 20  # bytes hashed at a time, about


def byte_class(chars: bytes) -> np.ndarray:
    """A table that says of every byte whether it is one of ``chars``."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


WHITE = byte_class(b" \t\n\v\f\r")


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def _room(count: int) -> int:
    """Table sizes grow in steps, so that most texts share one."""
    return max(1 << 16, 1 << count.bit_length())


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_bounds(data: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every longest run of bytes outside the class ``between``."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(between[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; works through slices, so that long texts take little memory."""
    hashes, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(int(np.searchsorted(ends, starts[first] + SLICE)), first + 1)
        low, high = starts[first], ends[last - 1]
        size = _room(int(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_CODES[data[low:high]] * _powers(BASE, size)[:high - low], out=sums[1:])
        begin, end = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = (sums[end] - sums[begin]) * _powers(pow(BASE, -1, 1 << 64), size)[begin]
        first = last
    return mixed(hashes)


class Runs:
    """Hashes of runs of successive values, each from one subtraction."""

    def __init__(self, values: np.ndarray):
        size = _room(len(values))
        self.down = _powers(pow(BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(BASE, size)[:len(values)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
