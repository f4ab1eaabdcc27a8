"""Content-defined sampling of byte strings."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _powers(base: int, count: int) -> np.ndarray:
    table = np.full(count, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_UP = _powers(BASE, 1 << 16)
_DOWN = _powers(pow(BASE, -1, 1 << 64), 1 << 16)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` successive bytes."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    if len(data) >= len(_UP):
        size = 1 << len(data).bit_length()
        up, down = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
    else:
        up, down = _UP, _DOWN
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:len(data)], out=sums[1:])
    hashes = (sums[width:] - sums[:-width]) * down[:len(data) - width + 1]
    hashes ^= hashes >> np.uint64(31)
    return hashes * _MIX


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` successive values, in linear time."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, values.max(), values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def anchors(data: np.ndarray, window: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of one ``width``-byte string from every ``window`` successive bytes.

    Equal windows choose the same string at the same offset: the leftmost with
    the smallest hash.
    """
    if len(data) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = rolling_hashes(data, width)
    low = np.uint64(len(hashes).bit_length())
    ranked = (hashes >> low << low) | np.arange(len(hashes), dtype=np.uint64)
    least = sliding_minimum(ranked, window - width + 1)
    chosen = least[np.flatnonzero(np.diff(least, prepend=~least[:1]))] & ((np.uint64(1) << low) - np.uint64(1))
    at = chosen.astype(np.int64)
    return at, hashes[at]
