"""Words and word n-grams of a batch of texts as 64-bit hashes, computed column-wise.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  All words of an Arrow batch are hashed at
once over its UTF-8 buffer: a prefix sum of byte values times powers of an odd
base gives every word's polynomial hash from two reads.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_EXACT = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's bounds in them; null rows are empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if offsets and len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def _cuts(raw: np.ndarray, bounds: np.ndarray) -> list[int]:
    """Positions that split the buffer into slices without splitting a word."""
    cuts = [0]
    while cuts[-1] + SLICE_BYTES < len(raw):
        at = cuts[-1] + SLICE_BYTES
        row_end = int(bounds[np.searchsorted(bounds, at)])
        step = at
        while step < row_end:
            found = np.flatnonzero(_SPACE[raw[step : min(step + 4096, row_end)]])
            if len(found):
                row_end = step + int(found[0])
                break
            step += 4096
        cuts.append(row_end)
    if cuts[-1] < len(raw):
        cuts.append(len(raw))
    return cuts


def word_hashes(column: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and per row the bounds of its words.

    ``fold_case`` treats A-Z like a-z.  Null and empty texts have no words.
    """
    raw, bounds = text_buffer(column)
    values = _FOLDED if fold_case else _EXACT
    hashes, starts = [], []
    cuts = _cuts(raw, bounds)
    for low, high in zip(cuts, cuts[1:]):
        part = raw[low:high]
        edge = bounds[np.searchsorted(bounds, low) : np.searchsorted(bounds, high, "right")] - low
        word = np.zeros(len(part) + 2, bool)
        word[1:-1] = ~_SPACE[part]
        begins = word[1:-1] & ~word[:-2]
        ends = word[1:-1] & ~word[2:]
        inner = edge[(edge > 0) & (edge < len(part))]
        begins[inner] |= word[inner + 1]
        ends[inner - 1] |= word[inner]
        begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        size = max(SLICE_BYTES * 2, 1 << int(len(part)).bit_length())
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * _powers(_BASE, size)[: len(part)], out=sums[1:])
        hashes.append(mix((sums[end] - sums[begin]) * _powers(_INVERSE, size)[begin]))
        starts.append(begin + low)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words, by the position of its first word."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(_BASE) + words[k : k + count])
    return out
