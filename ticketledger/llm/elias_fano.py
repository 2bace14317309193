"""Sorted 64-bit keys in a few bits each (Elias-Fano), searched many at a time."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)
_WORD = np.uint64(64)
#: For each byte, the places of its one bits, lowest first.
_ONES = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"), axis=1, kind="stable")


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of each value, one after another, with a spare word at the end."""
    out, shifts = [], np.arange(width, dtype=np.uint64)
    for at in range(0, len(values), 1 << 16):
        out.append(np.packbits(((values[at : at + (1 << 16), None] >> shifts) & _ONE).astype(np.uint8).ravel(), bitorder="little"))
    data = b"".join(part.tobytes() for part in out)
    return np.frombuffer(data + bytes(16 - len(data) % 8), np.uint64)


def encode(keys: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of a sequence: low bits as they are; high bits as one mark per key and one gap per value."""
    count = len(keys)
    top = int(keys[-1]) if count else 0
    width = min(56, max(1, (top // max(count, 1)).bit_length()))
    high = keys >> np.uint64(width)
    marks = np.zeros((int(high[-1]) + count + 64) // 64 * 64 + 64 if count else 64, np.uint8)
    marks[high.astype(np.int64) + np.arange(count)] = 1
    words = np.packbits(marks, bitorder="little").view(np.uint64)
    gaps = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(words).astype(np.int64))])
    return {"shape": np.array([count, width, top], np.uint64), "low": _pack(keys, width), "high": words, "gaps": gaps.astype(np.uint32 if gaps[-1] < 2**32 else np.uint64)}


def _nth_one(bits: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Where each word's one bit with ``rank`` ones before it lies."""
    place = np.zeros(len(bits), np.int64)
    for half in (32, 16, 8):
        low = bits & np.uint64((1 << half) - 1)
        held = np.bitwise_count(low).astype(np.int64)
        later = rank >= held
        rank, place = rank - held * later, place + half * later
        bits = np.where(later, bits >> np.uint64(half), low)
    return place + _ONES[(bits & np.uint64(255)).astype(np.int64), np.minimum(rank, 7)]


class EliasFano:
    """A sequence made by ``encode``; its arrays may be mapped files."""

    def __init__(self, arrays: dict[str, np.ndarray]) -> None:
        self.count, width, self.top = map(int, arrays["shape"])
        self.width, self.low, self.high, self.gaps = np.uint64(width), arrays["low"], arrays["high"], arrays["gaps"]

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at.astype(np.uint64) * self.width
        word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
        following = np.where(shift > 0, self.low[word + 1] << ((_WORD - shift) & np.uint64(63)), np.uint64(0))
        return ((self.low[word] >> shift) | following) & ((_ONE << self.width) - _ONE)

    def _keys_through(self, value: np.ndarray) -> np.ndarray:
        """How many keys have at most this high part: the marks before the gap that closes it."""
        word = np.searchsorted(self.gaps, value.astype(self.gaps.dtype), "right") - 1
        return word * 64 + _nth_one(~self.high[word], value - self.gaps[word].astype(np.int64)) - value

    def get(self, at: np.ndarray) -> np.ndarray:
        """The keys at these positions."""
        marks = np.arange(len(self.gaps)) * 64 - self.gaps.astype(np.int64)
        word = np.searchsorted(marks, at, "right") - 1
        high = word * 64 + _nth_one(self.high[word], at - marks[word]) - at
        return (high.astype(np.uint64) << self.width) | self._low(at)

    def successor(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The position of the first key that is not smaller, and whether it is equal."""
        at, equal = np.full(len(keys), self.count), np.zeros(len(keys), bool)
        inside = np.flatnonzero(keys <= np.uint64(self.top)) if self.count else np.zeros(0, np.int64)
        high, low = (keys[inside] >> self.width).astype(np.int64), keys[inside] & ((_ONE << self.width) - _ONE)
        place, end = np.where(high > 0, self._keys_through(np.maximum(high - 1, 0)), 0), self._keys_through(high)
        last = end.copy()
        # Keys that share their high part are halved until the successor's place is left.
        open_ones = np.flatnonzero(place < end)
        while len(open_ones):
            middle = (place[open_ones] + end[open_ones]) // 2
            smaller = self._low(middle) < low[open_ones]
            place[open_ones[smaller]] = middle[smaller] + 1
            end[open_ones[~smaller]] = middle[~smaller]
            open_ones = open_ones[place[open_ones] < end[open_ones]]
        held = np.flatnonzero(place < last)
        equal[inside[held]] = self._low(place[held]) == low[held]
        at[inside] = place
        return at, equal
