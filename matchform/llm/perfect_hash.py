"""Minimal perfect hashing of 128-bit keys, with numpy.

n keys are given the slots 0 to n - 1, each its own, by a few bits a key. Keys
are thrown into a bit array of twice their number; those that land alone keep
their bit, the others go on to the next, smaller array. A key's slot is the
number of set bits before its own. Lookups look at less than two arrays on
average, however many keys there are.
"""

from __future__ import annotations

import struct

import numpy as np

_LEVELS = 64
_HEAD = struct.Struct("<II")


def _spread(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    """Each key's position among ``size`` at ``level``."""
    h = high ^ (low * np.uint64(2 * level + 1) + np.uint64(level))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((h ^ (h >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Slots of distinct keys, each a pair of unsigned 64-bit hashes."""

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels  # bytes of 0 and 1
        ones = np.concatenate([np.zeros(0, np.uint8), *levels]).astype(np.int64)
        self.before = np.cumsum(ones) - ones
        self.first = np.cumsum([0, *map(len, levels)])

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """The hash of the given keys; two equal keys are an error."""
        levels = []
        while len(high):
            if len(levels) == _LEVELS:
                raise ValueError("keys must be distinct")
            size = 2 * len(high)
            at = _spread(high, low, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone.astype(np.uint8))
            high, low = high[~alone[at]], low[~alone[at]]
        return cls(levels)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each key. A key that was not among those given gets any slot, or -1."""
        found, left = np.full(len(high), -1, np.int64), np.arange(len(high))
        for k, level in enumerate(self.levels):
            at = _spread(high[left], low[left], k, len(level))
            hit = level[at] == 1
            found[left[hit]] = self.before[self.first[k] + at[hit]]
            left = left[~hit]
        return found

    def to_bytes(self) -> bytes:
        parts = [_HEAD.pack(len(self.levels), 0)]
        for level in self.levels:
            parts += [_HEAD.pack(len(level), 0), np.packbits(level).tobytes()]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[PerfectHash, int]:
        """The hash stored at the start of ``data``, and where it ends."""
        (count, _), at, levels = _HEAD.unpack_from(data), _HEAD.size, []
        for _ in range(count):
            size, _ = _HEAD.unpack_from(data, at)
            at += _HEAD.size
            used = (size + 7) // 8
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, used, at), count=size))
            at += used
        return cls(levels), at
