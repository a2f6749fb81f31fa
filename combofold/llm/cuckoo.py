"""Cuckoo filter: a compact set of 64-bit keys that allows deletion.

Each key is a 16-bit tag in one of two buckets of four slots; the second
bucket follows from the first and the tag, so a tag can move without its key.
Lookups never miss a key that was added and wrongly find about one other in
8,000, so a positive answer needs an exact check.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
_MAX_MOVES = 500
_LOAD = 0.8
_MIX = np.uint64(0x9E3779B97F4A7C15)


class CuckooFilter:
    """The tags of a set of keys. Remove only keys that were added."""

    def __init__(self, tags: np.ndarray):
        self.tags = tags  # (buckets, SLOTS) of uint16, 0 for an empty slot

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of ``keys``, twice as large for each time they don't fit."""
        buckets = 1 << max(1, int(len(keys) / SLOTS / _LOAD)).bit_length()
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if all(made._put(int(b), int(t)) for b, t in zip(*made._places(keys)[::2])):
                return made
            buckets *= 2

    def _other(self, bucket, tag):
        return (bucket ^ (tag * 0x5BD1E995)) & (len(self.tags) - 1)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mixed = keys.astype(np.uint64) * _MIX
        tags = (mixed >> np.uint64(48)).astype(np.int64)
        tags[tags == 0] = 1
        first = ((mixed >> np.uint64(8)) & np.uint64(len(self.tags) - 1)).astype(np.int64)
        return first, self._other(first, tags), tags

    def _put(self, bucket: int, tag: int) -> bool:
        for move in range(_MAX_MOVES):
            for place in (bucket, self._other(bucket, tag)):
                free = np.flatnonzero(self.tags[place] == 0)
                if len(free):
                    self.tags[place, free[0]] = tag
                    return True
            bucket = place
            slot = (tag + move) % SLOTS
            evicted = int(self.tags[bucket, slot])
            self.tags[bucket, slot] = tag
            tag, bucket = evicted, self._other(bucket, evicted)
        return False

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """For each key, whether it may have been added."""
        first, second, tags = self._places(keys)
        same = tags[:, None].astype(np.uint16)
        return (self.tags[first] == same).any(axis=1) | (self.tags[second] == same).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add keys that are not in the set; false if there is no room, and the filter must be rebuilt."""
        first, _, tags = self._places(keys)
        return all(self._put(int(b), int(t)) for b, t in zip(first, tags))

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were added."""
        for first, second, tag in zip(*self._places(keys)):
            for bucket in (first, second):
                slots = np.flatnonzero(self.tags[bucket] == tag)
                if len(slots):
                    self.tags[bucket, slots[0]] = 0
                    break

    def to_bytes(self) -> bytes:
        return self.tags.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())
