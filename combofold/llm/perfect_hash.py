"""Minimal perfect hashing of large sets of 64-bit keys.

The keys are dealt to shards. In a shard, every key picks a bit of a first bit
vector; keys that share theirs go on to a second vector, and so on until each
key has a bit of its own. The number of ones before a key's bit is its index,
from 0 to the number of keys less one. The function takes about four bits per
key. It gives keys outside the set an index too, so the keys are stored in
index order and compared on every lookup.
"""

from __future__ import annotations

import numpy as np

from combofold.llm.ranked_bits import RankedBits, pack

_STEP = 0x9E3779B97F4A7C15
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BITS_PER_KEY = 2


def _slots(keys: np.ndarray, level: int, sizes: np.ndarray | int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64(_STEP * (level + 1) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return ((x ^ (x >> np.uint64(31))) % np.asarray(sizes, np.uint64)).astype(np.int64)


def build_shard(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sizes of the levels of one shard of distinct keys, and their bits as 64-bit words."""
    sizes, words = [], []
    while len(keys):
        size = -(-_BITS_PER_KEY * len(keys) // 64) * 64
        slots = _slots(keys, len(sizes), size)
        taken = np.bincount(slots, minlength=size)
        sizes.append(size)
        words.append(pack(taken == 1))
        keys = keys[taken[slots] > 1]
    return sizes, np.concatenate(words) if words else np.zeros(0, np.uint64)


class PerfectHash:
    """The function over several shards; a key is in shard ``key % shards``."""

    def __init__(self, shards: int, parts: dict[int, tuple[list[int], np.ndarray]]):
        self.shards = shards
        depth = max((len(sizes) for sizes, _ in parts.values()), default=0)
        self.sizes = np.zeros((depth, shards), np.int64)
        self.starts = np.zeros((depth, shards), np.int64)
        at, words = 0, []
        for shard, (sizes, bits) in sorted(parts.items()):
            self.sizes[:len(sizes), shard] = sizes
            self.starts[:len(sizes), shard] = at + np.cumsum([0, *sizes[:-1]])[:len(sizes)]
            at += sum(sizes)
            words.append(bits)
        self.bits = RankedBits(np.concatenate(words) if words else np.zeros(0, np.uint64))

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key of the set; any index or -1 for other keys."""
        found = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        for level, (sizes, starts) in enumerate(zip(self.sizes, self.starts)):
            shard = keys[rest] % self.shards
            rest, shard = rest[sizes[shard] > 0], shard[sizes[shard] > 0]
            at = starts[shard] + _slots(keys[rest], level, sizes[shard])
            own = self.bits[at]
            found[rest[own]] = self.bits.rank(at[own])
            rest = rest[~own]
        return found
