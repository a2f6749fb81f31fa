"""Packed bits that count the ones before a position, for many positions at once."""

from __future__ import annotations

import numpy as np


class RankedBits:
    """A bit vector in 64-bit words, with the number of ones before each word."""

    def __init__(self, words: np.ndarray):
        self.words = np.r_[words, np.uint64(0)]
        self.before = np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)]

    @classmethod
    def of(cls, bits: np.ndarray) -> RankedBits:
        return cls(pack(bits))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).view(np.uint64)) & np.uint64(1) == 1

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position; a position may be one past the last bit."""
        word, bit = at >> 6, (at & 63).view(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


def pack(bits: np.ndarray) -> np.ndarray:
    """Booleans as 64-bit words, the last one filled up with zeros."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view("<u8").astype(np.uint64)
