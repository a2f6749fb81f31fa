"""A compressed full-text index over sequences of words (FM-index on a wavelet matrix).

The index finds how often a run of words occurs by backward search: word by word
from its end, an interval of the sorted suffixes shrinks to those that start with
the run. Many searches advance together, one word per step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from combofold.llm.ranked_bits import RankedBits


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Start of each suffix in sorted order.

    The suffixes are sorted by their first words; those still tied are sorted on,
    by twice as many words each time.
    """
    n, length = len(text), 2
    after = np.r_[text, np.zeros(n, np.int64)]  # a suffix that ends early is unique before that matters
    keys = text * (int(text.max()) + 1) + after[1:n + 1]
    order = np.argsort(keys)
    keys = keys[order]
    open_ = np.arange(n)  # places in the order whose suffixes are tied, or were until now
    rank = np.zeros(n + 1, np.int64)
    while True:
        new = np.r_[True, keys[1:] > keys[:-1]]
        first = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        rank[order[open_]] = first
        tied = ~new | ~np.r_[new[1:], True]
        open_ = open_[tied]
        if not len(open_):
            return order
        starts = order[open_]
        keys = rank[starts] * (n + 1) + rank[np.minimum(starts + length, n)]
        by_key = np.argsort(keys)
        order[open_], keys = starts[by_key], keys[by_key]
        length *= 2


class WordIndex:
    """Index of several word sequences, given as one array of hashes and the end of each sequence."""

    def __init__(self, words: np.ndarray, ends: np.ndarray):
        self.starts, self.ends = np.r_[0, ends[:-1]], ends
        symbols = np.unique(words, return_inverse=True)[1] + len(ends)
        # A separator of its own ends every sequence, so no run is found across two of them.
        self.text = np.insert(symbols, ends, np.arange(len(ends)))
        self.starts, self.ends = self.starts + np.arange(len(ends)), self.ends + np.arange(len(ends))
        order = _suffix_order(self.text)
        column = self.text[order - 1]
        self.before = np.r_[0, np.cumsum(np.bincount(self.text))]
        self.levels: list[tuple[int, RankedBits, int]] = []
        for bit in range(int(self.text.max()).bit_length() - 1, -1, -1):
            ones = column >> bit & 1 == 1
            self.levels.append((bit, RankedBits.of(ones), int(len(ones) - ones.sum())))
            column = np.r_[column[~ones], column[ones]]
        self.shift = self.before[:-1] - self._descend(np.arange(len(self.before) - 1), np.zeros(len(self.before) - 1, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            rank = ones.rank(at)
            at = np.where(symbols >> bit & 1 == 1, zeros + rank, at - rank)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the runs that have one more word in front."""
        both = self._descend(np.r_[symbols, symbols], np.r_[low, high]) + np.tile(self.shift[symbols], 2)
        return both[:len(low)], both[len(low):]

    def repeated(self, min_words: int, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stream the sequences against the index; yield (sequences, starts, ends) of repeated runs.

        A run of ``min_words`` words or more is reported if it occurs twice; a
        sequence of weight 2 or more counts as that many copies. Together the
        runs of a sequence cover exactly the words of its repeated windows.

        Each search runs to the left until the run no longer occurs twice. The
        word that ended it (the wall) must be in every later window, so short
        runs from the wall on are probed first: one that does not occur twice
        rules out all windows that end behind it.
        """
        lane = np.flatnonzero(self.ends - self.starts >= min_words)
        end = self.ends[lane]
        # at: left end of the run found; end: its right end; limit: where the next search may start.
        state = np.stack([lane, end, end, np.zeros_like(end), np.full_like(end, len(self.text)), np.full_like(end, -1), end])
        while state.shape[1]:
            lane, at, end, low, high, wall, limit = state
            more = at > self.starts[lane]
            new_low, new_high = self.extend(self.text[at - more], low, high)
            more &= (new_high - new_low > 1) | (weights[lane] > 1)
            at -= more
            low[more], high[more] = new_low[more], new_high[more]

            probing = wall >= 0
            passed = probing & more & (at == wall)  # the probed run occurs twice: try one twice as long
            blocked = probing & ~more  # it does not: windows must end before its last word
            limit[blocked] = end[blocked] - 1
            end[passed] += end[passed] - wall[passed]
            search = blocked | (passed & (end >= limit))
            wall[search] = -1
            end[search] = limit[search]

            stopped = ~probing & ~more
            found = stopped & (end - at >= min_words)
            if found.any():
                yield lane[found], at[found] - self.starts[lane[found]], end[found] - self.starts[lane[found]]
            limit[stopped] = np.minimum(end - 1, at + min_words - 1)[stopped]
            over = stopped & ((at == self.starts[lane]) | (limit - self.starts[lane] < min_words))
            over |= search & (limit - self.starts[lane] < min_words)
            probe = stopped & (at < limit)
            wall[probe] = at[probe] - 1
            end[stopped] = np.where(probe, at, limit)[stopped]

            again = passed | blocked | stopped
            at[again], low[again], high[again] = end[again], 0, len(self.text)
            if over.any():
                state = state[:, ~over]
