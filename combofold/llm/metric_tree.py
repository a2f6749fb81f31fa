"""Metric trees over points with whole-number coordinates, for exact nearest-entry searches.

A tree is grown from the middle out. About sqrt(n) anchors each take the points
nearest to them; the balls of the anchors are merged pair by pair into the upper
part of the tree, and the points of each anchor are treated likewise below it.
Every ball caches the sum and the number of its points.

To find the nearest of some entries for all points, a ball drops the entries that
cannot be nearest to any of its points and hands the rest down. A ball with one
entry left belongs to that entry as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LEAF = 32


class MetricTree:
    """Balls in breadth-first order; ball i holds ``order[start[i]:end[i]]``, its children are ``left[i]`` and the next."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.order = np.arange(len(points))
        root = self._grow(self.order)
        balls, pieces = [root], []
        start, end, left = [0], [len(points)], []
        for i, (members, children) in enumerate(balls):  # grows while it is read
            left.append(len(balls) if children else -1)
            if children:
                middle = start[i] + len(children[0][0])
                start += [start[i], middle]
                end += [middle, end[i]]
                balls += children
            else:
                pieces.append((start[i], members))
        self.order = np.concatenate([members for _, members in sorted(pieces, key=lambda p: p[0])])
        self.start, self.end, self.left = map(np.array, (start, end, left))
        sums = np.r_[np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[self.order], axis=0)]
        self.sums, self.counts = sums[self.end] - sums[self.start], self.end - self.start
        self.centres = self.sums / np.maximum(self.counts, 1)[:, None]
        self.radii = np.array([np.sqrt(((points[members] - c) ** 2).sum(axis=1).max(initial=0))
                               for (members, _), c in zip(balls, self.centres)])

    def _grow(self, members: np.ndarray) -> tuple[np.ndarray, list]:
        """A ball as (its points, its two children or none)."""
        if len(members) <= LEAF:
            return members, []
        points = self.points[members].astype(float)
        anchor = np.zeros(len(members), int)
        distance = ((points - points[0]) ** 2).sum(axis=1)
        for i in range(1, int(len(members) ** 0.5)):
            farthest = int(distance.argmax())
            if not distance[farthest]:
                break
            to_new = ((points - points[farthest]) ** 2).sum(axis=1)
            anchor[to_new < distance] = i
            distance = np.minimum(distance, to_new)
        if not anchor.any():  # equal points
            return members, []
        return self._merge([self._grow(members[anchor == i]) for i in np.unique(anchor)])

    def _merge(self, balls: list[tuple[np.ndarray, list]]) -> tuple[np.ndarray, list]:
        """Join the two balls that fit into the smallest one, until one is left."""
        centres = np.array([self.points[m].mean(axis=0) for m, _ in balls])
        radii = np.array([np.sqrt(((self.points[m] - c) ** 2).sum(axis=1).max()) for (m, _), c in zip(balls, centres)])
        apart = np.sqrt(((centres[:, None] - centres) ** 2).sum(axis=2)) + radii[:, None] + radii
        np.fill_diagonal(apart, np.inf)
        for _ in range(len(balls) - 1):
            i, j = np.unravel_index(apart.argmin(), apart.shape)
            members = np.r_[balls[i][0], balls[j][0]]
            balls[i] = (members, [balls[i], balls[j]])
            centres[i] = self.points[members].mean(axis=0)
            radii[i] = np.sqrt(((self.points[members] - centres[i]) ** 2).sum(axis=1).max())
            apart[j] = apart[:, j] = radii[j] = np.inf
            apart[i] = apart[:, i] = np.sqrt(((centres - centres[i]) ** 2).sum(axis=1)) + radii + radii[i]
            apart[i, i] = np.inf
        return balls[i]

    def nearest(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield (balls, entry of each, True) and (points, entry of each, False), which cover all points once.

        The lowest entry wins ties. Squared distances must stay below 2**53.
        """
        entries = entries.astype(float)
        norms = (entries ** 2).sum(axis=1)
        slack = 1e-6 * (1 + np.sqrt(max(norms.max(), (self.centres ** 2).sum(axis=1).max())))  # above rounding errors
        balls, open_ = np.zeros(1, int), np.ones((1, len(entries)), bool)
        while len(balls):
            centres = self.centres[balls]
            distance = np.sqrt(np.maximum(0, (centres ** 2).sum(axis=1)[:, None] - 2 * centres @ entries.T + norms))
            closest = np.where(open_, distance, np.inf).min(axis=1)
            open_ &= distance <= (closest + 2 * self.radii[balls] + slack)[:, None]
            owned = open_.sum(axis=1) == 1
            yield balls[owned], open_[owned].argmax(axis=1), True
            leaf = ~owned & (self.left[balls] < 0)
            if leaf.any():
                at = np.concatenate([self.order[self.start[b]:self.end[b]] for b in balls[leaf]])
                points = self.points[at].astype(float)
                squares = norms - 2 * points @ entries.T
                yield at, np.where(np.repeat(open_[leaf], self.counts[balls[leaf]], axis=0), squares, np.inf).argmin(axis=1), False
            inner = ~owned & ~leaf
            balls = (self.left[balls[inner]][:, None] + [0, 1]).ravel()
            open_ = np.repeat(open_[inner], 2, axis=0)
