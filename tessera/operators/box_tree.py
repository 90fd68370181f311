"""A balanced tree of bounding boxes over points, for exact nearest-neighbour search in NumPy.

A cell of the neighbour join holds one tree; a query skips every box that lies farther away
than the neighbours it already has, in any number of dimensions.
"""

from __future__ import annotations

import numpy as np

# Squared distances that agree in this many decimal places are ties.
TIE_DECIMALS = 9
SLACK = 10.0 ** -TIE_DECIMALS
# Queries searched at a time; it bounds the memory for the boxes that they still have to visit.
QUERY_BLOCK = 256


def squared_gap(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of points to boxes, 0 inside; the arrays broadcast against each other."""
    return (np.maximum(np.maximum(low - queries, queries - high), 0.0) ** 2).sum(axis=-1)


class BoxTree:
    """Points (a row each) halved along their widest side until ``leaf_size`` or fewer are together."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        n = len(points)
        self.order = np.arange(n)
        height = max(0, int(np.ceil(np.log2(n / leaf_size))))
        self.boxes = []
        for level in range(height + 1):
            self.starts = (np.arange(2 ** level + 1) * n) >> level
            placed = points[self.order]
            low, high = (f.reduceat(placed, self.starts[:-1]) for f in (np.minimum, np.maximum))
            self.boxes.append((low, high))
            if level < height:
                middles = ((2 * np.arange(2 ** level) + 1) * n) >> (level + 1)
                for start, middle, end, side in zip(self.starts, middles, self.starts[1:], (high - low).argmax(axis=1)):
                    part = self.order[start:end]
                    self.order[start:end] = part[np.argpartition(points[part, side], middle - start)]
        self.points = points[self.order]
        self.leaf_size = int(np.diff(self.starts).max())

    def leaf_of(self, queries: np.ndarray) -> np.ndarray:
        """A leaf near each query, found by taking the nearer half at every level."""
        node = np.zeros(len(queries), dtype=np.int64)
        for low, high in self.boxes[1:]:
            halves = 2 * node[:, None] + [0, 1]
            node = 2 * node + squared_gap(queries[:, None], low[halves], high[halves]).argmin(axis=1)
        return node

    def _leaves_within(self, queries: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of a query and a leaf whose squared gap is at most ``reach``, and the gap."""
        query, node = np.arange(len(queries)), np.zeros(len(queries), dtype=np.int64)
        gap = squared_gap(queries, *(side[node] for side in self.boxes[0]))
        for low, high in self.boxes[1:]:
            query, node = np.repeat(query, 2), (2 * node[:, None] + [0, 1]).ravel()
            gap = squared_gap(queries[query], low[node], high[node])
            near = gap <= reach[query]
            query, node, gap = query[near], node[near], gap[near]
        return query, node, gap

    def _visit(self, queries: np.ndarray, leaf: np.ndarray, dist: np.ndarray, index: np.ndarray) -> None:
        """Merge the points of one leaf per query into its best so far, in place."""
        k = dist.shape[1]
        place = self.starts[leaf][:, None] + np.arange(self.leaf_size)
        outside = place >= self.starts[leaf + 1][:, None]
        place = np.minimum(place, len(self.points) - 1)
        found = ((queries[:, None] - self.points[place]) ** 2).sum(axis=-1)
        all_dist = np.hstack([dist, np.where(outside, np.inf, found)])
        all_index = np.hstack([index, np.where(outside, len(self.points), self.order[place])])
        best = np.lexsort((all_index, all_dist.round(TIE_DECIMALS)), axis=-1)[:, :k]
        dist[:] = np.take_along_axis(all_dist, best, axis=1)
        index[:] = np.take_along_axis(all_index, best, axis=1)

    def nearest(self, queries: np.ndarray, k: int, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances and numbers of the k nearest points of each query, ties by number.

        Only points within the squared distance ``reach`` of their query need be found. Missing
        neighbours have an infinite distance.
        """
        dist = np.full((len(queries), k), np.inf)
        index = np.full((len(queries), k), len(self.points))
        for start in range(0, len(queries), QUERY_BLOCK):
            block = slice(start, start + QUERY_BLOCK)
            asked, best, best_index = queries[block], dist[block], index[block]
            home = self.leaf_of(asked)
            self._visit(asked, home, best, best_index)
            query, leaf, gap = self._leaves_within(asked, np.minimum(best[:, -1], reach[block]) * (1 + SLACK) + SLACK)
            away = leaf != home[query]
            query, leaf, gap = query[away], leaf[away], gap[away]
            by_gap = np.lexsort((gap, query))
            query, leaf, gap = query[by_gap], leaf[by_gap], gap[by_gap]
            turn = np.arange(len(query)) - np.searchsorted(query, query)
            # Each turn visits the next leaf of every query, so later leaves can often be skipped.
            by_turn = np.argsort(turn, kind="stable")
            for now in np.split(by_turn, np.flatnonzero(np.diff(turn[by_turn])) + 1):
                now = now[gap[now] <= best[query[now], -1] * (1 + SLACK) + SLACK]
                if len(now):
                    rows = query[now]
                    nearer, nearer_index = best[rows], best_index[rows]
                    self._visit(asked[rows], leaf[now], nearer, nearer_index)
                    best[rows], best_index[rows] = nearer, nearer_index
        return dist, index
