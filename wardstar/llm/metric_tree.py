"""An M-tree (Ciaccia, Patella and Zezula, 1997) for exact maximum inner product search.

The inner product is not a metric, so each vector is augmented with a coordinate that brings its
norm up to the maximum norm. Queries have 0 in that coordinate. Distance from a query then strictly
decreases as the inner product increases.

The tree is stored as a table of entries grouped into pages. A routing entry has a child page and a
covering radius for its subtree; a leaf entry has neither. Every entry stores its distance to its
parent routing entry, so the triangle inequality can prune it without computing an inner product.
"""

import heapq
from dataclasses import dataclass

import numpy as np

from wardstar.llm.arrays import run_offsets

PAGE_ENTRIES = 64
LEAF = -1

_NO_SCORE = -np.iinfo(np.int64).max
# Widen pruning bounds by this fraction of the norms so that rounding error never drops a tie.
_TOLERANCE = 1e-6


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _distances(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_norms(points - origin))


def _split_into_leaves(points: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Bisect every group along the axis between two distant pivots until each fits in a page.

    Nearby groups stay adjacent in the result.
    """
    groups = [np.arange(len(points))]
    while len(groups[0]) > capacity:
        halves = []
        for group in groups:
            coords = points[group]
            pivot_a = coords[_distances(coords, coords[0]).argmax()]
            pivot_b = coords[_distances(coords, pivot_a).argmax()]
            halves += np.array_split(
                group[np.argsort(coords @ (pivot_a - pivot_b), kind="stable")], 2
            )
        groups = halves
    return groups


@dataclass
class Ranking:
    """The running top-k candidates for each query, and the number of inner products computed."""

    scores: np.ndarray
    ids: np.ndarray
    n_products: int = 0

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a row of scores into each given query's top k, breaking ties by smallest id."""
        kth_scores = self.scores[query_idx, -1:]
        kth_ids = self.ids[query_idx, -1:]
        wins_tie = (scores == kth_scores) & (ids < kth_ids)
        improves = ((scores > kth_scores) | wins_tie).any(axis=1)
        query_idx = query_idx[improves]
        scores = np.hstack([self.scores[query_idx], scores[improves]])
        ids = np.hstack(
            [self.ids[query_idx], np.broadcast_to(ids, (len(query_idx), len(ids)))]
        )
        top_k = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)

    def found(self) -> np.ndarray:
        """Return a mask of the top-k slots that hold a result."""
        return self.scores > _NO_SCORE


@dataclass(frozen=True)
class MetricTree:
    """M-tree entries as parallel arrays, sorted by page. The last page is the root."""

    page: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray
    parent_distance: np.ndarray
    radius: np.ndarray
    child: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, capacity: int = PAGE_ENTRIES
    ) -> "MetricTree":
        """Bulk-load a balanced tree from the bottom up. `capacity` should be a power of two."""
        sq_norms = _squared_norms(vectors)
        points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
        # A pending page holds its subtree's vector indices and each entry's index, radius and child.
        level = [
            (group, group, np.zeros(len(group)), np.full(len(group), LEAF))
            for group in _split_into_leaves(points, capacity)
        ]
        pages = []
        while level:
            routing = []
            for subtree, members, radii, children in level:
                centre = members[
                    _distances(points[members], points[subtree].mean(axis=0)).argmin()
                ]
                radius = _distances(points[subtree], points[centre]).max()
                routing.append((subtree, [centre], [radius], [len(pages)]))
                parent_dists = _distances(points[members], points[centre]) * (
                    len(level) > 1
                )
                page_ids = np.full(len(members), len(pages))
                pages.append((page_ids, members, parent_dists, radii, children))
            starts = range(0, len(routing), capacity) if len(routing) > 1 else ()
            level = [
                tuple(map(np.concatenate, zip(*routing[i : i + capacity])))
                for i in starts
            ]
        page, members, *entry_columns = map(np.concatenate, zip(*pages))
        return cls(page, ids[members], vectors[members], *entry_columns)

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Ranking:
        """Return each query's top `k` vectors by inner product, excluding any with the query's id.

        Pages are visited nearest first, and only for the queries whose results they could still
        improve.
        """
        shape = len(queries), k
        ranking = Ranking(np.full(shape, _NO_SCORE), np.zeros(shape, np.int64))
        sq_norm_sums = _squared_norms(queries) + float(
            _squared_norms(self.vector).max()
        )
        slack = _TOLERANCE * np.sqrt(sq_norm_sums)
        # float64 multiplication is faster, and is exact as long as no sum can exceed 2 ** 53.
        dtype = np.float64 if sq_norm_sums.max() < 2.0**53 else np.int64
        queries = queries.astype(dtype)
        vectors = self.vector.astype(dtype)
        page_offsets = run_offsets(self.page)
        search_radii = np.full(len(queries), np.inf)
        zeros = np.zeros(len(queries))
        queue = [(0.0, len(page_offsets) - 2, np.arange(len(queries)), zeros, 0.0)]
        while queue:
            _, page, active, parent_dists, radius = heapq.heappop(queue)
            in_range = parent_dists - radius <= search_radii[active]
            active = active[in_range]
            entries = np.arange(page_offsets[page], page_offsets[page + 1])
            lower_bounds = np.abs(
                parent_dists[in_range, None] - self.parent_distance[entries]
            )
            unpruned = lower_bounds - self.radius[entries] <= search_radii[active, None]
            active = active[unpruned.any(axis=1)]
            entries = entries[unpruned.any(axis=0)]
            if not len(active):
                continue
            scores = (queries[active] @ vectors[entries].T).astype(np.int64)
            ranking.n_products += scores.size
            if self.child[entries[0]] == LEAF:
                scores[query_ids[active, None] == self.vec_id[entries]] = _NO_SCORE
                ranking.offer(active, scores, self.vec_id[entries])
                sq_radii = sq_norm_sums[active] - 2.0 * ranking.scores[active, -1]
                search_radii[active] = np.sqrt(np.maximum(sq_radii, 0)) + slack[active]
                continue
            dist_matrix = np.sqrt(
                np.maximum(sq_norm_sums[active, None] - 2.0 * scores, 0)
            )
            for dists, radius, child in zip(
                dist_matrix.T, self.radius[entries], self.child[entries]
            ):
                if (near := dists - radius <= search_radii[active]).any():
                    item = (
                        dists[near].min() - radius,
                        child,
                        active[near],
                        dists[near],
                        radius,
                    )
                    heapq.heappush(queue, item)
        return ranking
