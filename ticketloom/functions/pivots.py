"""Pivot selection, distance bounds and best-first k-NN search within one size-limited tile.

For any two points ``a`` and ``c``, ``(d(x, a)^2 - d(x, c)^2) / (2 d(a, c))`` is the signed distance
from ``x`` to their bisector, positive on the side of ``c``. If a cluster lies on that side by some
*margin*, a query on the other side is at least the margin plus its own distance to the bisector
from every point in the cluster (Ramaswamy and Rose, 2011). In high dimensions this bound is much
tighter than one based on the cluster's radius.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from ticketloom.functions.arrays import iter_block_slices, positions_within_groups
from ticketloom.functions.distances import (
    TIE_TOLERANCE,
    distance_factors,
    exact_distances,
    squared_distances,
)

_LLOYD_ITERATIONS = 4
_ENTRIES_PER_BATCH = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def choose_pivots(
    vectors: np.ndarray, max_pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_pivots`` pivots and the pivot index assigned to each vector.

    Random initialisation favours dense regions, and a few k-means steps make the clusters compact.
    """
    pivots = vectors[np.random.default_rng(0).permutation(len(vectors))[:max_pivots]]
    for _ in range(_LLOYD_ITERATIONS):
        pivots, assignments = _means(vectors, nearest_pivot(vectors, pivots))
    return pivots, assignments


def nearest_pivot(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest pivot, up to rounding error."""
    assignments = np.zeros(len(vectors), np.int64)
    for rows in iter_block_slices(len(vectors), _ENTRIES_PER_BATCH // len(pivots) + 1):
        assignments[rows] = squared_distances(
            vectors[rows] - pivots[0], pivots - pivots[0]
        ).argmin(1)
    return assignments


def partition_into_balls(vectors: np.ndarray) -> np.ndarray:
    """Assign each vector a ball ID. Ball size balances the cost of pruning against scanning."""
    return choose_pivots(
        vectors, min(2 * math.isqrt(len(vectors)), len(vectors) // 16 + 1)
    )[1]


def rounding_error_bound(*matrices: np.ndarray) -> float:
    """Bound the error of an approximate squared distance between any two of these vectors."""
    return 1e-13 * max(
        np.einsum("ij,ij->i", rows, rows).max(initial=0) for rows in matrices
    )


def bisector_lower_bound(
    sq_dist_diff: np.ndarray, pivot_sq_dist: np.ndarray, error: float
) -> np.ndarray:
    """Return a safe lower bound on ``sq_dist_diff / (2 * sqrt(pivot_sq_dist))`` where positive."""
    return (sq_dist_diff - 4 * error) / (
        2 * np.sqrt(np.abs(pivot_sq_dist) + error) + 1e-300
    )


class Tile:
    """A k-NN index over points partitioned into small balls.

    ``compared`` counts every distance and projection computed.
    """

    def __init__(self, vectors: np.ndarray, ball_ids: np.ndarray) -> None:
        """Build the index. Distance ties are broken by position in ``vectors``, earliest first."""
        self._vectors = vectors
        self._order = np.argsort(ball_ids, kind="stable")
        self._origin = vectors.mean(axis=0)
        self._points = vectors[self._order] - self._origin
        self._centres, assignments = _means(self._points, ball_ids[self._order])
        self._starts = np.searchsorted(assignments, np.arange(len(self._centres)))
        self._from_centre = exact_distances(self._points, self._centres[assignments])
        self._radii = np.maximum.reduceat(self._from_centre, self._starts)
        self.compared = 0

    def nearest(
        self,
        queries: np.ndarray,
        group_ids: np.ndarray,
        search_radii: np.ndarray,
        k: int,
    ) -> Pairs:
        """Find each query's ``k`` nearest points within its search radius.

        Return query indices, point indices and distances. Queries in the same group lie close
        together and share bisectors, so callers should sort them by group ID.
        """
        candidates = []
        for rows in iter_block_slices(
            len(queries), _ENTRIES_PER_BATCH // len(self._centres) + 1
        ):
            batch = queries[rows] - self._origin
            query_idx, point_idx = self._candidates(
                batch, group_ids[rows], search_radii[rows], k
            )
            candidates.append([rows.start + query_idx, self._order[point_idx]])
        return select_k_nearest(
            queries, self._vectors, *np.hstack(candidates), search_radii, k
        )

    def _candidates(
        self,
        queries: np.ndarray,
        group_ids: np.ndarray,
        search_radii: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collect candidate pairs by scanning balls in growing batches, nearest first.

        After each batch, shrink each query's search radius to its k-th smallest distance so far.
        """
        error = rounding_error_bound(queries, self._points)
        tolerance = 2 * math.sqrt(error) + 2 * TIE_TOLERANCE
        centre_sq_dists = np.abs(squared_distances(self._centres, queries))
        bounds = self._lower_bounds(queries, group_ids, centre_sq_dists, error)
        sorted_sq_dists = np.sort(centre_sq_dists, axis=0)
        search_radii = search_radii + tolerance
        left, right = distance_factors(queries, self._points)

        is_unvisited = np.ones(bounds.shape, bool)
        n_probes = 0
        query_idx = np.empty(0, int)
        point_idx = np.empty(0, int)
        sq_dists = np.empty(0)
        while n_probes < len(bounds):
            n_probes = min(
                4 * n_probes or k * len(bounds) // len(self._points) + 2, len(bounds)
            )
            scan_mask = (
                is_unvisited
                & (centre_sq_dists <= sorted_sq_dists[n_probes - 1])
                & (bounds <= search_radii)
            )
            is_unvisited &= ~scan_mask
            chunks = zip(
                (query_idx, point_idx, sq_dists),
                *self._open(scan_mask, left, right, search_radii**2)
            )
            query_idx, point_idx, sq_dists = map(np.concatenate, chunks)
            order = np.lexsort((sq_dists, query_idx))
            kth = order[positions_within_groups(query_idx[order]) == k - 1]
            search_radii[query_idx[kth]] = np.minimum(
                search_radii[query_idx[kth]], np.sqrt(abs(sq_dists[kth])) + tolerance
            )
            in_range = sq_dists <= search_radii[query_idx] ** 2
            query_idx = query_idx[in_range]
            point_idx = point_idx[in_range]
            sq_dists = sq_dists[in_range]
        return query_idx, point_idx

    def _open(
        self,
        scan_mask: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        sq_radii: np.ndarray,
    ) -> Iterator[Pairs]:
        ball_ranges = list(pairwise([*self._starts.tolist(), len(self._points)]))
        for ball in np.flatnonzero(scan_mask.any(axis=1)):
            rows, (start, end) = np.flatnonzero(scan_mask[ball]), ball_ranges[ball]
            sq_dists = left[rows] @ right[:, start:end]
            self.compared += sq_dists.size
            query_idx, point_idx = np.nonzero(sq_dists <= sq_radii[rows, None])
            yield rows[query_idx], start + point_idx, sq_dists[query_idx, point_idx]

    def _lower_bounds(
        self,
        queries: np.ndarray,
        group_ids: np.ndarray,
        centre_sq_dists: np.ndarray,
        error: float,
    ) -> np.ndarray:
        """Return a distance lower bound for each ball and query.

        Use the tighter of two bounds: one from the ball's radius, and one from the bisector
        between its centre and the query group's centroid.
        """
        centroids, assignments = _means(queries, group_ids)
        margins = np.empty((len(self._centres), len(centroids)))
        left, right = distance_factors(self._points, centroids)
        for group_slice in iter_block_slices(
            len(centroids), _ENTRIES_PER_BATCH // len(left) + 1
        ):
            sq_dist_diff = (
                left @ right[:, group_slice] - self._from_centre[:, None] ** 2
            )
            margins[:, group_slice] = np.minimum.reduceat(sq_dist_diff, self._starts)
        self.compared += centre_sq_dists.size + len(centroids) * len(left)
        sq_dist_diff = (
            margins[:, assignments]
            + centre_sq_dists
            - exact_distances(queries, centroids[assignments]) ** 2
        )
        pivot_sq_dists = squared_distances(self._centres, centroids)[:, assignments]
        radius_bounds = np.sqrt(centre_sq_dists) - self._radii[:, None]
        return np.maximum(
            radius_bounds, bisector_lower_bound(sq_dist_diff, pivot_sq_dists, error)
        )


def select_k_nearest(
    queries: np.ndarray,
    points: np.ndarray,
    query_idx: np.ndarray,
    point_idx: np.ndarray,
    search_radii: np.ndarray,
    k: int,
) -> Pairs:
    """Rank candidates by exact distance and keep each query's top ``k`` within its radius."""
    distances = np.empty(len(query_idx))
    for pairs in iter_block_slices(
        len(query_idx), _ENTRIES_PER_BATCH // queries.shape[1]
    ):
        distances[pairs] = exact_distances(
            queries[query_idx[pairs]], points[point_idx[pairs]]
        )
    order = np.lexsort((point_idx, np.rint(distances / TIE_TOLERANCE), query_idx))
    order = order[distances[order] <= search_radii[query_idx[order]]]
    top_k = order[positions_within_groups(query_idx[order]) < k]
    return query_idx[top_k], point_idx[top_k], distances[top_k]


def _means(vectors: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid of each distinct label and each vector's centroid index."""
    _, assignments, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    return (
        np.column_stack(
            [np.bincount(assignments, column) / sizes for column in vectors.T]
        ),
        assignments,
    )
