"""Distances between two bounded blocks of vectors, for use inside tasks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ticketloom.functions.arrays import iter_block_slices, stack_vectors

# Each metric as the order of its norm.
METRICS = {"euclidean": 2, "manhattan": 1, "chebyshev": np.inf}

# Neighbours are ranked by their distance in multiples of this.
TIE_TOLERANCE = 1e-9

_QUERY_BATCH_SIZE = 48


def distance_factors(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices whose product holds the squared distances from left rows to right rows.

    Rounding leaves an error relative to the vectors' squared lengths, even below zero.
    """
    return (
        np.column_stack([left, np.einsum("ij,ij->i", left, left), np.ones(len(left))]),
        np.vstack(
            [-2 * right.T, np.ones(len(right)), np.einsum("ij,ij->i", right, right)]
        ),
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two small blocks, up to rounding."""
    return np.matmul(*distance_factors(left, right))


def approx_squared_distances(
    queries: pa.RecordBatch, tile: pa.RecordBatch
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """A few queries at a time: fast squared distances, and a bound on each row's rounding error."""
    left = stack_vectors(queries["vector"])
    right = stack_vectors(tile["vector"])
    left, right = distance_factors(left - right[0], right - right[0])
    error = 1e-13 * (left[:, -2:-1] + right[-1].max())
    for rows in iter_block_slices(len(left), _QUERY_BATCH_SIZE):
        yield rows, left[rows] @ right, error[rows]


def exact_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The distance between each left row and the right row in the same position."""
    return np.sqrt(((left - right) ** 2).sum(axis=1))


@dataclass(frozen=True)
class Ball:
    """The points that are at most ``radius`` away by a ``metric``."""

    radius: float
    metric: str = "euclidean"

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(
                f"unknown metric {self.metric!r}; choose from {list(METRICS)}"
            )

    def euclidean_radii(self, dimensions: int) -> list[float]:
        """Of the largest Euclidean ball inside this one, and of the smallest around it."""
        along_diagonal = self.radius * dimensions ** (1 / 2 - 1 / METRICS[self.metric])
        return sorted([float(self.radius), along_diagonal])


def within_radius(
    queries: pa.RecordBatch, tile: pa.RecordBatch, ball: Ball
) -> np.ndarray:
    """Which of the tile's points lie in the ball around each query.

    Fast Euclidean distances settle most pairs. The others are measured exactly, by the metric.
    """
    left = stack_vectors(queries["vector"])
    right = stack_vectors(tile["vector"])
    inner, outer = ball.euclidean_radii(right.shape[1])
    is_near = np.empty((len(left), len(right)), bool)
    for rows, squared, error in approx_squared_distances(queries, tile):
        surely = np.less(squared, inner**2 - error.max(), out=is_near[rows])
        in_doubt = np.flatnonzero((squared <= outer**2 + error.max()) ^ surely)
        if len(in_doubt):
            i, j = np.divmod(in_doubt, len(right))
            gaps = np.linalg.norm(
                left[rows][i] - right[j], METRICS[ball.metric], axis=1
            )
            surely[i, j] = gaps <= ball.radius
    return is_near


def distance_lower_bounds(
    queries: pa.RecordBatch, tile: pa.RecordBatch, metric: str
) -> np.ndarray:
    """For each query, a lower bound on its distances to the tile's points, from their box."""
    left = stack_vectors(queries["vector"])
    right = stack_vectors(tile["vector"])
    outside = np.maximum(right.min(axis=0) - left, left - right.max(axis=0)).clip(min=0)
    return np.linalg.norm(outside, METRICS[metric], axis=1) * (1 - TIE_TOLERANCE)


def find_smallest_containing_balls(
    queries: pa.RecordBatch, tile: pa.RecordBatch, balls: Sequence[Ball]
) -> np.ndarray:
    """By query and point, the first of some growing balls of one metric that holds the point.

    It is their number if none does. Fast distances decide, except within rounding of a radius.
    """
    left = stack_vectors(queries["vector"])
    right = stack_vectors(tile["vector"])
    norm = METRICS[balls[0].metric]
    radii = [ball.radius for ball in balls]
    if norm == 2:
        blocks = approx_squared_distances(queries, tile)
        limits = np.square(radii)
    else:
        blocks = _single_precision_distances(left, right, norm)
        limits = radii
    levels = np.zeros((len(left), len(right)), np.min_scalar_type(len(balls)))
    for rows, rough, error in blocks:
        at_least = levels[rows]
        at_most = np.zeros_like(levels[rows])
        for limit in limits:
            at_least += rough > float(limit + error.max())
            at_most += rough >= float(limit - error.max())
        i, j = np.divmod(np.flatnonzero(at_least != at_most), len(right))
        at_least[i, j] = np.searchsorted(
            radii, np.linalg.norm(left[rows][i] - right[j], norm, 1)
        )
    return levels


def _single_precision_distances(
    left: np.ndarray, right: np.ndarray, norm: float
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """A few left rows at a time: their Manhattan or Chebyshev distances, and a bound on errors."""
    left = (left - right[0]).astype("f4")
    columns = (right - right[0]).T.astype("f4", order="C")
    error = (
        3e-7
        * len(columns)
        * (np.abs(left).sum(axis=1) + np.abs(columns).sum(axis=0).max())
    )
    combine = np.add if norm == 1 else np.maximum
    for rows in iter_block_slices(len(left), _QUERY_BATCH_SIZE):
        distances = np.zeros((len(left[rows]), len(right)), "f4")
        gaps = np.empty_like(distances)
        for own, theirs in zip(left[rows].T, columns):
            np.subtract(own[:, None], theirs, out=gaps)
            combine(distances, np.abs(gaps, out=gaps), out=distances)
        yield rows, distances, error[rows]
