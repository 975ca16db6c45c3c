"""Mahalanobis distances from the minimum covariance determinant (Rousseeuw and Van Driessen, 1999).

A concentration step (C-step) scores all points against the current support and keeps the nearest as
the next support. Several initializations run together, sharing each pass and estimating the cutoff
from a fine-grained histogram. The best is then refined with exact steps until its support is stable.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.errors import NotConvergedError
from ticketloom.functions.arrays import stack_vectors
from ticketloom.operators.ordered import top_rows
from ticketloom.operators.points import (
    AggregationPass,
    Points,
    sample_weighted,
    score_vectors,
)
from ticketloom.runtime import materialize

# Log-scale histogram of squared distances: the total bin count and the bins per factor of e.
_BINS, _BINS_PER_E = 8192, 384


@dataclass(frozen=True)
class RobustSettings:
    """MCD settings. ``ridge`` is added to the covariance diagonal, as features may be collinear."""

    support_share: float = 0.9
    ridge: float = 1e-6
    starts: int = 10
    max_steps: int = 100
    seed: int = 42

    def support_size(self, n_rows: int) -> int:
        """Return the support size, clamped to include at least one row and exclude at least one."""
        return min(max(math.floor(self.support_share * n_rows), 1), n_rows - 1)


class _Ellipsoid(NamedTuple):
    mean: np.ndarray
    whitening: np.ndarray
    log_volume: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, ridge: float) -> "_Ellipsoid":
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance + ridge * np.eye(len(mean))
        )
        return cls(mean, eigenvectors / np.sqrt(eigenvalues), np.log(eigenvalues).sum())

    def squared_distance(self, vectors: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, einsum's result does not depend on a row's position in the batch.
        return (np.einsum("ij,jk->ik", vectors - self.mean, self.whitening) ** 2).sum(
            axis=1
        )


def robust_distances(
    points: Points, settings: RobustSettings = RobustSettings()
) -> DataFrame:
    """Return ``in_support`` and ``squared_distance`` per ``id``; empty for fewer than two points."""
    if points.size < 2:
        return points.rows.selectExpr(
            "id", "true AS in_support", "0D AS squared_distance"
        ).limit(0)
    n_outside = points.size - settings.support_size(points.size)
    distance = F.col("squared_distance")
    in_support = F.col("in_support")

    def add_distances(df: DataFrame, ellipsoid: _Ellipsoid) -> DataFrame:
        distance_expr = score_vectors(ellipsoid.squared_distance)
        return materialize(df.withColumn("squared_distance", distance_expr))

    def flag_support(df: DataFrame) -> DataFrame:
        outside_df = top_rows(
            df.select(distance, "id"), [distance.desc(), F.desc("id")], n_outside
        )
        cutoff, cutoff_id = outside_df.orderBy(distance, "id").first()
        is_tied_inside = (distance == cutoff) & (F.col("id") < cutoff_id)
        return df.withColumn("in_support", (distance < cutoff) | is_tied_inside)

    initial_fit = points.fit(
        partial(_best_start, size=points.size - n_outside, settings=settings)
    )
    ellipsoid = _Ellipsoid(initial_fit[0], initial_fit[1:], log_volume=0.0)
    df = flag_support(add_distances(points.rows, ellipsoid))
    for _ in range(settings.max_steps):
        ellipsoid = _fit_support_ellipsoid(
            Points(df.filter(in_support), points.size), ellipsoid.mean, settings
        )
        df = add_distances(df, ellipsoid)
        farthest_inside, nearest_outside = df.agg(
            F.max(F.when(in_support, distance)), F.min(F.when(~in_support, distance))
        ).first()
        if farthest_inside > nearest_outside:
            df = flag_support(df)
        # Without a tolerance, profiles that differ only by rounding could swap indefinitely.
        if farthest_inside <= nearest_outside * (1 + 1e-11):
            return df.select("id", in_support, distance)
    raise NotConvergedError(
        f"the support is still changing after {settings.max_steps} steps"
    )


def _fit_support_ellipsoid(
    support: Points, approx_mean: np.ndarray, settings: RobustSettings
) -> _Ellipsoid:
    """Fit the support's mean and covariance in one distributed sum, centred on ``approx_mean``."""

    def sum_moments(batch: pa.RecordBatch) -> np.ndarray:
        return _weighted_moment_sums(stack_vectors(batch["vector"]) - approx_mean)

    sums = Points(support.rows.select("vector"), support.size).sum(sum_moments)
    return _ellipsoid_from_moments(sums, approx_mean, settings)


def _weighted_moment_sums(
    offsets: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    augmented = np.column_stack([offsets, np.ones(len(offsets))])
    return (augmented.T * weights) @ augmented


def _ellipsoid_from_moments(
    sums: np.ndarray, origin: np.ndarray, settings: RobustSettings
) -> _Ellipsoid:
    moments = sums / sums[-1, -1]
    shift = moments[-1, :-1]
    return _Ellipsoid.of(
        origin + shift, moments[:-1, :-1] - np.outer(shift, shift), settings.ridge
    )


def _best_start(
    over_all: AggregationPass, size: int, settings: RobustSettings
) -> np.ndarray:
    """Run C-steps initialized from an identity covariance and from small random subsets.

    Returns the best candidate's mean in the first row, followed by its whitening matrix.
    """

    def uniform_weights(batch: pa.RecordBatch) -> np.ndarray:
        return np.ones((settings.starts, batch.num_rows))

    candidates = []
    for sample in sample_weighted(over_all, uniform_weights, 64, settings.seed):
        subset = sample[: 2 * sample.shape[1]]
        candidates.append(
            _ellipsoid_from_moments(
                _weighted_moment_sums(subset - subset[0]), subset[0], settings
            )
        )
    candidates[0] = _Ellipsoid.of(
        np.median(sample, axis=0), np.eye(sample.shape[1]), 0.0
    )
    candidates, converged = [
        candidate._replace(log_volume=np.inf) for candidate in candidates
    ], []
    for _ in range(settings.max_steps):
        updates = list(
            zip(candidates, _concentration_step(over_all, candidates, size, settings))
        )
        converged += [
            new for old, new in updates if new.log_volume > old.log_volume - 1e-6
        ]
        candidates = [
            new for old, new in updates if new.log_volume <= old.log_volume - 1e-6
        ]
        if not candidates:
            break
    best = min([*converged, *candidates], key=lambda candidate: candidate.log_volume)
    return np.vstack([best.mean, best.whitening])


def _concentration_step(
    over_all: AggregationPass,
    candidates: list[_Ellipsoid],
    size: int,
    settings: RobustSettings,
) -> list[_Ellipsoid]:
    """Run one C-step for each candidate. Points in the cutoff bin get fractional weights."""

    def assign_bins(candidate: _Ellipsoid, vectors: np.ndarray) -> np.ndarray:
        scaled = np.log1p(candidate.squared_distance(vectors)) * _BINS_PER_E
        return np.minimum(scaled, _BINS - 1).astype(int)

    def build_histograms(batch: pa.RecordBatch) -> np.ndarray:
        vectors = stack_vectors(batch["vector"])
        return np.array(
            [np.bincount(assign_bins(c, vectors), minlength=_BINS) for c in candidates]
        )

    counts = over_all(build_histograms)
    bin_weights = np.clip(
        (size - counts.cumsum(axis=1) + counts) / np.maximum(counts, 1), 0, 1
    )

    def sum_moments(batch: pa.RecordBatch) -> np.ndarray:
        vectors = stack_vectors(batch["vector"])
        weights = (w[assign_bins(c, vectors)] for c, w in zip(candidates, bin_weights))
        return np.array(
            [
                _weighted_moment_sums(vectors - c.mean, w)
                for c, w in zip(candidates, weights)
            ]
        )

    return [
        _ellipsoid_from_moments(sums, c.mean, settings)
        for c, sums in zip(candidates, over_all(sum_moments))
    ]
