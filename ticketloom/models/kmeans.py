"""Multi-start k-means in which all starts share each pass over the data.

Running the starts sequentially would scan the table once per start and iteration. Instead, all
starts sample their next centre from the full dataset in one pass, and are then refined together.
"""

import json
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketloom.functions.arrays import (
    iter_block_slices,
    stack_vectors,
    column_to_numpy,
)
from ticketloom.functions.distances import squared_distances
from ticketloom.operators.points import AggregationPass, Points, sample_weighted

# Points within this squared distance are treated as identical, to allow for rounding error.
_SAME_POINT_TOLERANCE = 1e-10


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters.

    A start has converged once the sum of its squared centre shifts is at most ``tolerance``.
    """

    clusters: int = 5
    starts: int = 20
    max_iterations: int = 500
    tolerance: float = 1e-4
    seed: int = 42


def fit_kmeans(
    points: Points, settings: KMeansSettings = KMeansSettings()
) -> np.ndarray:
    """Fit k-means weighted by ``copies`` and return the best centres, largest cluster first.

    Returns fewer centres than requested if there are not enough distinct points.
    """
    return points.fit(partial(_fit_best_centres, settings=settings))


def nearest_centre(centres: np.ndarray, vector: Column | str) -> Column:
    """Return a struct with the nearest centre's ``squared_distance`` and ``cluster`` index."""

    def distance_to_centre(centre: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(vector, centre, lambda a, b: (a - b) * (a - b))
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(
            squared_distance.alias("squared_distance"), index.alias("cluster")
        )

    centres_array = F.from_json(
        F.lit(json.dumps(centres.tolist())), "array<array<double>>"
    )
    return F.array_min(F.transform(centres_array, distance_to_centre))


def _fit_best_centres(
    over_all: AggregationPass, settings: KMeansSettings
) -> np.ndarray:
    def get_initial_weights(batch: pa.RecordBatch) -> np.ndarray:
        return np.tile(column_to_numpy(batch, "copies"), (settings.starts, 1))

    candidates = sample_weighted(over_all, get_initial_weights, 1, settings.seed)
    for seed in range(settings.seed + 1, settings.seed + settings.clusters):
        candidates = _add_next_centre(over_all, candidates, settings.clusters, seed)

    results: list[tuple[float, np.ndarray, np.ndarray]] = []
    for iteration in range(1, settings.max_iterations + 1):
        unconverged = {}
        for centres, stats in zip(
            candidates, _compute_cluster_stats(over_all, candidates)
        ):
            means, has_converged = _step(centres, stats, settings)
            if has_converged or iteration == settings.max_iterations:
                results.append((stats[:, -1].sum(), centres, stats[:, -2]))
            else:
                unconverged.setdefault(frozenset(map(tuple, means.round(9))), means)
        candidates = list(unconverged.values())
        if not candidates:
            break
    _, centres, sizes = min(results, key=lambda result: result[0])
    return centres[np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]]


def _add_next_centre(
    over_all: AggregationPass, candidates: list[np.ndarray], n_clusters: int, seed: int
) -> list[np.ndarray]:
    """Add one centre to each start using greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    n_trials = 2 + int(np.log(n_clusters))

    def get_cost_weights(batch: pa.RecordBatch) -> np.ndarray:
        vectors = stack_vectors(batch["vector"])
        min_squared = np.array(
            [squared_distances(centres, vectors).min(axis=0) for centres in candidates]
        )
        costs = np.where(
            min_squared > _SAME_POINT_TOLERANCE, min_squared, 0
        ) * column_to_numpy(batch, "copies")
        return costs.repeat(n_trials, axis=0)

    sampled_centres = sample_weighted(over_all, get_cost_weights, 1, seed)
    trials = [
        np.vstack([candidates[i // n_trials], centre])
        for i, centre in enumerate(sampled_centres)
    ]
    costs = np.reshape(
        [stats[:, -1].sum() for stats in _compute_cluster_stats(over_all, trials)],
        (-1, n_trials),
    )
    return [
        trials[start * n_trials + best]
        for start, best in enumerate(costs.argmin(axis=1))
    ]


def _compute_cluster_stats(
    over_all: AggregationPass, candidates: list[np.ndarray]
) -> list[np.ndarray]:
    """Return the weighted vector sum, total weight and cost of each cluster in each start."""
    centres = np.vstack(candidates)
    offsets = np.cumsum(list(map(len, candidates)))[:-1]

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            aggregate_block(batch[block])
            for block in iter_block_slices(batch.num_rows, 1024)
        )

    def aggregate_block(rows: pa.RecordBatch) -> np.ndarray:
        vectors = stack_vectors(rows["vector"])
        squared = squared_distances(centres, vectors)
        is_nearest = np.vstack(
            list(map(_nearest_centre_mask, np.split(squared, offsets)))
        )
        weights = is_nearest * column_to_numpy(rows, "copies").astype(float)
        cost = np.einsum("ij,ij->i", weights, squared)
        return np.column_stack([weights @ vectors, weights.sum(axis=1), cost])

    return np.split(over_all(aggregate_batch), offsets)


def _nearest_centre_mask(squared: np.ndarray) -> np.ndarray:
    return squared.argmin(axis=0) == np.arange(len(squared))[:, None]


def _step(
    centres: np.ndarray, stats: np.ndarray, settings: KMeansSettings
) -> tuple[np.ndarray, bool]:
    """Return the updated cluster means and whether the centres have converged."""
    sizes = stats[:, -2:-1]
    means = np.divide(stats[:, :-2], sizes, out=centres.copy(), where=sizes > 0)
    return means, ((means - centres) ** 2).sum() <= settings.tolerance
