"""Approximate nearest neighbours (NN-descent) with validated recall and linear cost in the points.

Neighbour lists are improved by local joins: all-pairs comparisons within small candidate groups,
keyed by the ``meeting`` column. The initial groups are the leaves of randomly rotated trees. Later
groups consist of each point's neighbours, since a neighbour's neighbour is likely a neighbour
(Dong, Charikar and Li, 2011). When recall plateaus, more trees are added.

Exact results for a sample of points guide the search. It stops only when a fresh holdout sample
confirms the target recall.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.errors import NotConvergedError
from ticketloom.functions.arrays import (
    as_list_column,
    iter_block_slices,
    stack_vectors,
    column_to_numpy,
)
from ticketloom.functions.distances import TIE_TOLERANCE, distance_factors
from ticketloom.functions.numeric import hash_fraction
from ticketloom.functions.pivots import select_k_nearest, rounding_error_bound
from ticketloom.operators.cell_tree import Cells
from ticketloom.operators.neighbour_index import (
    NEAREST_SCHEMA,
    pairs_to_neighbour_lists,
    merge_neighbour_lists,
    search_radius,
)
from ticketloom.operators.points import Points, reduce_batches
from ticketloom.runtime import materialize, get_max_group_rows, compute_task_count

logger = logging.getLogger(__name__)

# Keep refining while each step finds at least this fraction of the missing neighbours.
_MIN_GAIN = 0.2
# Limit hub points to their nearest candidate groups, up to this multiple of the average in-degree.
_HUB_FACTOR = 4


@dataclass(frozen=True)
class DescentSettings:
    """NN-descent settings: target ``recall``, initial ``trees`` and approximate ``sample_rows``.

    Recall is estimated on samples. The search fails if the target is not confirmed within
    ``max_steps`` steps after initialization.
    """

    recall: float = 0.96
    trees: int = 2
    sample_rows: int = 512
    max_steps: int = 30

    def __post_init__(self) -> None:
        if not 0 < self.recall <= 1 or min(self.trees, self.sample_rows) < 1:
            raise ValueError(
                "recall must be in (0, 1], and trees and sample_rows positive"
            )


def approximate_nearest(points: Points, k: int, settings: DescentSettings) -> DataFrame:
    """Return up to ``k`` ``nearest`` neighbours for each ``id``, including the point itself.

    Raises ``NotConvergedError`` if the target recall is not reached.
    """
    search = _NeighbourSearch(points, k)
    estimator = _RecallEstimator(points, k, settings.sample_rows)
    search.plant(settings.trees)
    previous_recall = None
    for step in range(settings.max_steps + 1):
        recall = estimator.on_used_samples(search.lists)
        if recall >= settings.recall:
            recall = estimator.on_fresh_sample(search.lists)
        logger.info(
            "recall %.3f with %d trees after %d steps", recall, search.n_trees, step
        )
        if recall >= settings.recall:
            return search.lists.drop("query")
        if step == settings.max_steps:
            break
        if previous_recall is None or 1 - recall <= (1 - _MIN_GAIN) * (
            1 - previous_recall
        ):
            search.refine()
            previous_recall = recall
        else:
            search.plant(search.n_trees)
            previous_recall = None
    raise NotConvergedError(
        f"the recall is {recall:.3f} after {step} steps, not {settings.recall}"
    )


class _NeighbourSearch:
    """The state of an NN-descent search.

    ``lists`` holds each point's ``id``, its vector and copies as ``query``, and its current
    ``nearest`` neighbours.
    """

    def __init__(self, points: Points, k: int) -> None:
        self._points, self._k, self.n_trees = points, k, 0
        self.lists = points.rows.selectExpr(
            "id",
            "struct(vector, copies) AS query",
            f"CAST(array() AS {NEAREST_SCHEMA}) AS nearest",
        )

    def plant(self, n_trees: int) -> None:
        """Fit ``n_trees`` new trees and run a local join within each leaf."""
        forest = Cells.fit_forest(self._points, n_trees, seed=self.n_trees)
        self.n_trees += n_trees

        @F.arrow_udf("array<long>")
        def get_leaf_ids(vectors: pa.Array) -> pa.Array:
            leaves = np.column_stack(
                [tree.locate(stack_vectors(vectors)) for tree in forest]
            )
            return as_list_column(leaves * n_trees + np.arange(n_trees))

        self._meet(
            self._guests().withColumn("meeting", F.explode(get_leaf_ids("vector"))),
            n_trees,
        )

    def refine(self) -> None:
        """Run a local join over each point's neighbours and its nearest reverse neighbours."""
        edges = self.lists.selectExpr("id AS owner", "inline(nearest)")
        rank = F.row_number().over(
            Window.partitionBy("id").orderBy("tie_class", "owner")
        )
        edges = edges.withColumn("place", rank).filter(
            F.col("place") <= _HUB_FACTOR * self._k
        )
        reverse_neighbours = edges.filter(F.col("place") <= self._k)
        memberships = edges.selectExpr("id", "xxhash64(owner) AS meeting").union(
            reverse_neighbours.selectExpr("owner", "xxhash64(id)")
        )
        groups_by_point = memberships.groupBy("id").agg(
            F.collect_set("meeting").alias("meeting")
        )
        candidates = (
            self._guests()
            .join(groups_by_point, "id")
            .withColumn("meeting", F.explode("meeting"))
        )
        self._meet(candidates, 2 * self._k)

    def _guests(self) -> DataFrame:
        known_hashes = F.expr(
            "transform(nearest, entry -> xxhash64(entry.id)) AS known"
        )
        id_hash = F.xxhash64("id").alias("key")
        radius = search_radius(self._k).alias("reach")
        return self.lists.select("id", id_hash, "query.*", radius, known_hashes)

    def _meet(self, candidates: DataFrame, groups_per_point: int) -> None:
        spark = candidates.sparkSession
        n_partitions = compute_task_count(
            spark,
            groups_per_point * self._points.size,
            1000,
            4 * get_max_group_rows(spark),
        )
        partitioned = candidates.repartition(
            n_partitions, "meeting"
        ).sortWithinPartitions("meeting", "id")
        new_neighbours = partitioned.mapInArrow(
            partial(_find_new_neighbours, k=self._k),
            f"id string, nearest {NEAREST_SCHEMA}",
        )
        self.lists = materialize(
            merge_neighbour_lists(self.lists, new_neighbours, self._k)
        )


class _RecallEstimator:
    """Estimate recall on disjoint samples, using exact k-th distances from a full scan."""

    def __init__(self, points: Points, k: int, sample_rows: int) -> None:
        self._points = points
        self._k = min(k, points.size)
        self._sample = (
            F.ceil(hash_fraction("id", seed=1) * points.size / sample_rows) - 1
        )
        self._limits: list[np.ndarray] = []

    def on_used_samples(self, neighbour_lists: DataFrame) -> float:
        """Return the recall on all samples drawn so far, drawing the first one if needed."""
        return self._recall(neighbour_lists, 0, max(len(self._limits), 1))

    def on_fresh_sample(self, neighbour_lists: DataFrame) -> float:
        """Return the recall on a new holdout sample.

        Returns 1.0 if no unsampled points remain, since the earlier estimate was then exact.
        """
        return self._recall(neighbour_lists, len(self._limits), len(self._limits) + 1)

    def _recall(self, neighbour_lists: DataFrame, start: int, end: int) -> float:
        sampled = neighbour_lists.select(
            self._sample.alias("sample"), "id", "query.vector", "nearest.distance"
        )
        sampled = sampled.filter(F.col("sample").between(start, end - 1)).toArrow()
        sampled = sampled.sort_by([("sample", "ascending"), ("id", "ascending")])
        if end > len(self._limits):
            self._limits.append(self._kth_distances(stack_vectors(sampled["vector"])))
        distances = sampled["distance"].combine_chunks()
        kth_distances = np.concatenate(self._limits[start:end])[
            pc.list_parent_indices(distances)
        ]
        # Exclude self-matches, which would inflate the recall.
        n_found = np.count_nonzero(
            distances.flatten().to_numpy() <= kth_distances + TIE_TOLERANCE
        ) - len(sampled)
        n_expected = len(sampled) * (self._k - 1)
        return n_found / n_expected if n_expected else 1.0

    def _kth_distances(self, queries: np.ndarray) -> np.ndarray:
        k = self._k
        infinite_radii = np.full(len(queries), np.inf)

        def compute_top_k(batch: pa.RecordBatch) -> np.ndarray:
            points = stack_vectors(batch["vector"])
            distances = np.full((len(queries), k), np.inf)
            pairs = _candidate_pairs(queries, points, infinite_radii, k)
            nearest_distances = select_k_nearest(
                queries, points, *pairs, infinite_radii, k
            )[2].reshape(len(queries), -1)
            distances[:, : nearest_distances.shape[1]] = nearest_distances
            return distances

        def merge_top_k(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.sort(np.hstack([left, right]))[:, :k]

        if len(queries) == 0:
            return infinite_radii
        vectors = self._points.rows.select("vector")
        return reduce_batches(vectors, self._points.size, compute_top_k, merge_top_k)[
            :, -1
        ]


def _find_new_neighbours(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each point's new neighbours within its candidate group and search radius."""
    for candidates in _rebatch_by_group(batches):
        vectors, radii = stack_vectors(candidates["vector"]), column_to_numpy(
            candidates, "reach"
        )
        _, group_starts = np.unique(
            column_to_numpy(candidates, "meeting"), return_index=True
        )
        query_idx, point_idx = np.hstack(
            [
                start
                + _candidate_pairs(
                    vectors[start:end], vectors[start:end], radii[start:end], k
                )
                for start, end in pairwise([*group_starts, len(candidates)])
            ]
        )
        known_hashes = np.zeros((len(candidates), k), np.int64)
        n_known = pc.list_value_length(candidates["known"])
        known_hashes[np.arange(k) < n_known.to_numpy()[:, None]] = pc.list_flatten(
            candidates["known"]
        )
        is_new = (
            known_hashes[query_idx]
            != column_to_numpy(candidates, "key")[point_idx, None]
        ).all(axis=1)
        pairs = select_k_nearest(
            vectors, vectors, query_idx[is_new], point_idx[is_new], radii, k
        )
        yield from pairs_to_neighbour_lists(candidates, candidates, pairs).to_batches()


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no candidate group is split across batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        group_ids = column_to_numpy(buffer, "meeting")
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start > 0:
            yield pa.table(buffer[:last_group_start])
            buffer = buffer[last_group_start:]
    if buffer is not None:
        yield pa.table(buffer)


def _candidate_pairs(
    queries: np.ndarray, points: np.ndarray, radii: np.ndarray, k: int
) -> np.ndarray:
    """Return (query, point) index pairs covering each query's ``k`` nearest within its radius."""
    queries = queries - points[0]
    points = points - points[0]
    tolerance = 2 * np.sqrt(rounding_error_bound(queries, points)) + 2 * TIE_TOLERANCE
    (left, right), pairs = distance_factors(queries, points), []
    for block in iter_block_slices(len(queries), (1 << 18) // len(points) + 1):
        squared_distances = left[block] @ right
        block_radii = radii[block]
        if len(points) > k:
            block_radii = np.minimum(
                block_radii,
                np.sqrt(np.abs(np.partition(squared_distances, k - 1)[:, k - 1])),
            )
        query_idx, point_idx = np.nonzero(
            squared_distances <= (block_radii[:, None] + tolerance) ** 2
        )
        pairs.append([block.start + query_idx, point_idx])
    return np.hstack(pairs)
