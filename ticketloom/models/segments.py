"""K-means player segmentation, segment naming and silhouette scoring."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.arrays import (
    iter_block_slices,
    stack_vectors,
    column_to_numpy,
)
from ticketloom.functions.distances import distance_factors
from ticketloom.functions.numeric import null_to_zero
from ticketloom.models.kmeans import KMeansSettings, fit_kmeans, nearest_centre
from ticketloom.operators.players import PLAYER_FEATURES
from ticketloom.operators.points import AggregationPass, Points, sample_weighted
from ticketloom.operators.scaling import Population, Scaling
from ticketloom.runtime import materialize, compute_task_count

# Applied in order: each name goes to the unnamed segment with the highest mean of its feature.
NAMING_RULES = (
    ("dormant", "mean_recency", "days_since_last_txn"),
    ("high_value", "mean_spend", "total_spend"),
    ("draw_enthusiast", "mean_draw_ratio", "draw_game_ratio"),
    ("regular_scratcher", "mean_scratcher_ratio", "scratcher_ratio"),
)
DEFAULT_SEGMENT_NAME = "casual"

SILHOUETTE_PEERS = 4096


@dataclass(frozen=True)
class SegmentModel:
    """Scaling, cluster centres and names, stored together so later batches get the same names."""

    scaling: Scaling
    centres: np.ndarray
    names: tuple[str, ...]

    @classmethod
    def fit(
        cls, players: Population, settings: KMeansSettings = KMeansSettings()
    ) -> "SegmentModel":
        """Cluster the players and name the clusters. Return an empty model for empty input."""
        if players.size == 0:
            return cls.empty()
        centres = fit_kmeans(players.distinct, settings)
        unnamed_model = cls(
            players.scaling, centres, (DEFAULT_SEGMENT_NAME,) * len(centres)
        )
        segment_stats = describe_segments(
            unnamed_model.assign(players.profiles), players.size
        ).collect()
        names = name_segments([segment.asDict() for segment in segment_stats])
        ordered_names = (
            names.get(cluster_id, DEFAULT_SEGMENT_NAME)
            for cluster_id in range(len(centres))
        )
        return cls(players.scaling, centres, tuple(ordered_names))

    @classmethod
    def empty(cls) -> "SegmentModel":
        """Return a model with no segments."""
        return cls(
            Scaling.identity(PLAYER_FEATURES), np.empty((0, len(PLAYER_FEATURES))), ()
        )

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> "SegmentModel":
        """Deserialize a model from the output of ``to_arrays``."""
        return cls(
            Scaling.from_arrays(arrays),
            arrays["centres"],
            tuple(arrays["names"].tolist()),
        )

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Serialize the model to named arrays for the model store."""
        return {
            **self.scaling.to_arrays(),
            "centres": self.centres,
            "names": np.array(self.names),
        }

    def assign(self, profiles_df: DataFrame) -> DataFrame:
        """Add ``vector``, ``kmeans_segment``, ``segment_name`` and ``squared_distance``.

        Returns an empty DataFrame if the model has no segments.
        """
        names = F.lit(list(self.names)).cast("array<string>")
        nearest = F.col("nearest")
        return (
            profiles_df.filter(F.lit(len(self.names) > 0))
            .withColumn("vector", self.scaling.vector())
            .withColumn("nearest", nearest_centre(self.centres, "vector"))
            .withColumns(
                {
                    "kmeans_segment": nearest["cluster"],
                    "segment_name": F.get(names, nearest["cluster"]),
                    "squared_distance": nearest["squared_distance"],
                }
            )
            .drop("nearest")
        )


def name_segments(segment_stats: list[Mapping[str, float]]) -> dict[int, str]:
    """Map each ``kmeans_segment`` from ``describe_segments`` to a name; the lowest ID wins ties."""
    unnamed = sorted(segment_stats, key=itemgetter("kmeans_segment"))
    names = {segment["kmeans_segment"]: DEFAULT_SEGMENT_NAME for segment in unnamed}
    for name, mean_col, _ in NAMING_RULES[: len(unnamed)]:
        top_segment = max(unnamed, key=itemgetter(mean_col))
        unnamed.remove(top_segment)
        names[top_segment["kmeans_segment"]] = name
    return names


def describe_segments(assigned_df: DataFrame, n_players: int) -> DataFrame:
    """Return each segment's size and the four feature means used to name it; nulls count as 0."""
    return assigned_df.groupBy("segment_name", "kmeans_segment").agg(
        F.count("*").alias("n_players"),
        F.try_divide(F.count("*"), F.lit(n_players)).alias("player_fraction"),
        *(
            F.avg(null_to_zero(feature)).alias(mean_col)
            for _, mean_col, feature in NAMING_RULES
        ),
    )


def summarize_segments(assigned_df: DataFrame) -> DataFrame:
    """Return each segment's size and feature means, rounded to 2 decimals; nulls are ignored."""
    means = (F.expr(f"bround(avg({name}), 2) AS {name}") for name in PLAYER_FEATURES)
    return assigned_df.groupBy("segment_name").agg(
        F.count("*").alias("n_players"), *means
    )


def mean_silhouette(
    assigned_df: DataFrame,
    sizes: Mapping[int, int],
    peers: int = SILHOUETTE_PEERS,
    seed: int = 42,
) -> float | None:
    """Return the mean Euclidean silhouette of all players, or None for fewer than two segments.

    To score every player against every other in linear time, each segment's members are grouped by
    the nearest of at most ``peers`` sampled anchors, and each group is summarized by its size, mean
    and variance. This is exact for singleton groups; otherwise the error is second order in the
    group's standard deviation.
    """
    if len(sizes) < 2:
        return None
    n_players = sum(sizes.values())
    df = assigned_df.select(F.col("player_id").alias("id"), "vector", "kmeans_segment")
    df = materialize(
        df.repartition(compute_task_count(df.sparkSession, n_players, 1000, 100_000))
    )
    sum_silhouettes = partial(_silhouette_sum, sizes=sizes, peers=peers, seed=seed)
    return float(Points(df, n_players).fit(sum_silhouettes) / n_players)


def _silhouette_sum(
    over_all: AggregationPass, sizes: Mapping[int, int], peers: int, seed: int
) -> np.ndarray:
    segment_ids, segment_sizes = np.array(list(sizes.items())).T

    def segment_masks(batch: pa.RecordBatch) -> np.ndarray:
        return column_to_numpy(batch, "kmeans_segment") == segment_ids[:, None]

    anchors = sample_weighted(over_all, segment_masks, peers, seed)

    def sum_by_anchor(batch: pa.RecordBatch) -> np.ndarray:
        vectors = stack_vectors(batch["vector"])
        return np.vstack(
            [
                _aggregate_by_anchor(vectors[mask], a)
                for mask, a in zip(segment_masks(batch), anchors)
            ]
        )

    sums = np.split(over_all(sum_by_anchor), np.cumsum(list(map(len, anchors)))[:-1])

    def sum_scores(batch: pa.RecordBatch) -> np.ndarray:
        vectors = stack_vectors(batch["vector"])
        is_member = segment_masks(batch).T
        totals = np.column_stack(
            [_distance_sums(vectors, *summary) for summary in zip(anchors, sums)]
        )
        n_others = segment_sizes - is_member
        means = totals / np.maximum(n_others, 1)
        intra_dist = means[is_member]
        inter_dist = np.where(is_member, np.inf, means).min(axis=1)
        scores = (inter_dist - intra_dist) / np.maximum(
            np.maximum(intra_dist, inter_dist), np.finfo(float).tiny
        )
        return scores[n_others[is_member] > 0].sum()

    return over_all(sum_scores)


def _aggregate_by_anchor(vectors: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Group vectors by nearest anchor; return counts, squared distance sums and offset sums."""
    (left, right), nearest = distance_factors(vectors, anchors), np.empty(
        len(vectors), int
    )
    for block in iter_block_slices(len(vectors), 16):
        nearest[block] = (left[block] @ right).argmin(axis=1)
    offsets = vectors - anchors[nearest]
    sums = np.zeros((len(anchors), anchors.shape[1] + 2))
    np.add.at(
        sums,
        nearest,
        np.column_stack([np.ones(len(offsets)), (offsets**2).sum(1), offsets]),
    )
    return sums


def _distance_sums(
    vectors: np.ndarray, anchors: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Sum each vector's root-mean-square distances to the anchor groups, weighted by group size."""
    sizes = sums[:, 0]
    means = sums / np.maximum(sums[:, :1], 1)
    left, right = distance_factors(vectors, anchors + means[:, 2:])
    right[-1] += means[:, 1] - (means[:, 2:] ** 2).sum(axis=1)
    totals = np.empty(len(vectors))
    for block in iter_block_slices(len(vectors), 16):
        squared_dist = left[block] @ right
        totals[block] = (
            np.sqrt(np.abs(squared_dist, out=squared_dist), out=squared_dist) @ sizes
        )
    return totals
