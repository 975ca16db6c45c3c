"""Isolation forest (Liu et al., 2008): anomalies need fewer random splits to isolate."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.arrays import stack_vectors
from ticketloom.models.grouped import Fitted, fit_groups
from ticketloom.models.trees import Ensemble
from ticketloom.operators.metrics import FLAG_THRESHOLD
from ticketloom.operators.ordered import top_rows
from ticketloom.operators.points import Points, score_vectors
from ticketloom.operators.scaling import Population, Scaling
from ticketloom.runtime import broadcast_if_small, create_local_dataframe, materialize

EULER_GAMMA = 0.5772156649

# Decision values from +DECISION_RANGE to -DECISION_RANGE map to fixed-scale scores from 0 to 1.
DECISION_RANGE = 0.3


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters.

    ``contamination`` is the fraction of training rows that get a negative decision value.
    """

    trees: int = 200
    rows_per_tree: int = 256
    contamination: float = 0.05
    threshold: float = FLAG_THRESHOLD
    seed: int = 42


@dataclass(frozen=True)
class IsolationDetector:
    """A fitted forest with its feature scaling, training percentile offset and flag threshold."""

    scaling: Scaling
    forest: Ensemble
    offset: float
    threshold: float

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> "IsolationDetector":
        """Deserialize a detector from the output of ``to_arrays``."""
        forest = Ensemble(*(arrays[name] for name in Ensemble._fields))
        return cls(Scaling.from_arrays(arrays), forest, *arrays["cutoffs"].tolist())

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Serialize the detector to named arrays for the model store."""
        cutoffs = np.array([self.offset, self.threshold])
        return dict(
            **self.scaling.to_arrays(), **self.forest._asdict(), cutoffs=cutoffs
        )


def fit_isolation(
    population: Population, settings: ForestSettings = ForestSettings()
) -> tuple[IsolationDetector | None, DataFrame]:
    """Fit a forest and return the detector (None for an empty population) and scored profiles.

    ``decision_value`` is the training percentile minus ``isolation_score``.
    """
    if population.size == 0:
        null_scores = dict.fromkeys(
            ["isolation_score", "decision_value"], F.lit(None).cast("double")
        )
        return None, population.profiles.withColumns(null_scores)
    forest = _grow_forest(population.members, settings)
    score = _isolation_score(forest, population.scaling)
    scored_df = materialize(population.profiles.withColumn("isolation_score", score))

    percentile_index = (1 - settings.contamination) * (population.size - 1)
    order_by = [F.desc("isolation_score"), population.id_column]
    top_scores_df = top_rows(
        scored_df, order_by, population.size - math.floor(percentile_index)
    )
    bounds = [
        row[0]
        for row in top_scores_df.select("isolation_score")
        .orderBy("isolation_score")
        .head(2)
    ]
    offset = bounds[0] + (bounds[-1] - bounds[0]) * (percentile_index % 1)
    detector = IsolationDetector(population.scaling, forest, offset, settings.threshold)
    return detector, scored_df.withColumn(
        "decision_value", offset - F.col("isolation_score")
    )


def with_fixed_scale_scores(
    profiles: DataFrame, detector: IsolationDetector | None
) -> DataFrame:
    """Add ``decision_value``, ``anomaly_score``, ``is_flagged`` and ``threshold``.

    Rows are scored independently, so this suits online requests and streaming. All four columns
    are null without a detector.
    """
    decision = threshold = F.lit(None).cast("double")
    if detector is not None:
        decision = detector.offset - _isolation_score(detector.forest, detector.scaling)
        threshold = F.lit(detector.threshold)
    unclipped = (DECISION_RANGE - F.col("decision_value")) / (2 * DECISION_RANGE)
    score = F.when(unclipped < 0, 0.0).when(unclipped > 1, 1.0).otherwise(unclipped)
    return profiles.withColumn("decision_value", decision).withColumns(
        {
            "anomaly_score": F.bround(score, 4),
            "is_flagged": score >= threshold,
            "threshold": threshold,
        }
    )


def _isolation_score(forest: Ensemble, scaling: Scaling) -> Column:
    return F.pow(2.0, -score_vectors(forest.predict, scaling.vector()))


def _grow_forest(points: Points, settings: ForestSettings) -> Ensemble:
    """Grow trees in parallel. Their outputs sum to a point's normalized mean path length.

    Trees sample their rows from a random pool whose size is bounded by the settings, not the data.
    """
    rows_per_tree = min(settings.rows_per_tree, points.size)
    pool_size = min(settings.trees * rows_per_tree, points.size)
    pool_df = points.sample_rows(pool_size, settings.seed).select(
        "vector", F.row_number().over(Window.orderBy("draw", "id")).alias("place")
    )
    rng = np.random.default_rng(settings.seed)
    row_numbers = [
        rng.choice(pool_size, rows_per_tree, replace=False) + 1
        for _ in range(settings.trees)
    ]
    trees_df = create_local_dataframe(
        pool_df.sparkSession,
        list(enumerate(row_numbers)),
        "tree int, places array<int>",
    )
    samples_df = trees_df.select("tree", F.explode("places").alias("place")).join(
        broadcast_if_small(pool_df, pool_size), "place"
    )

    def fit_tree(group: pa.Table) -> Fitted:
        tree_rng = np.random.default_rng([settings.seed, group["tree"][0].as_py()])
        return _grow_tree(stack_vectors(group["vector"]), tree_rng)

    result_ddl = "feature array<int>, cut array<double>, relative_path array<double>"
    fitted_trees = (
        fit_groups(samples_df, ["tree"], ["place"], fit_tree, result_ddl)
        .toArrow()
        .sort_by("tree")
    )
    leaf_values = stack_vectors(fitted_trees["relative_path"]) / settings.trees
    return Ensemble(
        0.0,
        stack_vectors(fitted_trees["feature"]),
        stack_vectors(fitted_trees["cut"]),
        leaf_values,
    )


def _average_path(n_samples: np.ndarray | int) -> np.ndarray:
    """Return the expected path length to isolate one of ``n_samples`` points."""
    n_clipped = np.maximum(n_samples, 3)
    expected = (
        2 * (np.log(n_clipped - 1) + EULER_GAMMA) - 2 * (n_clipped - 1) / n_clipped
    )
    return np.where(n_samples > 2, expected, n_samples == 2)


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> Fitted:
    max_depth = math.ceil(math.log2(len(sample)))
    feature = np.zeros(2**max_depth, np.int32)
    threshold = np.full(2**max_depth, np.inf)
    node = np.ones(len(sample), int)
    split_counts = np.zeros(2 ** (max_depth + 1))
    for _ in range(max_depth):
        sort_order = node.argsort(kind="stable")
        sample = sample[sort_order]
        node = node[sort_order]
        nodes, offsets = np.unique(node, return_index=True)
        low = np.minimum.reduceat(sample, offsets)
        high = np.maximum.reduceat(sample, offsets)
        can_split = high - low > 1e-12
        selected = (
            np.arange(len(nodes)),
            (rng.random(low.shape) + can_split).argmax(axis=1),
        )
        feature[nodes] = selected[1]
        threshold[nodes] = np.where(
            can_split[selected], rng.uniform(low[selected], high[selected]), np.inf
        )
        split_counts[2 * nodes] = split_counts[2 * nodes + 1] = (
            split_counts[nodes] + can_split[selected]
        )
        node = 2 * node + (
            sample[np.arange(len(sample)), feature[node]] > threshold[node]
        )

    path_lengths = split_counts[2**max_depth :] + _average_path(
        np.bincount(node - 2**max_depth, minlength=2**max_depth)
    )
    normalized_lengths = (
        path_lengths / _average_path(len(sample)) if len(sample) > 1 else np.ones(1)
    )
    return {"feature": feature, "cut": threshold, "relative_path": normalized_lengths}
