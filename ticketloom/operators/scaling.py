"""Standardized profiles: the shared input of clustering models and anomaly detectors."""

import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.operators.neighbour_index import NeighbourIndex
from ticketloom.operators.points import Points
from ticketloom.operators.skew import salted_join
from ticketloom.runtime import materialize

# Scaled values and relative ranges within these tolerances of 0 are treated as rounding error.
_ZERO_TOLERANCE = 1e-9
_RANGE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Scaling:
    """Means and population standard deviations fitted on one batch and reusable on later ones.

    Null features are treated as 0. Constant features use a scale of 1.
    """

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    n_rows: int

    @classmethod
    def fit(cls, profiles: DataFrame, features: Sequence[str]) -> "Scaling":
        """Compute the mean and standard deviation of ``features`` in a single aggregation."""
        imputed_exprs = [_finite_or_zero(name) for name in features]
        stats_exprs = (
            f"array(avg({x}), stddev_pop({x}), min({x}), max({x}))"
            for x in imputed_exprs
        )
        n_rows, *feature_stats = profiles.selectExpr("count(*)", *stats_exprs).first()
        if n_rows == 0:
            return cls.identity(features)
        mean, stddev, minimum, maximum = np.array(feature_stats).T
        is_constant = (maximum - minimum <= _RANGE_TOLERANCE * np.abs(mean)) | (
            stddev == 0
        )
        means = np.where(is_constant, minimum, mean)
        stddevs = np.where(is_constant, 1, stddev)
        return cls(
            tuple(features), tuple(means.tolist()), tuple(stddevs.tolist()), n_rows
        )

    @classmethod
    def identity(cls, features: Sequence[str]) -> "Scaling":
        """Return an unfitted scaling with mean 0 and standard deviation 1."""
        return cls(tuple(features), (0.0,) * len(features), (1.0,) * len(features), 0)

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> "Scaling":
        """Deserialize a scaling from the output of ``to_arrays``."""
        fields = (
            tuple(arrays[name].tolist()) for name in ("features", "means", "deviations")
        )
        return cls(*fields, int(arrays["n_rows"]))

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Serialize the scaling to NumPy arrays for the model store."""
        return {name: np.array(value) for name, value in vars(self).items()}

    def apply(self, profiles: DataFrame) -> DataFrame:
        """Replace each feature with its scaled value."""
        return profiles.withColumns(
            dict(zip(self.features, map(F.expr, self._expressions())))
        )

    def vector(self) -> Column:
        """Return the scaled features as a single array column."""
        return F.expr(f"array({', '.join(self._expressions())})")

    def scaled(self, values: np.ndarray) -> np.ndarray:
        """Scale a small NumPy array of finite feature values, matching ``vector`` exactly."""
        z_scores = (values - self.means) / self.deviations
        return np.where(np.abs(z_scores) <= _ZERO_TOLERANCE, 0.0, z_scores)

    def _expressions(self) -> list[str]:
        z_scores = (
            f"({_finite_or_zero(name)} - double('{mean!r}')) / double('{stddev!r}')"
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        )
        return [f"if(abs({z}) <= {_ZERO_TOLERANCE}D, 0D, {z})" for z in z_scores]


class Population:
    """Materialized profiles and the scaling fitted on them.

    Concurrent models can share a population; its points and index are built only once.
    """

    def __init__(
        self, profiles: DataFrame, id_column: str, features: Sequence[str]
    ) -> None:
        """Materialize ``profiles``, which must have a unique string id, and fit their scaling."""
        self.profiles = materialize(profiles)
        self.id_column = id_column
        self.scaling = Scaling.fit(self.profiles, features)
        self.size = self.scaling.n_rows
        self._lock = threading.Lock()
        self._index_lock = threading.Lock()
        self._copies_lock = threading.Lock()
        self._distinct: Points | None = None
        self._copies: DataFrame | None = None
        self._index: NeighbourIndex | None = None

    @property
    def members(self) -> Points:
        """One point per profile."""
        columns = [
            F.col(self.id_column).alias("id"),
            self.scaling.vector().alias("vector"),
        ]
        return Points(self.profiles.select(*columns), self.size)

    @property
    def distinct(self) -> Points:
        """Points deduplicated by vector, each with its smallest id and row count (``copies``).

        Distance searches run on these points, so duplicate profiles add no search cost.
        """
        with self._lock:
            if self._distinct is None:
                by_vector = self.members.rows.groupBy("vector")
                distinct_df = materialize(
                    by_vector.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                )
                self._distinct = Points(distinct_df, distinct_df.count())
        return self._distinct

    @property
    def copies(self) -> DataFrame:
        """Mapping from each ``member`` with a duplicated vector to its distinct point's ``id``."""
        with self._copies_lock:
            if self._copies is None:
                duplicated_points = self.distinct.rows.filter("copies > 1").select(
                    "id", "vector"
                )
                members = self.members.rows.withColumnRenamed("id", "member")
                matched = salted_join(
                    members, duplicated_points, ["vector"], ["member"], "inner"
                )
                self._copies = materialize(matched.select("id", "member"))
        return self._copies

    @property
    def index(self) -> NeighbourIndex:
        """Nearest-neighbour index over the distinct points. Requires at least one point."""
        with self._index_lock:
            if self._index is None:
                self._index = NeighbourIndex.build(self.distinct)
        return self._index

    def to_members(self, results: DataFrame) -> DataFrame:
        """Expand results keyed by a distinct point's ``id`` to all members with that vector.

        Rows such as neighbour lists are wide, so results are never broadcast, whatever their count.
        """
        if self.distinct.size == self.size:
            return results.withColumnRenamed("id", self.id_column)
        results = materialize(results)
        duplicates = self.copies.filter("member IS DISTINCT FROM id")
        duplicate_results = salted_join(
            duplicates, results, ["id"], ["member"], "inner"
        ).drop("id")
        distinct_results = results.withColumnRenamed("id", "member")
        return duplicate_results.unionByName(distinct_results).withColumnRenamed(
            "member", self.id_column
        )


def _finite_or_zero(feature: str) -> str:
    return f"if(abs({feature}) < double('inf'), double({feature}), 0D)"
