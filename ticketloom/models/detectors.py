"""Five unsupervised anomaly detectors.

Each detector returns one row per population member with detector-specific metrics, an
``anomaly_score`` scaled from 0 to 1 within the batch, and ``is_flagged``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.models.dbscan import NOISE, Density, DensitySettings
from ticketloom.models.isolation import ForestSettings, fit_isolation
from ticketloom.models.one_class import OneClassSettings, support_values
from ticketloom.models.robust import RobustSettings, robust_distances
from ticketloom.operators.metrics import FLAG_THRESHOLD
from ticketloom.operators.neighbours import N_NEIGHBOURS, nearest_peers
from ticketloom.operators.scaling import Population
from ticketloom.operators.skew import lookup
from ticketloom.runtime import create_local_dataframe, materialize

Detector = Callable[[Population], DataFrame]

# The DBSCAN score weights the noise flag and the mean distance to the nearest non-noise points.
NOISE_WEIGHT = 0.7
DISTANCE_WEIGHT = 0.3
DENSE_NEIGHBOURS = 5


def with_batch_scores(
    rows: DataFrame, raw_score: Column, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Add ``anomaly_score`` (``raw_score`` min-max scaled over the batch) and ``is_flagged``."""
    return _with_score_and_flag(rows, _min_max_scale(rows, raw_score), threshold)


def isolation_forest(
    population: Population, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Score each member by how few random splits are needed to isolate it."""
    _, scored_df = fit_isolation(population, settings)
    return with_batch_scores(scored_df, F.col("isolation_score"), settings.threshold)


def local_outlier_factor(population: Population, k: int = N_NEIGHBOURS) -> DataFrame:
    """Score each member by local density relative to its neighbours (Breunig et al., 2000)."""
    id_column = population.id_column
    pairs_df = materialize(nearest_peers(population, k))

    def join_on_neighbour(values_df: DataFrame) -> DataFrame:
        lookup_df = values_df.withColumnRenamed(id_column, "neighbour_id")
        return lookup(
            pairs_df, lookup_df, ["neighbour_id"], [id_column], "inner", population.size
        )

    kth_neighbour_df = pairs_df.filter(
        F.col("neighbour_rank") == min(k, population.size - 1)
    )
    reachability_distance = F.greatest("distance", "k_distance")
    density_df = materialize(
        join_on_neighbour(
            kth_neighbour_df.select(id_column, F.col("distance").alias("k_distance"))
        )
        .groupBy(id_column)
        .agg((1 / (F.avg(reachability_distance) + 1e-10)).alias("density"))
    )
    neighbour_density_df = (
        join_on_neighbour(density_df)
        .groupBy(id_column)
        .agg(F.avg("density").alias("around"))
    )
    factors_df = neighbour_density_df.join(density_df, id_column).withColumn(
        "outlier_factor", F.col("around") / F.col("density")
    )
    return with_batch_scores(materialize(factors_df), F.col("outlier_factor"))


def one_class_svm(
    population: Population, settings: OneClassSettings = OneClassSettings()
) -> DataFrame:
    """Score each member by how far it lies outside the learned decision boundary."""
    return with_batch_scores(
        support_values(population, settings), -F.col("support_value")
    )


def elliptic_envelope(
    population: Population, settings: RobustSettings = RobustSettings()
) -> DataFrame:
    """Score each member by its squared Mahalanobis distance under a robust covariance estimate."""
    distances_df = robust_distances(population.members, settings)
    renamed_df = distances_df.withColumnRenamed("id", population.id_column)
    return with_batch_scores(renamed_df, F.col("squared_distance"))


def dbscan_outlier(
    population: Population, settings: DensitySettings = DensitySettings()
) -> DataFrame:
    """Score each member by ``is_noise`` and its ``mean_distance`` to the nearest non-noise points.

    Points within the radius of a core point are never noise, so one radius search finds both the
    core points and their nearest non-noise neighbours. Only the rest need an unbounded search.
    """
    labelled_df = _label_density_noise(population, settings)
    is_noise = F.col("is_noise")
    if not all(labelled_df.agg(F.count_if(is_noise), F.count_if(~is_noise)).first()):
        distances_df = labelled_df.select(
            "id", is_noise, F.lit(None).cast("double").alias("mean_distance")
        )
        return _with_score_and_flag(
            population.to_members(distances_df), is_noise.cast("double")
        )

    unresolved_df = labelled_df.filter("mean_distance IS NULL")
    non_noise_points = population.index.among(labelled_df.filter(~is_noise))
    neighbours_df = population.index.nearest(
        DENSE_NEIGHBOURS, of=unresolved_df, targets=non_noise_points
    )
    resolved_df = unresolved_df.join(neighbours_df, "id").select(
        "id", is_noise, _mean_distance()
    )
    distances_df = materialize(
        labelled_df.filter("mean_distance IS NOT NULL").union(resolved_df)
    )
    scaled_distance = _min_max_scale(distances_df, F.col("mean_distance"))
    score = NOISE_WEIGHT * is_noise.cast("double") + DISTANCE_WEIGHT * scaled_distance
    return _with_score_and_flag(population.to_members(distances_df), score)


def _label_density_noise(
    population: Population, settings: DensitySettings
) -> DataFrame:
    """Return ``id``, ``is_noise`` and ``mean_distance`` (null if unknown) per distinct point."""
    if population.size == 0:
        schema = "id string, is_noise boolean, mean_distance double"
        return create_local_dataframe(population.profiles.sparkSession, [], schema)
    if settings.metric != "euclidean":
        clusters_df = Density.measure(population.distinct, settings).clusters()
        is_noise = f"dbscan_cluster = {NOISE} AS is_noise"
        return materialize(
            clusters_df.selectExpr("id", is_noise, "double(NULL) AS mean_distance")
        )

    k = max(settings.min_points, DENSE_NEIGHBOURS)
    n_listed = F.expr(
        "aggregate(nearest, 0L, (so_far, entry) -> so_far + entry.copies)"
    )
    n_neighbours = F.when(F.col("is_full"), k).otherwise(n_listed)
    is_core = n_neighbours >= settings.min_points
    # Non-core points have few enough neighbours that their lists are never truncated.
    neighbours_df = materialize(
        population.index.nearest(k, DENSE_NEIGHBOURS, within=settings.radius).select(
            "id",
            is_core.alias("is_core"),
            F.when(n_neighbours >= k, _mean_distance()).alias("mean_distance"),
            F.when(~is_core, F.col("nearest.id")).alias("neighbours"),
        )
    )
    edges_df = neighbours_df.selectExpr("id AS border", "explode(neighbours) AS id")
    border_df = (
        edges_df.join(neighbours_df.filter("is_core"), "id", "left_semi")
        .select("border")
        .distinct()
    )
    labelled_df = neighbours_df.join(border_df, F.col("id") == F.col("border"), "left")
    is_noise = "NOT is_core AND border IS NULL AS is_noise"
    return materialize(labelled_df.selectExpr("id", is_noise, "mean_distance"))


def _mean_distance() -> Column:
    """Return the mean distance to the ``DENSE_NEIGHBOURS`` nearest points, counting duplicates."""
    repeat_expr = (
        f"array_repeat(entry.distance, int(least(entry.copies, {DENSE_NEIGHBOURS})))"
    )
    distances = F.expr(f"flatten(transform(nearest, entry -> {repeat_expr}))")
    nearest = F.slice(distances, 1, DENSE_NEIGHBOURS)
    return F.try_divide(
        F.aggregate(nearest, F.lit(0.0), lambda acc, x: acc + x), F.size(nearest)
    )


DETECTORS: dict[str, Detector] = {
    "isolation_forest": isolation_forest,
    "local_outlier_factor": local_outlier_factor,
    "one_class_svm": one_class_svm,
    "elliptic_envelope": elliptic_envelope,
    "dbscan_outlier": dbscan_outlier,
}


def _min_max_scale(rows: DataFrame, value: Column) -> Column:
    low, high = (bound or 0.0 for bound in rows.agg(F.min(value), F.max(value)).first())
    return (value - low) / (high - low + 1e-9)


def _with_score_and_flag(
    rows: DataFrame, score: Column, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    return rows.withColumns({"anomaly_score": score, "is_flagged": score >= threshold})
