"""Explain isolation scores by feature ablation, replacing one feature at a time with its median."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.arrays import as_list_column, stack_vectors
from ticketloom.functions.numeric import finite_or_null, null_to_zero
from ticketloom.models.detectors import with_batch_scores
from ticketloom.models.isolation import IsolationDetector
from ticketloom.operators.ordered import OrderedGroups, Percentile
from ticketloom.runtime import create_local_dataframe, materialize

_EXPLANATION_SCHEMA = (
    "feature string, feature_value double, typical_value double, isolation_score double, "
    "is_flagged boolean, score_drop double, reason_rank int"
)


def explain_scores(
    profiles: DataFrame, id_column: str, detector: IsolationDetector | None
) -> DataFrame:
    """Return one row per profile and feature, ranked by ``score_drop``; empty without a detector.

    The drop is the decrease in score when only that feature is replaced with its median over all
    ``profiles``. Drops are compared at nine decimals, with ties broken by feature name. A profile's
    variants are scored and ranked within its own row, so only the medians need a shuffle.
    """
    spark = profiles.sparkSession
    features = detector.scaling.features if detector else ()
    imputed_columns = (
        null_to_zero(finite_or_null(name)).cast("double").alias(name)
        for name in features
    )
    imputed_df = materialize(profiles.select(id_column, *imputed_columns))
    if detector is None or imputed_df.isEmpty():
        return create_local_dataframe(
            spark, [], f"{id_column} string, {_EXPLANATION_SCHEMA}"
        )

    medians = exact_medians(imputed_df, features)
    scored_df = materialize(
        imputed_df.withColumn("scores", _feature_ablation_scores(detector, medians))
    )
    baseline_score = F.col("scores")[0]
    score_drops = [
        baseline_score - F.col("scores")[i] for i in range(1, len(features) + 1)
    ]
    reasons = (
        F.struct(
            (-F.round(score_drop, 9)).alias("order"),
            F.lit(name).alias("feature"),
            F.col(name).alias("feature_value"),
            F.lit(median).alias("typical_value"),
            score_drop.alias("score_drop"),
        )
        for name, median, score_drop in zip(features, medians, score_drops)
    )
    flagged_df = with_batch_scores(scored_df, baseline_score, detector.threshold)
    return flagged_df.select("*", F.posexplode(F.sort_array(F.array(*reasons)))).select(
        id_column,
        "col.feature",
        "col.feature_value",
        "col.typical_value",
        baseline_score.alias("isolation_score"),
        "is_flagged",
        "col.score_drop",
        (F.col("pos") + 1).alias("reason_rank"),
    )


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> list[float]:
    """Return the interpolated median of each column. The columns must not contain nulls."""
    values_df = rows.select(F.posexplode(F.array(*columns)).alias("column", "value"))
    counts_df = materialize(values_df.groupBy("column", "value").count())
    frequency = F.col("count")
    cumulative_counts = OrderedGroups.of(counts_df, ["column"], ["value"]).with_totals(
        {"total": (F.sum, frequency)}, running={"reached": frequency}
    )
    median = Percentile(
        0.5, F.col("value"), F.col("reached"), F.col("total")
    ).of_group()
    return [
        row[-1]
        for row in sorted(
            cumulative_counts.rows.groupBy("column", "total").agg(median).collect()
        )
    ]


def _feature_ablation_scores(
    detector: IsolationDetector, medians: Sequence[float]
) -> Column:
    """Return the baseline score, followed by the score with each feature set to its median."""
    forest = detector.forest
    median_vector = detector.scaling.scaled(np.array(medians))

    @F.arrow_udf("array<double>")
    def compute_path_lengths(vectors: pa.Array) -> pa.Array:
        matrix = stack_vectors(vectors)
        ablation_masks = np.eye(len(medians) + 1, len(medians), k=-1, dtype=bool)
        path_lengths = [
            forest.predict(np.where(mask, median_vector, matrix))
            for mask in ablation_masks
        ]
        return as_list_column(np.column_stack(path_lengths))

    return F.transform(
        compute_path_lengths(detector.scaling.vector()),
        lambda length: F.pow(2.0, -length),
    )
