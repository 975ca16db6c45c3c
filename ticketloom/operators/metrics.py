"""Evaluation metrics and model rankings for forecasting and anomaly detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.numeric import (
    MACHINE_EPSILON,
    as_column,
    as_indicator,
    null_to_false,
    ratio_or_zero,
)
from ticketloom.operators.ordered import OrderedGroups
from ticketloom.runtime import materialize

FLAG_THRESHOLD = 0.6


def mape(actual: str, predicted: Column | str) -> Column:
    """Return the MAPE aggregate as a fraction, to 4 decimals. Null predictions are skipped."""
    denominator = F.greatest(F.abs(actual), F.lit(MACHINE_EPSILON))
    return F.bround(F.avg(_absolute_error(actual, predicted) / denominator), 4)


def mae(actual: str, predicted: Column | str) -> Column:
    """Return the mean absolute error aggregate, to 2 decimals. Null predictions are skipped."""
    return F.bround(F.avg(_absolute_error(actual, predicted)), 2)


def errors_by_split(actual: str, predicted: str) -> list[Column]:
    """Return the ``train_mape``, ``test_mape``, ``train_mae`` and ``test_mae`` aggregates."""
    return [
        metric(actual, F.when(F.col("split") == split, F.col(predicted))).alias(
            f"{split}_{name}"
        )
        for name, metric in (("mape", mape), ("mae", mae))
        for split in ("train", "test")
    ]


def score_folds(predictions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute errors per game, model and fold, over draws with positive sales and no failure."""
    valid_predictions = predictions.filter("draw_sales > 0 AND failure IS NULL")
    return valid_predictions.groupBy("game_name", "model", "fold").agg(
        F.count("*").alias("n_scored"),
        mape("draw_sales", "predicted_sales").alias("mape"),
        mae("draw_sales", "predicted_sales").alias("mae"),
        F.max("fit_seconds").alias("fit_seconds"),
        *extra_aggs,
    )


def average_folds(fold_errors: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Average the fold errors per game and model, and compute any ``extra_aggs``."""
    return fold_errors.groupBy("game_name", "model").agg(
        F.count("*").cast("int").alias("n_folds"),
        _mean_of_rounded("mape", 4).alias("cv_mape"),
        _mean_of_rounded("mae", 2).alias("cv_mae"),
        F.avg("fit_seconds").alias("mean_fit_seconds"),
        *extra_aggs,
    )


def rank_within_games(fold_errors: DataFrame) -> DataFrame:
    """Rank the models within each game by mean cross-validation MAPE."""
    rank_window = Window.partitionBy("game_name").orderBy("cv_mape", "model")
    return average_folds(fold_errors).withColumn(
        "model_rank", F.row_number().over(rank_window)
    )


def rank_across_games(comparison: DataFrame) -> DataFrame:
    """Return one row per model, ranked by mean MAPE with all games weighted equally."""
    mean_errors = comparison.groupBy("model").agg(
        F.count("*").alias("n_games"), F.avg("cv_mape").alias("mean_cv_mape")
    )
    rank_window = Window.orderBy("mean_cv_mape", "model")
    return mean_errors.withColumn("model_rank", F.row_number().over(rank_window))


def evaluate_detectors(
    scores: DataFrame, labels: DataFrame, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Compute precision, recall, F1 and precision at K per ``model``.

    K is the number of true anomalies.
    """
    is_anomalous = null_to_false("is_anomalous")
    sort_order = [F.bround("anomaly_score", 9).desc(), "location_id"]
    labelled_scores = scores.select("model", "location_id", "anomaly_score").join(
        labels, "location_id", "left"
    )
    ranked = OrderedGroups.of(
        materialize(labelled_scores), ["model"], sort_order
    ).with_totals(
        {"k": (F.sum, as_indicator(is_anomalous))}, running={"rank": F.lit(1)}
    )
    is_flagged = F.col("anomaly_score") >= threshold
    hits_at_k = F.count_if(is_anomalous & (F.col("rank") <= F.col("k")))
    counts = ranked.rows.groupBy("model").agg(
        F.bround(F.try_divide(hits_at_k, F.count_if(is_anomalous)), 4).alias(
            "precision_at_k"
        ),
        F.count_if(is_flagged).alias("n_flagged"),
        F.count_if(is_flagged & is_anomalous).alias("n_hits"),
        F.count_if(is_anomalous).alias("n_true_anomalies"),
        F.count("*").alias("n_retailers"),
    )
    return counts.select(
        "model",
        *_hit_rates(),
        "precision_at_k",
        "n_flagged",
        "n_true_anomalies",
        "n_retailers",
    )


def rank_detectors(metrics: DataFrame) -> DataFrame:
    """Rank the per-model output of ``evaluate_detectors`` by precision at K."""
    rank_window = Window.orderBy(F.desc_nulls_last("precision_at_k"), "model")
    return metrics.withColumn("model_rank", F.row_number().over(rank_window))


def sweep_thresholds(
    labelled_scores: DataFrame, percentages: Sequence[int]
) -> DataFrame:
    """Compute counts, precision, recall and F1 at each threshold in a single aggregation."""
    count_structs_sql = ", ".join(f"""struct(
            {percent:d} AS threshold_pct,
            count_if(anomaly_score >= {percent:d}D / 100) AS n_flagged,
            count_if(anomaly_score >= {percent:d}D / 100 AND is_anomalous) AS n_hits,
            count_if(is_anomalous) AS n_true_anomalies
        )""" for percent in percentages)
    counts = labelled_scores.selectExpr(f"array({count_structs_sql}) AS counts").select(
        F.inline("counts")
    )
    return counts.select("*", *_hit_rates())


def _absolute_error(actual: str, predicted: Column | str) -> Column:
    return F.abs(F.col(actual) - as_column(predicted))


def _mean_of_rounded(column: str, decimals: int) -> Column:
    """Average values as scaled whole numbers, so the sum is exact and equal means tie exactly."""
    return F.avg(F.rint(F.col(column) * 10**decimals)) / 10**decimals


def _hit_rates() -> list[Column]:
    true_positives = F.col("n_hits")
    n_flagged = F.col("n_flagged")
    n_anomalies = F.col("n_true_anomalies")
    return [
        F.bround(ratio_or_zero(true_positives, n_flagged), 4).alias("precision"),
        F.bround(ratio_or_zero(true_positives, n_anomalies), 4).alias("recall"),
        F.bround(ratio_or_zero(2 * true_positives, n_flagged + n_anomalies), 4).alias(
            "f1"
        ),
    ]
