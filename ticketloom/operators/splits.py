"""Chronological train/test splits of each game's draws."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.numeric import as_indicator
from ticketloom.operators.draw_features import (
    DRAW_FEATURES,
    DRAW_LAGS,
    finalize_features,
    with_causal_features,
)
from ticketloom.operators.draws import DrawHistory
from ticketloom.operators.ordered import OrderedGroups

HOLDOUT_DAYS = 90
N_FOLDS = 5
FOLD_HORIZON = 30
FOLD_KEYS = ("game_name", "fold")


def is_complete(features: Sequence[str]) -> Column:
    """Return whether all ``features`` are non-null, as required for training and scoring."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in features))


def cut_expanding_folds(
    history: DrawHistory, n_folds: int = N_FOLDS, horizon: int = FOLD_HORIZON
) -> DataFrame:
    """Return one row per fold and draw, with ``fold``, ``draw_number`` and ``split``.

    Each game's history is divided into ``n_folds + 1`` equal segments. Fold i trains on the first i
    segments and tests on the next ``horizon`` draws. Games with too few draws produce no rows.
    """
    return _folds(history.series(with_settings=False), n_folds, horizon)


def build_fold_features(
    history: DrawHistory, n_folds: int = N_FOLDS, horizon: int = FOLD_HORIZON
) -> DataFrame:
    """Return the rows of ``cut_expanding_folds`` with leakage-free features and ``is_complete``."""
    series = with_causal_features(history.series())
    return _finalize_features_per_split(
        _folds(series, n_folds, horizon), FOLD_KEYS, series.is_split
    )


def build_holdout_features(history: DrawHistory, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Build leakage-free features with ``is_complete`` and ``split``.

    Each game's last ``days`` are held out as the test set.
    """
    is_training = F.datediff("last_date", "draw_date") >= days
    series = (
        with_causal_features(history.series())
        .with_totals({"last_date": (F.max, F.col("draw_date"))})
        .with_totals(
            {"n_train": (F.sum, as_indicator(is_training))},
            running={"draw_number": F.lit(1)},
        )
    )
    return _finalize_features_per_split(
        _with_split(series.rows), ["game_name"], series.is_split
    )


def _folds(series: OrderedGroups, n_folds: int, horizon: int) -> DataFrame:
    if n_folds < 1 or horizon < 1:
        raise ValueError("n_folds and horizon must be at least 1")
    numbered = series.with_totals(
        {"n_draws": (F.sum, F.lit(1))}, running={"draw_number": F.lit(1)}
    )
    return _with_split(
        numbered.rows.filter(F.col("n_draws") > n_folds)
        .withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_folds))))
        .withColumn("n_train", F.expr(f"fold * (n_draws div {n_folds + 1})"))
        .filter(F.col("draw_number") <= F.col("n_train") + horizon)
    )


def _with_split(df: DataFrame) -> DataFrame:
    is_training = F.col("draw_number") <= F.col("n_train")
    return df.withColumn("split", F.when(is_training, "train").otherwise("test"))


def _finalize_features_per_split(
    df: DataFrame, keys: Sequence[str], split_groups: bool
) -> DataFrame:
    """Compute the large-jackpot percentile per split, so test jackpots cannot leak into training.

    The test split also uses the last training draws needed for its lag features.
    """
    split_labels = F.array(
        F.when(F.col("split") == "train", "train"),
        F.when(F.col("draw_number") > F.col("n_train") - DRAW_LAGS.reach, "test"),
    )
    exploded = df.withColumn("side", F.explode(split_labels)).filter(
        F.col("side").isNotNull()
    )
    return (
        finalize_features(exploded, [*keys, "side"], split_groups)
        .filter(F.col("side") == F.col("split"))
        .select(
            *keys,
            "sheet_row",
            "draw_date",
            "draw_number",
            "n_train",
            "split",
            is_complete(DRAW_FEATURES).alias("is_complete"),
            "draw_sales",
            *DRAW_FEATURES,
        )
    )
