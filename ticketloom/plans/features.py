"""Jobs that build forecasting features from the draw history."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators.draw_features import (
    DRAW_FEATURES,
    DRAW_LAGS,
    build_draw_features,
    fit_jackpot_exponents,
    with_calendar_features,
    with_jackpot_features,
    with_large_jackpot_flag,
    with_sales_lags,
)
from ticketloom.operators.splits import (
    FOLD_HORIZON,
    HOLDOUT_DAYS,
    N_FOLDS,
    build_fold_features,
    build_holdout_features,
    cut_expanding_folds,
)
from ticketloom.plans.inputs import load_draws
from ticketloom.sources.workspace import Workspace

_DRAW_KEY_COLUMNS = ("game_name", "sheet_row", "draw_date")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add weekday, month, quarter, fiscal year and week features to each draw."""
    return with_calendar_features(
        load_draws(spark, data_dir).draws.select(*_DRAW_KEY_COLUMNS)
    )


def jackpot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-game jackpot power-transform, growth, prior-jackpot and draw-day features."""
    return with_jackpot_features(load_draws(spark, data_dir)).select(
        *_DRAW_KEY_COLUMNS,
        "jackpot_power",
        "jackpot_growth",
        "jackpot_growth_power",
        "prior_jackpot_power",
        "is_draw_day",
    )


def large_jackpot_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag draws whose jackpot is in the top decile for their game."""
    history = load_draws(spark, data_dir)
    jackpots = history.draws.select(*_DRAW_KEY_COLUMNS, "jackpot_amount")
    return with_large_jackpot_flag(jackpots, split=history.has_long_game())


def sales_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-game sales lag, rolling mean and trend features to each draw."""
    return with_sales_lags(load_draws(spark, data_dir)).select(
        *_DRAW_KEY_COLUMNS, *DRAW_LAGS.names
    )


def draw_features(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Build and store all 25 forecasting features, in model input order."""
    features = build_draw_features(load_draws(spark, data_dir))
    feature_table = features.select(*_DRAW_KEY_COLUMNS, "draw_sales", *DRAW_FEATURES)
    return (workspace or Workspace(spark)).store("draw_features", feature_table)


def holdout_features(
    spark: SparkSession, data_dir: str, *, days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Build training and test rows, holding out each game's last ``days`` days."""
    return build_holdout_features(load_draws(spark, data_dir), days).drop(
        "draw_number", "n_train"
    )


def expanding_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = N_FOLDS,
    horizon: int = FOLD_HORIZON
) -> DataFrame:
    """Split each game's history into expanding-window cross-validation folds."""
    return cut_expanding_folds(load_draws(spark, data_dir), folds, horizon).selectExpr(
        "game_name",
        "fold",
        "sheet_row",
        "draw_date",
        "int(draw_number) AS draw_number",
        "split",
    )


def fold_features(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = N_FOLDS,
    horizon: int = FOLD_HORIZON
) -> DataFrame:
    """Build training and test rows for each game and fold, without test data leakage."""
    features = build_fold_features(load_draws(spark, data_dir), folds, horizon)
    return features.drop("draw_number", "n_train")


def jackpot_exponent_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate each game's jackpot exponent for comparison with the configured value."""
    return fit_jackpot_exponents(load_draws(spark, data_dir))
