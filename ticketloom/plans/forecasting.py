"""Jobs that cross-validate, compare, train and publish draw forecasters."""

import json
from collections.abc import Mapping
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.models import forecasters
from ticketloom.models.boosting import fit_boosted, predict_boosted
from ticketloom.models.forecasters import (
    DEPTHWISE_TREES,
    FORECAST_COLUMNS,
    LEAFWISE_TREES,
    TRAILING_DRAWS,
    Forecaster,
    answered,
)
from ticketloom.models.pooled import forecast_with_pooled_model
from ticketloom.models.ridge import RIDGE_COLUMNS
from ticketloom.models.seasonal import SeasonalSettings
from ticketloom.models.trees import TreeSettings
from ticketloom.operators.draw_features import DRAW_FEATURES
from ticketloom.operators.metrics import (
    errors_by_split,
    rank_across_games,
    rank_within_games,
    score_folds,
)
from ticketloom.operators.splits import (
    FOLD_HORIZON,
    FOLD_KEYS,
    HOLDOUT_DAYS,
    N_FOLDS,
    build_holdout_features,
    cut_expanding_folds,
)
from ticketloom.plans.inputs import load_draws, load_folds, warn_about_games
from ticketloom.runtime import (
    ModelAttempt,
    run_model_attempts,
    materialize,
    run_concurrently,
)
from ticketloom.sources.model_store import (
    GAME_MODEL_PREFIX,
    ModelStore,
    game_model_name,
)
from ticketloom.sources.workspace import Workspace

DEFAULT_TREE_SETTINGS = TreeSettings()


def forecast_trailing_mean(
    spark: SparkSession, data_dir: str, *, draws: int = TRAILING_DRAWS
) -> DataFrame:
    """Forecast a baseline per game and fold: the mean of the last ``draws`` training draws."""
    folds = cut_expanding_folds(load_draws(spark, data_dir))
    return answered(forecasters.trailing_mean(folds, draws))


def forecast_ridge(
    spark: SparkSession, data_dir: str, *, penalty: float = 1.0
) -> DataFrame:
    """Forecast every game and fold with a ridge regression on the 25 features."""
    return answered(forecasters.ridge(load_folds(spark, data_dir), penalty))


def forecast_boosted(
    spark: SparkSession, data_dir: str, *, settings: TreeSettings = DEPTHWISE_TREES
) -> DataFrame:
    """Forecast every game and fold with gradient-boosted trees on the 25 features."""
    return answered(forecasters.boosted(load_folds(spark, data_dir), settings))


def forecast_boosted_leafwise(
    spark: SparkSession, data_dir: str, *, settings: TreeSettings = LEAFWISE_TREES
) -> DataFrame:
    """Forecast every game and fold with gradient-boosted trees grown leaf-wise."""
    return forecast_boosted(spark, data_dir, settings=settings)


def forecast_arimax(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Forecast every game and fold with multi-step ARIMAX, using the jackpot as a regressor."""
    forecasts = forecasters.arimax(load_folds(spark, data_dir))
    return record_skipped_folds("arimax", forecasts, workspace or Workspace(spark))


def forecast_seasonal(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    settings: SeasonalSettings = SeasonalSettings(),
) -> DataFrame:
    """Forecast every game and fold from a piecewise trend, two seasonalities and the jackpot."""
    seasonal_fn = partial(forecasters.seasonal_values, settings=settings)
    forecasts = forecasters.seasonal(load_folds(spark, data_dir), seasonal_fn)
    return record_skipped_folds("seasonal", forecasts, workspace or Workspace(spark))


def forecast_hybrid(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    settings: SeasonalSettings = SeasonalSettings(),
    corrector: TreeSettings = DEPTHWISE_TREES,
) -> DataFrame:
    """Forecast every game and fold with the seasonal model plus tree-based residual correction."""
    seasonal_fn = partial(forecasters.seasonal_values, settings=settings)
    forecasts = forecasters.hybrid(load_folds(spark, data_dir), seasonal_fn, corrector)
    return record_skipped_folds("hybrid", forecasts, workspace or Workspace(spark))


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the trailing-mean and ridge forecasts per game and fold."""
    folds = load_folds(spark, data_dir)
    baseline = _label_forecasts("trailing_mean", forecasters.trailing_mean(folds))
    forecasts = baseline.unionByName(
        _label_forecasts("ridge", forecasters.ridge(folds))
    )
    return score_folds(forecasts).drop("fit_seconds")


def forecast_comparison(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    game: str | None = None,
    models: Mapping[str, Forecaster] | None = None,
) -> DataFrame:
    """Cross-validate the forecasters on the same folds and rank them, for all games or one.

    Skipped and failed folds are written to ``skipped_folds``, and fit times to the run log.
    """
    workspace = workspace or Workspace(spark)
    folds = load_folds(spark, data_dir, game)
    if models is None:
        cached_seasonal_fn = forecasters.computed_once(forecasters.seasonal_values)
        models = forecasters.standard_forecasters(cached_seasonal_fn)
    attempts = run_model_attempts(
        spark, models, lambda name: models[name].forecast(folds)
    )
    forecasts = reduce(
        DataFrame.unionByName,
        (_resolve_forecast_attempt(attempt, folds) for attempt in attempts),
    )
    one_step_models = [
        name for name, forecaster in models.items() if forecaster.is_one_step
    ]
    ranked = rank_within_games(score_folds(forecasts))
    comparison, _ = run_concurrently(
        spark,
        lambda: materialize(
            ranked.withColumn("is_one_step", F.col("model").isin(one_step_models))
        ),
        lambda: workspace.store("skipped_folds", forecasters.skipped_folds(forecasts)),
    )
    parameters = {"folds": N_FOLDS, "horizon": FOLD_HORIZON, "game": game}
    workspace.record_run("forecast_comparison", parameters, comparison)
    return comparison.drop("mean_fit_seconds")


def forecast_leaderboard(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    game: str | None = None,
) -> DataFrame:
    """Select the champion forecaster by mean cross-validation error across games."""
    return rank_across_games(forecast_comparison(spark, data_dir, workspace, game=game))


def forecast_pooled(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Forecast every game's holdout with one pooled model, to cover games with little history."""
    holdout = materialize(build_holdout_features(load_draws(spark, data_dir)))
    return forecast_with_pooled_model(holdout, settings).select(
        "game_name", "sheet_row", "draw_date", "draw_sales", "predicted_sales"
    )


def train_draw_forecast(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    days: int = HOLDOUT_DAYS,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Train, publish and evaluate each game's sales model, and return one report row per game."""
    workspace = workspace or Workspace(spark)
    holdout = materialize(build_holdout_features(load_draws(spark, data_dir), days))
    report = build_training_report(
        holdout, publish_game_models(holdout, workspace, settings)
    )
    workspace.record_run(
        "forecasting", {"holdout_days": days, **asdict(settings)}, report
    )
    return report


def fit_game_models(
    holdout: DataFrame, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Fit a publishable model for each game with at least one complete training row."""
    train_rows = holdout.filter("split = 'train' AND is_complete")
    fitted = fit_boosted(
        train_rows,
        ["game_name"],
        ["draw_number"],
        DRAW_FEATURES,
        "draw_sales",
        settings,
    )
    models = _with_model_metadata(fitted.filter(F.col("payload").isNotNull()))
    return models.withColumn("settings", F.lit(json.dumps(asdict(settings))))


def publish_game_models(
    holdout: DataFrame,
    workspace: Workspace,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Fit, publish and return the per-game models."""
    models = materialize(fit_game_models(holdout, settings))
    workspace.models.publish(models, step="forecasting")
    return models


def build_training_report(holdout: DataFrame, models: DataFrame) -> DataFrame:
    """Report row counts, training dates and errors per game. Warn about games without a model."""
    predictions = predict_boosted(
        holdout,
        models,
        ["game_name"],
        DRAW_FEATURES,
        "predicted_sales",
        shard_by="draw_number",
    )
    training_date = F.when(F.col("split") == "train", F.col("draw_date"))
    report = materialize(
        predictions.groupBy(
            "game_name", game_model_name("game_name").alias("model_name")
        ).agg(
            F.count(training_date).alias("train_rows"),
            F.count_if(training_date.isNull()).alias("test_rows"),
            F.min(training_date).alias("train_start"),
            F.max(training_date).alias("train_end"),
            *errors_by_split("draw_sales", "predicted_sales"),
        )
    )
    warn_about_games(
        report.filter("train_mae IS NULL"), "games with too little history to train on"
    )
    return report


def load_latest_game_models(store: ModelStore) -> DataFrame:
    """Return the latest published model for each ``game_name``."""
    latest = store.latest(F.col("model_name").startswith(GAME_MODEL_PREFIX))
    return latest.withColumnRenamed("series", "game_name")


def model_registry_latest(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish each fold's ridge model as a new version, then predict with the latest versions.

    The models use a separate store so that they never replace the serving models.
    """
    workspace = workspace or Workspace(spark)
    store = ModelStore(spark, f"{workspace.root}/ridge_models", workspace.run_id)
    folds = load_folds(spark, data_dir)
    fitted = forecasters.ridge_models(folds).filter(F.col("failure").isNull())
    model_json = F.to_json(
        F.struct("fold", "means", "deviations", "coefficients", "intercept")
    )
    models = _with_model_metadata(
        fitted.withColumn("payload", model_json.cast("binary"))
    )
    store.publish(models, step="ridge", order="fold")

    model = F.from_json(F.col("payload").cast("string"), f"fold int, {RIDGE_COLUMNS}")
    latest_models = (
        load_latest_game_models(store).withColumn("model", model).select("*", "model.*")
    )
    return (
        folds.filter(F.col("split") == "test")
        .join(latest_models, list(FOLD_KEYS))
        .withColumn("predicted_sales", forecasters.ridge_sales())
        .select(
            "game_name",
            "model_name",
            "version",
            "fold",
            "sheet_row",
            "draw_date",
            "predicted_sales",
        )
    )


def record_skipped_folds(
    name: str, forecasts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Store the skipped and unconverged folds, and return the rows that have a forecast."""
    forecasts = materialize(forecasts)
    workspace.store(
        f"skipped_folds_{name}",
        forecasters.skipped_folds(_label_forecasts(name, forecasts)),
    )
    if "has_converged" in forecasts.columns:
        unconverged_folds = (
            forecasts.filter("NOT has_converged").select(*FOLD_KEYS).distinct()
        )
        workspace.store(f"unconverged_folds_{name}", unconverged_folds)
    return answered(forecasts)


def _with_model_metadata(models: DataFrame) -> DataFrame:
    return models.withColumns(
        {
            "model_name": game_model_name("game_name"),
            "series": F.col("game_name"),
            "features": F.lit(list(DRAW_FEATURES)),
        }
    )


def _label_forecasts(name: str, forecasts: DataFrame) -> DataFrame:
    return forecasts.select(
        F.lit(name).alias("model"), *FORECAST_COLUMNS, "fit_seconds", "failure"
    )


def _resolve_forecast_attempt(attempt: ModelAttempt, folds: DataFrame) -> DataFrame:
    """Return an attempt's labeled forecasts. If the attempt failed, mark all folds as failed."""
    if attempt.failure is None:
        return _label_forecasts(attempt.name, attempt.rows)
    null_columns = dict.fromkeys(
        ["predicted_sales", "fit_seconds"], F.lit(None).cast("double")
    )
    failed_folds = folds.withColumns(
        {**null_columns, "failure": F.lit(attempt.failure)}
    )
    return _label_forecasts(attempt.name, failed_folds.filter(F.col("split") == "test"))
