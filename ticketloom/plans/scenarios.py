"""Jobs that forecast what-if scenarios: a game's daily sales under an assumed jackpot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.models.boosting import predict_boosted, predict_recursively
from ticketloom.operators.draw_features import DRAW_FEATURES, DRAW_LAGS
from ticketloom.operators.requests import check_forecast_requests
from ticketloom.operators.scenarios import build_scenario_features, recent_draws
from ticketloom.operators.skew import lookup
from ticketloom.operators.splits import build_holdout_features
from ticketloom.plans.forecasting import load_latest_game_models, publish_game_models
from ticketloom.plans.inputs import load_draws
from ticketloom.runtime import materialize, run_concurrently
from ticketloom.sources.readers import read_table
from ticketloom.sources.workspace import Workspace

_GAME_KEY = ["game_name"]


def validate_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to forecast requests and flag invalid ones with a rejection reason."""
    requests = read_table(spark, data_dir, "forecast_requests")
    settings = read_table(spark, data_dir, "game_settings")
    return check_forecast_requests(requests, settings).drop("violations")


def scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build future feature rows for each valid request whose game has draws."""
    requests = validate_forecast_requests(spark, data_dir)
    recent_history = materialize(recent_draws(load_draws(spark, data_dir)))
    features = build_scenario_features(requests.filter("status = 'ok'"), recent_history)
    return features.select("request_id", "forecast_date", "game_name", *DRAW_FEATURES)


def scenario_forecast(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Forecast each request with its game's saved model. Lag features treat future sales as 0."""
    workspace, features, models, _ = _prepare_scenario_inputs(
        spark, data_dir, workspace
    )
    return workspace.store("scenario_forecasts", predict_scenarios(features, models))


def predict_scenarios(features: DataFrame, models: DataFrame) -> DataFrame:
    """Predict sales for each request and day, rounded to two decimal places."""
    predictions = predict_boosted(
        features,
        models,
        _GAME_KEY,
        DRAW_FEATURES,
        "predicted_sales",
        shard_by="request_id",
    )
    return predictions.select(
        "request_id",
        "forecast_date",
        "game_name",
        "horizon_days",
        "jackpot_amount",
        F.bround("predicted_sales", 2).alias("predicted_sales"),
    )


def scenario_forecast_recursive(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Forecast each request recursively, feeding each prediction into the next day's lags."""
    workspace, features, models, recent_history = _prepare_scenario_inputs(
        spark, data_dir, workspace
    )
    initial_states = models.join(
        recent_history.select(*_GAME_KEY, F.col("recent.draw_sales").alias("recent")),
        _GAME_KEY,
    )
    predictions = predict_recursively(
        features,
        initial_states,
        _GAME_KEY,
        DRAW_FEATURES,
        DRAW_LAGS,
        "predicted_sales",
        path="request_id",
    )
    forecasts = predictions.select(
        "request_id",
        "step",
        "forecast_date",
        "game_name",
        "sales_lag_1",
        "sales_roll_3",
        "predicted_sales",
    )
    return workspace.store("recursive_scenario_forecasts", forecasts)


def with_readiness_status(
    requests: DataFrame, models: DataFrame, recent_history: DataFrame
) -> DataFrame:
    """Change ``status`` from 'ok' to 'no_model' or 'no_draws' if the game has no model or draws."""
    readiness = models.select(*_GAME_KEY).join(recent_history, _GAME_KEY, "left")
    readiness = readiness.selectExpr(
        *_GAME_KEY, "if(recent IS NULL, 'no_draws', 'ok') AS readiness"
    )
    status = F.expr("if(status = 'ok', coalesce(readiness, 'no_model'), status)")
    checked_requests = lookup(
        requests, readiness, _GAME_KEY, ["request_id"]
    ).withColumn("status", status)
    return materialize(checked_requests.select(*requests.columns))


def _prepare_scenario_inputs(
    spark: SparkSession, data_dir: str, workspace: Workspace | None
) -> tuple[Workspace, DataFrame, DataFrame, DataFrame]:
    """Quarantine rejected requests and return the workspace, features, models and recent draws."""
    history = load_draws(spark, data_dir)
    if workspace is None:
        workspace = Workspace(spark)
        publish_game_models(materialize(build_holdout_features(history)), workspace)
    models = load_latest_game_models(workspace.models)
    recent_history = materialize(recent_draws(history))
    requests = with_readiness_status(
        validate_forecast_requests(spark, data_dir), models, recent_history
    )
    features, _ = run_concurrently(
        spark,
        lambda: materialize(
            build_scenario_features(requests.filter("status = 'ok'"), recent_history)
        ),
        lambda: workspace.quarantine("forecast_requests").replace(
            requests.filter("status != 'ok'")
        ),
    )
    return workspace, features, models, recent_history
