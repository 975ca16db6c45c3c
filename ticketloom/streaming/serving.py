"""A single streaming query that validates and serves forecast, scoring and allocation requests."""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.operators.allocation import SAFETY_FACTOR, latest_shares
from ticketloom.operators.requests import (
    check_allocation_requests,
    check_forecast_requests,
    check_score_requests,
)
from ticketloom.operators.scenarios import build_scenario_features, recent_draws
from ticketloom.operators.splits import build_holdout_features
from ticketloom.plans import anomalies, scenarios, stocking
from ticketloom.plans.demand import publish_system_model
from ticketloom.plans.forecasting import load_latest_game_models, publish_game_models
from ticketloom.plans.inputs import load_draws, load_weekly_sales
from ticketloom.runtime import materialize, run_concurrently
from ticketloom.sources.readers import read_table, stream_table
from ticketloom.sources.workspace import Workspace
from ticketloom.streaming.runner import deduplicate_stream, run_stream

logger = logging.getLogger(__name__)

# Takes requests of one kind. Returns the requests with ``status`` and ``violations`` added, the
# responses, and the name of the response column to sum.
RequestHandler = Callable[[DataFrame], tuple[DataFrame, DataFrame, str]]


def stream_serve_requests(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Serve or reject each request of the three kinds exactly once and return the outcomes.

    The latest models are loaded at startup and never retrained. Responses are written to
    ``served_forecast``, ``served_score`` and ``served_allocation``, and outcomes to
    ``request_outcomes``. All four tables can be read while the stream is running.
    """
    workspace = workspace or _train_serving_models(spark, data_dir)
    handler_factories = {
        "forecast": _build_forecast_handler,
        "score": _build_score_handler,
        "allocation": _build_allocation_handler,
    }
    handlers = run_concurrently(
        spark,
        *(
            partial(factory, workspace, data_dir)
            for factory in handler_factories.values()
        ),
    )
    outcomes_table = workspace.table("request_outcomes")

    def serve_requests(
        kind: str, handler: RequestHandler, requests_df: DataFrame, token: str
    ) -> DataFrame:
        validated_df, responses_df, value_col = handler(
            requests_df.filter(F.col("kind") == kind)
        )
        responses_df = materialize(responses_df)
        workspace.table(f"served_{kind}").append(responses_df, token)
        totals_df = responses_df.groupBy("request_id").agg(
            F.count("*").alias("n_answers"),
            F.round(F.sum(value_col), 4).alias("answer_total"),
        )
        statuses_df = validated_df.select(
            F.lit(kind).alias("kind"), "request_id", "status", "violations"
        )
        outcomes_df = statuses_df.join(totals_df, "request_id", "left").fillna(
            0, "n_answers"
        )
        return outcomes_df.select(*statuses_df.columns, "n_answers", "answer_total")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests_df = materialize(batch_df)
        token = f"batch {batch_id}"
        tasks = (
            partial(serve_requests, *route, requests_df, token)
            for route in zip(handler_factories, handlers)
        )
        outcomes_table.append(
            reduce(DataFrame.unionByName, run_concurrently(spark, *tasks)), token
        )

    request_streams = (
        stream_table(spark, data_dir, f"{kind}_requests").withColumn(
            "kind", F.lit(kind)
        )
        for kind in handler_factories
    )
    all_requests_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), request_streams
    )
    run_stream(
        deduplicate_stream(all_requests_df, ["kind", "request_id"]),
        workspace,
        "requests",
        process_batch,
    )
    return outcomes_table.read()


def _train_serving_models(spark: SparkSession, data_dir: str) -> Workspace:
    """Train the models concurrently so that one job's short stages don't leave cores idle."""
    workspace = Workspace(spark)

    def publish_forecasters() -> None:
        holdout_df = build_holdout_features(load_draws(spark, data_dir))
        publish_game_models(materialize(holdout_df), workspace)

    claims_df = read_table(spark, data_dir, "retailer_claims")
    run_concurrently(
        spark,
        lambda: publish_system_model(load_weekly_sales(spark, data_dir), workspace),
        publish_forecasters,
        lambda: anomalies.publish_detector(claims_df, workspace),
    )
    return workspace


def _build_forecast_handler(workspace: Workspace, data_dir: str) -> RequestHandler:
    history = load_draws(workspace.spark, data_dir)
    models_df = materialize(load_latest_game_models(workspace.models))
    recent_draws_df = materialize(recent_draws(history))
    if models_df.isEmpty():
        logger.warning("no draw forecaster has been published")

    def handle_requests(requests_df: DataFrame) -> tuple[DataFrame, DataFrame, str]:
        validated_df = check_forecast_requests(requests_df, history.settings)
        validated_df = scenarios.with_readiness_status(
            validated_df, models_df, recent_draws_df
        )
        features_df = materialize(
            build_scenario_features(
                validated_df.filter("status = 'ok'"), recent_draws_df
            )
        )
        statuses_df = validated_df.replace(
            {"ok": "answered", "no_draws": "no_model"}, subset="status"
        )
        return (
            statuses_df,
            scenarios.predict_scenarios(features_df, models_df),
            "predicted_sales",
        )

    return handle_requests


def _build_score_handler(workspace: Workspace, data_dir: str) -> RequestHandler:
    detector = anomalies.load_latest_detector(workspace)

    def handle_requests(requests_df: DataFrame) -> tuple[DataFrame, DataFrame, str]:
        validated_df = check_score_requests(requests_df).withColumn(
            "status", _request_status(detector is not None)
        )
        return (
            validated_df,
            anomalies.answer_score_requests(validated_df, detector),
            "anomaly_score",
        )

    return handle_requests


def _build_allocation_handler(workspace: Workspace, data_dir: str) -> RequestHandler:
    weekly = load_weekly_sales(workspace.spark, data_dir)
    forecast_df = stocking.forecast_with_saved_model(weekly, workspace)
    shares_df = latest_shares(weekly.sales)
    status = _request_status(has_model=not forecast_df.isEmpty())

    def handle_requests(requests_df: DataFrame) -> tuple[DataFrame, DataFrame, str]:
        validated_df = check_allocation_requests(requests_df).withColumn(
            "status", status
        )
        par_levels_df = stocking.compute_rounded_par_levels(
            validated_df, shares_df, forecast_df, SAFETY_FACTOR
        )
        return validated_df, par_levels_df, "par_level"

    return handle_requests


def _request_status(has_model: bool) -> Column:
    return F.when(F.col("is_valid"), "answered" if has_model else "no_model").otherwise(
        "invalid"
    )
