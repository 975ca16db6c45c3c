"""Jobs for system-wide weekly sales, aggregated across all locations."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.models.system_demand import (
    SYSTEM_TREES,
    fit_system_model,
    forecast_weeks_ahead,
    predict_known_weeks,
    walk_forward,
)
from ticketloom.models.trees import TreeSettings
from ticketloom.operators.metrics import errors_by_split
from ticketloom.operators.requests import MAX_HORIZON_WEEKS
from ticketloom.operators.weekly import (
    SYSTEM_FEATURES,
    TEST_WEEKS,
    WEEK,
    WeeklySales,
    number_weeks,
    panel_counts,
    summarize_holdout,
    total_by_week,
    with_system_features,
)
from ticketloom.plans.inputs import load_weekly_sales
from ticketloom.runtime import materialize, run_concurrently
from ticketloom.sources.model_store import SYSTEM_MODEL
from ticketloom.sources.readers import read_table
from ticketloom.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def system_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all locations into one weekly sales series with a sequential week index."""
    return number_weeks(
        total_by_week(read_table(spark, data_dir, "location_weekly_sales"))
    )


def system_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 12 cyclical, lag and rolling features of the system-wide series."""
    return with_system_features(system_series(spark, data_dir))


def week_holdout(
    spark: SparkSession, data_dir: str, *, test_weeks: int = TEST_WEEKS
) -> DataFrame:
    """Summarize the train/test split that holds out the last ``test_weeks`` weeks."""
    return summarize_holdout(load_weekly_sales(spark, data_dir), test_weeks)


def train_system_forecast(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    test_weeks: int = TEST_WEEKS,
    settings: TreeSettings = SYSTEM_TREES,
) -> DataFrame:
    """Train, publish and evaluate the total weekly sales model, and return a one-row report."""
    workspace = workspace or Workspace(spark)
    weekly = load_weekly_sales(spark, data_dir)
    model, panel_stats = run_concurrently(
        spark,
        lambda: _publish(fit_system_model(weekly, test_weeks, settings), workspace),
        lambda: weekly.panel().agg(*panel_counts()).first(),
    )
    predictions = predict_known_weeks(weekly, model).withColumns(
        {
            "split": weekly.split(test_weeks),
            "scored": F.when(F.col("is_complete"), F.col("predicted_system_sales")),
        }
    )
    report = materialize(
        predictions.agg(
            *(
                F.lit(count).cast("long").alias(name)
                for name, count in panel_stats.asDict().items()
            ),
            F.count_if(F.col("split") == "train").cast("int").alias("train_weeks"),
            F.count_if(F.col("split") == "test").cast("int").alias("test_weeks"),
            *errors_by_split("system_sales", "scored"),
        )
    )
    workspace.record_run(
        "location", {"test_weeks": test_weeks, **asdict(settings)}, report
    )
    return report


def system_forecast_ahead(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    weeks: int = MAX_HORIZON_WEEKS,
) -> DataFrame:
    """Forecast total sales for the next ``weeks`` weeks with the saved model."""
    weekly = load_weekly_sales(spark, data_dir)
    model = load_system_model(workspace or create_trained_workspace(weekly))
    return forecast_weeks_ahead(weekly, model, weeks).select(
        "step",
        "week_index",
        *WEEK,
        "sales_lag_1",
        "sales_roll_4",
        "predicted_system_sales",
    )


def system_forecast_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of the weekly forecaster with quarterly retraining."""
    return walk_forward(load_weekly_sales(spark, data_dir)).select(
        "week_index", *WEEK, "trained_through", "system_sales", "predicted_system_sales"
    )


def create_trained_workspace(
    weekly: WeeklySales, test_weeks: int = TEST_WEEKS
) -> Workspace:
    """Create a workspace with a published system model trained on ``weekly``."""
    workspace = Workspace(weekly.series.sparkSession)
    publish_system_model(weekly, workspace, test_weeks)
    return workspace


def publish_system_model(
    weekly: WeeklySales, workspace: Workspace, test_weeks: int = TEST_WEEKS
) -> None:
    """Fit a system model on ``weekly`` and publish it without evaluation."""
    _publish(fit_system_model(weekly, test_weeks), workspace)


def load_system_model(workspace: Workspace) -> DataFrame:
    """Return the latest system model as one row. If none exists, warn and return no rows."""
    versions = workspace.models.versions().filter(F.col("model_name") == SYSTEM_MODEL)
    if versions.isEmpty():
        logger.warning("model %s has not been published", SYSTEM_MODEL)
    return versions.orderBy(F.desc("version")).limit(1)


def _publish(model: DataFrame, workspace: Workspace) -> DataFrame:
    metadata = {
        "model_name": F.lit(SYSTEM_MODEL),
        "features": F.lit(list(SYSTEM_FEATURES)),
    }
    workspace.models.publish(model.withColumns(metadata), step=SYSTEM_MODEL)
    return model
