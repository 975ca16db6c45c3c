"""Jobs that allocate system demand to per-location stock levels and backtest that policy."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.models.system_demand import (
    SYSTEM_TREES,
    fit_system_model,
    forecast_weeks_ahead,
    predict_known_weeks,
)
from ticketloom.models.trees import TreeSettings
from ticketloom.operators.allocation import (
    BUDGET_PCT,
    SAFETY_FACTOR,
    SETTING,
    BacktestGrid,
    allocate,
    answer_par_requests,
    latest_shares,
    mark_stockouts,
    plan_par_levels,
    summarize_backtest,
    summarize_by_location,
    summarize_by_setting,
    trailing_mean,
    trailing_shares,
)
from ticketloom.operators.metrics import mape
from ticketloom.operators.requests import MAX_HORIZON_WEEKS, check_allocation_requests
from ticketloom.operators.splits import is_complete
from ticketloom.operators.weekly import (
    SYSTEM_FEATURES,
    TEST_WEEKS,
    TRAILING_WEEKS,
    WEEK,
    WeeklySales,
    extend_by_moving_average,
)
from ticketloom.plans.demand import load_system_model, create_trained_workspace
from ticketloom.plans.inputs import load_weekly_sales
from ticketloom.runtime import broadcast_if_small, materialize, run_concurrently
from ticketloom.sources.readers import read_table
from ticketloom.sources.workspace import Workspace

_AMOUNT_COLUMNS = ("predicted_system_sales", "predicted_sales", "par_level")


def naive_location_forecast(
    spark: SparkSession, data_dir: str, *, window: int = TRAILING_WEEKS
) -> DataFrame:
    """Forecast each location's weekly sales from its own trailing average (the naive baseline)."""
    panel = load_weekly_sales(spark, data_dir).panel()
    return panel.drop(*WEEK).withColumn("naive_forecast", trailing_mean(window))


def location_shares(
    spark: SparkSession, data_dir: str, *, window: int = TRAILING_WEEKS
) -> DataFrame:
    """Estimate each location's weekly share of system sales, using only prior weeks."""
    return trailing_shares(load_weekly_sales(spark, data_dir), window)


def current_shares(
    spark: SparkSession, data_dir: str, *, window: int = TRAILING_WEEKS
) -> DataFrame:
    """Return each location's latest share of sales, used to allocate future weeks."""
    return latest_shares(read_table(spark, data_dir, "location_weekly_sales"), window)


def allocate_forecast(
    spark: SparkSession, data_dir: str, *, forecast: DataFrame | None = None
) -> DataFrame:
    """Allocate a weekly system ``forecast`` (default: the four-week average) to locations."""
    weekly = load_weekly_sales(spark, data_dir)
    if forecast is None:
        forecast = _forecast_four_week_average(weekly)
    known_weeks = forecast.filter(F.col("week_index").between(0, weekly.n_weeks - 1))
    forecast = broadcast_if_small(known_weeks, known_weeks.count())
    return allocate(trailing_shares(weekly), forecast).select(
        "location_id",
        "week_index",
        "share",
        "predicted_system_sales",
        "location_forecast",
    )


def equal_budget_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stock-outs per location and week for both stocking policies at an equal budget."""
    weekly = load_weekly_sales(spark, data_dir)
    return mark_stockouts(weekly, _forecast_four_week_average(weekly)).select(
        "location_id",
        "week_index",
        "weekly_sale_amount",
        "naive_par",
        "ml_par",
        "naive_stock_out",
        "ml_stock_out",
    )


def location_stockout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stock-out frequency and unmet demand per location for each policy."""
    return summarize_by_location(equal_budget_stockouts(spark, data_dir))


def allocation_backtest_baseline(
    spark: SparkSession, data_dir: str, *, test_weeks: int = TEST_WEEKS
) -> DataFrame:
    """Backtest top-down allocation using a four-week average instead of a trained model."""
    weekly = load_weekly_sales(spark, data_dir)
    return _run_backtest(
        weekly,
        _forecast_four_week_average(weekly),
        BacktestGrid(test_weeks=(test_weeks,)),
    )


def allocation_backtest(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    test_weeks: int = TEST_WEEKS,
    naive_window: int = TRAILING_WEEKS,
    share_window: int = TRAILING_WEEKS,
    budget_pct: float = BUDGET_PCT,
    settings: TreeSettings = SYSTEM_TREES,
) -> DataFrame:
    """Measure the stock-out reduction from model-based top-down allocation at an equal budget.

    The model is fitted once on the weeks before the holdout, then predicts from actual lag values.
    The result is also logged and written as the JSON report ``allocation_backtest``.
    """
    workspace = workspace or Workspace(spark)
    grid = BacktestGrid((test_weeks,), (naive_window,), (budget_pct,), share_window)
    weekly = load_weekly_sales(spark, data_dir)
    model = fit_system_model(weekly, test_weeks, settings)
    result = materialize(
        _run_backtest(weekly, materialize(predict_known_weeks(weekly, model)), grid)
    )
    workspace.write_report("allocation_backtest", result.first().asDict())
    workspace.record_run("allocation_backtest", asdict(grid) | asdict(settings), result)
    return result


def allocation_backtest_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    test_weeks: Sequence[int] = (26, 52),
    window_weeks: Sequence[int] = (4, 13, 26),
    budget_pct: Sequence[int] = (100, 110, 120),
) -> DataFrame:
    """Compare both policies over a grid of holdout lengths, averaging windows and budgets."""
    grid = BacktestGrid(test_weeks, window_weeks, budget_pct)
    weekly = load_weekly_sales(spark, data_dir)
    stockout_flags = mark_stockouts(weekly, _forecast_four_week_average(weekly), grid)
    return summarize_by_setting(stockout_flags, grid).select(
        *SETTING,
        "n_location_weeks",
        "naive_stock_outs",
        "ml_stock_outs",
        "total_budget",
        "naive_stock_out_rate",
        "ml_stock_out_rate",
    )


def par_levels_baseline(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    weeks: int = MAX_HORIZON_WEEKS,
    safety_factor: float = SAFETY_FACTOR,
) -> DataFrame:
    """Set par levels for every active location over the next ``weeks``, without a trained model."""
    sales = read_table(spark, data_dir, "location_weekly_sales")
    weekly, shares = run_concurrently(
        spark, lambda: WeeklySales.of(sales), lambda: latest_shares(sales)
    )
    levels = plan_par_levels(
        shares, extend_by_moving_average(weekly, weeks), safety_factor
    )
    result = levels.select("location_id", "step", *WEEK, "share", *_AMOUNT_COLUMNS)
    return (workspace or Workspace(spark)).store("baseline_par_levels", result)


def validate_allocation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to allocation requests and list each request's constraint violations."""
    return check_allocation_requests(read_table(spark, data_dir, "allocation_requests"))


def par_levels(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    safety_factor: float = SAFETY_FACTOR,
) -> DataFrame:
    """Compute par levels for each allocation request's top locations, using the saved model.

    Rejected requests are quarantined, and the forecast for every week up to a request's horizon
    is written to the table ``requested_system_forecasts``.
    """
    weekly = load_weekly_sales(spark, data_dir)
    workspace = workspace or create_trained_workspace(weekly)
    forecast, shares, requests = run_concurrently(
        spark,
        lambda: forecast_with_saved_model(weekly, workspace),
        lambda: latest_shares(weekly.sales),
        lambda: materialize(validate_allocation_requests(spark, data_dir)),
    )
    reason = F.when(~F.col("is_valid"), F.concat(F.lit("invalid "), "violations"))
    reason = reason.when(F.lit(forecast.isEmpty()), "no_model")
    rejected_requests = requests.withColumn("reason", reason).filter(reason.isNotNull())

    valid_requests = requests.filter("is_valid")
    request_steps = valid_requests.select(
        "request_id", F.expr("explode(sequence(1, horizon_weeks)) AS step")
    )
    request_forecasts = request_steps.join(
        broadcast_if_small(forecast, MAX_HORIZON_WEEKS), "step"
    )
    levels = compute_rounded_par_levels(requests, shares, forecast, safety_factor)
    stored_levels, _, _ = run_concurrently(
        spark,
        lambda: workspace.store("par_levels", levels),
        lambda: workspace.store("requested_system_forecasts", request_forecasts),
        lambda: workspace.quarantine("allocation_requests").replace(rejected_requests),
    )
    return stored_levels


def forecast_with_saved_model(weekly: WeeklySales, workspace: Workspace) -> DataFrame:
    """Return the saved model's forecast up to the maximum horizon, or no rows without a model."""
    forecast = forecast_weeks_ahead(
        weekly, load_system_model(workspace), MAX_HORIZON_WEEKS
    )
    return materialize(forecast.select("step", *WEEK, "predicted_system_sales"))


def compute_rounded_par_levels(
    requests: DataFrame, shares: DataFrame, forecast: DataFrame, safety_factor: float
) -> DataFrame:
    """Return rounded par levels for the ``requests`` that passed validation."""
    return answer_par_requests(
        requests.filter("is_valid"), shares, forecast, safety_factor
    ).select(
        "request_id",
        "par_rank",
        "location_id",
        "horizon_weeks",
        *WEEK,
        F.bround("share", 6).alias("share"),
        *(F.bround(name, 2).alias(name) for name in _AMOUNT_COLUMNS),
    )


def _forecast_four_week_average(weekly: WeeklySales) -> DataFrame:
    return weekly.features().withColumns(
        {
            "predicted_system_sales": F.col("sales_roll_4"),
            "is_complete": is_complete(SYSTEM_FEATURES),
        }
    )


def _run_backtest(
    weekly: WeeklySales, forecast: DataFrame, grid: BacktestGrid
) -> DataFrame:
    (test_weeks,) = grid.test_weeks
    holdout = forecast.filter(weekly.in_last(test_weeks) & F.col("is_complete"))
    system_mape = holdout.agg(mape("system_sales", "predicted_system_sales")).scalar()
    return summarize_backtest(
        mark_stockouts(weekly, forecast, grid), test_weeks, system_mape
    )
