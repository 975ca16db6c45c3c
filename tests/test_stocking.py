"""Tests for weekly demand, location shares, par levels and the equal-budget backtest."""

import json
from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    column,
    write_input_file,
    sort_rows,
    make_input_df,
    get_query_plan,
)
from ticketloom.operators.weekly import (
    WeeklySales,
    extend_by_moving_average,
    in_latest_weeks,
)
from ticketloom.plans import demand, stocking
from ticketloom.sources.readers import read_table


def make_weekly_rows(location_id, amounts):
    """Build one row per week from the start of 2021, skipping weeks whose amount is None."""
    return [
        {
            "location_id": location_id,
            "fiscal_year": 2021 + week // 52,
            "fiscal_week": week % 52 + 1,
            "weekly_sale_amount": amount,
        }
        for week, amount in enumerate(amounts)
        if amount is not None
    ]


def make_seasonal_panel(n_weeks=150):
    rng = np.random.default_rng(0)
    seasonality = 1 + 0.6 * np.sin(2 * np.pi * np.arange(n_weeks) / 13)
    base_sales = {"a": 1000, "b": 3000, "c": 500}
    amounts = {
        name: base * seasonality * rng.normal(1, 0.01, n_weeks)
        for name, base in base_sales.items()
    }
    return [
        row
        for name in base_sales
        for row in make_weekly_rows(name, amounts[name].round(2))
    ]


@pytest.fixture
def sparse(spark):
    rows = make_weekly_rows("a", [10, 20, 30, 40]) + make_weekly_rows(
        "b", [30, None, 10, 20]
    )
    return make_input_df(spark, "location_weekly_sales", rows)


@pytest.fixture(scope="module")
def results(sample):
    return sample.prepare(
        demand.train_system_forecast,
        demand.system_forecast_ahead,
        demand.system_forecast_walk_forward,
        stocking.allocation_backtest,
        stocking.par_levels,
    )


def test_moving_average_forecast_is_recursive(sparse):
    forecast_df = extend_by_moving_average(WeeklySales.of(sparse), horizon=3)
    assert column(forecast_df, "predicted_system_sales", "step") == [40, 40, 45]
    assert extend_by_moving_average(
        WeeklySales.of(sparse.filter("fiscal_week > 1")), 3
    ).isEmpty()


def test_latest_weeks_filter_is_pushed_down(spark, tmp_path):
    data_dir = write_input_file(
        tmp_path, "location_weekly_sales", make_weekly_rows("a", [1] * 110)
    )
    recent_df = in_latest_weeks(
        read_table(spark, data_dir, "location_weekly_sales"), 13
    )
    assert (
        recent_df.count() == 13
        and "GreaterThan(fiscal_year,2022)" in get_query_plan(recent_df)
    )


def test_holdout_report_matches_expected_values(spark, tmp_path):
    rows = (
        make_weekly_rows("a", [10, 20, 30])
        + make_weekly_rows("b", [5])
        + make_weekly_rows(None, [None, None, 1])
    )
    data_dir = write_input_file(tmp_path, "location_weekly_sales", rows)
    report_df = demand.week_holdout(spark, data_dir, test_weeks=1)
    assert sorted(report_df.collect()) == [
        ("test", 1, 2, 2, 1, 1, 31),
        ("train", 2, 0, 1, 3, 2, 35),
    ]


def test_stockout_report_and_sweep_match_expected_values(spark, tmp_path):
    # Only the fifth week has a forecast. Both policies split its budget of 220 evenly.
    rows = make_weekly_rows("a", [100] * 4 + [115]) + make_weekly_rows(
        "b", [100] * 4 + [85]
    )
    data_dir = write_input_file(tmp_path, "location_weekly_sales", rows)
    stocked_out, in_stock = sorted(
        stocking.location_stockout_report(spark, data_dir).collect()
    )
    assert stocked_out[1:] == pytest.approx((1, 1, 1, 115, 5, 5)) and in_stock[1:] == (
        1,
        0,
        0,
        85,
        0,
        0,
    )
    grid = {"test_weeks": [1], "window_weeks": [4], "budget_pct": [100, 120]}
    low_budget, high_budget = sorted(
        stocking.allocation_backtest_sweep(spark, data_dir, **grid).collect()
    )
    assert (low_budget[2:], high_budget[2:]) == (
        (100, 2, 1, 1, 200, 0.5, 0.5),
        (120, 2, 0, 0, 240, 0, 0),
    )


def test_rerun_overwrites_baseline_par_levels(spark, tmp_path, workspace):
    for par_level in (110, 220):
        data_dir = write_input_file(
            tmp_path, "location_weekly_sales", make_weekly_rows("a", [100] * 4)
        )
        stocking.par_levels_baseline(spark, data_dir, workspace, weeks=1)
        stored_df = workspace.table("baseline_par_levels").read()
        assert column(stored_df, "par_level") == pytest.approx([par_level])


def test_model_reduces_stockouts_on_seasonal_data(spark, tmp_path, workspace):
    data_dir = write_input_file(
        tmp_path, "location_weekly_sales", make_seasonal_panel()
    )
    result_df = stocking.allocation_backtest(
        spark, data_dir, workspace, test_weeks=26, share_window=4
    )
    summary = result_df.first().asDict()
    assert (summary["n_location_weeks"], summary["test_weeks"]) == (78, 26)
    assert summary["stock_out_reduction_pct"] > 90
    (report_path,) = Path(workspace.root, "reports", "allocation_backtest").glob(
        "*.json"
    )
    assert json.loads(report_path.read_text()) == summary
    assert json.loads(workspace.runs.read().first().results) == summary


def test_holdout_sales_do_not_leak_into_training(spark, tmp_path, workspace):
    for name, extra_rows in (
        ("plain", []),
        ("changed", make_weekly_rows("d", [None] * 98 + [1e6] * 52)),
    ):
        data_dir = write_input_file(
            tmp_path / name, "location_weekly_sales", make_seasonal_panel() + extra_rows
        )
        demand.train_system_forecast(spark, data_dir, workspace)
    first, second = workspace.models.versions().orderBy("version").collect()
    assert (first.version, second.version) == (1, 2) and first.payload == second.payload


def test_allocates_nothing_without_a_model(spark, tmp_path, workspace):
    write_input_file(
        tmp_path,
        "allocation_requests",
        [{"request_id": 1}, {"request_id": 2, "top_n": 0}],
    )
    data_dir = write_input_file(
        tmp_path, "location_weekly_sales", make_seasonal_panel(60)
    )
    report = demand.train_system_forecast(spark, data_dir, workspace).first()
    assert report == (180, 3, 8, 52, None, None, None, None)
    assert stocking.allocation_backtest(spark, data_dir).first() == (0, 52, *[None] * 7)
    assert stocking.par_levels(spark, data_dir, workspace).isEmpty()
    quarantined_df = workspace.quarantine("allocation_requests").read()
    assert column(quarantined_df, "reason", "request_id") == [
        "no_model",
        "invalid top_n",
    ]


def test_request_forecast_covers_every_week_in_horizon(spark, tmp_path, workspace):
    write_input_file(
        tmp_path,
        "allocation_requests",
        [{"request_id": 1, "horizon_weeks": 3, "top_n": 2}],
    )
    data_dir = write_input_file(
        tmp_path, "location_weekly_sales", make_seasonal_panel(154)
    )
    demand.train_system_forecast(spark, data_dir, workspace)
    levels = sort_rows(stocking.par_levels(spark, data_dir, workspace))
    assert list(levels.location_id) == ["b", "a"] and set(levels.fiscal_year) == {2024}
    forecast_df = workspace.table("requested_system_forecasts").read()
    assert column(forecast_df, "fiscal_week", "step") == [51, 52, 1]


def test_system_model_outperforms_four_week_average(results):
    baseline = results.sql("allocation_backtest_baseline").iloc[0]
    report = results[demand.train_system_forecast].iloc[0]
    assert report.train_mape < 0.04 and report.test_mape < baseline.system_mape / 2
    assert report.n_location_weeks == len(results.sql("location_panel"))

    backtest = results[stocking.allocation_backtest].iloc[0]
    assert (
        backtest.system_mape == report.test_mape
        and backtest.stock_out_reduction_pct > 30
    )
    invariant_cols = [
        "n_location_weeks",
        "total_budget",
        "naive_stock_out_rate",
        "naive_scale_factor",
    ]
    assert list(backtest[invariant_cols]) == pytest.approx(
        list(baseline[invariant_cols])
    )


def test_walk_forward_retrains_every_quarter(results):
    forecast = results[demand.system_forecast_walk_forward]
    assert (
        list(forecast.week_index - forecast.trained_through) == list(range(1, 14)) * 4
    )
    assert (
        forecast.predicted_system_sales / forecast.system_sales - 1
    ).abs().mean() < 0.06


def test_multi_step_forecast_uses_prior_predictions_as_features(results):
    forecast = results[demand.system_forecast_ahead]
    actual = results.sql("system_series").system_sales
    extended = np.append(actual[-4:], forecast.predicted_system_sales)
    np.testing.assert_allclose(forecast.sales_lag_1, extended[3:-1])
    np.testing.assert_allclose(
        forecast.sales_roll_4, np.convolve(extended[:-1], [0.25] * 4, "valid")
    )
    assert forecast.predicted_system_sales.between(
        actual.min() / 2, actual.max() * 2
    ).all()


def test_par_levels_scale_with_share_and_forecast(results):
    levels = results[stocking.par_levels]
    shares = results.sql("current_shares").dropna()
    shares = shares.sort_values("share", ascending=False, kind="stable")
    requests = results.sql("validate_allocation_requests").query("is_valid")
    assert list(levels.groupby("request_id").size()) == list(
        requests.top_n.clip(upper=len(shares))
    )
    ranked = shares.iloc[levels.par_rank - 1]
    assert list(levels.location_id) == list(ranked.location_id)
    forecast = results[demand.system_forecast_ahead].predicted_system_sales[
        levels.horizon_weeks - 1
    ]
    expected = 1.1 * ranked.share.to_numpy() * forecast.to_numpy()
    np.testing.assert_allclose(levels.par_level, expected, rtol=0, atol=0.00501)
