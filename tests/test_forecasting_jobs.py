"""Tests for holdout accuracy and cross-job consistency of the forecasting jobs on sample data."""

import numpy as np
import pandas as pd
import pytest

from tests.support import column, write_input_file, game, sort_rows, sheet
from ticketloom.models.trees import TreeSettings
from ticketloom.plans import forecasting as jobs
from ticketloom.plans.scenarios import scenario_forecast, scenario_forecast_recursive

DRAW_KEY_COLUMNS = ["game_name", "fold", "sheet_row"]

# Upper bound on each job's median error, as a fraction of the trailing-mean baseline's.
ERROR_LIMITS = {
    jobs.forecast_ridge: 0.5,
    jobs.forecast_boosted: 0.25,
    jobs.forecast_boosted_leafwise: 0.5,
    jobs.forecast_arimax: 0.5,
    jobs.forecast_seasonal: 0.5,
    jobs.forecast_hybrid: 0.5,
}


@pytest.fixture(scope="module")
def results(sample):
    return sample.prepare(
        jobs.forecast_comparison,
        jobs.forecast_leaderboard,
        *ERROR_LIMITS,
        jobs.forecast_errors,
        jobs.forecast_pooled,
        jobs.train_draw_forecast,
        jobs.model_registry_latest,
        scenario_forecast,
        scenario_forecast_recursive,
    )


def relative_errors(
    pdf: pd.DataFrame, prediction_col: str = "predicted_sales"
) -> pd.Series:
    positive_sales = pdf[pdf.draw_sales > 0]
    return (positive_sales[prediction_col] / positive_sales.draw_sales - 1).abs()


@pytest.mark.parametrize("job", ERROR_LIMITS, ids=lambda job: job.__name__)
def test_forecaster_beats_trailing_mean_baseline(results, job):
    baseline = (
        results.sql("forecast_trailing_mean")
        .set_index(DRAW_KEY_COLUMNS)
        .predicted_sales
    )
    forecasts = results[job].join(baseline.rename("baseline"), on=DRAW_KEY_COLUMNS)
    assert len(forecasts) > 500 and np.isfinite(forecasts.predicted_sales).all()
    error_limit = ERROR_LIMITS[job] * relative_errors(forecasts, "baseline").median()
    assert relative_errors(forecasts).median() < error_limit


@pytest.mark.parametrize("job", [jobs.forecast_ridge, jobs.forecast_boosted])
def test_feature_models_predict_only_folds_with_complete_training_rows(results, job):
    folds = results.sql("fold_features")
    trainable = folds.query("split == 'train' and is_complete")[
        DRAW_KEY_COLUMNS[:2]
    ].drop_duplicates()
    expected = folds.query("split == 'test'").merge(trainable)
    pd.testing.assert_frame_equal(
        results[job][DRAW_KEY_COLUMNS], expected[DRAW_KEY_COLUMNS]
    )
    assert list(results[job].predicted_sales == 0) == list(~expected.is_complete)


def test_composite_forecasts_match_their_components(results):
    seasonal = results[jobs.forecast_seasonal]
    hybrid = results[jobs.forecast_hybrid]
    product = seasonal.trend * (1 + seasonal.seasonal_effect + seasonal.jackpot_effect)
    np.testing.assert_allclose(seasonal.predicted_sales, product)
    np.testing.assert_array_equal(hybrid.base_sales, seasonal.predicted_sales)
    np.testing.assert_array_equal(
        hybrid.predicted_sales, hybrid.base_sales + hybrid.correction
    )


def test_fold_errors_report_rounded_mape(results):
    ridge = results[jobs.forecast_ridge]
    expected = (
        relative_errors(ridge)
        .groupby([ridge.game_name, ridge.fold])
        .agg(["size", "mean"])
    )
    actual = results[jobs.forecast_errors].query("model == 'ridge'")
    assert list(actual.n_scored) == list(expected["size"])
    np.testing.assert_allclose(actual.mape, expected["mean"].round(4))


@pytest.mark.parametrize("job", ERROR_LIMITS, ids=lambda job: job.__name__)
def test_comparison_matches_standalone_run(results, job):
    forecasts = results[job]
    comparison = results[jobs.forecast_comparison]
    fold_mape = (
        relative_errors(forecasts)
        .groupby([forecasts.game_name, forecasts.fold])
        .mean()
        .round(4)
    )
    actual = comparison[comparison.model == job.__name__.removeprefix("forecast_")]
    np.testing.assert_allclose(actual.cv_mape, fold_mape.groupby("game_name").mean())


def test_models_are_ranked_by_error(results):
    comparison = results[jobs.forecast_comparison]
    expected_ranks = comparison.groupby("game_name").cv_mape.rank(method="first")
    assert list(comparison.model_rank) == list(expected_ranks)
    leaderboard = results[jobs.forecast_leaderboard].set_index("model")
    np.testing.assert_allclose(
        leaderboard.mean_cv_mape, comparison.groupby("model").cv_mape.mean()
    )
    assert leaderboard.model_rank["boosted"] < leaderboard.model_rank["trailing_mean"]


def test_pooled_model_beats_rolling_mean_baseline(results):
    test_set = results.sql("holdout_features").query("split == 'test' and is_complete")
    pooled = results[jobs.forecast_pooled]
    assert len(pooled) == len(test_set)
    assert (
        relative_errors(pooled).median()
        < 0.5 * relative_errors(test_set, "sales_roll_7").median()
    )


def test_pooled_model_forecasts_game_without_training_data(spark, tmp_path):
    sales = np.random.default_rng(0).normal(1e6, 3e4, 200)
    write_input_file(tmp_path, "game_settings", [game("Heron"), game("Young")])
    rows = sheet("Heron", sales) + sheet("Young", sales[:20] / 1000)
    data_dir = write_input_file(tmp_path, "draw_sheet_rows", rows)
    pooled_df = jobs.forecast_pooled(spark, data_dir, settings=TreeSettings(trees=40))
    cold_start_predictions = column(
        pooled_df.where("game_name = 'Young'"), "predicted_sales"
    )
    assert cold_start_predictions == pytest.approx([1000] * 6, rel=0.1)


def test_training_report_covers_every_game(results):
    holdout = results.sql("holdout_features")
    report = results[jobs.train_draw_forecast].set_index("game_name")
    split_sizes = pd.crosstab(holdout.game_name, holdout.split)
    assert list(report.train_rows) == list(split_sizes.train)
    assert list(report.test_rows) == list(split_sizes.test)
    assert report.model_name["Grand Marmot"] == "forecast-grand-marmot"
    sales = (
        holdout.query("split == 'train' and is_complete")
        .groupby("game_name")
        .draw_sales
    )
    mean_abs_deviation = sales.agg(lambda values: (values - values.mean()).abs().mean())
    assert (report.train_mae.dropna() < mean_abs_deviation / 4).all()
    assert report.test_mape.median() < 0.08


def test_saved_ridge_models_reproduce_predictions(results):
    loaded = results[jobs.model_registry_latest]
    ridge = results[jobs.forecast_ridge]
    folds = ridge.groupby("game_name").fold
    is_last_fold = ridge.fold == folds.transform("max")
    np.testing.assert_array_equal(
        loaded.predicted_sales, ridge.predicted_sales[is_last_fold]
    )
    assert list(loaded.version) == list(folds.transform("nunique")[is_last_fold])


def test_recursive_scenarios_use_predictions_as_lag_features(results):
    direct = results[scenario_forecast]
    recursive = results[scenario_forecast_recursive]
    assert list(direct.groupby("request_id").transform("size")) == list(
        direct.horizon_days
    )
    is_first_step = recursive.step == 1
    first_day_sales = recursive.predicted_sales[is_first_step].round(2)
    np.testing.assert_allclose(first_day_sales, direct.predicted_sales[is_first_step])
    lagged = recursive.predicted_sales.shift()
    past_warmup = recursive.step > 3
    np.testing.assert_array_equal(
        recursive.sales_lag_1[~is_first_step], lagged[~is_first_step]
    )
    np.testing.assert_allclose(
        recursive.sales_roll_3[past_warmup], lagged.rolling(3).mean()[past_warmup]
    )


def test_requests_are_served_from_saved_models_or_quarantined(
    spark, tmp_path, workspace, caplog
):
    jackpots = np.random.default_rng(0).choice([100, 900], 200)
    write_input_file(tmp_path, "game_settings", [game("Heron"), game("Young")])
    rows = sheet("Heron", jackpots * 2, jackpots) + sheet("Young", [5])
    write_input_file(tmp_path, "draw_sheet_rows", rows)
    request_params = [("Heron", 100), ("Heron", 900), ("Heron", 900)]
    request_params += [("Young", 1), ("Stoat", 1), ("Heron", -1)]
    requests = [
        {
            "request_id": i,
            "game_name": name,
            "horizon_days": 1,
            "jackpot_amount": jackpot,
        }
        for i, (name, jackpot) in enumerate(request_params)
    ]
    data_dir = write_input_file(tmp_path, "forecast_requests", requests + requests[:1])

    fast_settings = TreeSettings(trees=40, learning_rate=0.3, column_fraction=1.0)
    jobs.train_draw_forecast(spark, data_dir, workspace, settings=fast_settings)
    assert "to train on: Young" in caplog.text
    low, high, high_repeat = sort_rows(
        scenario_forecast(spark, data_dir, workspace)
    ).predicted_sales
    assert (low, high) == pytest.approx((200, 1800), rel=0.02) and high == high_repeat
    rejected_df = workspace.quarantine("forecast_requests").read()
    assert column(rejected_df, "status", "request_id") == [
        "no_model",
        "unknown_game",
        "invalid",
    ]
    assert column(workspace.models.versions(), "version") == [1]
