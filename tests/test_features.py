"""Tests for draw features and splits, using series small enough to verify by hand."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    column,
    day,
    game,
    sort_rows,
    make_input_df,
    get_query_plan,
    sheet,
)
from ticketloom.operators.draw_features import (
    DRAW_FEATURES,
    build_draw_features,
    fit_jackpot_exponents,
)
from ticketloom.operators.draws import DrawHistory
from ticketloom.operators.requests import (
    check_allocation_requests,
    check_forecast_requests,
    check_score_requests,
)
from ticketloom.operators.scenarios import build_scenario_features, recent_draws
from ticketloom.operators.splits import (
    build_fold_features,
    build_holdout_features,
    cut_expanding_folds,
)
from ticketloom.plans.features import fold_features
from ticketloom.sources.schemas import RETAILER_FEATURES

NAN = float("nan")


def make_draw_history(spark, rows, *games):
    settings_df = make_input_df(spark, "game_settings", games or [game()])
    return DrawHistory.from_sheets(
        make_input_df(spark, "draw_sheet_rows", rows), settings_df
    )


def test_jackpot_and_lag_features(spark):
    game_settings = game(
        jackpot_exponent=0.5, use_prior_jackpot=True, draw_days=[0, None, 2]
    )
    rows = sheet("Heron", [10, 20, 30, 40], [4, 16, None, 9])[::-1]
    actual = sort_rows(
        build_draw_features(make_draw_history(spark, rows, game_settings))
    )
    expected = {
        "jackpot_power": [2, 4, NAN, 3],
        "jackpot_growth": [0, 12, 0, 0],
        "prior_jackpot_power": [0, 2, 4, 0],
        "large_threshold": [14.6] * 4,
        "is_large_jackpot": [0, 1, 0, 0],
        "is_draw_day": [1, 0, 1, 0],
        "sales_lag_2": [NAN, NAN, 10, 20],
        "sales_roll_3": [NAN, NAN, NAN, 20],
    }
    for name, values in expected.items():
        np.testing.assert_allclose(actual[name], values, err_msg=name)


def test_negative_jackpots_become_zero_and_overflows_become_null(spark):
    rows = sheet("Heron", [1, 1], [-5, 1e200])
    features_df = build_draw_features(
        make_draw_history(spark, rows, game(jackpot_exponent=2.0))
    )
    assert column(features_df, "jackpot_power", "sheet_row") == [0, None]


def test_fold_sizes(spark):
    rows = sheet("Heron", range(100)) + sheet("Stoat", range(5))
    folds_df = cut_expanding_folds(
        make_draw_history(spark, rows, game("Heron"), game("Stoat"))
    )
    sizes_df = folds_df.groupBy("game_name", "split", "fold").count()
    assert column(sizes_df, "count", "split", "fold") == [
        30,
        30,
        30,
        30,
        20,
        16,
        32,
        48,
        64,
        80,
    ]


@pytest.mark.parametrize(
    ("build", "n_train"), [(build_holdout_features, 30), (build_fold_features, 50)]
)
def test_held_out_amounts_do_not_leak_into_training_rows(spark, build, n_train):
    def build_training_rows(held_out_amount: float) -> pd.DataFrame:
        amounts = [*range(100, 100 + n_train), *[held_out_amount] * (60 - n_train)]
        features_df = build(
            make_draw_history(spark, sheet("Heron", amounts, amounts, every=3))
        )
        return sort_rows(features_df.where("split = 'train'"))

    baseline = build_training_rows(1)
    assert baseline.draw_number.max() == n_train
    pd.testing.assert_frame_equal(baseline, build_training_rows(1e9))


def test_all_fold_features_share_one_shuffle(spark, small_dir):
    assert (
        get_query_plan(fold_features(spark, small_dir)).count("hashpartitioning") == 1
    )


def test_fit_recovers_known_jackpot_exponent(spark):
    jackpots = [10, 20, 50, 0]
    rows = sheet("Heron", [3 * j**1.5 for j in jackpots], jackpots) + sheet(
        "Flat", [5, 6]
    )
    fits_df = fit_jackpot_exponents(
        make_draw_history(spark, rows, game("Heron"), game("Flat"), game("None"))
    )
    flat_fit, heron_fit, empty_fit = fits_df.orderBy("game_name").collect()
    assert heron_fit[1:] == pytest.approx((3, 1.5, np.log(3), 1, 1))
    assert (flat_fit[1:5], empty_fit[1:5]) == (
        (2, None, None, None),
        (0, None, None, None),
    )


def test_future_days_have_zero_sales_and_no_nulls(spark):
    recent_history = recent_draws(make_draw_history(spark, sheet("Heron", [30, 60])))
    rows = [
        {
            "request_id": 1,
            "game_name": "Heron",
            "horizon_days": 2,
            "jackpot_amount": 5000.0,
        }
    ]
    requests_df = make_input_df(spark, "forecast_requests", rows)
    actual = sort_rows(build_scenario_features(requests_df, recent_history))
    assert list(actual.forecast_date) == [day(2), day(3)]
    assert (list(actual.sales_lag_1), list(actual.sales_roll_3)) == ([60, 0], [0, 30])
    assert (list(actual.jackpot_growth_power), list(actual.is_large_jackpot)) == (
        [4000, 0],
        [1, 1],
    )
    assert actual[list(DRAW_FEATURES)].notna().all(axis=None)


def test_forecast_request_status_reports_first_failed_check(spark):
    cases = [
        ("Heron", None, None, "ok"),
        ("Heron", 30, 0.0, "ok"),
        ("heron", 7, 1.0, "unknown_game"),
        ("heron", 31, 1.0, "invalid"),
        ("Heron", 7, NAN, "invalid"),
        (None, 7, 1.0, "invalid"),
    ]
    columns = ("request_id", "game_name", "horizon_days", "jackpot_amount")
    rows = [
        dict(zip(columns, (request_id, *case))) for request_id, case in enumerate(cases)
    ]
    requests_df = make_input_df(spark, "forecast_requests", rows + rows)
    validated_df = check_forecast_requests(
        requests_df, make_input_df(spark, "game_settings", [game()])
    )
    assert column(validated_df, "status", "request_id") == [case[-1] for case in cases]


def test_score_request_validation_lists_all_violations(spark):
    boundary_row = {
        "location_id": "",
        **dict.fromkeys(RETAILER_FEATURES, 1.0),
        "avg_claim_hour": 23.0,
    }
    invalid_fields = {
        "location_id": None,
        "total_claims": float("inf"),
        "off_hours_ratio": 5.0,
    }
    rows = [
        {"request_id": 1, **boundary_row},
        {"request_id": 2, **boundary_row, **invalid_fields},
    ]
    validated_df = check_score_requests(
        make_input_df(spark, "score_requests", rows + rows)
    )
    assert column(validated_df, "violations") == [
        "",
        "location_id,total_claims,off_hours_ratio",
    ]


def test_allocation_requests_get_defaults(spark):
    rows = [{"request_id": 1}, {"request_id": 2, "horizon_weeks": 0, "top_n": 3001}]
    validated_df = check_allocation_requests(
        make_input_df(spark, "allocation_requests", rows)
    )
    defaulted_row, rejected_row = sorted(validated_df.collect())
    assert defaulted_row == (1, 1, 20, "", True)
    assert rejected_row == (2, 0, 3001, "horizon_weeks,top_n", False)
