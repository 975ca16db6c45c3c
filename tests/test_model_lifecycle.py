"""Tests for tuning, retraining on new deliveries and serving all requests from one model store."""

import json
from unittest import mock

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    column,
    copy_tables,
    day,
    write_input_file,
    game,
    sort_rows,
    nightly_timestamp,
    sheet,
    stop_at,
    make_workbook,
)
from ticketloom.models.trees import TreeSettings
from ticketloom.plans import (
    anomalies,
    forecasting,
    ingest,
    retraining,
    scenarios,
    stocking,
)
from ticketloom.plans.retraining import retrain_on_deliveries
from ticketloom.plans.training import train_all_models
from ticketloom.sources.workbooks import HEADER_TO_COLUMN
from ticketloom.streaming.serving import stream_serve_requests

FAST_TREE_SETTINGS = TreeSettings(trees=40, learning_rate=0.3, column_fraction=1.0)
REQUEST_TABLES = ("forecast_requests", "score_requests", "allocation_requests")


def make_delivery(delivery_id, game_name, days, sales_per_jackpot):
    rows = [
        [str(day(n)), sales_per_jackpot * random_jackpot(n), random_jackpot(n)]
        for n in days
    ]
    content = make_workbook(dict(enumerate([list(HEADER_TO_COLUMN), *rows], start=1)))
    metadata = {
        "source_file": f"{game_name}.xlsx",
        "delivered_at": nightly_timestamp(delivery_id),
    }
    return {"delivery_id": delivery_id, **metadata, "content": content}


def random_jackpot(seed):
    """Return a random high or low jackpot that cannot be predicted from past sales."""
    return int(np.random.default_rng(seed).choice([100, 900]))


def test_saved_models_beat_rolling_mean_baseline_on_sample_deliveries(spark, small_dir):
    report = sort_rows(retrain_on_deliveries(spark, small_dir)).dropna(
        subset="live_mape"
    )
    history = sort_rows(ingest.draws_clean(spark, small_dir))
    cutoff_dates = history.groupby("game_name").draw_date.max()
    merged = sort_rows(ingest.draws_upsert(spark, small_dir)).sort_values("draw_date")
    baseline_mapes = []
    for name in report.game_name:
        draws = merged[merged.game_name == name]
        errors = (
            draws.draw_sales.rolling(7).mean().shift() / draws.draw_sales - 1
        ).abs()
        baseline_mapes.append(
            errors[
                (draws.draw_date > cutoff_dates[name]) & (draws.draw_sales > 0)
            ].mean()
        )
    assert report.live_mape.median() < np.median(baseline_mapes) / 2


def test_retraining_evaluates_previous_model_and_publishes_once(
    spark, tmp_path, workspace
):
    def run_retraining():
        report_df = retrain_on_deliveries(
            spark, str(tmp_path), workspace, settings=FAST_TREE_SETTINGS
        )
        return {row.game_name: row for row in report_df.collect()}

    jackpots = np.array([random_jackpot(seed) for seed in range(200)])
    write_input_file(tmp_path, "game_settings", map(game, ["Heron", "Stoat", "New"]))
    for name in ("Heron", "Stoat"):
        write_input_file(
            tmp_path, "draw_sheet_rows", sheet(name, 2 * jackpots, jackpots)
        )
    # Synthetic corrupt file.
    corrupt = {**make_delivery(3, "Stoat", [], 0), "content": b"PK"}
    deliveries = [
        make_delivery(1, "Heron", range(195, 230), 4),
        make_delivery(2, "New", range(20), 2),
        corrupt,
    ]
    write_input_file(tmp_path, "draw_workbooks", deliveries)

    with stop_at("retraining_reports"):
        run_retraining()
    first_report = run_retraining()
    assert first_report["Heron"][1:5] == (35, 30, pytest.approx(0.5, abs=0.01), False)
    assert first_report["Heron"][5:9] == (True, 2, 140, day(139))
    assert first_report["Stoat"][1:9] == (0, 0, None, None, False, 1, 110, day(109))
    assert first_report["New"][1:] == (20, 0, None, None, False, None, None, None, None)
    assert (
        run_retraining() == first_report
        and workspace.quarantine("workbooks").read().count() == 1
    )

    write_input_file(
        tmp_path, "draw_workbooks", [make_delivery(4, "Stoat", range(200, 210), 2)]
    )
    assert run_retraining()["Stoat"][4:7] == (True, True, 2)
    assert column(workspace.models.versions(), "version", "series", "version") == [
        1,
        2,
        1,
        2,
    ]


def test_retraining_does_not_reparse_sheets_after_upsert(spark, tmp_path, workspace):
    write_input_file(tmp_path, "game_settings", [game()])
    write_input_file(tmp_path, "draw_sheet_rows", sheet("Heron", [5] * 9))
    data_dir = write_input_file(
        tmp_path, "draw_workbooks", [make_delivery(1, "Heron", range(9, 12), 2)]
    )
    original_summarize = retraining.summarize_coverage
    with mock.patch.object(
        retraining, "summarize_coverage", wraps=original_summarize
    ) as spy:
        report_df = retrain_on_deliveries(
            spark, data_dir, workspace, settings=FAST_TREE_SETTINGS
        )
    (draws_df,) = spy.call_args.args
    assert draws_df.count() == 9 and draws_df.inputFiles() == []
    assert report_df.first()[:2] == ("Heron", 3)


def test_serving_emits_one_outcome_per_request_and_matches_batch(
    spark, small_dir, tmp_path, workspace
):
    fast_options = dict.fromkeys(
        ["forecasting", "location"], {"settings": FAST_TREE_SETTINGS}
    )
    train_all_models(
        spark,
        small_dir,
        workspace,
        jobs=[*fast_options, "anomaly"],
        options=fast_options,
    )
    assert (
        '"trees": 40'
        in workspace.runs.read().where("job = 'location'").first().parameters
    )

    reference_tables = ("game_settings", "draw_sheet_rows", "location_weekly_sales")
    data_dir = copy_tables(small_dir, tmp_path, *reference_tables)
    for name in REQUEST_TABLES:
        write_input_file(
            tmp_path, name, pq.read_table(f"{small_dir}/{name}.parquet")[:6]
        )
    with stop_at("request_outcomes"):
        stream_serve_requests(spark, data_dir, workspace)
    copy_tables(small_dir, tmp_path, *REQUEST_TABLES)
    outcomes = sort_rows(stream_serve_requests(spark, data_dir, workspace))

    for kind, job, value_col in [
        ("forecast", scenarios.scenario_forecast, "predicted_sales"),
        ("score", anomalies.score_retailer_requests, "anomaly_score"),
        ("allocation", stocking.par_levels, "par_level"),
    ]:
        expected_df = job(spark, data_dir, workspace)
        kind_outcomes = outcomes[outcomes.kind == kind]
        assert_same_rows(workspace.table(f"served_{kind}").read(), expected_df)
        request_ids = pd.read_parquet(f"{small_dir}/{kind}_requests.parquet").request_id
        assert list(kind_outcomes.request_id) == sorted(set(request_ids))
        totals = (
            sort_rows(expected_df).groupby("request_id")[value_col].agg(["size", "sum"])
        )
        answered = kind_outcomes[kind_outcomes.status == "answered"]
        np.testing.assert_allclose(answered[["n_answers", "answer_total"]], totals)


def test_serving_without_models_rejects_requests_with_reason(
    spark, tmp_path, workspace, caplog
):
    requests = [
        {"game_name": "Heron"},
        {"game_name": "Stoat"},
        {"jackpot_amount": -1.0},
    ]
    write_input_file(
        tmp_path,
        "forecast_requests",
        [dict(row, request_id=i) for i, row in enumerate(requests)],
    )
    write_input_file(
        tmp_path,
        "allocation_requests",
        [{"request_id": 0}, {"request_id": 1, "top_n": 0}],
    )
    for name in ("score_requests", "draw_sheet_rows", "location_weekly_sales"):
        write_input_file(tmp_path, name, [])
    outcomes_df = stream_serve_requests(
        spark, write_input_file(tmp_path, "game_settings", [game()]), workspace
    )
    assert sorted(outcomes_df.collect()) == [
        ("allocation", 0, "no_model", "", 0, None),
        ("allocation", 1, "invalid", "top_n", 0, None),
        ("forecast", 0, "no_model", "", 0, None),
        ("forecast", 1, "unknown_game", "", 0, None),
        ("forecast", 2, "invalid", "game_name,jackpot_amount", 0, None),
    ]
    assert "no draw forecaster has been published" in caplog.text
