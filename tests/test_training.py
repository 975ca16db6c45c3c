"""Tests for the training entry point and the CLI."""

import json

import pytest

from tests.support import column, sort_rows, stop_at
from ticketloom.cli import JOBS, main
from ticketloom.plans.training import TRAINING_JOBS, train_all_models


def test_restart_completes_remaining_jobs_without_republishing(
    spark, small_dir, workspace, caplog
):
    with stop_at("retailer_scores"):
        train_all_models(spark, small_dir, workspace)
    assert set(column(workspace.runs.read(), "job")) == set(TRAINING_JOBS) - {"anomaly"}

    status = sort_rows(train_all_models(spark, small_dir, workspace)).set_index(
        "model_name"
    )
    assert set(status.job[status.is_loaded]) == set(TRAINING_JOBS)
    assert list(status.version.fillna(0)) == list(status.is_loaded.astype(int))
    assert (
        f"{sum(~status.is_loaded)} expected models have not been published"
        in caplog.text
    )
    runs = (
        sort_rows(workspace.runs.read()).query("job != 'forecasting'").set_index("job")
    )
    assert list(runs.index) == ["anomaly", "location", "segmentation"]
    assert {"n_transactions", "silhouette_score"} < set(
        json.loads(runs.results["segmentation"])
    )

    retrained_df = train_all_models(spark, small_dir, workspace, jobs=["location"])
    assert column(retrained_df.filter("version = 2"), "job") == ["location"]


def test_unknown_jobs_are_rejected(spark, small_dir):
    with pytest.raises(ValueError, match="pricing"):
        train_all_models(spark, small_dir, jobs=["location", "pricing"])
    with pytest.raises(SystemExit):
        main(["pricing", "--data", small_dir], spark)


def test_cli_options_are_passed_to_job(spark, small_dir, workspace, tmp_path, capsys):
    path_args = ["--data", small_dir, "--workspace", workspace.root]
    main(
        ["train_system_forecast", *path_args, "--test-weeks", "26", "--trees", "9"],
        spark,
    )
    assert "test_mape" in capsys.readouterr().out
    parameters = json.loads(workspace.runs.read().first().parameters)
    assert (parameters["test_weeks"], parameters["trees"], parameters["depth"]) == (
        26,
        9,
        5,
    )

    output_dir = str(tmp_path / "ahead")
    main(
        ["system_forecast_ahead", *path_args, "--weeks", "2", "--output", output_dir],
        spark,
    )
    assert column(spark.read.parquet(output_dir), "step") == [1, 2]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
