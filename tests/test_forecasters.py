"""Tests for the draw forecasters, using synthetic series with a known structure."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import column, write_input_file, game, sheet
from ticketloom.plans.forecasting import (
    forecast_arimax,
    forecast_comparison,
    forecast_seasonal,
)


def series(spark, **columns):
    size = len(columns["y"])
    return spark.createDataFrame(
        pa.table({"key": ["k"] * size, "n": range(size), **columns})
    )


def make_noisy_sheet(name: str, n_draws: int, seed: int = 0) -> list[dict]:
    rng = np.random.default_rng(seed)
    jackpots = rng.integers(100, 1000, n_draws)
    return sheet(name, 500 + 2 * jackpots + rng.integers(50, size=n_draws), jackpots)


def test_skipped_folds_are_recorded_with_their_reason(spark, tmp_path, workspace):
    rows = make_noisy_sheet("Heron", 72)
    rows[58]["jackpot"] = "pending"
    write_input_file(tmp_path, "game_settings", [game()])
    forecasts = forecast_arimax(
        spark, write_input_file(tmp_path, "draw_sheet_rows", rows), workspace
    )
    assert set(column(forecasts, "fold")) == {2}
    assert column(workspace.table("skipped_folds_arimax").read(), "reason", "fold") == [
        "fewer than 15 training draws",
        "a test draw has no jackpot",
        "a test draw has no jackpot",
        "fit failed: the series has a missing value",
    ]
