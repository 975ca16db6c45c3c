"""Unit tests for column expressions, using hand-picked inputs."""

import datetime
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ticketloom.functions.arrays import from_bytes, iter_groups, serialize_arrays
from ticketloom.functions.calendar import (
    calendar_features,
    fiscal_period_columns,
    cyclical_week_features,
    add_weeks,
)
from ticketloom.functions.cells import parse_amount, date_from_excel_serial, parse_date
from ticketloom.functions.numeric import finite_or_null, money_sum
from ticketloom.operators.draw_features import DRAW_LAGS
from ticketloom.runtime import create_local_dataframe

MARCH_5 = datetime.date(2024, 3, 5)


def evaluate_cases(spark, dtype, cases, expression):
    rows = (
        create_local_dataframe(spark, [(case,) for case in cases], f"x {dtype}")
        .select(expression)
        .collect()
    )
    return dict(zip(cases, (row[0] for row in rows)))


def test_date_parsing_is_strict(spark):
    valid = [
        "2024-03-05",
        " 2024-03-05  ",
        "2024-03-05 23:59:59",
        "3/5/2024",
        "03/05/2024",
    ]
    # Synthetic data entry errors.
    invalid = [
        None,
        "",
        "2024-3-5",
        "2023-02-29",
        "13/1/2024",
        "3/5/24",
        "2024-03-05T00:00:00",
    ]
    invalid += [
        "2024-03-05\n",
        "0000-01-01",
        "2024-03-05 24:00:00",
        "２０２４-03-05",
        "Total",
    ]
    expected = dict.fromkeys(valid, MARCH_5) | dict.fromkeys(invalid)
    assert evaluate_cases(spark, "string", expected, parse_date("x")) == expected


def test_amount_parsing_is_strict(spark):
    expected = {
        "1200": 1200,
        " -1200.50 ": -1200.5,
        "1.2E+07": 1.2e7,
        "+.5": 0.5,
        "7.": 7,
        "0": 0,
    }
    # Synthetic data entry errors, plus formats that a plain cast would accept.
    invalid = [
        None,
        "",
        "1,200",
        "$5",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x10",
        ".",
        "٣",
    ]
    expected |= dict.fromkeys([*invalid, "1" * 50_000 + "x"])
    assert evaluate_cases(spark, "string", expected, parse_amount("x")) == expected


def test_out_of_range_excel_serials_become_null(spark):
    expected = {45356.0: MARCH_5, 45356.99: MARCH_5, -0.5: datetime.date(1899, 12, 29)}
    expected |= dict.fromkeys([None, 1e12, -1e12, math.inf])
    assert (
        evaluate_cases(spark, "double", expected, date_from_excel_serial("x"))
        == expected
    )


def test_non_finite_values_become_null(spark):
    expected = {-1.5: -1.5, 1e308: 1e308} | dict.fromkeys(
        [None, math.nan, math.inf, -math.inf]
    )
    assert evaluate_cases(spark, "double", expected, finite_or_null("x")) == expected


def test_fiscal_year_starts_in_july(spark):
    date_cols = calendar_features("x")
    fiscal_cols = fiscal_period_columns("x")
    selected = [
        date_cols["day_of_week"],
        date_cols["week_of_year"],
        date_cols["fiscal_year"],
    ]
    expected = {
        datetime.date(2023, 1, 1): [6, 52, 2023, 3],
        datetime.date(2023, 6, 30): [4, 26, 2023, 4],
        datetime.date(2023, 7, 1): [5, 26, 2024, 1],
    }
    assert (
        evaluate_cases(
            spark, "date", expected, F.array(*selected, fiscal_cols["fiscal_quarter"])
        )
        == expected
    )


def test_add_weeks_wraps_after_week_52(spark):
    year_week = F.array(*add_weeks(F.lit(2024), F.col("x"), F.lit(2)).values())
    expected = {
        50: [2024, 52],
        51: [2025, 1],
        53: [2025, 3],
        103: [2026, 1],
        -5: [2024, -3],
    }
    assert evaluate_cases(spark, "int", expected, year_week) == expected


def test_cyclical_week_features_have_exact_zeros_and_four_quarters(spark):
    actual = evaluate_cases(
        spark,
        "int",
        [13, 26, 53],
        F.array(*cyclical_week_features(F.col("x")).values()),
    )
    assert (actual[13], actual[26], actual[53][2]) == ([1, 0, 1], [0, -1, 2], 4)


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1, 0.2, -0.3], 0.0),
        ([0.001, 0.001], 0.002),
        ([1e307, None], 1e307),
        ([None], None),
    ],
)
def test_money_sum_is_exact(spark, amounts, total):
    df = create_local_dataframe(spark, [(amount,) for amount in amounts], "x double")
    assert df.agg(money_sum("x")).first()[0] == total


def test_spark_and_numpy_lag_features_match_exactly(spark):
    sales = np.random.default_rng(0).uniform(1, 1e6, 20)
    df = create_local_dataframe(spark, list(enumerate(sales)), "n int, sales double")
    last_row = df.withColumns(DRAW_LAGS.over("sales", Window.orderBy("n"))).tail(1)[0]
    assert [last_row[name] for name in DRAW_LAGS.names] == list(
        DRAW_LAGS.after(sales[None, :-1])[0]
    )


def test_groups_are_reassembled_across_batches():
    batch = pa.record_batch({"a": ["x", "x", "x", "y", "y"], "b": [1, 2, 2, 2, 2]})
    groups = iter_groups([batch[:2], batch[2:2], batch[2:4], batch[4:]], ["a", "b"])
    assert [len(group) for group in groups] == [1, 2, 2]


def test_array_deserialization_rejects_pickled_objects():
    assert from_bytes(serialize_arrays({"a": [1.5, 2.0]}))["a"].tolist() == [1.5, 2.0]
    with pytest.raises(ValueError, match="pickle"):
        from_bytes(serialize_arrays({"a": np.array([{}], object)}))
