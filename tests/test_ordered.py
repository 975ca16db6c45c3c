"""Tests that window operations return the same results whether or not large groups are split."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import column, sort_rows
from ticketloom.operators.ordered import (
    OrderedGroups,
    top_rows,
    with_percentile,
    with_rank,
)
from ticketloom.runtime import MAX_GROUP_ROWS_SETTING, create_local_dataframe


@pytest.fixture(params=[1000, 7], ids=["whole groups", "split groups"])
def rows(request, spark, configure):
    """Build data with a hot key (half the rows), a null key, an all-null group and many ties."""
    configure(MAX_GROUP_ROWS_SETTING, request.param)
    configure("spark.sql.shuffle.partitions", 6)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = np.random.default_rng(0)
    keys = ["hot"] * 60 + ["a"] * 30 + [None] * 20 + ["lone"]
    values = rng.choice([None, -1.0, 2.0, 2.0, 3.5, 9.0, 40.0], len(keys))
    data = [
        (n, key, value)
        for n, (key, value) in enumerate([*zip(keys, values), ("blank", None)])
    ]
    return create_local_dataframe(spark, data, "n int, key string, value double")


def test_only_large_groups_are_split(rows):
    max_group_rows = int(rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING))
    assert OrderedGroups.of(rows, ["key"], ["n"]).is_split == (max_group_rows < 60)


def test_window_aggregates_and_lags_match_pandas(rows):
    actual = sort_rows(
        OrderedGroups.of(rows, ["key"], ["n"])
        .with_lookback(9, lambda window: {"earlier": F.lag("value", 9).over(window)})
        .with_totals(
            {"largest": (F.max, F.col("value"))}, running={"so_far": F.col("n")}
        )
        .rows
    )
    groups = actual.groupby("key", dropna=False)
    assert len(actual) == rows.count()
    np.testing.assert_array_equal(actual.earlier, groups.value.shift(9))
    np.testing.assert_array_equal(actual.largest, groups.value.transform("max"))
    np.testing.assert_array_equal(actual.so_far, groups.n.cumsum())


def test_percentiles_are_exact(rows):
    actual = sort_rows(with_percentile(rows, ["key"], "value", 0.83, "p", row_id="n"))
    expected = actual.groupby("key", dropna=False).value.transform(
        pd.Series.quantile, 0.83
    )
    np.testing.assert_allclose(actual.p, expected, rtol=1e-12)


def test_ranks_and_top_rows_match_global_sort(rows):
    order_by = [F.desc("value"), "n"]
    expected = column(rows, "n", *order_by)
    ranked = with_rank(rows, order_by, "rank").collect()
    assert {row.n: row.rank for row in ranked} == {
        n: rank for rank, n in enumerate(expected, 1)
    }
    assert column(top_rows(rows, order_by, 30), "n") == sorted(expected[:30])
