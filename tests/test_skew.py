"""Tests that hot keys and skewed groups are balanced across partitions without changing results."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, column
from ticketloom.operators.skew import lookup
from ticketloom.runtime import MAX_GROUP_ROWS_SETTING, repartition_by_range


@pytest.fixture(autouse=True)
def eight_tasks(configure) -> None:
    configure("spark.sql.shuffle.partitions", 8)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def partition_sizes(df) -> list[int]:
    return column(df.groupBy(F.spark_partition_id().alias("task")).count(), "count")


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(spark, configure, hot_key):
    configure(MAX_GROUP_ROWS_SETTING, 200)
    df = spark.range(3000).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id % 500) AS key", "id"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "concat('name', id) AS name")
    joined_df = lookup(df, lookup_df, ["key"], ["id"])
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert max(partition_sizes(joined_df)) < 600


def test_range_partitioning_balances_skewed_groups_without_splitting_them(spark):
    df = spark.range(64).selectExpr(
        "id AS game", "explode(sequence(1, 5 + id * 37 % 90)) AS n"
    )
    repartitioned_df = repartition_by_range(df, "game")
    assert (
        repartitioned_df.select("game", F.spark_partition_id()).distinct().count() == 64
    )
    assert max(partition_sizes(repartitioned_df)) < 1.3 * df.count() / 8
