"""Salting for lookup joins with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.runtime import (
    get_rows_per_block,
    broadcast_if_small,
    materialize,
    get_max_group_rows,
)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    n_keys: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, avoiding skew from hot keys.

    The lookup table is broadcast if its row count is within the limit. Otherwise hot keys are
    salted by ``salt_cols``, which reads ``df`` twice. Pass ``n_keys`` if the lookup table is
    already materialized and counted.
    """
    if n_keys is None:
        lookup_df = materialize(lookup_df)
        n_keys = lookup_df.count()
    if n_keys <= get_max_group_rows(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, salt_cols, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str,
) -> DataFrame:
    """Run a salted sort-merge join, for lookup tables too large or too wide to broadcast."""
    df, lookup_df = with_shards(df, lookup_df, join_keys, ", ".join(salt_cols))
    return df.join(lookup_df.hint("merge"), [*join_keys, "shard"], how).drop("shard")


def with_shards(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salt_expr: str
) -> tuple[DataFrame, DataFrame]:
    """Add a ``shard`` salt column to both sides so that a join on keys and shard is balanced.

    A key with more than one block of rows is split by the hash of ``salt_expr`` into one shard per
    block, and its ``lookup_df`` row is replicated to each shard. Null keys are salted too: they
    never match, but an outer join would still send all their rows to one task.
    """
    n_shards = F.ceil(F.count("*") / get_rows_per_block(df.sparkSession))
    hot_key_cols = [f"_hot_{key}" for key in join_keys]
    shard_counts = df.groupBy(*join_keys).agg(n_shards).toDF(*hot_key_cols, "shards")
    hot_keys_df = materialize(shard_counts.filter("shards > 1"))
    hot_keys_df = broadcast_if_small(hot_keys_df, hot_keys_df.count())
    join_condition = [
        F.col(key).eqNullSafe(F.col(hot_key))
        for key, hot_key in zip(join_keys, hot_key_cols)
    ]

    def add_shard_column(input_df: DataFrame, shard_expr: str) -> DataFrame:
        joined = input_df.join(hot_keys_df, join_condition, "left")
        return joined.withColumn("shard", F.expr(shard_expr)).drop(
            "shards", *hot_key_cols
        )

    return (
        add_shard_column(df, f"pmod(xxhash64({salt_expr}), coalesce(shards, 1))"),
        add_shard_column(lookup_df, "explode(sequence(0, coalesce(shards, 1) - 1))"),
    )
