"""Streaming player and retailer profiles. State never expires and late rows are never dropped.

Running totals live in Spark's state store. Each micro-batch looks up only its own keys and upserts
the profiles it changed. The one feature per profile that depends on the whole table is computed
at read time, so it is up to date for every row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.operators.players import (
    PLAYER_FEATURES,
    SEEN_VALUE,
    last_day,
    player_features,
    player_totals,
    seen_values,
)
from ticketloom.operators.retailers import (
    claims_per_month,
    select_profile_inputs,
    retailer_features,
    span_in_days,
    unordered_totals,
    with_concentration,
)
from ticketloom.runtime import materialize
from ticketloom.sources.readers import stream_table
from ticketloom.sources.schemas import RETAILER_FEATURES
from ticketloom.sources.tables import Table
from ticketloom.sources.workspace import Workspace
from ticketloom.streaming.amount_ranges import (
    apply_page_messages,
    build_page_messages,
    compute_percentiles,
)
from ticketloom.streaming.runner import (
    BatchHandler,
    deduplicate_stream,
    get_upsert_table,
    run_chained_streams,
    with_batch_id,
    stream_to_table,
)


def stream_player_profiles(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Incrementally update player profiles from the stream of purchases."""
    workspace = workspace or Workspace(spark)
    updates_df = running_player_profiles(
        stream_table(spark, data_dir, "player_transactions")
    )
    return finalize_player_profiles(
        stream_to_table(updates_df, workspace, "player_profiles", ["player_id"])
    )


def load_player_profiles(workspace: Workspace) -> DataFrame:
    """Load the latest finalized profile per player. Safe to call while the stream is running."""
    return finalize_player_profiles(
        get_upsert_table(workspace, "player_profiles", ["player_id"])
    )


def running_player_profiles(purchases_df: DataFrame, **extra: Column) -> DataFrame:
    """Return a stream of the profiles updated by each micro-batch, with any ``extra`` aggregates.

    State holds one row of totals per player, plus one key for each of the player's distinct dates,
    games and game types, so no single entry grows with the player's history.
    """
    distinct_values_df = deduplicate_stream(
        seen_values(purchases_df), SEEN_VALUE, order=["value", "player_id"]
    )
    totals_df = player_totals(
        purchases_df,
        distinct_values_df,
        *(expr.alias(name) for name, expr in extra.items()),
    )
    features_df = player_features(totals_df, F.col("last_date"), "last_date", *extra)
    return features_df.drop("days_since_last_txn")


def finalize_player_profiles(table: Table, *extra: Column) -> DataFrame:
    """Read stored ``running_player_profiles`` output and add recency and any ``extra`` columns.

    Recency is relative to the latest purchase across all players.
    """
    recency = F.datediff(last_day(table.read(merged=False)), "last_date").cast("double")
    players_df = (
        table.read()
        .filter("player_id IS NOT NULL")
        .withColumn("days_since_last_txn", recency)
    )
    return players_df.select("player_id", *extra, *PLAYER_FEATURES)


def stream_retailer_profiles(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Incrementally update retailer profiles, including exact percentiles, as claims arrive."""
    workspace = workspace or Workspace(spark)
    claims_df = stream_table(spark, data_dir, "retailer_claims")
    run_retailer_profile_stream(claims_df, workspace, "retailer_profiles")
    return load_retailer_profiles(workspace)


def load_retailer_profiles(
    workspace: Workspace, name: str = "retailer_profiles"
) -> DataFrame:
    """Load the latest finalized profile per retailer. Safe to call while the stream is running."""
    table = get_upsert_table(workspace, name, ["location_id"])
    return finalize_retailer_profiles(
        table.read(), span_in_days(table.read(merged=False))
    )


def run_retailer_profile_stream(
    claims_df: DataFrame,
    workspace: Workspace,
    name: str,
    then: BatchHandler | None = None,
) -> None:
    """Aggregate a stream of claims and upsert the results into the profile table ``name``.

    The ``then`` callback receives each batch's updated profiles, with their first and last dates.
    """
    table = get_upsert_table(workspace, name, ["location_id"])
    claims_df = select_profile_inputs(claims_df)

    def update_totals_and_pages(staged_df: DataFrame) -> DataFrame:
        new_claims_df = staged_df.filter("amount_range IS NULL")
        pages_df = apply_page_messages(staged_df.filter("amount_range IS NOT NULL"))
        return unordered_totals(new_claims_df).unionByName(
            pages_df, allowMissingColumns=True
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        percentiles_df = compute_percentiles(batch_df.filter("page IS NOT NULL"))
        # Including n_amounts in the join key drops page requests superseded by later claims.
        totals_df = batch_df.filter("page IS NULL").join(
            percentiles_df, ["location_id", "n_amounts"], "left"
        )
        date_columns = "first_date", "last_date"
        updates_df = retailer_features(
            with_concentration(totals_df), F.lit(0), *date_columns
        )
        updates_df = materialize(
            with_batch_id(updates_df.drop("claims_per_month"), batch_id)
        )
        table.upsert(updates_df, f"batch {batch_id}")
        if then is not None:
            then(updates_df, batch_id)

    claims_and_messages_df = claims_df.unionByName(
        build_page_messages(claims_df), allowMissingColumns=True
    )
    run_chained_streams(
        claims_and_messages_df, update_totals_and_pages, workspace, name, upsert_batch
    )


def finalize_retailer_profiles(profiles_df: DataFrame, span_days: Column) -> DataFrame:
    """Finalize stored profiles by computing ``claims_per_month`` over ``span_days`` of claims."""
    monthly_rate = claims_per_month(F.col("total_claims"), span_days)
    retailers_df = profiles_df.filter("location_id IS NOT NULL").withColumn(
        "claims_per_month", monthly_rate
    )
    return retailers_df.select("location_id", *RETAILER_FEATURES)
