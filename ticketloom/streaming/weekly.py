"""Streaming weekly sales aggregates. There is no watermark, so late rows update their own week."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators.allocation import latest_shares
from ticketloom.operators.weekly import (
    TRAILING_WEEKS,
    WEEK,
    in_latest_weeks,
    number_weeks,
    total_by_location_week,
    total_by_week,
)
from ticketloom.sources.readers import stream_table
from ticketloom.sources.workspace import Workspace
from ticketloom.streaming.runner import run_stream, stream_to_table


def stream_system_series(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain system-wide weekly totals by upserting the weeks changed in each micro-batch."""
    totals_df = total_by_week(stream_table(spark, data_dir, "location_weekly_sales"))
    table = stream_to_table(
        totals_df, workspace or Workspace(spark), "system_totals", WEEK
    )
    return number_weeks(table.read())


def stream_current_shares(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    window: int = TRAILING_WEEKS,
) -> DataFrame:
    """Maintain allocation shares over a sliding window of the latest ``window`` weeks.

    An evicted week never re-enters the window, so only the latest weeks are kept between batches.
    """
    workspace = workspace or Workspace(spark)
    recent_sales_table = workspace.table("recent_location_weeks")
    shares_table = workspace.table("current_shares")

    def update_shares(batch_df: DataFrame, batch_id: int) -> None:
        token = f"batch {batch_id}"
        combined_df = (
            batch_df.unionByName(recent_sales_table.read())
            if recent_sales_table.exists()
            else batch_df
        )
        recent_sales_table.replace(
            total_by_location_week(in_latest_weeks(combined_df, window)), token
        )
        shares_table.replace(latest_shares(recent_sales_table.read(), window), token)

    sales_df = stream_table(spark, data_dir, "location_weekly_sales")
    run_stream(sales_df, workspace, "current_shares", update_shares)
    return shares_table.read()
