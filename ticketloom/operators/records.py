"""Cleaning of ingested records: deduplication, fiscal period columns and load-time splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.calendar import fiscal_period_columns
from ticketloom.functions.numeric import (
    finite_or_null,
    null_to_false,
    money_sum,
    null_to_zero,
)

NEW_LOAD_DAYS = 90
UNKNOWN_GAME_TYPE = "unknown"


def with_finite_numbers(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace NaN and infinity with null in ``columns`` (default: all double columns)."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: finite_or_null(name) for name in columns})


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Deduplicate records and add the number of occurrences as ``times_seen``.

    Duplicates match on every column, so this is a plain count with map-side aggregation.
    """
    return (
        with_finite_numbers(df)
        .groupBy(*df.columns)
        .agg(F.count("*").alias("times_seen"))
    )


def history_cutoff(df: DataFrame, days: int = NEW_LOAD_DAYS) -> str | None:
    """Return the timestamp ``days`` before the latest load as a string, or None if there is none."""
    return df.selectExpr(f"string(max(loaded_at) - INTERVAL {days:d} DAYS)").first()[0]


def loaded_by(cutoff: str | None) -> Column:
    """Return whether a row was loaded at or before ``cutoff``; always false if it is None."""
    return null_to_false(F.col("loaded_at") <= F.lit(cutoff).cast("timestamp_ntz"))


def split_by_load_time(
    df: DataFrame, days: int = NEW_LOAD_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows loaded at least ``days`` before the latest load, and the rest."""
    is_historical = loaded_by(history_cutoff(df, days))
    return df.filter(is_historical), df.filter(~is_historical)


def recompute_fiscal_columns(daily_df: DataFrame) -> DataFrame:
    """Drop undated rows and recompute fiscal columns, setting ``stamps_ok`` where none changed."""
    fiscal_columns = fiscal_period_columns("calendar_date")
    is_unchanged = F.array(*fiscal_columns).eqNullSafe(
        F.array(*fiscal_columns.values())
    )
    dated_df = with_finite_numbers(daily_df).filter(F.col("calendar_date").isNotNull())
    return dated_df.withColumns({**fiscal_columns, "stamps_ok": is_unchanged})


def total_by_fiscal_quarter(daily_df: DataFrame) -> DataFrame:
    """Aggregate game count, day count, revenue and revenue share by fiscal quarter and game type."""
    quarter_keys = ["fiscal_year", "fiscal_quarter"]
    totals_df = (
        daily_df.fillna({"game_sub_type": UNKNOWN_GAME_TYPE})
        .groupBy(*quarter_keys, "game_sub_type")
        .agg(
            F.count_distinct("game_name").alias("n_games"),
            F.count_distinct("calendar_date").alias("n_days"),
            null_to_zero(money_sum("total_sale_amount")).alias("revenue"),
        )
    )
    quarter_revenue = money_sum("revenue", over=Window.partitionBy(*quarter_keys))
    return totals_df.withColumn(
        "revenue_share", F.try_divide("revenue", quarter_revenue)
    )
