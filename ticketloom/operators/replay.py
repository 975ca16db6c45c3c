"""Rolling-origin backtest of the production stocking policy, without look-ahead."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.numeric import money_sum, null_to_zero
from ticketloom.operators.allocation import SAFETY_FACTOR
from ticketloom.operators.weekly import TRAILING_WEEKS, WeeklySales, in_latest_weeks
from ticketloom.runtime import materialize

ORIGIN = "origin_week_index"


def replay_par_levels(
    weekly: WeeklySales,
    forecasts_df: DataFrame,
    safety_factor: float = SAFETY_FACTOR,
    window: int = TRAILING_WEEKS,
) -> DataFrame:
    """Add stock-out and surplus metrics to the system sales forecasts by origin week and ``step``.

    A location's par level is based on its sales share over the ``window`` weeks up to the origin,
    and is compared with its sales ``step`` weeks later. A missing par level or amount counts as 0.
    """
    forecasts_df = materialize(forecasts_df)
    min_origin, max_origin, horizon = forecasts_df.agg(
        F.min(ORIGIN), F.max(ORIGIN), F.max("step")
    ).first()
    windows_df = materialize(
        _build_demand_windows(
            weekly, min_origin or 0, max_origin or 0, horizon or 1, window
        )
    )
    totals_df = windows_df.groupBy(ORIGIN).agg(F.sum("recent_mean").alias("total"))
    forecast_totals_df = forecasts_df.select(
        ORIGIN, "step", "predicted_system_sales"
    ).join(totals_df, ORIGIN)

    demand_df = windows_df.selectExpr(
        ORIGIN, "recent_mean", "posexplode(demands) AS (ahead, demand)"
    )
    demand_df = demand_df.withColumn("step", F.col("ahead") + 1)
    demand_df = demand_df.join(
        weekly.lookup(forecast_totals_df, horizon or 1), [ORIGIN, "step"]
    )
    share = F.try_divide("recent_mean", "total")
    has_reported = F.col("demand").isNotNull()
    shortfall = null_to_zero("demand") - null_to_zero(
        share * F.col("predicted_system_sales") * safety_factor
    )
    metrics_df = demand_df.groupBy(ORIGIN, "step").agg(
        F.count_if(share.isNotNull() | has_reported).alias("n_locations"),
        F.count_if(share.isNull() & has_reported).alias("n_unstocked"),
        F.count_if(shortfall > 0).alias("n_stock_outs"),
        F.sum(F.when(shortfall > 0, shortfall)).alias("unmet_demand"),
        F.sum(F.when(shortfall < 0, -shortfall)).alias("surplus"),
    )
    return forecasts_df.join(metrics_df, [ORIGIN, "step"], "left").fillna(
        0, metrics_df.columns[2:]
    )


def _build_demand_windows(
    weekly: WeeklySales, min_origin: int, max_origin: int, horizon: int, window: int
) -> DataFrame:
    """Compute the trailing ``recent_mean`` and future weekly ``demands`` per location and origin.

    Demand is null for weeks the location didn't report. Rows are exploded across origins after the
    repartition, so each is shuffled only once.
    """
    recent_sales = replace(
        weekly,
        sales=in_latest_weeks(weekly.sales, weekly.n_weeks - min_origin + window),
    )
    week_offsets = F.explode(F.sequence(F.lit(1 - window), F.lit(horizon)))
    exploded_df = (
        recent_sales.panel()
        .repartition("location_id")
        .withColumn("ahead", week_offsets)
    )
    exploded_df = exploded_df.withColumn(ORIGIN, F.col("week_index") - F.col("ahead"))
    trailing_sales = F.when(F.col("ahead") <= 0, F.col("weekly_sale_amount"))
    demands = (
        F.max(F.when(F.col("ahead") == step, null_to_zero("weekly_sale_amount")))
        for step in range(1, horizon + 1)
    )
    by_origin = exploded_df.filter(
        F.col(ORIGIN).between(min_origin, max_origin)
    ).groupBy("location_id", ORIGIN)
    return by_origin.agg(
        F.try_divide(money_sum(trailing_sales), F.count(trailing_sales)).alias(
            "recent_mean"
        ),
        F.array(*demands).alias("demands"),
    ).drop("location_id")
