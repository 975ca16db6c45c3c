"""Retailer profiles: the volume, timing and concentration of prize claims.

Claims are pre-aggregated by retailer and amount. Most amounts are fixed prizes, so this greatly
reduces the row count while still allowing exact percentiles. Claims with a null retailer are kept
as a single group, because their dates count toward the table's date range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.numeric import (
    finite_or_null,
    null_to_false,
    money_sum,
    null_to_zero,
    sample_stddev,
)
from ticketloom.operators.ordered import OrderedGroups, Percentile
from ticketloom.operators.skew import with_shards
from ticketloom.runtime import materialize
from ticketloom.sources.schemas import RETAILER_FEATURES

# Claims above LARGE_CLAIM count as large; OFF_HOURS lists the hours of day counted as off-hours.
LARGE_CLAIM = 1000
OFF_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
MEDIAN, TOP_DECILE = 0.5, 0.9

# Measure name -> (aggregate function, per-claim SQL expression).
_MEASURES = {
    "n_claims": ("sum", "1"),
    "n_hours": ("sum", "int(claim_hour IS NOT NULL)"),
    "hour_sum": ("sum", "double(claim_hour)"),
    "hour_squares": ("sum", "double(claim_hour) * claim_hour"),
    "n_off_hours": ("sum", f"if(claim_hour IN {OFF_HOURS}, 1, 0)"),
    "n_delays": ("sum", "int(days_since_draw IS NOT NULL)"),
    "delay_sum": ("sum", "double(days_since_draw)"),
    "min_delay": ("min", "days_since_draw"),
    "n_same_day": ("sum", "if(days_since_draw = 0, 1, 0)"),
    "first_date": ("min", "calendar_date"),
    "last_date": ("max", "calendar_date"),
}


def build_retailer_profiles(claims: DataFrame) -> DataFrame:
    """Compute 15 features per retailer. Duplicate rows are counted and labels are ignored."""
    claims_by_amount = materialize(aggregate_claims_by_amount(claims))
    return finalize_retailer_profiles(
        retailer_totals(claims_by_amount), span_in_days(claims_by_amount)
    )


def measure_concentration(claims: DataFrame) -> DataFrame:
    """Compute each retailer's exact p90 and the share of its total amount at or above it."""
    retailer_claims = claims.filter(F.col("location_id").isNotNull())
    claims_by_amount = materialize(
        aggregate_claims_by_amount(retailer_claims).select(
            "location_id", "amount", "n_claims"
        )
    )
    return _aggregate_sorted_amounts(
        claims_by_amount, F.sum("n_claims").alias("n_claims")
    ).select("location_id", "n_claims", "p90_claim_amount", "top10_amount_ratio")


def estimate_concentration(claims: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the median, p90 and concentration using bounded-size quantile sketches.

    The relative rank error is at most ``1 / accuracy``. The ratio is exact for the estimated p90.
    """
    amounts = claims.filter(F.col("location_id").isNotNull()).select(
        "location_id", finite_or_null("claim_amount").alias("amount")
    )
    quantiles = F.percentile_approx("amount", [MEDIAN, TOP_DECILE], accuracy)
    estimates = amounts.groupBy("location_id").agg(
        F.count("amount").alias("n_amounts"),
        quantiles[0].alias("median_claim_amount"),
        quantiles[1].alias("p90_claim_amount"),
    )
    counts = materialize(amounts.groupBy("location_id", "amount").count())
    counts, salted_estimates = with_shards(
        counts, materialize(estimates), ["location_id"], "amount"
    )
    amount, n_claims = F.col("amount"), F.col("count")
    top_amount = money_sum(
        F.when(amount >= F.col("p90_claim_amount"), amount), n_claims
    )
    ratio = _concentration(top_amount, money_sum(amount, n_claims), F.sum(n_claims))
    joined = counts.join(salted_estimates, ["location_id", "shard"])
    return joined.groupBy(*estimates.columns).agg(ratio.alias("top10_amount_ratio"))


def label_retailers(claims: DataFrame) -> DataFrame:
    """Label a retailer ``is_anomalous`` if any of its claims is labelled anomalous."""
    retailer_claims = claims.filter(F.col("location_id").isNotNull())
    is_anomalous = null_to_false(F.bool_or("is_anomalous"))
    return retailer_claims.groupBy("location_id").agg(
        is_anomalous.alias("is_anomalous")
    )


def select_profile_inputs(claims: DataFrame) -> DataFrame:
    """Select the profile inputs. ``amount`` is null if non-finite or if the retailer is null."""
    amount = F.when(
        F.col("location_id").isNotNull(), finite_or_null("claim_amount")
    ).alias("amount")
    return claims.select(
        "location_id", amount, "calendar_date", "claim_hour", "days_since_draw"
    )


def aggregate_claims_by_amount(claims: DataFrame) -> DataFrame:
    """Aggregate claims by retailer and amount, grouping null and non-finite amounts together."""
    return (
        select_profile_inputs(claims)
        .groupBy("location_id", "amount")
        .agg(*_measure_aggregates())
    )


def unordered_totals(profile_inputs: DataFrame) -> DataFrame:
    """Compute the per-retailer aggregates that need no sorting and so support streaming."""
    total = money_sum("amount")
    n_amounts = F.count("amount")
    return profile_inputs.groupBy("location_id").agg(
        n_amounts.alias("n_amounts"),
        null_to_zero(total).alias("total_claim_amount"),
        F.try_divide(total, n_amounts).alias("avg_claim_amount"),
        F.max("amount").alias("max_claim_amount"),
        null_to_zero(F.stddev_samp("amount")).alias("claim_amount_std"),
        (F.count_if(F.col("amount") > LARGE_CLAIM) / F.count("*")).alias(
            "large_claim_ratio"
        ),
        *_measure_aggregates(),
    )


def amount_percentiles(
    amount: Column, cumulative_count: Column, total_count: Column
) -> list[Percentile]:
    """Return the median and 90th percentile of sorted amounts."""
    return [
        Percentile(fraction, amount, cumulative_count, total_count)
        for fraction in (MEDIAN, TOP_DECILE)
    ]


def with_concentration(totals: DataFrame) -> DataFrame:
    """Add ``top10_amount_ratio`` to ``unordered_totals`` output extended with ``top_amount``."""
    top_amount, total, n_claims = map(
        F.col, ("top_amount", "total_claim_amount", "n_claims")
    )
    return totals.withColumn(
        "top10_amount_ratio", _concentration(top_amount, total, n_claims)
    )


def retailer_totals(claims_by_amount: DataFrame) -> DataFrame:
    """Roll up the per-amount aggregates to one row per retailer."""
    return _aggregate_sorted_amounts(claims_by_amount, *_measure_rollups())


def span_in_days(totals: DataFrame) -> Column:
    """Return the days between the first and last claim across all rows, or 0 without dates."""
    return totals.agg(
        null_to_zero(F.datediff(F.max("last_date"), F.min("first_date")))
    ).scalar()


def claims_per_month(n_claims: Column, span_days: Column) -> Column:
    """Compute the monthly claim rate over the table-wide ``span_days``.

    The shared span makes this the only feature that depends on other retailers.
    """
    return n_claims / F.greatest(span_days / 30, F.lit(1))


def finalize_retailer_profiles(totals: DataFrame, span_days: Column) -> DataFrame:
    """Derive features for non-null retailers from their totals and the table-wide ``span_days``."""
    return retailer_features(totals.filter(F.col("location_id").isNotNull()), span_days)


def retailer_features(
    totals: DataFrame, span_days: Column, *extra_cols: Column | str
) -> DataFrame:
    """Return the features and ``extra_cols`` for every row, including the null retailer."""
    n_claims = F.col("n_claims")
    mean_hour = F.try_divide("hour_sum", "n_hours")
    hour_sum_sq_dev = F.col("hour_squares") - F.col("hour_sum") * mean_hour
    features = {
        "total_claims": n_claims.cast("double"),
        "avg_claim_hour": mean_hour,
        "claim_hour_std": sample_stddev(hour_sum_sq_dev, F.col("n_hours")),
        "off_hours_ratio": F.col("n_off_hours") / n_claims,
        "avg_days_since_draw": F.try_divide("delay_sum", "n_delays"),
        "min_days_since_draw": F.col("min_delay").cast("double"),
        "same_day_claim_ratio": F.col("n_same_day") / n_claims,
        "claims_per_month": claims_per_month(n_claims, span_days),
    }
    return totals.withColumns(features).select(
        "location_id", *RETAILER_FEATURES, *extra_cols
    )


def _measure_aggregates() -> list[Column]:
    return [
        F.expr(f"{agg_func}({expr}) AS {name}")
        for name, (agg_func, expr) in _MEASURES.items()
    ]


def _measure_rollups() -> list[Column]:
    return [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _) in _MEASURES.items()
    ]


def _aggregate_sorted_amounts(
    claims_by_amount: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute per-retailer amount statistics using cumulative counts in ascending amount order."""
    amount = F.col("amount")
    n_claims = F.col("n_claims")
    n_with_amount = F.when(amount.isNotNull(), n_claims).otherwise(0)
    sorted_amounts = OrderedGroups.of(
        claims_by_amount, ["location_id"], ["amount"]
    ).with_totals(
        {"n_amounts": (F.sum, n_with_amount), "amount_sum": (F.sum, amount * n_claims)},
        running={"reached": n_with_amount},
    )
    n_amounts = F.col("n_amounts")
    median, p90 = amount_percentiles(amount, F.col("reached"), n_amounts)
    total = money_sum(amount, n_claims)
    deviation = amount - F.try_divide("amount_sum", n_amounts)
    sum_sq_dev = F.when(F.count(amount) > 1, F.sum(deviation * deviation * n_claims))
    n_large = F.sum(F.when(amount > LARGE_CLAIM, n_claims).otherwise(0))
    concentration = _concentration(
        money_sum(p90.from_upper, n_claims), total, F.sum(n_claims)
    )
    return sorted_amounts.rows.groupBy("location_id", "n_amounts").agg(
        null_to_zero(total).alias("total_claim_amount"),
        F.try_divide(total, n_amounts).alias("avg_claim_amount"),
        median.of_group().alias("median_claim_amount"),
        p90.of_group().alias("p90_claim_amount"),
        F.max(amount).alias("max_claim_amount"),
        sample_stddev(sum_sq_dev, n_amounts).alias("claim_amount_std"),
        (n_large / F.sum(n_claims)).alias("large_claim_ratio"),
        concentration.alias("top10_amount_ratio"),
        *extra_aggs,
    )


def _concentration(top_amount: Column, total: Column, n_claims: Column) -> Column:
    return F.when((n_claims >= 2) & (total > 0), top_amount / total).otherwise(0.0)
