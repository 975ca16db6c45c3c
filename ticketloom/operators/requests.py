"""Validation and deduplication of forecast, allocation and scoring requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.numeric import finite_or_null, null_to_false
from ticketloom.operators.skew import lookup
from ticketloom.sources.schemas import RETAILER_FEATURES

# Default and maximum values for request parameters.
DEFAULT_HORIZON_DAYS, MAX_HORIZON_DAYS = 7, 30
DEFAULT_HORIZON_WEEKS, MAX_HORIZON_WEEKS = 1, 8
DEFAULT_TOP_N, MAX_TOP_N = 20, 3000

# All retailer features must be non-negative; these also have an upper bound.
FEATURE_UPPER_BOUNDS = {
    "large_claim_ratio": 1,
    "avg_claim_hour": 23,
    "off_hours_ratio": 1,
    "same_day_claim_ratio": 1,
    "top10_amount_ratio": 1,
}


def check_forecast_requests(requests_df: DataFrame, settings: DataFrame) -> DataFrame:
    """Fill in defaults and add ``violations`` and ``status``: 'invalid', 'unknown_game' or 'ok'."""
    filled_df = requests_df.select(
        "request_id",
        "game_name",
        F.coalesce("horizon_days", F.lit(DEFAULT_HORIZON_DAYS)).alias("horizon_days"),
        finite_or_null(F.coalesce("jackpot_amount", F.lit(0.0))).alias(
            "jackpot_amount"
        ),
    ).distinct()
    rules = {
        "game_name": F.col("game_name").isNotNull(),
        "horizon_days": F.col("horizon_days").between(1, MAX_HORIZON_DAYS),
        "jackpot_amount": F.col("jackpot_amount") >= 0,
    }
    known_games_df = settings.select("game_name", F.lit(True).alias("is_listed"))
    joined_df = lookup(
        filled_df,
        known_games_df,
        ["game_name"],
        ["request_id"],
        n_keys=settings.count(),
    )
    is_valid = F.col("is_valid")
    is_listed = F.col("is_listed")
    status = (
        F.when(~is_valid, "invalid").when(is_listed, "ok").otherwise("unknown_game")
    )
    validated_df = _with_violations(joined_df, rules)
    return validated_df.select(*filled_df.columns, status.alias("status"), "violations")


def check_allocation_requests(requests_df: DataFrame) -> DataFrame:
    """Fill in defaults and add ``violations`` (the names of invalid columns) and ``is_valid``."""
    defaults = {"horizon_weeks": DEFAULT_HORIZON_WEEKS, "top_n": DEFAULT_TOP_N}
    filled_df = requests_df.select("request_id", *defaults).fillna(defaults).distinct()
    rules = {
        "horizon_weeks": F.col("horizon_weeks").between(1, MAX_HORIZON_WEEKS),
        "top_n": F.col("top_n").between(1, MAX_TOP_N),
    }
    return _with_violations(filled_df, rules)


def check_score_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate scoring requests and add ``violations`` and ``is_valid``."""
    deduplicated_df = requests_df.select(
        "request_id", "location_id", *RETAILER_FEATURES
    ).distinct()
    return check_profiles(deduplicated_df)


def check_profiles(profiles_df: DataFrame) -> DataFrame:
    """Add ``violations`` and ``is_valid``, requiring an id and all retailer features in range."""
    rules = {"location_id": F.col("location_id").isNotNull()}
    for name in RETAILER_FEATURES:
        upper_bound_sql = (
            f"<= {FEATURE_UPPER_BOUNDS[name]}"
            if name in FEATURE_UPPER_BOUNDS
            else "< double('inf')"
        )
        rules[name] = F.expr(f"{name} >= 0 AND {name} {upper_bound_sql}")
    return _with_violations(profiles_df, rules)


def _with_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    violations = F.concat_ws(
        ",", *(F.when(~null_to_false(rule), name) for name, rule in rules.items())
    )
    return df.withColumn("violations", violations).withColumn(
        "is_valid", F.col("violations") == ""
    )
