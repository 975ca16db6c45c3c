"""Build the 25 draw sales forecasting features for all games in a single query plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ticketloom.functions.calendar import calendar_features
from ticketloom.functions.lags import LagFeatures
from ticketloom.functions.numeric import finite_or_null, as_indicator, null_to_zero
from ticketloom.operators.draws import DrawHistory
from ticketloom.operators.ordered import OrderedGroups, with_percentile

DRAW_LAGS = LagFeatures(lags=(1, 2, 3, 7, 14), means=(3, 7, 14), trend=(7, 14))
LARGE_JACKPOT_PERCENTILE = 0.9

# The model's input columns, in the order in which saved models expect them.
DRAW_FEATURES = (
    *(f"dow_{day}" for day in range(1, 7)),
    "month",
    "quarter",
    "fiscal_year",
    "week_of_year",
    "is_weekend",
    "is_draw_day",
    "jackpot_power",
    "jackpot_growth_power",
    "is_large_jackpot",
    "prior_jackpot_power",
    *DRAW_LAGS.names,
)


def with_calendar_features(df: DataFrame, date_col: str = "draw_date") -> DataFrame:
    """Add weekday, month, quarter, fiscal year, ISO week and their indicators."""
    return df.withColumns(calendar_features(date_col))


def with_jackpot_features(history: DrawHistory) -> DataFrame:
    """Add the power-transformed jackpot, jackpot growth and prior jackpot, plus ``is_draw_day``."""
    return history.series().with_lookback(1, _jackpot_columns).rows


def with_sales_lags(history: DrawHistory, lags: LagFeatures = DRAW_LAGS) -> DataFrame:
    """Add lag, rolling mean and trend features for sales."""
    series = history.series(with_settings=False)
    return series.with_lookback(
        lags.reach, lambda window: lags.over("draw_sales", window)
    ).rows


def with_large_jackpot_flag(
    draws: DataFrame, keys: Sequence[str] = ("game_name",), split: bool | None = None
) -> DataFrame:
    """Flag jackpots at or above the group's 90th percentile, added as ``large_threshold``."""
    return with_percentile(
        draws,
        keys,
        "jackpot_amount",
        LARGE_JACKPOT_PERCENTILE,
        "large_threshold",
        row_id="sheet_row",
        split=split,
    ).withColumn(
        "is_large_jackpot",
        as_indicator(F.col("jackpot_amount") >= F.col("large_threshold")),
    )


def with_causal_features(series: OrderedGroups) -> OrderedGroups:
    """Add the 24 features that depend only on the current and preceding draws.

    They are the same in every split of the series, so they are computed once. The input must
    include the game settings columns.
    """
    return series.with_lookback(
        DRAW_LAGS.reach,
        lambda window: _jackpot_columns(window) | DRAW_LAGS.over("draw_sales", window),
    ).with_columns(calendar_features("draw_date"))


def finalize_features(df: DataFrame, keys: Sequence[str], split: bool) -> DataFrame:
    """Add ``is_large_jackpot``, which needs the whole group, and cast all 25 features to double."""
    flagged = with_large_jackpot_flag(df, keys, split)
    return flagged.withColumns(
        {name: F.expr(f"double({name})") for name in DRAW_FEATURES}
    )


def build_draw_features(history: DrawHistory) -> DataFrame:
    """Build all 25 features from each game's full history. Nulls are preserved."""
    series = with_causal_features(history.series())
    return finalize_features(series.rows, series.keys, series.is_split)


def fit_jackpot_exponents(history: DrawHistory) -> DataFrame:
    """Regress log sales on log jackpot for each configured game.

    The result includes the configured exponent for comparison.
    """
    log_values = history.draws.filter("draw_sales > 0 AND jackpot_amount > 0").select(
        "game_name", F.ln("draw_sales").alias("y"), F.ln("jackpot_amount").alias("x")
    )
    has_x_variance = F.min("x") < F.max("x")
    fits = log_values.groupBy("game_name").agg(
        F.count("*").alias("n_draws"),
        F.when(has_x_variance, F.regr_slope("y", "x")).alias("fitted_exponent"),
        F.when(has_x_variance, F.regr_intercept("y", "x")).alias("log_intercept"),
        F.when(has_x_variance & (F.min("y") < F.max("y")), F.regr_r2("y", "x")).alias(
            "r_squared"
        ),
    )
    return history.settings.join(fits, "game_name", "left").select(
        "game_name",
        null_to_zero("n_draws").alias("n_draws"),
        "fitted_exponent",
        "log_intercept",
        "r_squared",
        _jackpot_exponent().alias("configured_exponent"),
    )


def _jackpot_exponent() -> Column:
    return F.coalesce("jackpot_exponent", F.lit(1.0))


def _jackpot_columns(series: WindowSpec) -> dict[str, Column]:
    def power_transform(amount: Column) -> Column:
        return finite_or_null(
            F.pow(F.when(amount < 0, 0.0).otherwise(amount), _jackpot_exponent())
        )

    jackpot = F.col("jackpot_amount")
    prior_jackpot = F.lag(jackpot).over(series)
    growth = F.greatest(jackpot - prior_jackpot, F.lit(0.0))
    is_scheduled = F.array_contains("draw_days", F.weekday("draw_date"))
    return {
        "jackpot_power": power_transform(jackpot),
        "jackpot_growth": growth,
        "jackpot_growth_power": power_transform(growth),
        "prior_jackpot_power": null_to_zero(
            F.when(F.col("use_prior_jackpot"), power_transform(prior_jackpot))
        ),
        "is_draw_day": as_indicator(F.col("draw_days").isNull() | is_scheduled),
    }
