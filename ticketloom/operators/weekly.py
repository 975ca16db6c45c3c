"""The weekly sales hierarchy: a system-wide time series and a location-level panel."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.calendar import cyclical_week_features, add_weeks
from ticketloom.functions.lags import LagFeatures
from ticketloom.functions.numeric import finite_or_null, money_sum, null_to_zero
from ticketloom.runtime import broadcast_if_small, materialize

WEEK = ["fiscal_year", "fiscal_week"]
TEST_WEEKS = 52
TRAILING_WEEKS = 13

SYSTEM_LAGS = LagFeatures(lags=(1, 2, 4, 8, 13), means=(4, 8, 13), trend=(4, 13))
SYSTEM_FEATURES = ("week_sin", "week_cos", "fiscal_quarter", *SYSTEM_LAGS.names)


def total_by_week(sales: DataFrame) -> DataFrame:
    """Compute ``system_sales`` per non-null fiscal year and week. Supports streaming input."""
    total = null_to_zero(money_sum(finite_or_null("weekly_sale_amount")))
    return _filter_dated_sales(sales).groupBy(*WEEK).agg(total.alias("system_sales"))


def total_by_location_week(sales: DataFrame) -> DataFrame:
    """Sum sales, including adjustments, per location and week; null if no amount is finite.

    The output has the same columns as the input, so partial totals can be re-aggregated.
    """
    total = money_sum(finite_or_null("weekly_sale_amount"))
    return (
        _filter_dated_sales(sales)
        .groupBy(*WEEK, "location_id")
        .agg(total.alias("weekly_sale_amount"))
    )


def number_weeks(totals: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based ``week_index``.

    The unpartitioned window is safe because there is one row per week regardless of sales volume.
    """
    week_index = F.row_number().over(Window.orderBy(*WEEK)) - 1
    return totals.select(week_index.alias("week_index"), *WEEK, "system_sales")


def with_system_features(
    series: DataFrame, lags: LagFeatures = SYSTEM_LAGS
) -> DataFrame:
    """Add cyclical, lag and rolling features to the system-wide series."""
    lag_features = lags.over("system_sales", Window.orderBy("week_index"))
    return series.withColumns(
        cyclical_week_features(F.col("fiscal_week")) | lag_features
    )


@dataclass(frozen=True)
class WeeklySales:
    """Raw weekly ``sales`` and their materialized system-wide ``series``."""

    sales: DataFrame
    series: DataFrame
    n_weeks: int

    @classmethod
    def of(cls, sales: DataFrame) -> "WeeklySales":
        """Build an instance by aggregating ``sales`` by week."""
        series = materialize(number_weeks(total_by_week(sales)))
        return cls(sales, series, series.count())

    def in_last(self, weeks: Column | int) -> Column:
        """Return whether a row's ``week_index`` is within the last ``weeks``."""
        return F.col("week_index") >= self.n_weeks - weeks

    def split(self, test_weeks: int = TEST_WEEKS) -> Column:
        """Return 'test' for rows in the last ``test_weeks``, otherwise 'train'."""
        return F.when(self.in_last(test_weeks), "test").otherwise("train")

    def lookup(self, lookup_df: DataFrame, rows_per_week: int = 1) -> DataFrame:
        """Broadcast a per-week lookup table for joining to the panel, if it is small enough."""
        return broadcast_if_small(lookup_df, self.n_weeks * rows_per_week)

    def features(self) -> DataFrame:
        """Return the series with its 12 forecasting features."""
        return with_system_features(self.series)

    def panel(self) -> DataFrame:
        """Return one row per location and reported week. Missing weeks are not filled in."""
        location_totals = total_by_location_week(
            self.sales.filter(F.col("location_id").isNotNull())
        )
        week_lookup = self.lookup(self.series.select(*WEEK, "week_index"))
        return location_totals.join(week_lookup, WEEK).select(
            "location_id", "week_index", *WEEK, "weekly_sale_amount"
        )

    def weeks_ahead(self, horizon: int, history: int, n_origins: int = 1) -> DataFrame:
        """Return one row per forecast ``step`` after each of the last ``n_origins`` weeks.

        ``recent`` holds the last ``history`` totals up to and including the origin week.
        """
        if horizon < 1:
            raise ValueError("the horizon must be at least one week")
        trailing_window = Window.orderBy("week_index").rowsBetween(1 - history, 0)
        year, week, step = map(F.col, (*WEEK, "step"))
        return (
            self.series.withColumn(
                "recent", F.collect_list("system_sales").over(trailing_window)
            )
            .filter(self.in_last(n_origins))
            .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
            .withColumns(
                {"week_index": F.col("week_index") + step} | add_weeks(year, week, step)
            )
            .drop("system_sales")
        )


def summarize_holdout(weekly: WeeklySales, test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Summarize the weeks, location-weeks, locations and sales in the train and test splits."""
    split = weekly.split(test_weeks).alias("split")
    week_stats = weekly.series.groupBy(split).agg(
        F.count("*").cast("int").alias("n_weeks"),
        F.min("week_index").alias("first_week_index"),
        F.max("week_index").alias("last_week_index"),
        money_sum("system_sales").alias("total_sales"),
    )
    location_stats = weekly.panel().groupBy(split).agg(*panel_counts())
    return week_stats.join(location_stats, "split", "left").select(
        *week_stats.drop("total_sales").columns,
        null_to_zero("n_location_weeks").alias("n_location_weeks"),
        null_to_zero("n_locations").alias("n_locations"),
        "total_sales",
    )


def panel_counts() -> list[Column]:
    """Return aggregate expressions that count panel rows and distinct locations."""
    return [
        F.count("*").alias("n_location_weeks"),
        F.count_distinct("location_id").alias("n_locations"),
    ]


def extend_by_moving_average(
    weekly: WeeklySales, horizon: int, window: int = 4
) -> DataFrame:
    """Recursively forecast each future week as the mean of the preceding ``window`` weeks."""
    forecast_expr = f"""aggregate(
        sequence(1, step),
        recent,
        (known, ahead) -> array_append(
            known, aggregate(slice(known, ahead, {window}), 0D, (sum, x) -> sum + x) / {window}
        )
    )"""
    return (
        weekly.weeks_ahead(horizon, history=window)
        .filter(F.size("recent") == window)
        .withColumn("predicted_system_sales", F.element_at(F.expr(forecast_expr), -1))
        .drop("recent")
    )


def in_latest_weeks(sales: DataFrame, weeks: int = TRAILING_WEEKS) -> DataFrame:
    """Filter sales to the latest ``weeks`` distinct weeks.

    The start week is collected first, since only a literal bound lets the scan skip older files.
    """
    latest_weeks = (
        _filter_dated_sales(sales)
        .select(*WEEK)
        .distinct()
        .orderBy(*map(F.desc, WEEK))
        .limit(weeks)
    )
    first_year, first_week = min(latest_weeks.collect(), default=(None, None))
    year, week = map(F.col, WEEK)
    return _filter_dated_sales(sales).filter(
        (year > first_year) | ((year == first_year) & (week >= first_week))
    )


def _filter_dated_sales(sales: DataFrame) -> DataFrame:
    return sales.filter("fiscal_year IS NOT NULL AND fiscal_week IS NOT NULL")
