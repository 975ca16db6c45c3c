"""The July-based fiscal calendar and the 52-week planning year."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketloom.functions.numeric import as_indicator

FIRST_FISCAL_MONTH = 7
WEEKS_PER_YEAR = 52
WEEKS_PER_QUARTER = 13


def fiscal_year(date: Column | str) -> Column:
    """Return the fiscal year, named after the calendar year in which it ends."""
    return F.year(date) + (F.month(date) >= FIRST_FISCAL_MONTH).cast("int")


def fiscal_period_columns(date: Column | str) -> dict[str, Column]:
    """Return the fiscal year and quarter (Q1 is July to September), calendar month and ISO week."""
    months_into_year = F.pmod(F.month(date) - FIRST_FISCAL_MONTH, F.lit(12))
    return {
        "fiscal_year": fiscal_year(date),
        "fiscal_quarter": (F.floor(months_into_year / 3) + 1).cast("int"),
        "fiscal_month": F.month(date),
        "fiscal_week": F.weekofyear(date),
    }


def calendar_features(date: Column | str) -> dict[str, Column]:
    """Build calendar features for a date. Monday (weekday 0) has no indicator column."""
    weekday = F.weekday(date)
    return {
        "day_of_week": weekday,
        "month": F.month(date),
        "quarter": F.quarter(date),
        "fiscal_year": fiscal_year(date),
        "week_of_year": F.weekofyear(date),
        "is_weekend": as_indicator(weekday >= 5),
        **{f"dow_{day}": as_indicator(weekday == day) for day in range(1, 7)},
    }


def cyclical_week_features(week: Column) -> dict[str, Column]:
    """Return the week's quarter and a sine/cosine encoding that makes weeks 52 and 1 adjacent."""
    week = week.cast("double")
    angle = 2 * math.pi * week / WEEKS_PER_YEAR

    def snap_to_zero(value: Column) -> Column:
        return F.when(F.abs(value) <= 1e-12, 0.0).otherwise(value)

    quarter = F.least(F.floor((week - 1) / WEEKS_PER_QUARTER) + 1, F.lit(4))
    return {
        "week_sin": snap_to_zero(F.sin(angle)),
        "week_cos": snap_to_zero(F.cos(angle)),
        "fiscal_quarter": quarter.cast("double"),
    }


def add_weeks(year: Column, week: Column, n_weeks: Column) -> dict[str, Column]:
    """Add ``n_weeks`` to a fiscal year and week, assuming 52 weeks per year."""
    total_weeks = week.cast("long") + n_weeks
    year_offset = F.greatest(F.floor((total_weeks - 1) / WEEKS_PER_YEAR), F.lit(0))
    return {
        "fiscal_year": (year + year_offset).cast("int"),
        "fiscal_week": (total_weeks - year_offset * WEEKS_PER_YEAR).cast("int"),
    }
