"""Numeric column helpers that handle nulls, non-finite values and rounding error."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MACHINE_EPSILON = 2.0**-52
_LARGEST_EXACT_DOLLARS = 1e13


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def null_to_false(condition: Column | str) -> Column:
    """Replace null with false."""
    return F.coalesce(condition, F.lit(False))


def as_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return null_to_false(condition).cast("int")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if either is null or the denominator is 0."""
    return null_to_zero(F.try_divide(numerator, denominator))


def split_cents(amount: Column | str) -> tuple[Column, Column]:
    """Split a dollar amount into whole cents and a remainder in dollars."""
    amount = as_column(amount)
    cents = F.when(
        F.abs(amount) < _LARGEST_EXACT_DOLLARS, F.rint(amount * 100)
    ).otherwise(0.0)
    return cents, amount - cents / 100


def money_sum(
    amount: Column | str, weight: Column | int = 1, over: WindowSpec | None = None
) -> Column:
    """Sum dollar amounts, each multiplied by ``weight``. Return null if there are no amounts.

    Whole cents add up exactly, so the total doesn't depend on how rows are partitioned and
    refunds cancel to exactly 0. Fractional cents are summed separately so they are not lost.
    """
    cents, remainder = (F.sum(part * weight) for part in split_cents(amount))
    if over is not None:
        cents = cents.over(over)
        remainder = remainder.over(over)
    return cents / 100 + remainder


def sample_stddev(sum_squared_deviations: Column, count: Column) -> Column:
    """Compute the sample standard deviation from aggregates, or 0 for fewer than two values."""
    variance = F.greatest(sum_squared_deviations, F.lit(0.0)) / (count - 1)
    return F.when(count > 1, F.sqrt(variance)).otherwise(0.0)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two arrays of equal length."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def hash_fraction(key: Column | str, seed: int) -> Column:
    """Hash a key to a uniform value in (0, 1] that is deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 1) / 2.0**53
