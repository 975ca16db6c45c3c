"""Skew-tolerant window calculations.

A standard window processes each group in one task. That is the cheapest plan, and it is used when
a count shows that every group is small. Otherwise the rows are range-partitioned, each partition
is processed independently, and only partial aggregates are exchanged between partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticketloom.functions.numeric import null_to_zero
from ticketloom.runtime import get_rows_per_block, materialize, get_max_group_rows

# An aggregate function that can merge its own partial results (sum, min, max), and its input.
Total = tuple[Callable[[Column | str], Column], Column]


def has_large_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group exceeds the per-task row limit."""
    group_sizes_df = df.groupBy(*keys).count()
    return not group_sizes_df.filter(
        F.col("count") > get_max_group_rows(df.sparkSession)
    ).isEmpty()


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered within each group. No keys means one global order."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    is_split: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        split: bool | None = None,
    ) -> "OrderedGroups":
        """Group and order ``df``. Pass ``split`` to skip the count if group sizes are known."""
        if split is None:
            split = has_large_group(df, keys)
        if split:
            # Range boundaries are sampled, so materialize to keep the partition ids stable.
            partitioned_df = df.repartitionByRange(*keys, *order)
            df = materialize(
                partitioned_df.withColumn(
                    "_piece", F.struct(*keys, F.spark_partition_id())
                )
            )
        return cls(df, tuple(keys), tuple(order), split)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self._rows.drop("_piece")

    def with_columns(self, columns: Mapping[str, Column]) -> "OrderedGroups":
        """Add columns that depend only on the current row."""
        return replace(self, _rows=self._rows.withColumns(dict(columns)))

    def with_totals(
        self,
        totals: Mapping[str, Total] | None = None,
        running: Mapping[str, Column] | None = None,
    ) -> "OrderedGroups":
        """Add ``totals`` over the whole group and ``running`` sums up to and including each row."""
        totals, running = totals or {}, running or {}
        group_window = Window.partitionBy(*self.keys)
        if not self.is_split:
            running_window = _cumulative_window(group_window.orderBy(*self.order))
            return self.with_columns(
                {
                    name: agg_fn(value).over(group_window)
                    for name, (agg_fn, value) in totals.items()
                }
                | {
                    name: F.sum(value).over(running_window)
                    for name, value in running.items()
                }
            )

        partials_df = self._rows.groupBy(*self.keys, "_piece").agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items()),
            *(F.sum(value).alias(name) for name, value in running.items()),
        )
        preceding_window = group_window.orderBy("_piece").rowsBetween(
            Window.unboundedPreceding, -1
        )
        totals_and_offsets_df = partials_df.select(
            "_piece",
            *(
                agg_fn(name).over(group_window).alias(name)
                for name, (agg_fn, _) in totals.items()
            ),
            *(
                null_to_zero(F.sum(name).over(preceding_window)).alias(name)
                for name in running
            ),
        )
        running_window = _cumulative_window(
            Window.partitionBy("_piece").orderBy(*self.order)
        )
        return replace(
            self, _rows=self._rows.join(totals_and_offsets_df, "_piece")
        ).with_columns(
            {
                name: F.col(name) + F.sum(value).over(running_window)
                for name, value in running.items()
            }
        )

    def with_lookback(
        self, lookback: int, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> "OrderedGroups":
        """Add window columns that read at most ``lookback`` preceding rows in a strict order."""
        if not self.is_split:
            return self.with_columns(
                build_columns(Window.partitionBy(*self.keys).orderBy(*self.order))
            )

        # Overlap blocks by copying each one's trailing rows into the next, then drop the copies.
        block_size = max(get_rows_per_block(self._rows.sparkSession), lookback)
        primary_block = F.expr(f"(_position - 1) div {block_size}")
        last_block = F.expr(f"(_position - 1 + {lookback}) div {block_size}")
        block_window = Window.partitionBy(*self.keys, "_block").orderBy("_position")
        numbered_df = self.with_totals(running={"_position": F.lit(1)})._rows
        result_df = (
            numbered_df.withColumn(
                "_block", F.explode(F.sequence(primary_block, last_block))
            )
            .withColumns(dict(build_columns(block_window)))
            .filter(F.col("_block") == primary_block)
        )
        return replace(self, _rows=materialize(result_df.drop("_position", "_block")))


def with_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    split: bool | None = True,
) -> DataFrame:
    """Add a 1-based row number in a strict ``order``, avoiding a single-partition window."""
    return (
        OrderedGroups.of(df, [], order, split)
        .with_totals(running={output_col: F.lit(1)})
        .rows
    )


def top_rows(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in a strict ``order``, even if they don't fit in one task."""
    if limit <= get_max_group_rows(df.sparkSession):
        return df.orderBy(*order).limit(limit)
    return with_rank(df, order, "_rank").filter(F.col("_rank") <= limit).drop("_rank")


@dataclass(frozen=True)
class Percentile:
    """An exact, linearly interpolated percentile of values sorted in ascending order.

    ``reached`` is the cumulative count of non-null values, including the current row, and ``count``
    is their total, so one row can represent any number of equal values.
    """

    fraction: float
    value: Column
    reached: Column
    count: Column

    @property
    def _position(self) -> Column:
        return (self.count - 1) * self.fraction

    @property
    def from_lower(self) -> Column:
        """The value for rows at or after the lower interpolation point, otherwise null."""
        return F.when(self.reached > F.floor(self._position), self.value)

    @property
    def from_upper(self) -> Column:
        """The value for rows at or after the upper interpolation point, otherwise null.

        These values are at or above the percentile.
        """
        return F.when(self.reached > F.ceil(self._position), self.value)

    def between(self, lower: Column, upper: Column) -> Column:
        """Interpolate the percentile between the minimums of ``from_lower`` and ``from_upper``."""
        return lower + (upper - lower) * (self._position - F.floor(self._position))

    def of_group(self) -> Column:
        """Return the percentile as an aggregate. The rows must include both interpolation points."""
        return self.between(F.min(self.from_lower), F.min(self.from_upper))


def with_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fraction: float,
    output_col: str,
    *,
    row_id: str,
    split: bool | None = None,
) -> DataFrame:
    """Add each group's exact percentile of ``value_col``, or null if all its values are null.

    ``row_id`` is a tie-breaker, unique within a group, that lets equal values span partitions.
    """
    if not (has_large_group(df, keys) if split is None else split):
        return df.withColumn(
            output_col,
            F.percentile(value_col, fraction).over(Window.partitionBy(*keys)),
        )
    non_null_flag = F.col(value_col).isNotNull().cast("int")
    percentile = Percentile(
        fraction, F.col(value_col), F.col("_reached"), F.col("_count")
    )
    bounds = {
        "_lower": (F.min, percentile.from_lower),
        "_upper": (F.min, percentile.from_upper),
    }
    return (
        OrderedGroups.of(df, keys, [value_col, row_id], split=True)
        .with_totals(
            {"_count": (F.sum, non_null_flag)}, running={"_reached": non_null_flag}
        )
        .with_totals(bounds)
        .rows.withColumn(
            output_col, percentile.between(F.col("_lower"), F.col("_upper"))
        )
        .drop("_count", "_reached", *bounds)
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
