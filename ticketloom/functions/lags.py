"""Lag and rolling-mean features of a sales series."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LagFeatures:
    """Which earlier values of a series describe a row. They count rows, not days.

    ``trend`` names two of the ``means``: the feature is the first minus the second.
    """

    lags: tuple[int, ...]
    means: tuple[int, ...]
    trend: tuple[int, int]

    @property
    def reach(self) -> int:
        """How many rows back the features look."""
        return max(*self.lags, *self.means)

    @property
    def names(self) -> tuple[str, ...]:
        """The feature columns, in model order."""
        lags = (f"sales_lag_{rows}" for rows in self.lags)
        means = (f"sales_roll_{rows}" for rows in self.means)
        return (*lags, *means, "sales_trend")

    def over(self, sales: str, series: WindowSpec) -> dict[str, Column]:
        """The features as window expressions. A mean is null unless its frame is full."""

        def mean(rows: int) -> Column:
            frame = series.rowsBetween(-rows, -1)
            return F.when(
                F.count(sales).over(frame) == rows, F.sum(sales).over(frame) / rows
            )

        lags = [F.lag(sales, rows).over(series) for rows in self.lags]
        means = {rows: mean(rows) for rows in self.means}
        trend = means[self.trend[0]] - means[self.trend[1]]
        return dict(zip(self.names, [*lags, *means.values(), trend]))

    def after(self, histories: np.ndarray) -> np.ndarray:
        """The same features for the value that follows each row of ``histories``.

        Recursive forecasts need this form, because their history grows inside a task.
        """
        lags = [histories[:, -rows] for rows in self.lags]
        # Adding from left to right, as the window frame does, gives the very same doubles.
        means = {
            rows: histories[:, -rows:].cumsum(axis=1)[:, -1] / rows
            for rows in self.means
        }
        trend = means[self.trend[0]] - means[self.trend[1]]
        return np.column_stack([*lags, *means.values(), trend])
