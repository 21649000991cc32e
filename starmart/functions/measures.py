"""Aggregates and window measures with the null handling that reports need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, when


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(column: str, condition: Column | None = None) -> Column:
    """Sum a column, optionally filtered by `condition`. Return 0 if there are no values to sum."""
    value = col(column) if condition is None else when(condition, col(column))
    return zero_if_null(F.sum(value))


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of a whole column as a scalar subquery, usable in any DataFrame."""
    return df.agg(F.sum(column)).scalar()


def has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple distinct values, without a variance's rounding error."""
    return F.min(column) < F.max(column)


def lag_by_period(
    column: str, period: str, window: WindowSpec, step: int = 1
) -> Column:
    """Return the previous row's value if its `period` is exactly `step` earlier, otherwise null.

    `window` must be ordered by `period`.
    """
    is_consecutive = lag(period).over(window) == col(period) - step
    return when(is_consecutive, lag(column).over(window))
