"""Statistical aggregates that return null when the result is undefined, even in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_samp,
    greatest,
    least,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from tickmood.functions.columns import ColumnOrName, column


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    return try_divide(F.sum(column(value) * column(weight)), F.sum(weight))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group has at least two distinct values. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def correlation(
    x: ColumnOrName,
    y: ColumnOrName,
    least_pairs: int = 2,
    over: WindowSpec | None = None,
) -> Column:
    """Compute the Pearson correlation of rows where both values are non-null, per group or over the window ``over``.

    Return null if there are fewer than ``least_pairs`` pairs or either column is constant.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if over is None else aggregate.over(over)

    x, y = column(x), column(y)
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    is_defined = (
        (apply_window(count(x)) >= least_pairs)
        & (apply_window(F.min(x)) < apply_window(F.max(x)))
        & (apply_window(F.min(y)) < apply_window(F.max(y)))
    )
    coefficient = try_divide(
        apply_window(covar_samp(x, y)),
        apply_window(stddev_samp(x)) * apply_window(stddev_samp(y)),
    )
    return when(is_defined, clamp(coefficient, -1.0, 1.0))
