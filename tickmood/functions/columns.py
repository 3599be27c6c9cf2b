"""Small helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_not_null(*names: str) -> Column:
    """Return true where none of the named columns is null."""
    return all_of(col(name).isNotNull() for name in names)


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    value = column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a higher-order function."""
    return transform(array(value), lambda x: func(x))[0]


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters cannot be pushed through its projection.

    Catalyst pushes a filter below a projection by inlining the projected expression, which evaluates
    an expensive parse twice. It does not inline the output of a single-element generator.
    """
    return explode(array(value))


def collect_dense_array(
    position: ColumnOrName, value: ColumnOrName, size: int
) -> Column:
    """Aggregate a group's values into a dense array of length ``size``, filling missing positions with 0.

    Positions range from 1 to ``size`` and must be unique within the group.
    """
    entry = struct(
        column(position).cast("int").alias("place"), column(value).alias("value")
    )
    sentinel = struct(lit(size + 1).alias("place"), lit(0.0).alias("value"))

    def densify(entries: Column) -> Column:
        def with_leading_zeros(entry: Column, i: Column) -> Column:
            gap_size = (
                entry["place"] - coalesce(get(entries, i - 1)["place"], lit(0)) - 1
            )
            return array_append(array_repeat(lit(0.0), gap_size), entry["value"])

        return F.slice(flatten(transform(entries, with_leading_zeros)), 1, size)

    return bind(array_append(sort_array(collect_list(entry)), sentinel), densify)
