"""Exact medians of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, median, percentile_approx

from tickmood.functions.statistics import clamp
from tickmood.operators.joins import join_lookup


def exact_median(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    output_col: str,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the median of each key's non-null values, averaging the middle two for an even count.

    Spark's built-in ``median`` holds all distinct values of a group in one task. Here a quantile sketch
    with bounded rank error first finds lower and upper bounds for the median. Clamping to those bounds
    preserves the median while leaving only about ``8 / accuracy`` of the distinct values.
    """
    values_df = df.filter(col(value_col).isNotNull()).select(*key, value_col)
    margin = 3 / accuracy
    quantiles = [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)]
    bounds_df = values_df.groupBy(*key).agg(
        percentile_approx(value_col, quantiles, accuracy).alias("bounds")
    )
    clamped = clamp(col(value_col), col("bounds")[0], col("bounds")[1])
    return (
        join_lookup(values_df, bounds_df, key)
        .groupBy(*key)
        .agg(median(clamped).alias(output_col))
    )
