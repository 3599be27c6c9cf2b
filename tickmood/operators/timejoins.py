"""As-of joins and time-window aggregates between instants and ticks, linear in the size of both inputs.

A range join would pair every instant of a busy ticker with every nearby tick. Instead, instants and
ticks are unioned, partitioned by ticker and second, and sorted, and the result is taken from a running
aggregate. Other seconds contribute only through their per-second aggregates.

Both inputs must be unique on ``ticker`` and ``timestamp``. The size of a window partition is therefore
bounded by the number of microseconds in a second, however skewed the tickers are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    explode,
    last,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from tickmood.functions.clock import MICROS_PER_SECOND, epoch_micros, add_minutes
from tickmood.functions.columns import column, floor_div
from tickmood.operators.joins import union_by_name
from tickmood.operators.series import (
    AggregateSpecs,
    build_aggregate_columns,
    to_merge_specs,
)

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_BLOCK_KEY = ["second", "ticker"]
_SECONDS_PER_MINUTE, _SECONDS_PER_HOUR = 60, 3600


def with_latest_tick(
    instants: DataFrame, ticks_df: DataFrame, value_col: str, within_minutes: int
) -> DataFrame:
    """As-of join: add ``tick_time`` and ``value_col`` from the latest tick at or before each instant.

    Both are null if that tick is more than ``within_minutes`` older than the instant. ``instants`` may
    have additional columns and a small number of duplicates.
    """
    probes_df = _with_epoch_second(instants)
    ticks_df = _with_epoch_second(ticks_df.select("ticker", "timestamp", value_col))
    # Seed each second with the last tick before it. The seed row's timestamp is null, so it sorts first.
    seed_df = _find_preceding_ticks(
        probes_df, ticks_df, value_col, within_minutes * _SECONDS_PER_MINUTE
    )
    tick_structs_df = ticks_df.select(
        *_BLOCK_KEY, "timestamp", struct("timestamp", value_col).alias("tick")
    )
    combined_df = union_by_name(
        [seed_df, tick_structs_df, probes_df.withColumn("asks", lit(True))]
    )

    cumulative_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("timestamp", "asks")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    matched_df = combined_df.withColumn(
        "latest", last("tick", ignorenulls=True).over(cumulative_window)
    ).filter("asks")
    recent_tick = when(
        col("latest.timestamp") >= add_minutes("timestamp", -within_minutes),
        col("latest"),
    )
    return matched_df.select(
        *instants.columns,
        recent_tick["timestamp"].alias("tick_time"),
        recent_tick[value_col].alias(value_col),
    )


def _find_preceding_ticks(
    probes_df: DataFrame, ticks_df: DataFrame, value_col: str, lookback_seconds: int
) -> DataFrame:
    """Return the last ``tick`` before each second in ``probes_df``, searching back at least ``lookback_seconds``."""
    seconds_df = (
        union_by_name([ticks_df, probes_df.select(*_BLOCK_KEY)])
        .groupBy(*_BLOCK_KEY)
        .agg(
            struct(
                F.max("timestamp").alias("timestamp"),
                max_by(value_col, "timestamp").alias(value_col),
            ).alias("close"),
            bool_or(col("timestamp").isNull()).alias("asked"),
        )
    )
    first_hour, last_hour = (
        floor_div(col("second") + offset, _SECONDS_PER_HOUR)
        for offset in (0, lookback_seconds)
    )
    preceding_window = (
        Window.partitionBy("hour", "ticker")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    replicated_df = seconds_df.withColumn(
        "hour", explode(sequence(first_hour, last_hour))
    )
    filled_df = replicated_df.withColumn("tick", F.max("close").over(preceding_window))
    return filled_df.filter(col("asked") & (col("hour") == first_hour)).select(
        *_BLOCK_KEY, "tick"
    )


def aggregate_next_minute(
    instants: DataFrame, ticks_df: DataFrame, folds: AggregateSpecs
) -> DataFrame:
    """Compute the aggregates in ``folds`` over the ticks in ``[instant, instant + 60s)`` for each instant.

    The interval is split into a leading partial second, 59 whole seconds and a trailing partial second.
    """
    values = ticks_df.select(
        "ticker",
        "timestamp",
        *(column(value).alias(name) for name, (_, value) in folds.items()),
    )
    instants = instants.select("ticker", "timestamp", col("timestamp").alias("instant"))
    folds = to_merge_specs(folds)
    partials_df = union_by_name(
        agg_fn(instants, _with_epoch_second(values), folds)
        for agg_fn in (_aggregate_partial_seconds, _aggregate_whole_seconds)
    )
    return partials_df.groupBy("ticker", col("instant").alias("timestamp")).agg(
        *build_aggregate_columns(folds)
    )


def _aggregate_partial_seconds(
    instants: DataFrame, values: DataFrame, folds: AggregateSpecs
) -> DataFrame:
    """Aggregate the partial seconds at both ends of each instant's interval, using two marker rows.

    Within its own second, the start marker covers ticks at or after it, and the end marker ticks before it.
    """
    markers_df = instants.withColumn("step", explode(lit([0, 1])))
    combined_df = union_by_name(
        [
            values,
            _with_epoch_second(
                markers_df.withColumn("timestamp", add_minutes("instant", col("step")))
            ),
        ]
    )
    is_tick = col("instant").isNull()
    per_second_window = Window.partitionBy(*_BLOCK_KEY)
    prefix_window = per_second_window.orderBy("timestamp", is_tick).rowsBetween(
        *_CUMULATIVE_FRAME
    )
    suffix_window = per_second_window.orderBy(
        desc("timestamp"), is_tick.desc()
    ).rowsBetween(*_CUMULATIVE_FRAME)
    is_start_marker = col("step") == 0
    aggregated_df = combined_df.withColumns(
        {
            name: when(
                is_start_marker, agg.aggregate(name).over(suffix_window)
            ).otherwise(agg.aggregate(name).over(prefix_window))
            for name, (agg, _) in folds.items()
        }
    )
    return aggregated_df.filter(~is_tick)


def _aggregate_whole_seconds(
    instants: DataFrame, values: DataFrame, folds: AggregateSpecs
) -> DataFrame:
    """Aggregate the 59 whole seconds after each instant, computed once for all instants in the same second."""
    instants = _with_epoch_second(instants)
    following_seconds = sequence(
        col("second") + 1, col("second") + _SECONDS_PER_MINUTE - 1
    )
    required_seconds_df = (
        instants.select(*_BLOCK_KEY)
        .distinct()
        .select(
            "ticker",
            col("second").alias("own_second"),
            explode(following_seconds).alias("second"),
        )
    )
    totals_df = required_seconds_df.join(
        values.groupBy(*_BLOCK_KEY).agg(*build_aggregate_columns(folds)), _BLOCK_KEY
    )
    return instants.join(
        totals_df.groupBy(col("own_second").alias("second"), "ticker").agg(
            *build_aggregate_columns(folds)
        ),
        _BLOCK_KEY,
    )


def _with_epoch_second(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "second", floor_div(epoch_micros("timestamp"), MICROS_PER_SECOND)
    )
