"""Order-dependent operators for long series that avoid processing a whole series in one task.

A window partitioned by ticker would sort all rows of the busiest ticker on one core. These operators
split a series into blocks by position, compute within each block, and share only partial aggregates
or boundary rows between blocks. Their results equal those of the plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tickmood.functions.clock import MINUTES_PER_DAY, epoch_minute
from tickmood.functions.columns import ColumnOrName, column, floor_div, all_not_null
from tickmood.operators.joins import union_by_name


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged. Null represents an empty input."""

    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda a, b: coalesce(a + b, a, b))
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)

AggregateSpecs = Mapping[str, tuple[MergeableAggregate, ColumnOrName]]


class MinuteBlocks:
    """A table with one row per ticker and minute, split into overlapping blocks for bounded windows.

    ``rows`` duplicates rows near a block boundary into the neighbouring block, so that each row has
    ``before`` minutes of lookback and ``after`` minutes of lookahead. Compute window columns on
    ``rows``, then drop the duplicates with ``without_margins``.
    """

    def __init__(
        self,
        minutes: DataFrame,
        before: int = 0,
        after: int = 0,
        width: int = MINUTES_PER_DAY,
    ) -> None:
        minute = col("minute")
        block_ids = sequence(
            floor_div(minute - after, width), floor_div(minute + before, width)
        )
        self.rows = minutes.withColumn(
            "minute", epoch_minute("window_start")
        ).withColumn("block", explode(block_ids))
        self.window = Window.partitionBy("ticker", "block").orderBy("minute")
        self.start = col("block") * width
        self._own = col("block") == floor_div(minute, width)

    def between(self, start_offset: int, end_offset: int) -> WindowSpec:
        """Return the range frame from ``start_offset`` to ``end_offset`` clock minutes after a row."""
        return self.window.rangeBetween(start_offset, end_offset)

    def at(self, value: ColumnOrName, offset: int) -> Column:
        """Return the value exactly ``offset`` clock minutes after a row, or null if that minute is missing."""
        return first(value).over(self.between(offset, offset))

    def without_margins(self, df: DataFrame) -> DataFrame:
        return df.filter(self._own).drop("block", "minute")


def with_previous_row(
    df: DataFrame,
    key_cols: Sequence[str],
    position: Column,
    block_widths: Sequence[int],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns``, or null for each key's first row.

    ``position`` is an integer that is unique within a key. Each of the ``block_widths`` must be a
    multiple of the one before; only a block's first and last rows are passed to the next level.
    """
    block_cols = [floor_div(position, block_widths[0])] if block_widths else []
    window = Window.partitionBy(*key_cols, *block_cols).orderBy(position)
    previous = lag(struct(*columns)).over(window)
    if not block_widths:
        return df.withColumn("previous", previous)
    is_first_col = f"first_in_{block_widths[0]}"
    is_last_col = f"last_in_{block_widths[0]}"
    lagged_df = df.withColumns(
        {"previous": previous, is_last_col: lead(lit(True)).over(window).isNull()}
    )
    lagged_df = lagged_df.withColumn(is_first_col, col("previous").isNull())
    boundary_df = with_previous_row(
        lagged_df.filter(col(is_first_col) | col(is_last_col)),
        key_cols,
        position,
        block_widths[1:],
        columns,
    )
    return (
        lagged_df.filter(~col(is_first_col))
        .unionByName(boundary_df.filter(is_first_col))
        .drop(is_first_col, is_last_col)
    )


def with_preceding_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    position: Column,
    block_widths: Sequence[int],
    folds: AggregateSpecs,
) -> DataFrame:
    """Add each aggregate in ``folds``, computed over the key's preceding rows, or null if there are none.

    ``position`` and ``block_widths`` are as in ``with_previous_row``; each block passes one row of
    partial aggregates to the next level.
    """
    if not block_widths:
        preceding_window = _preceding_rows_window(key_cols, position)
        return df.withColumns(
            {
                name: agg.aggregate(value).over(preceding_window)
                for name, (agg, value) in folds.items()
            }
        )
    block_col = f"block_of_{block_widths[0]}"
    order_col = f"order_in_{block_widths[0]}"
    values_df = df.withColumns(
        {
            block_col: position - pmod(position, lit(block_widths[0])),
            order_col: position,
            **{name: column(value) for name, (_, value) in folds.items()},
        }
    )
    folds = to_merge_specs(folds)
    block_totals_df = values_df.groupBy(block_col, *key_cols).agg(
        *build_aggregate_columns(folds)
    )
    # Seed each block with an extra row aggregating all earlier blocks. Its order is null, so it sorts first.
    seed_df = with_preceding_aggregates(
        block_totals_df, key_cols, col(block_col), block_widths[1:], folds
    )
    cumulative_df = with_preceding_aggregates(
        union_by_name([values_df, seed_df]),
        [block_col, *key_cols],
        col(order_col),
        (),
        folds,
    )
    return cumulative_df.filter(all_not_null(order_col)).drop(block_col, order_col)


def merge_spans(
    spans_df: DataFrame,
    key_cols: Sequence[str],
    gap: int,
    width: int,
    folds: AggregateSpecs | None = None,
) -> DataFrame:
    """Merge each key's integer spans ``[first, last]`` that lie at most ``gap`` apart.

    No input span may cross a multiple of ``width``. The first pass merges spans within those blocks.
    Only spans near a block boundary can merge further, so only they share one window partition per
    key in the second pass.
    """
    folds = folds or {}

    def merge_within_blocks(df: DataFrame, agg_specs: AggregateSpecs) -> DataFrame:
        preceding_window = _preceding_rows_window([*key_cols, "block"], col("first"))
        continues_run = col("first") <= F.max("last").over(preceding_window) + gap
        run_starts_df = df.withColumn(
            "opens", when(continues_run, None).otherwise(col("first"))
        )
        runs_df = run_starts_df.withColumn(
            "run", coalesce("opens", F.max("opens").over(preceding_window))
        )
        return runs_df.groupBy(*key_cols, "block", "run").agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *build_aggregate_columns(agg_specs),
        )

    block_spans_df = merge_within_blocks(
        spans_df.withColumn("block", floor_div("first", width)), folds
    )
    block = col("block")
    is_interior = (floor_div(col("first") - gap, width) == block) & (
        floor_div(col("last") + gap, width) == block
    )
    return merge_within_blocks(
        block_spans_df.withColumn("block", when(is_interior, block)),
        to_merge_specs(folds),
    ).drop("block", "run")


def build_aggregate_columns(folds: AggregateSpecs) -> list[Column]:
    return [agg.aggregate(value).alias(name) for name, (agg, value) in folds.items()]


def to_merge_specs(folds: AggregateSpecs) -> AggregateSpecs:
    """Return the aggregate specs that merge the partial results of ``folds``."""
    return {name: (agg, name) for name, (agg, _) in folds.items()}


def _preceding_rows_window(key_cols: Sequence[str], position: Column) -> WindowSpec:
    return (
        Window.partitionBy(*key_cols)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
