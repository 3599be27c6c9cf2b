"""Assign global row numbers without moving the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from tickmood.functions.columns import ColumnOrName
from tickmood.sources.scratch import materialize, new_scratch_path, store

# Spark's output file names contain the task's partition ID and a per-task file counter.
_PART_FILE_PATTERN = r"part-(\d+)-.*c(\d+)\."


class NumberedTable(NamedTuple):
    rows: DataFrame
    size: int


def write_with_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    path: str | None = None,
) -> NumberedTable:
    """Write ``df`` sorted to ``path`` and read it back with 1-based row numbers in a leading ``output_col``.

    A row's number is its index in its file plus the row count of all preceding files. Only the per-file
    counts pass through a single task, and since the files are immutable, task retries give the same numbers.
    """
    stored_df = store(
        df.orderBy(*order_by), path or new_scratch_path(df.sparkSession, "sorted")
    )
    file_col, index_col, offset_col = (
        f"{output_col}_{suffix}" for suffix in ("file", "index", "start")
    )
    indexed_df = stored_df.select(
        "*",
        col("_metadata.file_name").alias(file_col),
        col("_metadata.row_index").alias(index_col),
    )
    file_order_window = Window.orderBy(
        *(
            regexp_extract(file_col, _PART_FILE_PATTERN, group).cast("long")
            for group in (1, 2)
        )
    )
    first_row_number = F.sum("count").over(file_order_window) - col("count") + 1
    offsets_df = materialize(
        indexed_df.groupBy(file_col)
        .count()
        .select(file_col, first_row_number.alias(offset_col))
    )
    numbered_df = indexed_df.join(offsets_df, file_col).select(
        (col(offset_col) + col(index_col)).alias(output_col), "*"
    )
    return NumberedTable(
        numbered_df.drop(file_col, index_col, offset_col), stored_df.count()
    )
