"""Upsert, delete and compact stored tables. Only the affected date partitions are rewritten, and every
operation can be retried after an interruption without losing or duplicating rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickmood.functions.clock import instant
from tickmood.operators.keyed import upsert_rows
from tickmood.sources.scratch import ScratchDirectory
from tickmood.sources.tables import (
    TARGET_FILE_BYTES,
    DatePartitionedTable,
    PartitionDate,
)


def collect_distinct_dates(df: DataFrame, time_column: str) -> set[PartitionDate]:
    """Collect the distinct dates of ``time_column``. Dates have low cardinality, so this is safe on the driver."""
    return {
        day for (day,) in df.select(col(time_column).cast("date")).distinct().collect()
    }


def upsert(
    table: DatePartitionedTable,
    updates_df: DataFrame,
    key: Sequence[str],
    null_safe: bool = False,
    days: Collection[PartitionDate] | None = None,
    insert: bool = True,
) -> None:
    """Replace the rows that match ``updates_df`` by key and insert the rest, creating the table if needed.

    The key must include the table's time column, so a row can only match within its own date partition.
    ``updates_df`` is first materialized to find the affected partitions. Callers that derive it from
    stored rows can skip this by passing ``days``, which must include the date of every update.
    With ``insert=False``, only matched rows are updated, and only in the columns of ``updates_df``.
    """
    if table.time_column not in key:
        raise ValueError(
            f"the key {key} must include the table's time column {table.time_column}"
        )
    if not table.days():
        if insert:
            table.replace_days(updates_df)
        return
    with ScratchDirectory(table.spark) as scratch:
        if days is None:
            updates_df = scratch.keep(updates_df)
            days = collect_distinct_dates(updates_df, table.time_column)
        if days:
            table.replace_days(
                upsert_rows(table.read(days), updates_df, key, null_safe, insert)
            )


def replace_range(
    table: DatePartitionedTable, df: DataFrame, start: datetime, end: datetime
) -> None:
    """Overwrite the time range ``[start, end)`` with the rows of ``df`` in that range."""
    timestamp = col(table.time_column)
    in_range = (timestamp >= instant(start)) & (timestamp < instant(end))
    last_day = (end - timedelta.resolution).date()
    days = {day for day in table.days() if day and start.date() <= day <= last_day}
    table.replace_days(
        table.read(days).filter(~in_range).unionByName(df.filter(in_range)), days
    )


def delete_before(table: DatePartitionedTable, cutoff: datetime) -> set[PartitionDate]:
    """Delete rows older than ``cutoff`` and return the affected dates. Rows with a null time are retained.

    Only the partition containing the cutoff is read. Earlier partitions are overwritten with no rows.
    """
    table.finish_rewrites()
    table.note_expiry(cutoff)
    stored_days = table.days()
    days = {
        day for day in stored_days if day and datetime.combine(day, time.min) < cutoff
    }
    if cutoff.date() in days and not table.day_begins_before(cutoff):
        days.remove(cutoff.date())
    if days:
        retained_df = table.read(days & {cutoff.date()}).filter(
            col(table.time_column) >= instant(cutoff)
        )
        file_counts = {
            day: usage.files for day, usage in table.usage([cutoff.date()]).items()
        }
        table.replace_days(retained_df, days, most_files=file_counts)
    return days


def compact(
    table: DatePartitionedTable, file_bytes: int = TARGET_FILE_BYTES
) -> set[PartitionDate]:
    """Compact partitions whose average file size is under half of ``file_bytes``, and return their dates.

    A partition's file count never increases.
    """
    table.finish_rewrites()
    fragmented = {
        day: num_files
        for day, (num_files, total_bytes) in table.usage().items()
        if num_files > 1 and total_bytes < num_files * file_bytes / 2
    }
    if fragmented:
        table.replace_days(
            table.read(fragmented), fragmented, file_bytes, most_files=fragmented
        )
    return set(fragmented)
