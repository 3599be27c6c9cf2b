"""Incremental refresh of result tables, driven by change notifications from the silver tables.

A streamed row may be a correction, and a running aggregate cannot retract the old value. Silver therefore
only reports which (minute, ticker) pairs changed, and those are recomputed from the stored tables.
This needs no streaming state or watermark, counts a redelivered row once, and is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from tickmood.functions.clock import (
    date_of_minute,
    epoch_minute,
    add_minutes,
    window_start,
)
from tickmood.functions.columns import ColumnOrName, column
from tickmood.operators.joins import union_by_name
from tickmood.operators.keyed import match_by_key
from tickmood.plans.history import SilverHistory
from tickmood.schemas import Feed
from tickmood.sources.datasets import read_parquet_stream
from tickmood.sources.lake import CHANGE_NOTIFICATION_SCHEMA, Lake
from tickmood.sources.scratch import ScratchDirectory
from tickmood.sources.tables import DatePartitionedTable
from tickmood.streaming.runner import MicroBatch, Pace, foreach_batch, start


class AffectedMinutes:
    """The distinct (minute, ticker) pairs in a set of rows, computed lazily."""

    def __init__(
        self, rows: DataFrame, time: ColumnOrName, scratch: ScratchDirectory
    ) -> None:
        self._rows = rows
        self._time = time
        self.scratch = scratch

    @cached_property
    def minutes(self) -> DataFrame:
        """One row per ``minute`` and ``ticker``."""
        return self.scratch.keep(
            self._rows.select(
                window_start(self._time).alias("minute"), "ticker"
            ).distinct()
        )

    def around(
        self, offsets: Sequence[int], anchor_minutes: int = 1
    ) -> AffectedMinutes:
        """Return the minutes at ``offsets`` from the start of each affected window of length ``anchor_minutes``."""
        exploded_df = self.minutes.withColumn("offset", explode(lit(list(offsets))))
        return AffectedMinutes(
            exploded_df,
            add_minutes(window_start("minute", anchor_minutes), col("offset")),
            self.scratch,
        )

    def read(
        self, table: DatePartitionedTable | SilverHistory, **options: str
    ) -> DataFrame:
        """Read the table's rows in these minutes. The scan prunes other partitions and skips most other minutes."""
        return table.read_minutes(
            self._numbers, lambda rows: self.narrow(rows, table.time_column), **options
        )

    def narrow(self, rows: DataFrame, time: str) -> DataFrame:
        """Filter to the rows whose ``time`` and ticker match an affected (minute, ticker) pair."""
        candidates = rows.withColumn("minute", window_start(time))
        return match_by_key(
            candidates, self.minutes, ["minute", "ticker"], null_safe=True
        ).drop("minute")

    @property
    def days(self) -> set[date]:
        return set(map(date_of_minute, self._numbers))

    @cached_property
    def _numbers(self) -> list[int]:
        """The distinct affected epoch minutes. The list grows with a batch's time span, not its row count."""
        return (
            self.minutes.select(epoch_minute("minute"))
            .distinct()
            .toArrow()
            .column(0)
            .to_pylist()
        )


class AllMinutes(AffectedMinutes):
    """All stored minutes, as in a job's initial full refresh. Tables are read in full without filtering."""

    def around(
        self, offsets: Sequence[int], anchor_minutes: int = 1
    ) -> AffectedMinutes:
        return self

    def read(
        self, table: DatePartitionedTable | SilverHistory, **options: str
    ) -> DataFrame:
        return super().read(table, **options) if options else table.read()

    def narrow(self, rows: DataFrame, time: str) -> DataFrame:
        return rows


class AffectedMinutesWithNewDates(AffectedMinutes):
    """Affected minutes that cover every row of ``new_days``. Those dates are read in full; only the rest are filtered."""

    def __init__(
        self,
        rows: DataFrame,
        time: ColumnOrName,
        scratch: ScratchDirectory,
        new_days: Collection[date],
    ) -> None:
        super().__init__(rows, time, scratch)
        self._new_days = sorted(new_days)
        self._rest = AffectedMinutes(
            rows.filter(~column(time).cast("date").isin(self._new_days)), time, scratch
        )

    def read(
        self, table: DatePartitionedTable | SilverHistory, **options: str
    ) -> DataFrame:
        if options or not self._new_days:
            return super().read(table, **options)
        return table.read(self._new_days).unionByName(self._rest.read(table))


def stream_silver_changes(
    lake: Lake,
    feeds: Sequence[Feed],
    job_name: str,
    refresh: Callable[[AffectedMinutes, MicroBatch], None],
    trigger: Pace,
) -> StreamingQuery:
    """Stream change notifications from the feeds' silver tables and call ``refresh`` for each non-empty batch.

    Table maintenance emits no notifications, so it neither triggers a refresh nor drops a pending one.
    """
    paths = (lake.notices(feed).make().path for feed in feeds)
    notifications = union_by_name(
        read_parquet_stream(
            lake.spark, path, CHANGE_NOTIFICATION_SCHEMA, trigger.files_per_batch
        )
        for path in paths
    )

    def process_batch(batch: MicroBatch) -> None:
        if batch.rows.isEmpty():
            return
        is_full_refresh = batch.number == 0 and not trigger.files_per_batch
        with ScratchDirectory(lake.spark) as scratch:
            refresh(
                (AllMinutes if is_full_refresh else AffectedMinutes)(
                    batch.rows, "minute", scratch
                ),
                batch,
            )

    return start(
        foreach_batch(notifications, process_batch), lake.progress(job_name), trigger
    )
