"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickmood.functions.columns import floor_div

StreamingJob = StreamingQuery | Iterable[StreamingQuery]

_POLL_SECONDS = 0.2
_MONITOR_INTERVAL_SECONDS = 10.0


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming job.

    By default the job processes the available data and stops. With ``follow`` it keeps running and triggers a
    batch every ``interval`` (such as "1 minute") or as soon as possible. ``files_per_batch`` limits the number of
    source files per batch. Jobs that depend on arrival order can't be batched by file, because files are laid out
    by ticker; they read whole bronze commits and process them in sub-batches of ``arrivals_per_step`` arrival IDs.
    """

    follow: bool = False
    interval: str | None = None
    files_per_batch: int | None = None
    arrivals_per_step: int | None = None


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Its ``tag`` is stable across replays and unique across streams."""

    rows: DataFrame
    number: int
    tag: str

    def steps(self, step_size: int | None) -> list[MicroBatch]:
        """Split the batch into consecutive ``arrival_id`` ranges of width ``step_size``, each with its own tag."""
        if not step_size:
            return [self]
        step_col = floor_div("arrival_id", step_size)
        step_ids = sorted(
            step_id for (step_id,) in self.rows.select(step_col).distinct().collect()
        )
        return [
            MicroBatch(
                self.rows.filter(step_col == step_id),
                self.number,
                f"{self.tag}-{step_id}",
            )
            for step_id in step_ids
        ] or [self]


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger: Pace
) -> StreamingQuery:
    """Start a streaming query that resumes from ``checkpoint_dir``."""
    if not trigger.follow:
        writer = writer.trigger(availableNow=True)
    elif trigger.interval:
        writer = writer.trigger(processingTime=trigger.interval)
    return writer.option("checkpointLocation", checkpoint_dir).start()


def foreach_batch(
    stream: DataFrame, handler: Callable[[MicroBatch], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler``, which must be idempotent as a restart may replay the latest batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(MicroBatch(batch_df, batch_id, f"{query_id[:8]}-{batch_id:09d}"))

    return stream.writeStream.foreachBatch(process_batch)


def run(
    *jobs: StreamingJob, watch: Callable[[StreamingQuery], None] | None = None
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    A job may be a generator that starts its queries lazily; a failure to start also stops those
    already running. ``watch`` is called on every query periodically, and again after termination.
    """
    queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            for query in [job] if isinstance(job, StreamingQuery) else job:
                queries.append(query)
        running, last_monitored_at = queries, time.monotonic()
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
            if watch and (
                not running
                or time.monotonic() - last_monitored_at > _MONITOR_INTERVAL_SECONDS
            ):
                last_monitored_at = time.monotonic()
                for query in queries:
                    watch(query)
    finally:
        for query in queries:
            query.stop()
