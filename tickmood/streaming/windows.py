"""Windowed aggregations over the tick stream, with three policies for late data.

``start_open_windows``      includes every tick in its window, regardless of lateness.
``start_closed_windows``    emits each window once, after the watermark passes it, and drops late ticks.
``start_deadline_windows``  classifies each tick by arrival time and routes late ticks to a separate table.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tickmood.concurrency import run_concurrently
from tickmood.functions.clock import from_zoned, add_minutes, to_zoned, window_start
from tickmood.functions.market import vwap
from tickmood.functions.statistics import weighted_mean
from tickmood.operators.joins import union_by_name
from tickmood.operators.mutations import upsert
from tickmood.plans.silver import tick_versions
from tickmood.schemas import (
    DOUBLE,
    TIMESTAMP_NTZ,
    LONG,
    MARKET_FEED,
    MINUTE_KEY,
    STRING,
    build_schema,
)
from tickmood.sources.datasets import read_table_stream
from tickmood.sources.files import HadoopPath
from tickmood.sources.lake import Lake
from tickmood.sources.scratch import ScratchDirectory
from tickmood.sources.tables import DatePartitionedTable, MergeOnReadTable
from tickmood.streaming.following import AffectedMinutes
from tickmood.streaming.runner import MicroBatch, Pace, foreach_batch, run, start

log = logging.getLogger(__name__)

ALLOWED_LATENESS_MINUTES = 5
STATE_RETENTION_MINUTES = 120

# Spark's initial watermark is the 1970 epoch. Shift event times forward by 2,000 years so that no tick precedes it.
_EVENT_TIME_OFFSET_MINUTES = 5 * 146_097 * 1440

OPEN_WINDOW_SCHEMA = build_schema(
    window_start=TIMESTAMP_NTZ,
    ticker=STRING,
    tick_count=LONG,
    avg_price=DOUBLE,
    vwap=DOUBLE,
    sum_volume=LONG,
    volatility=DOUBLE,
)
CLOSED_WINDOW_SCHEMA = build_schema(
    window_start=TIMESTAMP_NTZ,
    ticker=STRING,
    tick_count=LONG,
    high_price=DOUBLE,
    low_price=DOUBLE,
)
LATENESS_REPORT_SCHEMA = build_schema(
    batch=LONG, watermark=STRING, dropped_as_late=LONG, open_windows=LONG
)
DEADLINE_WINDOW_SCHEMA = build_schema(
    window_start=TIMESTAMP_NTZ,
    ticker=STRING,
    on_time_count=LONG,
    late_count=LONG,
    avg_price=DOUBLE,
    sum_volume=LONG,
)
ARRIVED_TICK_SCHEMA = build_schema(
    arrival_id=LONG,
    ticker=STRING,
    timestamp=TIMESTAMP_NTZ,
    price=DOUBLE,
    volume=LONG,
    kafka_arrival_ts=TIMESTAMP_NTZ,
)


def get_open_window_table(lake: Lake) -> DatePartitionedTable:
    return lake.result(
        "open_windows",
        build_schema(OPEN_WINDOW_SCHEMA, price_count=LONG, traded_value=DOUBLE),
    )


def get_overflow_tick_table(lake: Lake) -> MergeOnReadTable:
    """Return the table of ticks that arrived outside the state retention horizon, deduplicated by message."""
    return _get_tick_table(lake, "stray")


def start_open_windows(
    bronze: DataFrame,
    lake: Lake,
    minutes: int = 1,
    horizon_minutes: int | None = None,
    pace: Pace = Pace(),
) -> Iterator[StreamingQuery]:
    """Aggregate deduplicated tick messages in Spark's state store and upsert the windows each batch updates.

    This is the lowest-latency view of the market because it never rereads a tick. The trade-off is that
    a tick resent as a new message is counted again. Without ``horizon_minutes``, state is unbounded.

    With it, state is retained for only that many minutes, and ``bronze`` must deliver whole commits. Ticks
    that arrive beyond the horizon, or before their own timestamp, go to the overflow table instead. This keeps
    the watermark from passing a tick that has yet to arrive. ``read_open_windows`` merges the two outputs.
    """
    ticks = tick_versions(bronze).select(ARRIVED_TICK_SCHEMA.names)
    events = ticks.withColumn("event_time", _shifted_event_time())
    if horizon_minutes:
        tick_time = col("timestamp")
        arrival_time = col("kafka_arrival_ts")
        within_horizon = (tick_time <= arrival_time) & (
            tick_time > add_minutes(arrival_time, -horizon_minutes)
        )
        events = events.filter(within_horizon).withWatermark(
            "event_time", f"{horizon_minutes + 1} minutes"
        )
        overflow_writer = foreach_batch(
            ticks.filter(~within_horizon),
            lambda batch: get_overflow_tick_table(lake).upsert(
                batch.rows.distinct(), batch.tag
            ),
        )
        yield start(overflow_writer, lake.progress("stray_ticks"), pace)
    window = F.window(
        "event_time",
        f"{minutes} minutes",
        startTime=f"{_EVENT_TIME_OFFSET_MINUTES % minutes} minutes",
    )
    windows = (
        events.dropDuplicates(["arrival_id", "event_time"])
        .groupBy(window, "ticker")
        .agg(*_build_window_aggregates())
    )

    def upsert_windows(batch: MicroBatch) -> None:
        upsert(get_open_window_table(lake), batch.rows, MINUTE_KEY)

    yield start(
        foreach_batch(_flatten_window(windows), upsert_windows).outputMode("update"),
        lake.progress("open_windows"),
        pace,
    )


def read_open_windows(lake: Lake, minutes: int = 1) -> DataFrame:
    """Return window metrics for all tick messages by merging the stateful aggregates with the overflow ticks."""
    overflow_groups = (
        get_overflow_tick_table(lake)
        .read()
        .groupBy(window_start("timestamp", minutes).alias("window_start"), "ticker")
    )
    partial_aggregates = (
        get_open_window_table(lake)
        .read()
        .unionByName(overflow_groups.agg(*_build_window_aggregates()))
    )
    count = col("price_count")
    mean = weighted_mean("avg_price", "price_count")
    between_group_ss = try_divide(
        F.min(count) * F.max(count) * (F.max("avg_price") - F.min("avg_price")) ** 2,
        F.sum(count),
    )
    variance = try_divide(
        F.sum((count - 1) * col("volatility") ** 2) + between_group_ss, F.sum(count) - 1
    )
    return partial_aggregates.groupBy(*MINUTE_KEY).agg(
        F.sum("tick_count").alias("tick_count"),
        mean.alias("avg_price"),
        vwap(F.sum("traded_value"), F.sum("sum_volume"), mean).alias("vwap"),
        F.sum("sum_volume").alias("sum_volume"),
        coalesce(sqrt(variance), lit(0.0)).alias("volatility"),
    )


def _build_window_aggregates() -> list[Column]:
    traded_value = F.sum(col("price") * col("volume"))
    return [
        F.count("*").alias("tick_count"),
        avg("price").alias("avg_price"),
        vwap(traded_value, F.sum("volume"), avg("price")).alias("vwap"),
        F.sum("volume").alias("sum_volume"),
        coalesce(stddev_samp("price"), lit(0.0)).alias("volatility"),
        F.count("price").alias("price_count"),
        traded_value.alias("traded_value"),
    ]


def _shifted_event_time() -> Column:
    return to_zoned(add_minutes("timestamp", _EVENT_TIME_OFFSET_MINUTES))


def start_closed_windows(
    bronze: DataFrame, lake: Lake, pace: Pace = Pace()
) -> StreamingQuery:
    """Append each one-minute window and evict its state once event time is ``ALLOWED_LATENESS_MINUTES`` past its end.

    Ticks timestamped after their arrival are filtered out, because a single one could close every open window.
    ``bronze`` must deliver whole commits; otherwise a batch with one ticker would close the other tickers' windows.
    """
    ticks = tick_versions(bronze).filter(col("timestamp") <= col("kafka_arrival_ts"))
    events = ticks.withColumn("event_time", _shifted_event_time()).select(
        "event_time", "ticker", "price"
    )
    events = events.observe("taken", F.count("*")).withWatermark(
        "event_time", f"{ALLOWED_LATENESS_MINUTES} minutes"
    )
    windows = events.groupBy(F.window("event_time", "1 minute"), "ticker").agg(
        F.count("*").alias("tick_count"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
    )
    closed_windows = _flatten_window(windows).observe("closed", F.sum("tick_count"))
    output_df = closed_windows.withColumn(
        "event_date", col("window_start").cast("date")
    )
    writer = (
        output_df.writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", _get_closed_windows_path(lake))
    )
    return start(writer, lake.progress("closed_windows"), pace)


def read_closed_windows(lake: Lake) -> DataFrame:
    return (
        lake.spark.read.schema(CLOSED_WINDOW_SCHEMA)
        .parquet(_get_closed_windows_path(lake))
        .select(CLOSED_WINDOW_SCHEMA.names)
    )


def record_lateness(lake: Lake, query: StreamingQuery) -> None:
    """Write one record per batch with the number of ticks dropped by the watermark. Use as ``run``'s ``watch`` callback."""
    for progress in query.recentProgress:
        report_path = HadoopPath(
            lake.spark,
            f"{_get_closed_windows_path(lake)}_lateness/{progress.batchId:09d}.json",
        )
        if "addBatch" in progress.durationMs and not report_path.exists():
            state = progress.stateOperators[0]
            shifted_watermark = np.datetime64(
                progress.eventTime["watermark"].strip("+Z")
            )
            watermark = f"{shifted_watermark - np.timedelta64(_EVENT_TIME_OFFSET_MINUTES, 'm')}Z"
            metrics = (
                progress.batchId,
                watermark,
                _count_dropped_ticks(lake, progress),
                state.numRowsTotal,
            )
            report_path.write_text(
                json.dumps(dict(zip(LATENESS_REPORT_SCHEMA.names, metrics)))
            )
            log.info(
                "batch %d, watermark %s: %d dropped as late, %d windows open", *metrics
            )


def _count_dropped_ticks(lake: Lake, progress: StreamingQueryProgress) -> int:
    """Count the batch's ticks that were neither added to the state store nor emitted in a closed window.

    Spark drops late data after pre-aggregating by window and ticker, so its own metric counts aggregates, not ticks.
    """
    if not progress.stateOperators[0].numRowsDroppedByWatermark:
        return 0

    def count_ticks_in_state(batch_id: int) -> int:
        state_df = (
            lake.spark.read.format("statestore")
            .option("batchId", batch_id)
            .load(lake.progress("closed_windows"))
        )
        return state_df.agg(F.sum("value.count")).first()[0] or 0

    input_count, emitted_count = (
        progress.observedMetrics[name][0] or 0 for name in ("taken", "closed")
    )
    return (
        input_count
        - emitted_count
        - (
            count_ticks_in_state(progress.batchId)
            - count_ticks_in_state(progress.batchId - 1)
        )
    )


def read_lateness_report(lake: Lake) -> DataFrame:
    return lake.spark.read.schema(LATENESS_REPORT_SCHEMA).json(
        f"{_get_closed_windows_path(lake)}_lateness"
    )


def _get_closed_windows_path(lake: Lake) -> str:
    return f"{lake.gold_dir}/closed_windows"


def _flatten_window(windows: DataFrame) -> DataFrame:
    """Replace the window struct with its start time. Doing this before the aggregation would lose the watermark."""
    start_time = add_minutes(from_zoned("window.start"), -_EVENT_TIME_OFFSET_MINUTES)
    return windows.select(start_time.alias("window_start"), *windows.columns[1:])


def get_arrived_tick_table(lake: Lake, is_late: bool) -> MergeOnReadTable:
    """Return the table of late or on-time ticks, deduplicated by message."""
    return _get_tick_table(lake, "late" if is_late else "on_time")


def _get_tick_table(lake: Lake, prefix: str) -> MergeOnReadTable:
    path = f"{lake.silver_dir}/{prefix}_ticks"
    key = (*MARKET_FEED.silver_key, "arrival_id")
    return MergeOnReadTable(
        lake.spark, path, ARRIVED_TICK_SCHEMA, "timestamp", by_minute=True, key=key
    )


def get_deadline_window_table(lake: Lake) -> DatePartitionedTable:
    return lake.result("deadline_windows", DEADLINE_WINDOW_SCHEMA)


def start_deadline_windows(
    bronze: DataFrame, lake: Lake, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain per-minute aggregates of the ticks that arrived within ``ALLOWED_LATENESS_MINUTES`` of their window's end."""
    is_late = col("kafka_arrival_ts") > add_minutes(
        window_start("timestamp"), 1 + ALLOWED_LATENESS_MINUTES
    )
    tables = {
        late_flag: get_arrived_tick_table(lake, late_flag)
        for late_flag in (False, True)
    }

    def process_batch(batch: MicroBatch) -> None:
        with ScratchDirectory(lake.spark) as scratch:
            ticks = scratch.keep(
                tick_versions(batch.rows).select(ARRIVED_TICK_SCHEMA.names).distinct()
            )
            writes = [
                partial(table.upsert, ticks.filter(is_late == late_flag), batch.tag)
                for late_flag, table in tables.items()
            ]
            is_initial_load = not any(table.days() for table in tables.values())
            run_concurrently(lake.spark, writes)
            affected_minutes = AffectedMinutes(ticks, "timestamp", scratch)
            stored_ticks = (
                ticks
                if is_initial_load
                else union_by_name(
                    affected_minutes.read(table) for table in tables.values()
                )
            )
            windows = stored_ticks.groupBy(
                window_start("timestamp").alias("window_start"), "ticker"
            ).agg(
                count_if(~is_late).alias("on_time_count"),
                count_if(is_late).alias("late_count"),
                avg(when(~is_late, col("price"))).alias("avg_price"),
                F.sum(when(~is_late, col("volume"))).alias("sum_volume"),
            )
            upsert(get_deadline_window_table(lake), windows, MINUTE_KEY)

    return start(
        foreach_batch(bronze, process_batch), lake.progress("deadline_windows"), pace
    )


def stream_market_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running per-minute aggregates of all tick messages, however late, with two hours of state retention."""
    lake = Lake.scratch(spark)
    run(
        start_open_windows(
            read_table_stream(spark, data_dir, MARKET_FEED.bronze_name),
            lake,
            horizon_minutes=STATE_RETENTION_MINUTES,
        )
    )
    return read_open_windows(lake)


def stream_watermark_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute tick aggregates, each finalized and emitted once when event time is five minutes past its end."""
    lake = Lake.scratch(spark)
    ticks = read_table_stream(spark, data_dir, MARKET_FEED.bronze_name)
    run(start_closed_windows(ticks, lake), watch=partial(record_lateness, lake))
    return read_closed_windows(lake)


def stream_late_tick_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute aggregates, routing ticks that arrive over five minutes after window end to a separate table."""
    lake = Lake.scratch(spark)
    run(
        start_deadline_windows(
            read_table_stream(spark, data_dir, MARKET_FEED.bronze_name), lake
        )
    )
    return get_deadline_window_table(lake).read()
