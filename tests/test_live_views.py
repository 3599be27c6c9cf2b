"""Tests for the streaming views across restarts and batch replays, checked against reference SQL over the full input."""

from __future__ import annotations

import random
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from tests import odd_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    write_stream_file,
    split_into_chunks,
    collect_rows,
)
from tickmood.schemas import FEEDS, LEXICON_SCHEMA, MARKET_FEED
from tickmood.sources.datasets import read_parquet_stream
from tickmood.sources.lake import Lake
from tickmood.streaming import (
    attention,
    gold,
    ticks,
    ticks_sql,
    windows,
)
from tickmood.streaming.runner import Pace, foreach_batch, run, start


def delete_last_commits(lake: Lake) -> None:
    """Delete each stream's latest checkpoint commit to simulate a crash after writing and force a batch replay."""
    for commits_dir in Path(lake.progress_dir).glob("*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_alerts_and_change_log_keep_state_across_restarts(
    spark, lake, odd_dir, tmp_path
):
    first_batch, *later_batches = split_into_chunks(odd_rows.BRONZE[MARKET_FEED], 3)
    for batch in [first_batch, [], *later_batches]:
        write_stream_file(tmp_path / "ticks", batch, MARKET_FEED.bronze)
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "ticks"), MARKET_FEED.bronze
        )
        run(
            ticks.start_price_alerts(stream_df, lake),
            ticks.start_tick_changes(stream_df, lake),
        )
        if batch is later_batches[0]:
            delete_last_commits(lake)
    assert_matches_sql(
        ticks.get_price_alert_table(lake).read(), odd_dir, ticks_sql.STREAM_PRICE_SHOCKS
    )
    assert_matches_sql(
        ticks.get_tick_change_table(lake).read(), odd_dir, ticks_sql.TICK_CHANGE_LOG
    )


def test_change_log_orders_extreme_arrival_ids_and_supports_streaming_reads(
    spark, lake, tmp_path
):
    prices = {2**63 - 1: 1.0, -(2**62): 1.0, 0: 2.0, 5: 2.0}
    rows = [
        {
            "arrival_id": arrival_id,
            "ticker": "A",
            "timestamp": str(at()),
            "price": prices[arrival_id],
        }
        for arrival_id in prices
    ]
    write_stream_file(tmp_path / "ticks", rows, MARKET_FEED.bronze)
    run(
        ticks.start_tick_changes(
            read_parquet_stream(spark, str(tmp_path / "ticks"), MARKET_FEED.bronze),
            lake,
        )
    )

    streamed_rows = []
    changes_df = (
        ticks.get_tick_change_table(lake)
        .stream()
        .select("arrival_id", "old_price", "price")
    )
    run(
        start(
            foreach_batch(
                changes_df, lambda batch: streamed_rows.extend(collect_rows(batch.rows))
            ),
            lake.progress("reader"),
            Pace(),
        )
    )
    assert sorted(streamed_rows) == [
        (-(2**62), None, 1.0),
        (0, 1.0, 2.0),
        (2**63 - 1, 2.0, 1.0),
    ]


def test_closed_window_is_emitted_once_and_evicted_from_state(spark, lake, tmp_path):
    def process_ticks(*event_times) -> None:
        rows = [
            {
                "ticker": "A",
                "timestamp": str(event_time),
                "price": 1.0,
                "kafka_arrival_ts": at(30),
            }
            for event_time in event_times
        ]
        write_stream_file(tmp_path / "ticks", rows, MARKET_FEED.bronze)
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "ticks"), MARKET_FEED.bronze
        )
        run(
            windows.start_closed_windows(stream_df, lake),
            watch=partial(windows.record_lateness, lake),
        )

    future_time = at(90)
    pre_epoch_time = datetime(1969, 7, 21)
    process_ticks(pre_epoch_time, at(0), at(1), at(6), future_time)
    assert_same_rows(
        windows.read_closed_windows(lake).select("window_start", "tick_count"),
        [(pre_epoch_time, 1), (at(0), 1)],
    )
    process_ticks(at(0, 30), at(0, 30), at(0, 40), at(1, 30), at(7))
    closed_df = windows.read_closed_windows(lake).select("window_start", "tick_count")
    assert_same_rows(closed_df, [(pre_epoch_time, 1), (at(0), 1), (at(1), 2)])

    report = windows.read_lateness_report(lake).orderBy("batch").collect()
    assert sum(row.dropped_as_late for row in report) == 3
    assert (report[-1].open_windows, report[-1].watermark) == (
        2,
        "2025-03-11T00:02:00.000Z",
    )


def test_horizon_bounds_state_without_dropping_ticks(spark, lake, tmp_path):
    first_batch = [
        (1, at(1), at(1), 1.0),
        (1, at(1), at(1), 1.0),
        (2, at(900), at(2), 9.0),
        (3, at(130), at(130), 5.0),
    ]
    second_batch = [
        (3, at(130), at(130), 5.0),
        (4, at(2), at(131), 3.0),
        (4, at(2), at(131), 3.0),
        (5, at(130), at(132), 5.0),
    ]
    for batch in (first_batch, second_batch):
        columns = "arrival_id", "timestamp", "kafka_arrival_ts", "price", "ticker"
        rows = [
            dict(zip(columns, (arrival_id, str(event_time), *rest, "A")))
            for arrival_id, event_time, *rest in batch
        ]
        write_stream_file(tmp_path / "ticks", rows, MARKET_FEED.bronze)
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "ticks"), MARKET_FEED.bronze
        )
        *_, stateful_query = queries = list(
            windows.start_open_windows(stream_df, lake, minutes=5, horizon_minutes=60)
        )
        run(queries)
    metrics_df = windows.read_open_windows(lake, minutes=5).select(
        "window_start", "tick_count", "avg_price", "volatility"
    )
    assert_same_rows(
        metrics_df,
        [(at(), 2, 2.0, 2**0.5), (at(130), 2, 5.0, 0.0), (at(900), 1, 9.0, 0.0)],
    )
    assert [
        operator.numRowsTotal for operator in stateful_query.lastProgress.stateOperators
    ] == [1, 2]
