"""Tests for the bronze, silver and gold streaming jobs across multiple batches, interruptions, restarts and failures."""

from __future__ import annotations

import json
import time
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    write_stream_file,
    make_df,
    split_into_chunks,
    collect_rows,
    stopping,
)
from tickmood.cli import main
from tickmood.functions.valence import rule_score
from tickmood.operators.lexicon import Lexicon
from tickmood.plans.gold import recompute_range, store_history
from tickmood.plans.maintenance import build_maintenance_policies, maintain_tables
from tickmood.plans.rescoring import rescore
from tickmood.schemas import (
    LEXICON_SCHEMA,
    MARKET_FEED,
    MESSAGE_SCHEMA,
    NEWS_FEED,
    SOCIAL_FEED,
)
from tickmood.sources.broker import FileBroker, Topics
from tickmood.sources.datasets import get_table_path
from tickmood.sources.tables import AppendOnlyTable, DatePartitionedTable
from tickmood.streaming import attention, bronze_sql, gold_sql, ticks, windows
from tickmood.streaming.bronze import (
    archive_bronze,
    landed,
    get_quarantine_table,
    start_bronze,
    start_quarantine,
)
from tickmood.streaming.gold import run_pipeline
from tickmood.streaming.live import LiveLake
from tickmood.streaming.runner import Pace, run
from tickmood.streaming.views import run_view, get_view_maintenance_targets

EDGE_CASE_MESSAGES = odd_rows.TABLES["topic_messages"]
# Sentiment scores for the texts "good" and "bad".
GOOD, BAD = 0.4404336, -0.5423261


@pytest.fixture
def lexicon(spark) -> Lexicon:
    return Lexicon(make_df(spark, odd_rows.LEXICON, LEXICON_SCHEMA))


@pytest.fixture
def broker(spark, tmp_path) -> FileBroker:
    (tmp_path / "messages").mkdir()
    return FileBroker(spark, str(tmp_path / "messages"))


@pytest.fixture
def send(broker):
    """Return a function that writes ``(topic, payload)`` pairs to the broker as a single message file."""
    arrival_ids = iter(range(1000))

    def write_messages(*messages: tuple[str, dict]) -> None:
        rows = [
            {
                "arrival_id": next(arrival_ids),
                "topic": topic,
                "value": json.dumps(payload).encode(),
                "timestamp": at(),
            }
            for topic, payload in messages
        ]
        write_stream_file(Path(broker.path), rows, MESSAGE_SCHEMA)

    return write_messages


def tick(
    event_time: datetime, price: float, volume: int = 10, ticker: str = "AAA"
) -> tuple[str, dict]:
    return "market", {
        "timestamp": event_time.isoformat(),
        "ticker": ticker,
        "price": price,
        "volume": volume,
    }


def article(event_time: datetime, title: str) -> tuple[str, dict]:
    return "news", {
        "timestamp": event_time.isoformat(),
        "title": title,
        "url": title,
        "related_tickers": ["AAA"],
    }


def make_post_message(
    event_time: datetime, body: str, author: str | None = "ann"
) -> tuple[str, dict]:
    return "social", {
        "timestamp": event_time.isoformat(),
        "body": body,
        "author": author,
        "related_tickers": ["AAA"],
    }


def list_table_files(lake) -> set[Path]:
    return set(Path(lake.gold_dir).parent.glob("**/*.parquet"))


def test_batching_and_restarts_do_not_change_results(broker, lake, odd_dir):
    def run_layers() -> None:
        lexicon_path = get_table_path(odd_dir, "sentiment_lexicon")
        main(
            [
                "layers",
                "--messages",
                broker.path,
                "--lake",
                str(Path(lake.gold_dir).parent),
                "--lexicon",
                lexicon_path,
            ]
        )

    first_batch, second_batch, third_batch = split_into_chunks(EDGE_CASE_MESSAGES, 3)
    run_layers()
    assert lake.gold().read().isEmpty()

    write_stream_file(Path(broker.path), second_batch, MESSAGE_SCHEMA)
    with stopping(AppendOnlyTable, "_write", after=True):
        run_layers()
    write_stream_file(Path(broker.path), third_batch, MESSAGE_SCHEMA)
    run_layers()
    write_stream_file(Path(broker.path), first_batch, MESSAGE_SCHEMA)
    with stopping(DatePartitionedTable, "_overwrite_day"):
        run_layers()
    run_layers()

    assert_matches_sql(landed(lake), odd_dir, bronze_sql.BRONZE_INGEST_ALL)
    assert_matches_sql(lake.gold().read(), odd_dir, gold_sql.MESSAGES_TO_GOLD)
    files_before = list_table_files(lake)
    run_layers()
    assert list_table_files(lake) == files_before


def test_late_rows_update_gold_and_views_after_retention_expires(
    spark, broker, send, lake, lexicon
):
    def three_days_ago(minutes: float, seconds: float = 0) -> datetime:
        return at(minutes, seconds, days=-3)

    def run_all() -> None:
        run_pipeline(broker, lake, lexicon)
        run(
            attention.start_buzz_windows(lake),
            attention.start_buzz_sessions(lake),
            attention.start_news_trading(lake),
        )

    def run_maintenance() -> None:
        assert (
            maintain_tables(
                spark,
                build_maintenance_policies(lake) + get_view_maintenance_targets(lake),
                at(),
            )
            .filter("status <> 'ok'")
            .isEmpty()
        )

    prior_local_day_tick = "market", {
        "timestamp": "2025-03-07T19:00:00-05:00",
        "ticker": "AAA-USD",
        "price": 1.0,
        "volume": 10,
    }
    send(prior_local_day_tick, tick(three_days_ago(0, 1), 3.0), tick(at(), 9.0))
    send(
        article(three_days_ago(0), "good"),
        make_post_message(three_days_ago(0), "good"),
        make_post_message(three_days_ago(4), "good"),
    )
    run_all()
    run_maintenance()
    assert lake.silver(MARKET_FEED).read().count() == 1
    send(
        tick(three_days_ago(0, 1), 5.0),
        tick(three_days_ago(0, 2), 6.0),
        article(three_days_ago(0, 2), "bad"),
        make_post_message(three_days_ago(2), "bad", "bob"),
    )
    run_all()

    metrics_df = (
        lake.gold()
        .read()
        .select(
            "window_start", "avg_price", "rvol", "news_sentiment", "social_sentiment"
        )
    )
    assert_same_rows(
        metrics_df,
        [
            (three_days_ago(0), 4.0, 3.0, (GOOD + BAD) / 2, GOOD),
            (at(), 9.0, 1.0, 0.0, 0.0),
        ],
        1e-6,
    )
    expected_buzz = [
        (three_days_ago(start), "AAA", 3, 2, 1, (2 * GOOD + BAD) / 3)
        for start in (-10, -5, 0)
    ]
    assert_same_rows(attention.get_buzz_window_table(lake).read(), expected_buzz, 1e-6)
    assert_same_rows(
        attention.get_buzz_session_table(lake).read(),
        [("AAA", three_days_ago(0), three_days_ago(4), 3, 2)],
    )
    trading_df = (
        attention.get_news_trading_table(lake)
        .read()
        .select("url", "tick_count", "low_price", "high_price")
    )
    assert_same_rows(trading_df, [("good", 3, 1.0, 6.0), ("bad", 1, 6.0, 6.0)])

    gold_before = collect_rows(lake.gold().read())
    run_maintenance()
    files_before = list_table_files(lake)
    run_all()
    assert list_table_files(lake) == files_before
    recompute_range(lake, three_days_ago(0), at(1))
    assert_same_rows(lake.gold().read(), gold_before)


def test_batch_with_maintenance_writes_gold_once(broker, send, lake, lexicon):
    store_history(
        lake,
        make_df(
            lake.spark, [{"window_start": at(), "ticker": "AAA"}], lake.gold().schema
        ),
    )
    send(tick(at(), 3.0), tick(at(1), 5.0))
    run(start_bronze(broker, lake))
    with mock.patch.object(
        DatePartitionedTable,
        "replace_days",
        autospec=True,
        side_effect=DatePartitionedTable.replace_days,
    ) as replace_days_spy:
        LiveLake(lake, lexicon).run()
    assert [call.args[0].path for call in replace_days_spy.call_args_list].count(
        lake.gold().path
    ) == 1
    assert_same_rows(
        lake.gold().read().select("window_start", "avg_price"),
        [(at(), 3.0), (at(1), 5.0)],
    )

    send(tick(at(0, 1), 1.0), tick(at(days=1), 7.0))
    run(start_bronze(broker, lake))
    run(LiveLake(lake, lexicon).start())
    expected_prices = [(at(), 2.0), (at(1), 5.0), (at(days=1), 7.0)]
    assert_same_rows(
        lake.gold().read().select("window_start", "avg_price"), expected_prices
    )


def test_rescoring_changes_only_sentiment_and_can_be_retried(
    spark, broker, send, lake, lexicon
):
    two_days_ago = at(days=-2)
    send(
        tick(two_days_ago, 1.0),
        article(two_days_ago, "not bad"),
        tick(at(), 2.0),
        tick(at(1), 3.0),
        *[make_post_message(at(), "not good", None)] * 2,
    )
    run_pipeline(broker, lake, lexicon)
    maintain_tables(spark, build_maintenance_policies(lake), at())
    prices_before = collect_rows(
        lake.gold().read().select(lake.gold().schema.names[:6])
    )
    rule_based_lexicon = Lexicon(lexicon.table, rule_score)
    with stopping(DatePartitionedTable, "_overwrite_day"):
        rescore(lake, rule_based_lexicon)
    rescore(lake, rule_based_lexicon)

    not_bad_score = 0.4310200
    not_good_score = -0.3412377
    expected_sentiment = [
        (two_days_ago, not_bad_score / 2),
        (at(), not_good_score / 2),
        (at(1), 0.0),
    ]
    assert_same_rows(
        lake.gold().read().select("window_start", "combined_sentiment"),
        expected_sentiment,
        1e-6,
    )
    assert_same_rows(
        lake.gold().read().select(lake.gold().schema.names[:6]), prices_before
    )
    assert_same_rows(
        lake.silver(SOCIAL_FEED).read().select("sentiment_score"),
        [(not_good_score,)] * 2,
        1e-6,
    )


def test_ordered_views_preserve_arrival_order_across_ticker_and_date_partitions(
    broker, send, lake
):
    event_times = [at(minute, days=-1) for minute in (-9, -1, -1, 0, 7, 20)]
    ticker_variants = ["AAA", "AAA-USD", "aaa"]
    prices = [100.0, 102.0, 103.0, 102.5, 90.0, 90.1]
    messages = [
        tick(event_time, price, ticker=ticker_variants[i % 3])
        for i, (event_time, price) in enumerate(zip(event_times, prices))
    ]
    for batch in (
        [tick(event_times[0], 1.0, ticker="ZZZ"), *messages[:5]],
        messages[5:],
    ):
        send(*batch)
        run(start_bronze(broker, lake, feeds=[MARKET_FEED]))
        for view_name in ("price-alerts", "tick-changes", "closed-windows"):
            run_view(lake, view_name, Pace(files_per_batch=1, arrivals_per_step=3))

    assert_same_rows(
        ticks.get_price_alert_table(lake).read().select("previous_price", "price"),
        [(100.0, 102.0), (102.5, 90.0)],
    )
    corrected_df = (
        ticks.get_tick_change_table(lake).read().filter("minute(timestamp) = 59")
    )
    assert_same_rows(
        corrected_df.select("change_type", "price"),
        [("insert", 102.0), ("update", 103.0)],
    )
    expected_counts = [
        (event_times[0], "ZZZ", 1),
        *(
            (event_time, "AAA", event_times.count(event_time))
            for event_time in set(event_times[:5])
        ),
    ]
    assert_same_rows(
        windows.read_closed_windows(lake).select(
            "window_start", "ticker", "tick_count"
        ),
        expected_counts,
    )


def test_archive_compacts_bronze_into_one_file_per_date(broker, send, lake):
    for price in (1.0, 2.0):
        send(
            tick(at(), price),
            tick(at(), price, ticker="A/B"),
            tick(at(-1), price),
            ("market", {}),
        )
        run(start_bronze(broker, lake, feeds=[MARKET_FEED]))
        archive = archive_bronze(lake, MARKET_FEED)
    assert_same_rows(archive.read(), lake.bronze(MARKET_FEED).read())
    assert [usage.files for usage in archive.usage().values()] == [1, 1, 1]


def test_pipeline_handles_min_and_max_timestamps(broker, send, lake, lexicon):
    send(tick(datetime.min, 1.0))
    run_pipeline(broker, lake, lexicon)
    send(tick(datetime.max, 2.0), tick(at(), 3.0, ticker="x" * 400))
    run_pipeline(broker, lake, lexicon)
    assert sorted(collect_rows(lake.gold().read().select("avg_price"))) == [
        (1.0,),
        (2.0,),
        (3.0,),
    ]


def test_bronze_partitions_configured_topics_and_skips_replayed_batch(
    broker, send, lake
):
    topics = Topics(market="prices")
    send(("prices", tick(at(), 1.0)[1]), tick(at(), 2.0))
    run(start_bronze(broker, lake, topics))
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    for commit_file in Path(lake.progress("bronze_market"), "commits").iterdir():
        commit_file.unlink()
    run(start_bronze(broker, lake, topics))
    assert collect_rows(lake.bronze(MARKET_FEED).read().select("price")) == [(1.0,)]
    assert Path(
        lake.bronze(MARKET_FEED).path, "ingestion_date=2025-03-11", "ticker=AAA"
    ).is_dir()


def test_write_failure_stops_all_bronze_queries(spark, broker, send, lake):
    send(("news", {"timestamp": "2025-03-11"}))
    Path(lake.bronze(NEWS_FEED).path).mkdir(parents=True)
    Path(lake.bronze(NEWS_FEED).path, "ingestion_date=2025-03-11").write_text(
        "a file where a folder is needed"
    )
    with pytest.raises(StreamingQueryException):
        run(start_bronze(broker, lake, pace=Pace(follow=True)))
    assert not spark.streams.active


def test_each_message_is_quarantined_or_forwarded_exactly_once(
    spark, broker, lake, odd_dir, tmp_path
):
    downstream_broker = FileBroker(spark, str(tmp_path / "onward"))
    first_batch, second_batch = split_into_chunks(EDGE_CASE_MESSAGES, 2)
    write_stream_file(Path(broker.path), first_batch, MESSAGE_SCHEMA)
    with stopping(FileBroker, "send"):
        run(start_quarantine(broker.stream([]), lake, downstream_broker))
    write_stream_file(Path(broker.path), second_batch, MESSAGE_SCHEMA)
    run(start_quarantine(broker.stream([]), lake, downstream_broker))

    quarantined_df = get_quarantine_table(lake).read()
    assert_matches_sql(quarantined_df, odd_dir, bronze_sql.MESSAGE_QUARANTINE)
    quarantined_ids = {row[0] for row in collect_rows(quarantined_df)}
    valid_rows = [
        tuple(message.values())
        for message in EDGE_CASE_MESSAGES
        if message["arrival_id"] not in quarantined_ids
    ]
    assert_same_rows(downstream_broker.table().read(), valid_rows)
