"""Round-trip tests for the producer jobs, which parse the produced messages back into bronze rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_same_rows, at, collect_rows, run_sql, stopping
from tickmood.cli import main
from tickmood.functions.clock import instant, parse_instant
from tickmood.plans import feeds, feeds_sql
from tickmood.plans.bronze import bronze_rows
from tickmood.schemas import FEEDS, MARKET_FEED, NEWS_FEED, SOCIAL_FEED
from tickmood.sources.broker import FileBroker
from tickmood.sources.datasets import read_table, get_table_path
from tickmood.sources.exports import CSV_OPTIONS


@pytest.fixture
def assets(spark, odd_dir):
    return read_table(spark, odd_dir, "assets")


def assert_keyed_by(messages, field: str) -> None:
    for key, value in collect_rows(messages.select(col("key").cast("string"), "value")):
        assert key == json.loads(value)[field]


def test_incremental_runs_send_only_new_bars(spark, odd_dir, assets, tmp_path):
    polls = read_table(spark, odd_dir, "polled_bars")
    broker = FileBroker(spark, str(tmp_path / "messages"))
    watermarks_path = str(tmp_path / "marks")
    is_early = col("polled_at") < instant(at(-2))
    with stopping(FileBroker, "send", after=True):
        feeds.send_new_bars(
            polls.filter(col("polled_at") < instant(at(-5))),
            assets,
            broker,
            watermarks_path,
        )
    feeds.send_new_bars(polls.filter(is_early), assets, broker, watermarks_path)
    feeds.send_new_bars(polls.filter(~is_early), assets, broker, watermarks_path)
    assert feeds.send_new_bars(polls, assets, broker, watermarks_path).isEmpty()

    messages = broker.table().read()
    single_run_result = run_sql(odd_dir, feeds_sql.MARKET_BAR_FEED).drop_columns(
        "poller_id"
    )
    assert_same_rows(
        bronze_rows(messages, MARKET_FEED).select(MARKET_FEED.payload.names),
        single_run_result,
    )
    assert_keyed_by(messages, "ticker")
    arrival_ids, timestamps = zip(
        *sorted(collect_rows(messages.select("arrival_id", "timestamp")))
    )
    assert len(set(arrival_ids)) == len(arrival_ids) and list(timestamps) == sorted(
        timestamps
    )


def test_tagged_articles_round_trip_to_bronze(spark, odd_dir, assets):
    tagged_df = feeds.tag_articles(
        read_table(spark, odd_dir, "fetched_articles"), assets
    )
    messages = feeds.build_article_messages(tagged_df)
    assert_same_rows(
        bronze_rows(messages, NEWS_FEED).select(NEWS_FEED.payload.names),
        tagged_df.select(NEWS_FEED.payload.names),
    )
    assert_keyed_by(messages, "url")


def test_tagged_posts_round_trip_to_bronze(spark, odd_dir, assets):
    tagged_df = feeds.tag_posts(read_table(spark, odd_dir, "post_archive"), assets)
    messages = feeds.build_post_messages(tagged_df)
    fields = [name for name in SOCIAL_FEED.payload.names if name != "source"]
    bronze_df = bronze_rows(messages, SOCIAL_FEED).withColumn(
        "timestamp", parse_instant("timestamp")
    )
    assert_same_rows(bronze_df.select(fields), tagged_df.select(fields))
    assert_keyed_by(messages, "original_id")
    assert_same_rows(
        messages.select("timestamp").distinct(), tagged_df.agg(F.max("timestamp"))
    )


def test_post_archive_feed_accepts_csv(spark, odd_dir, tmp_path):
    writer = read_table(spark, odd_dir, "post_archive").write.options(**CSV_OPTIONS)
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        str(tmp_path / "export")
    )
    expected_df = feeds.post_archive_feed(spark, odd_dir).replace("", None, "title")
    assert_same_rows(
        feeds.post_archive_feed(spark, odd_dir, str(tmp_path / "export")), expected_df
    )


def test_export_without_timestamps_replays_identically_for_any_file_split(
    spark, odd_dir, tmp_path
):
    header = "upvote_ratio,flair,id,author,title,selftext,score,num_comments\n"
    start = at(0, -2)
    records = [
        '0.5,x,b,,Zyvarq,"two\nlines",1,2\n',
        "1,x,c,ann,no asset,,1,2\n",
        *[",x,a,ann,,buy aaa,,\n"] * 2,
    ]
    for name, files in {
        "whole": [records],
        "split": [records[:1], records[1:3], records[3:]],
    }.items():
        (tmp_path / name).mkdir()
        for file_index, lines in enumerate(files):
            (tmp_path / name / f"{file_index}.csv").write_text(
                "".join([header, *lines])
            )
        broker = FileBroker(spark, str(tmp_path / f"{name}-messages"))
        producer_args = (
            "--assets",
            get_table_path(odd_dir, "assets"),
            "--messages",
            broker.path,
            "--start",
            start.isoformat(),
        )
        main(["send-posts", "--csv", "--input", str(tmp_path / name), *producer_args])
        bronze_df = bronze_rows(broker.table().read(), SOCIAL_FEED).select(
            "arrival_id", "timestamp", "author", "body"
        )
        assert_same_rows(
            bronze_df,
            [
                (1, "2025-03-10T23:59:58+00:00", None, "two\nlines"),
                (2, "2025-03-11T00:00:00+00:00", "ann", "buy aaa"),
                (3, "2025-03-11T00:00:02+00:00", "ann", "buy aaa"),
            ],
        )
        assert_keyed_by(broker.table().read(), "original_id")


def test_replayed_messages_round_trip_to_bronze(spark, data_dir):
    messages = feeds.message_replay_encode(spark, data_dir)
    for feed, key in zip(FEEDS, ("ticker", "url", "related_tickers[1]")):
        bronze_df = bronze_rows(messages, feed).drop("ingestion_date")
        distinct_sql = (
            f"SELECT DISTINCT * EXCLUDE (ingestion_date) FROM {feed.bronze_name}"
        )
        assert_same_rows(bronze_df, run_sql(data_dir, distinct_sql), tolerance=0)
        keys_df = messages.filter(col("topic") == feed.name).select("arrival_id", "key")
        assert_same_rows(
            keys_df,
            run_sql(data_dir, f"SELECT arrival_id, {key} FROM ({distinct_sql})"),
        )
