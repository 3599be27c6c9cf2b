"""Streaming views of ticker attention: sliding-window forum activity, post sessions, and trading after news."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from tickmood.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    dates_around,
    epoch_micros,
    epoch_minute,
    from_epoch_micros,
    from_epoch_minute,
)
from tickmood.functions.columns import floor_div, all_not_null
from tickmood.operators.joins import join_lookup
from tickmood.operators.keyed import match_by_key
from tickmood.operators.mutations import collect_distinct_dates, upsert
from tickmood.operators.series import MAX, MIN, SUM, merge_spans
from tickmood.operators.timejoins import aggregate_next_minute
from tickmood.plans.gold import social_sentiment
from tickmood.plans.history import SilverHistory
from tickmood.schemas import (
    DOUBLE,
    TIMESTAMP_NTZ,
    LONG,
    MARKET_FEED,
    MINUTE_KEY,
    NEWS_FEED,
    SOCIAL_FEED,
    STRING,
    build_schema,
)
from tickmood.sources.files import HadoopPath
from tickmood.sources.lake import Lake
from tickmood.sources.tables import DatePartitionedTable, MergeOnReadTable
from tickmood.streaming.following import (
    AllMinutes,
    AffectedMinutes,
    stream_silver_changes,
)
from tickmood.streaming.runner import MicroBatch, Pace, run
from tickmood.streaming.silver import refine_dataset

WINDOW_MINUTES, SLIDE_MINUTES = 15, 5
SESSION_GAP_MINUTES = 2

BUZZ_WINDOW_SCHEMA = build_schema(
    window_start=TIMESTAMP_NTZ,
    ticker=STRING,
    post_count=LONG,
    bullish_count=LONG,
    bearish_count=LONG,
    social_sentiment=DOUBLE,
)
BUZZ_SESSION_SCHEMA = build_schema(
    ticker=STRING,
    first_post=TIMESTAMP_NTZ,
    last_post=TIMESTAMP_NTZ,
    post_count=LONG,
    author_count=LONG,
)
NEWS_TRADING_SCHEMA = build_schema(
    ticker=STRING,
    timestamp=TIMESTAMP_NTZ,
    url=STRING,
    tick_count=LONG,
    sum_volume=LONG,
    low_price=DOUBLE,
    high_price=DOUBLE,
)


def buzz_windows(posts: DataFrame) -> DataFrame:
    """Aggregate post counts and sentiment per ticker over sliding windows."""
    window = F.window(
        "timestamp", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes"
    )
    return posts.groupBy(window["start"].alias("window_start"), "ticker").agg(
        count("*").alias("post_count"),
        count_if(col("sentiment_score") > 0).alias("bullish_count"),
        count_if(col("sentiment_score") < 0).alias("bearish_count"),
        social_sentiment(),
    )


def get_buzz_window_table(lake: Lake) -> DatePartitionedTable:
    return lake.result("buzz_windows", BUZZ_WINDOW_SCHEMA)


def start_buzz_windows(lake: Lake, pace: Pace = Pace()) -> StreamingQuery:
    """Incrementally update the sliding windows. A post updates its three windows no matter how late it arrives."""

    def refresh(affected: AffectedMinutes, batch: MicroBatch) -> None:
        min_offset = SLIDE_MINUTES - WINDOW_MINUTES
        window_starts = affected.around(
            range(min_offset, 1, SLIDE_MINUTES), SLIDE_MINUTES
        )
        posts = affected.around(range(min_offset, WINDOW_MINUTES), SLIDE_MINUTES).read(
            SilverHistory(lake, SOCIAL_FEED)
        )
        windows = window_starts.narrow(
            buzz_windows(posts.filter(all_not_null("ticker"))), "window_start"
        )
        upsert(get_buzz_window_table(lake), windows, MINUTE_KEY)

    return stream_silver_changes(lake, [SOCIAL_FEED], "buzz_windows", refresh, pace)


def buzz_sessions(
    posts: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize each ticker's posts, ending a session after more than ``gap_minutes`` of inactivity.

    Posts in the same minute always share a session, so boundaries are computed from per-minute aggregates.
    """
    posts = posts.select(
        "ticker", "author", "timestamp", epoch_minute("timestamp").alias("minute")
    )
    minute_spans = posts.groupBy("ticker", "minute").agg(
        epoch_micros(F.min("timestamp")).alias("first"),
        epoch_micros(F.max("timestamp")).alias("last"),
    )
    session_minutes = sequence(
        floor_div("first", MICROS_PER_MINUTE), floor_div("last", MICROS_PER_MINUTE)
    )
    sessions = merge_spans(
        minute_spans, ["ticker"], gap_minutes * MICROS_PER_MINUTE, MICROS_PER_DAY
    ).select(
        "ticker",
        from_epoch_micros("first").alias("first_post"),
        from_epoch_micros("last").alias("last_post"),
        explode(session_minutes).alias("minute"),
    )
    return (
        join_lookup(posts, sessions, ["ticker", "minute"])
        .groupBy("ticker", "first_post", "last_post")
        .agg(
            count("*").alias("post_count"),
            count_distinct("author").alias("author_count"),
        )
    )


def get_buzz_session_table(lake: Lake) -> DatePartitionedTable:
    return lake.result("buzz_sessions", BUZZ_SESSION_SCHEMA, "first_post")


def start_buzz_sessions(lake: Lake, pace: Pace = Pace()) -> StreamingQuery:
    """Incrementally update the sessions. A late post can extend a stored session or merge two."""
    return stream_silver_changes(
        lake,
        [SOCIAL_FEED],
        "buzz_sessions",
        lambda affected, _: _refresh_sessions(lake, affected),
        pace,
    )


def _refresh_sessions(lake: Lake, affected: AffectedMinutes) -> None:
    """Recompute the sessions near the affected minutes, reading only the posts in those minutes and sessions.

    Sessions are partitioned by the date of their first post. Marker files record the maximum number of
    date boundaries any session has crossed, which determines how many earlier partitions to scan.
    """
    table = get_buzz_session_table(lake)
    scratch = affected.scratch
    lookback_dir = HadoopPath(lake.spark, lake.progress("buzz_sessions_midnights"))
    if isinstance(affected, AllMinutes):
        stale_sessions = table.read()
    else:
        nearby_minutes = affected.around(
            range(-SESSION_GAP_MINUTES, SESSION_GAP_MINUTES + 1)
        )
        stored_sessions = table.read(
            dates_around(
                nearby_minutes.days,
                before=max(map(int, lookback_dir.names()), default=0),
            )
        )
        stale_sessions = scratch.keep(
            nearby_minutes.narrow(_explode_session_minutes(stored_sessions), "covered")
            .drop("covered")
            .distinct()
        )
        session_minutes = _explode_session_minutes(stale_sessions).select(
            col("covered").alias("minute"), "ticker"
        )
        affected = AffectedMinutes(
            affected.minutes.unionByName(session_minutes), "minute", scratch
        )

    posts = affected.read(SilverHistory(lake, SOCIAL_FEED)).filter(
        all_not_null("ticker", "author")
    )
    sessions = scratch.keep(buzz_sessions(posts))
    (
        lookback_dir
        / str(sessions.agg(F.max(datediff("last_post", "first_post"))).first()[0] or 0)
    ).touch()
    if days := collect_distinct_dates(
        sessions.unionByName(stale_sessions), "first_post"
    ):
        unchanged_sessions = match_by_key(
            table.read(days), stale_sessions, ["ticker", "first_post"], how="left_anti"
        )
        table.replace_days(unchanged_sessions.unionByName(sessions), days)


def _explode_session_minutes(sessions: DataFrame) -> DataFrame:
    """Explode each session into one row per minute it spans, with the minute in the ``covered`` column."""
    epoch_minutes = explode(
        sequence(epoch_minute("first_post"), epoch_minute("last_post"))
    )
    return sessions.withColumn("covered", epoch_minutes).withColumn(
        "covered", from_epoch_minute("covered")
    )


def aggregate_ticks_after_articles(articles: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each article with the count, volume and price range of its ticker's ticks in the next 60 seconds."""
    join_keys = ["timestamp", "ticker"]
    aggregations = {
        "tick_count": (SUM, lit(1)),
        "sum_volume": (SUM, "volume"),
        "low_price": (MIN, "price"),
        "high_price": (MAX, "price"),
    }
    tick_stats = aggregate_next_minute(
        articles.select(join_keys).distinct(), ticks, aggregations
    )
    return join_lookup(
        articles.select(*join_keys, "url"), tick_stats, join_keys, "left"
    ).fillna({"tick_count": 0})


def get_news_trading_table(lake: Lake) -> MergeOnReadTable:
    """Return the news trading table. It grows with the news feed, so like silver it uses merge-on-read upserts."""
    schema = build_schema(NEWS_TRADING_SCHEMA, refreshed_at=LONG)
    path = f"{lake.gold_dir}/news_trading"
    return MergeOnReadTable(
        lake.spark,
        path,
        schema,
        "timestamp",
        key=NEWS_FEED.silver_key,
        version="refreshed_at",
    )


def start_news_trading(lake: Lake, pace: Pace = Pace()) -> StreamingQuery:
    """Incrementally update each article's trading metrics, whether the article or its ticks arrive first."""

    def refresh(affected: AffectedMinutes, batch: MicroBatch) -> None:
        articles = (
            affected.around([-1, 0])
            .read(SilverHistory(lake, NEWS_FEED))
            .filter(all_not_null(*NEWS_FEED.silver_key))
        )
        ticks = (
            affected.around([-1, 0, 1])
            .read(SilverHistory(lake, MARKET_FEED))
            .filter(all_not_null("ticker"))
        )
        metrics = aggregate_ticks_after_articles(articles, ticks).withColumn(
            "refreshed_at", lit(time.time_ns())
        )
        get_news_trading_table(lake).upsert(metrics, batch.tag)

    return stream_silver_changes(
        lake, [NEWS_FEED, MARKET_FEED], "news_trading", refresh, pace
    )


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's streaming post counts and sentiment over 15-minute windows that slide every 5 minutes."""
    lake = refine_dataset(spark, data_dir, SOCIAL_FEED)
    run(start_buzz_windows(lake))
    return get_buzz_window_table(lake).read()


def stream_buzz_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each ticker's streamed posts into sessions separated by more than two minutes of inactivity."""
    lake = refine_dataset(spark, data_dir, SOCIAL_FEED, scored=False)
    run(start_buzz_sessions(lake))
    return get_buzz_session_table(lake).read()


def stream_news_tick_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the news and tick streams to summarize trading in the minute after each article."""
    lake = refine_dataset(spark, data_dir, NEWS_FEED, MARKET_FEED, scored=False)
    run(start_news_trading(lake))
    return get_news_trading_table(lake).read().select(NEWS_TRADING_SCHEMA.names)
