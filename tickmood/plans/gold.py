"""Aggregate silver rows into gold metrics per minute and ticker."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from tickmood.concurrency import run_concurrently
from tickmood.functions.clock import EPOCH, dates_between, instant, window_start
from tickmood.functions.columns import all_not_null
from tickmood.functions.market import vwap
from tickmood.functions.statistics import weighted_mean
from tickmood.operators.joins import join_lookup, union_by_name
from tickmood.operators.mutations import replace_range, upsert
from tickmood.plans.history import SilverHistory
from tickmood.plans.silver import (
    SilverViews,
    filter_bronze_by_dates,
    get_latest_bronze_timestamp,
    silver_rows,
    with_parsed_timestamp,
)
from tickmood.schemas import FEEDS, MARKET_FEED, MINUTE_KEY, Feed
from tickmood.sources.datasets import read_table
from tickmood.sources.lake import Lake
from tickmood.sources.scratch import ScratchDirectory, materialize
from tickmood.sources.tables import DatePartitionedTable

BaselineUnit = Literal["tick", "window"]
# Returns a feed's silver rows for the given dates.
DatePartitionReader = Callable[[Feed, set[date]], DataFrame]

VOLUME_LOOKBACK = timedelta(hours=24)


def social_sentiment() -> Column:
    """Return the aggregate expression for the impact-weighted mean sentiment of posts."""
    return weighted_mean("sentiment_score", "impact_score").alias("social_sentiment")


def post_aggregates() -> list[Column]:
    return [
        count("*").alias("post_count"),
        F.sum("impact_score").alias("total_impact"),
        social_sentiment(),
    ]


def compute_window_totals(
    ticks: DataFrame, articles: DataFrame, posts: DataFrame, minutes: int = 1
) -> DataFrame:
    """Compute counts, sums and means of the three feeds per window and ticker, in ``MINUTE_TOTALS_SCHEMA``.

    The feeds are unioned and aggregated together, which needs one shuffle of partial aggregates and no join.
    Volumes are summed as doubles to avoid integer overflow.
    """
    events = union_by_name(
        [
            ticks.select(
                "timestamp",
                "ticker",
                "price",
                col("volume").cast("double"),
                col("timestamp").alias("tick"),
            ),
            articles.select(
                "timestamp",
                "ticker",
                col("sentiment_score").alias("headline"),
                lit(1).alias("article"),
            ),
            posts.select("timestamp", "ticker", "sentiment_score", "impact_score"),
        ]
    )
    return events.groupBy(
        window_start("timestamp", minutes).alias("window_start"), "ticker"
    ).agg(
        count("tick").alias("tick_count"),
        count("article").alias("article_count"),
        count("impact_score").alias("post_count"),
        avg("price").alias("avg_price"),
        stddev_samp("price").alias("price_deviation"),
        F.sum(col("price") * col("volume")).alias("traded_value"),
        F.sum("volume").alias("total_volume"),
        count("volume").alias("volume_count"),
        F.max("tick").alias("last_tick"),
        avg("headline").alias("news_sentiment"),
        social_sentiment(),
    )


def get_latest_tick_time(totals: DataFrame) -> datetime | None:
    return totals.agg(F.max("last_tick")).first()[0]


def get_baseline_start(
    as_of: datetime | None, lookback: timedelta = VOLUME_LOOKBACK
) -> datetime:
    """Return the start of the volume lookback. With no ticks, ``as_of`` is None and ``EPOCH`` is a placeholder."""
    return as_of - min(lookback, as_of - datetime.min) if as_of else EPOCH


def usual_volume(
    totals: DataFrame,
    ticks: DataFrame,
    since: datetime,
    baseline_unit: BaselineUnit = "tick",
    minutes: int = 1,
) -> DataFrame:
    """Compute each ticker's mean volume per tick, or per traded window, starting at ``since``.

    Full windows come from ``totals``. Only the partial window containing ``since`` is read from
    ``ticks``, so a refresh doesn't scan a full day of ticks.
    """
    first_full_window = instant(since + (EPOCH - since) % timedelta(minutes=minutes))
    partial_ticks = ticks.filter(
        (col("timestamp") >= instant(since)) & (col("timestamp") < first_full_window)
    )
    partial_totals = partial_ticks.groupBy("ticker").agg(
        F.sum(col("volume").cast("double")).alias("total_volume"),
        count("volume").alias("volume_count"),
    )
    windows = union_by_name(
        [
            totals.filter(col("window_start") >= first_full_window).select(
                partial_totals.columns
            ),
            partial_totals,
        ]
    )
    unit_count = (
        F.sum("volume_count") if baseline_unit == "tick" else count("total_volume")
    )
    return windows.groupBy("ticker").agg(
        try_divide(F.sum("total_volume"), unit_count).alias("usual_volume")
    )


def sentiment_measures() -> list[Column]:
    """Derive the sentiment metrics from the social and news means. A null mean counts as 0, but leaves the gap null."""
    social, news = (
        coalesce(name, lit(0.0)) for name in ("social_sentiment", "news_sentiment")
    )
    return [
        social.alias("social_sentiment"),
        news.alias("news_sentiment"),
        (col("social_sentiment") - col("news_sentiment")).alias("sentiment_gap"),
        ((social + news) / 2).alias("combined_sentiment"),
    ]


def build_gold_rows(totals: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the eight gold metrics for every window and ticker that has ticks."""
    traded_windows = totals.filter(all_not_null("ticker") & (col("tick_count") > 0))
    return join_lookup(traded_windows, baseline, ["ticker"], "left").select(
        "window_start",
        "ticker",
        "avg_price",
        vwap("traded_value", "total_volume", "avg_price").alias("vwap"),
        try_divide("total_volume", "usual_volume").alias("rvol"),
        coalesce("price_deviation", lit(0.0)).alias("volatility"),
        *sentiment_measures(),
    )


def compute_gold(
    ticks: DataFrame,
    articles: DataFrame,
    posts: DataFrame,
    minutes: int = 1,
    as_of: datetime | None = None,
    baseline_per: BaselineUnit = "tick",
    by_date: DatePartitionReader | None = None,
) -> DataFrame:
    """Compute the gold table from full silver tables in one batch, for any window length.

    The window containing the baseline start is read twice. Pass ``by_date`` to prune the second read by date.
    """
    totals = materialize(compute_window_totals(ticks, articles, posts, minutes))
    baseline_start = get_baseline_start(as_of or get_latest_tick_time(totals))
    if by_date:
        ticks = by_date(
            MARKET_FEED,
            dates_between(baseline_start, baseline_start + timedelta(minutes=minutes)),
        )
    return build_gold_rows(
        totals, usual_volume(totals, ticks, baseline_start, baseline_per, minutes)
    )


def make_bronze_reader(silver: SilverViews) -> DatePartitionReader:
    def read_dates(feed: Feed, dates: set[date]) -> DataFrame:
        bronze = filter_bronze_by_dates(silver.bronze(feed), dates)
        return (
            silver_rows(bronze, feed, keyless=False)
            if feed is MARKET_FEED
            else silver_rows(bronze, feed, silver.lexicon)
        )

    return read_dates


def compute_totals_between(
    by_date: DatePartitionReader, start: datetime, end: datetime
) -> DataFrame:
    """Run ``compute_window_totals`` for the minutes starting in ``[start, end)``, reading only their dates."""
    dates = dates_between(start, end - timedelta.resolution)
    in_range = (col("event_window") >= instant(start)) & (
        col("event_window") < instant(end)
    )
    return compute_window_totals(
        *(by_date(feed, dates).filter(in_range) for feed in FEEDS)
    )


def compute_baseline_at(
    by_date: DatePartitionReader, latest_tick_time: datetime | None
) -> DataFrame:
    """Compute the per-tick ``usual_volume`` as of the latest tick overall, reading only the lookback's dates."""
    ticks = by_date(
        MARKET_FEED,
        dates_between(get_baseline_start(latest_tick_time), latest_tick_time or EPOCH),
    )
    return compute_volume_baselines(ticks, instant(latest_tick_time)).select(
        "ticker", col("historical_avg_volume").alias("usual_volume")
    )


def compute_volume_baselines(
    ticks: DataFrame, as_of: Column, lookback: timedelta = VOLUME_LOOKBACK
) -> DataFrame:
    """Compute each ticker's tick count and mean volume per tick and per traded minute since ``as_of - lookback``."""
    recent_ticks = ticks.filter(
        all_not_null("ticker") & (col("timestamp") >= as_of - lit(lookback))
    )
    minute_totals = recent_ticks.groupBy("ticker", "event_window").agg(
        count("*").alias("ticks"),
        count("volume").alias("volumes"),
        F.sum(col("volume").cast("double")).alias("volume"),
    )
    return minute_totals.groupBy("ticker").agg(
        F.sum("ticks").alias("tick_count"),
        try_divide(F.sum("volume"), F.sum("volumes")).alias("historical_avg_volume"),
        avg("volume").alias("avg_minute_volume"),
    )


def store_history(lake: Lake, history: DataFrame) -> DatePartitionedTable:
    """Seed the lake's gold table with the rows from earlier runs."""
    gold = lake.gold()
    upsert(gold, history, MINUTE_KEY, null_safe=True)
    return gold


def with_merge_origin(
    gold: DataFrame, existing: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add ``origin``: "kept" if the key is not in ``updates``, "updated" if it is in both inputs, else "inserted"."""
    join_keys, flagged = list(MINUTE_KEY), gold
    for flag_name, df in (("stored", existing), ("touched", updates)):
        flagged = flagged.join(
            df.select(*join_keys, lit(True).alias(flag_name)), join_keys, "left"
        )
    origin = (
        when(col("touched").isNull(), "kept")
        .when(col("stored"), "updated")
        .otherwise("inserted")
    )
    return flagged.select(*gold.columns, origin.alias("origin"))


def recompute_range(lake: Lake, start: datetime, end: datetime) -> None:
    """Recompute the gold minutes in ``[start, end)``, even if their silver rows have expired."""

    def read_dates(feed: Feed, dates: set[date]) -> DataFrame:
        return SilverHistory(lake, feed).read(dates)

    tick_table = lake.silver(MARKET_FEED)
    latest_tick_time = tick_table.latest_time()
    if (retention_cutoff := tick_table.expired_before()) and (
        not latest_tick_time or latest_tick_time < retention_cutoff
    ):
        latest_tick_time = get_latest_bronze_timestamp(lake.landed(MARKET_FEED))
    with ScratchDirectory(lake.spark) as scratch:
        totals = scratch.keep(compute_totals_between(read_dates, start, end))
        replace_range(lake.minute_totals(), totals, start, end)
        replace_range(
            lake.gold(),
            build_gold_rows(totals, compute_baseline_at(read_dates, latest_tick_time)),
            start,
            end,
        )


def gold_backfill(spark: SparkSession, data_dir: str, minutes: int = 1) -> DataFrame:
    """Compute the gold table from the bronze tables in one batch, without streaming or persisted layers."""
    silver = SilverViews(spark, data_dir)
    ticks = silver_rows(silver.bronze(MARKET_FEED), MARKET_FEED)
    return compute_gold(
        ticks,
        silver.articles(),
        silver.posts(),
        minutes,
        by_date=make_bronze_reader(silver),
    )


def volume_baseline_24h(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute each ticker's mean volume per tick and per traded minute over the 24 hours before the latest tick."""
    silver = SilverViews(spark, data_dir)
    end = (
        instant(as_of)
        if as_of
        else with_parsed_timestamp(silver.bronze(MARKET_FEED))
        .agg(F.max("timestamp"))
        .scalar()
    )
    return compute_volume_baselines(silver.ticks(), end)


def social_sentiment_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impact-weighted forum sentiment per minute and ticker, including minutes without trades."""
    posts = SilverViews(spark, data_dir).posts()
    return posts.groupBy(col("event_window").alias("window_start"), "ticker").agg(
        *post_aggregates()
    )


def news_sentiment_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean headline sentiment per minute and ticker, including minutes without trades."""
    articles = SilverViews(spark, data_dir).articles()
    return articles.groupBy(col("event_window").alias("window_start"), "ticker").agg(
        count("*").alias("article_count"),
        avg("sentiment_score").alias("news_sentiment"),
    )


def gold_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly computed minutes into the stored history, and label each row with its ``origin``."""
    history = read_table(spark, data_dir, "gold_history")
    gold, updates = run_concurrently(
        spark,
        [
            lambda: store_history(Lake.scratch(spark), history),
            lambda: materialize(gold_backfill(spark, data_dir)),
        ],
    )
    upsert(gold, updates, MINUTE_KEY)
    return with_merge_origin(gold.read(), history, updates)


def gold_range_recompute(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 10, 23, 50),
    end: datetime = datetime(2025, 3, 12),
) -> DataFrame:
    """Rebuild one time range of the stored history from the feeds, for example after late-arriving news."""
    silver = SilverViews(spark, data_dir)
    gold, latest_tick_time = run_concurrently(
        spark,
        [
            lambda: store_history(
                Lake.scratch(spark), read_table(spark, data_dir, "gold_history")
            ),
            lambda: get_latest_bronze_timestamp(silver.bronze(MARKET_FEED)),
        ],
    )
    read_dates = make_bronze_reader(silver)
    replace_range(
        gold,
        build_gold_rows(
            compute_totals_between(read_dates, start, end),
            compute_baseline_at(read_dates, latest_tick_time),
        ),
        start,
        end,
    )
    return gold.read()
