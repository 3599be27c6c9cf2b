"""The gold job, which maintains the per-minute table, and the end-to-end bronze/silver/gold pipeline.

The volume baseline changes with every tick. An incremental refresh applies the current baseline only to the
affected minutes, so its cost scales with the change. Once a run has processed all its input, the remaining
minutes are recomputed once. The final table is therefore independent of batch and run boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickmood.concurrency import run_concurrently
from tickmood.functions.clock import instant, minute_number
from tickmood.functions.columns import all_not_null
from tickmood.functions.valence import SCORERS
from tickmood.operators.joins import union_by_name
from tickmood.operators.lexicon import Lexicon
from tickmood.operators.mutations import collect_distinct_dates, upsert
from tickmood.plans.feeds import send_all_feeds
from tickmood.plans.gold import (
    VOLUME_LOOKBACK,
    BaselineUnit,
    get_baseline_start,
    build_gold_rows,
    get_latest_tick_time,
    usual_volume,
    compute_window_totals,
    with_merge_origin,
)
from tickmood.plans.history import SilverHistory, save_lexicon_snapshot
from tickmood.plans.rescoring import rescore
from tickmood.plans.silver import read_lexicon
from tickmood.schemas import FEEDS, MARKET_FEED, MINUTE_KEY
from tickmood.sources.broker import Broker, FileBroker, Topics
from tickmood.sources.datasets import read_table
from tickmood.sources.files import HadoopPath
from tickmood.sources.lake import Lake
from tickmood.sources.scratch import materialize, new_scratch_path
from tickmood.streaming.bronze import get_dataset_broker, start_bronze
from tickmood.streaming.following import (
    AllMinutes,
    AffectedMinutes,
    stream_silver_changes,
)
from tickmood.streaming.runner import MicroBatch, Pace, run
from tickmood.streaming.silver import (
    refine,
    refine_dataset,
    start_silver,
    touched_minutes,
)


@dataclass(frozen=True)
class GoldSettings:
    """Refresh interval and relative volume baseline settings for the gold table."""

    refresh_interval: str = "1 minute"
    lookback: timedelta = VOLUME_LOOKBACK
    baseline_per: BaselineUnit = "tick"


def refresh_totals(lake: Lake, touched: AffectedMinutes) -> DataFrame:
    """Recompute, upsert and return the affected minutes' totals from the currently stored ticks, news and posts."""
    table = lake.minute_totals()
    totals = compute_window_totals(
        *(touched.read(SilverHistory(lake, feed)) for feed in FEEDS)
    )
    if isinstance(touched, AllMinutes) or not table.days():
        upsert(table, totals, MINUTE_KEY, null_safe=True)
        return table.read()
    totals = touched.scratch.keep(totals)
    upsert(
        table,
        totals,
        MINUTE_KEY,
        null_safe=True,
        days=collect_distinct_dates(totals, table.time_column),
    )
    return totals


def read_volume_baseline(lake: Lake, settings: GoldSettings) -> DataFrame:
    """Return each ticker's baseline volume as of the latest tick, reading the date partitions in the lookback."""
    totals_table = lake.minute_totals()
    days = sorted(totals_table.days(), reverse=True)
    as_of = next(
        filter(None, (get_latest_tick_time(totals_table.read([day])) for day in days)),
        None,
    )
    baseline_start = get_baseline_start(as_of, settings.lookback)
    recent_totals = totals_table.read(
        day for day in days if day >= baseline_start.date()
    )
    retention_cutoff = lake.silver(MARKET_FEED).expired_before()
    tick_source = (
        SilverHistory(lake, MARKET_FEED)
        if retention_cutoff and baseline_start < retention_cutoff
        else lake.silver(MARKET_FEED)
    )
    return usual_volume(
        recent_totals,
        tick_source.read_minutes([minute_number(baseline_start)]),
        baseline_start,
        settings.baseline_per,
    )


def refresh_gold(lake: Lake, settings: GoldSettings, touched: AffectedMinutes) -> None:
    """Refresh the affected minutes' totals and upsert the derived metrics into gold."""
    if not isinstance(touched, AllMinutes):
        _get_rvol_marker_path(lake, "stale").touch()
    totals = refresh_totals(lake, touched)
    upsert(
        lake.gold(),
        build_gold_rows(totals, read_volume_baseline(lake, settings)),
        MINUTE_KEY,
    )


def refresh_and_restate(
    lake: Lake, settings: GoldSettings, touched: AffectedMinutes
) -> None:
    """Combine ``refresh_gold`` and ``recompute_rvol`` in one gold rewrite, as the recompute covers the affected minutes."""
    _get_rvol_marker_path(lake, "stale").touch()
    refresh_totals(lake, touched)
    recompute_rvol(lake, settings)


def recompute_rvol(lake: Lake, settings: GoldSettings = GoldSettings()) -> None:
    """Recompute all minutes against the current volume baseline if an incremental refresh has left any stale."""
    stale_marker = _get_rvol_marker_path(lake, "stale")
    if stale_marker.exists():
        days = lake.minute_totals().days()
        recomputed_df = build_gold_rows(
            lake.minute_totals().read(days), read_volume_baseline(lake, settings)
        )
        upsert(lake.gold(), recomputed_df, MINUTE_KEY, days=days)
        stale_marker.rename(_get_rvol_marker_path(lake, f"restated-{uuid4().hex}"))


def _get_rvol_marker_path(lake: Lake, name: str) -> HadoopPath:
    return HadoopPath(lake.spark, lake.progress("gold_rvol")) / name


def start_gold(
    lake: Lake, settings: GoldSettings = GoldSettings(), trigger: Pace = Pace()
) -> StreamingQuery:
    """Start the stream that updates a minute whenever a tick, article or post arrives for it, however late."""
    trigger = replace(trigger, interval=settings.refresh_interval)
    return stream_silver_changes(
        lake,
        FEEDS,
        "gold",
        lambda touched, _: refresh_gold(lake, settings, touched),
        trigger,
    )


def run_gold(
    lake: Lake, settings: GoldSettings = GoldSettings(), trigger: Pace = Pace()
) -> None:
    """Run the gold stream until it terminates, then recompute relative volume."""
    run(start_gold(lake, settings, trigger))
    recompute_rvol(lake, settings)


def process_bronze_batch(
    lake: Lake,
    lexicon: Lexicon,
    bronze_by_feed: Mapping[Feed, DataFrame],
    batch_tag: str,
) -> None:
    """Upsert one bronze batch into silver and refresh gold once. If interrupted, retry with the same ``batch_tag``."""
    save_lexicon_snapshot(lake, lexicon)
    non_empty_batches = {
        feed: MicroBatch(df, 0, batch_tag)
        for feed, df in bronze_by_feed.items()
        if not df.isEmpty()
    }
    run_concurrently(
        lake.spark,
        [
            partial(refine, lake, feed, lexicon, batch)
            for feed, batch in non_empty_batches.items()
        ],
    )
    run(start_gold(lake))


def start_minute_totals(lake: Lake, trigger: Pace = Pace()) -> StreamingQuery:
    """Start a stream that maintains only the minute totals, for lakes without the gold job (which also maintains them)."""
    return stream_silver_changes(
        lake,
        FEEDS,
        "minute_totals",
        lambda touched, _: refresh_totals(lake, touched),
        trigger,
    )


def read_minute_activity(lake: Lake) -> DataFrame:
    """Return tick, article and post counts with mean price and sentiment for each active minute and ticker."""
    return (
        lake.minute_totals()
        .read()
        .filter(all_not_null("ticker"))
        .select(
            *MINUTE_KEY,
            "tick_count",
            "article_count",
            "post_count",
            "avg_price",
            "news_sentiment",
            "social_sentiment",
        )
    )


def run_pipeline(
    broker: Broker,
    lake: Lake,
    lexicon: Lexicon,
    topics: Topics = Topics(),
    settings: GoldSettings = GoldSettings(),
    trigger: Pace = Pace(),
) -> None:
    """Run bronze, silver and gold: concurrently if ``trigger.follow`` is set, otherwise sequentially."""
    layer_starters = (
        partial(start_bronze, broker, lake, topics, trigger),
        partial(start_silver, lake, lexicon, trigger),
        lambda: [start_gold(lake, settings, trigger)],
    )
    if trigger.follow:
        run(query for start_layer in layer_starters for query in start_layer())
    else:
        for start_layer in layer_starters:
            run(start_layer())
    recompute_rvol(lake, settings)


def gold_sentiment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job on streamed ticks and return price, volume and sentiment metrics per minute and ticker."""
    lake = refine_dataset(spark, data_dir, *FEEDS)
    run_gold(lake)
    return lake.gold().read()


def messages_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run raw broker messages through all three layers and return the gold table."""
    lake = Lake.scratch(spark)
    run_pipeline(
        get_dataset_broker(spark, data_dir), lake, read_lexicon(spark, data_dir)
    )
    return lake.gold().read()


def feeds_to_gold(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish vendor polls, articles and archived posts as messages, run all layers and return the gold table.

    If ``lake_dir`` is given, the messages and tables are persisted there and an interrupted run can be resumed.
    """
    root = lake_dir or new_scratch_path(spark, "lake")
    lake = Lake.under(spark, root)
    broker = FileBroker(spark, f"{root}/messages")
    sources = map(
        partial(read_table, spark, data_dir),
        ("polled_bars", "fetched_articles", "post_archive", "assets"),
    )
    broker.table().create()
    send_all_feeds(*sources, broker, lake.progress("poller_marks"))
    run_pipeline(broker, lake, read_lexicon(spark, data_dir))
    return lake.gold().read()


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 13, 0, 49)
) -> DataFrame:
    """Incrementally refresh a lake with rows that arrived at or after ``cutoff``; return gold with each row's ``origin``."""
    lake = Lake.scratch(spark, data_dir)
    lexicon = read_lexicon(spark, data_dir)
    is_before_cutoff = col("kafka_arrival_ts") < instant(cutoff)
    process_bronze_batch(
        lake,
        lexicon,
        {feed: lake.landed(feed).filter(is_before_cutoff) for feed in FEEDS},
        "load",
    )
    existing_keys = materialize(lake.gold().read().select(*MINUTE_KEY))

    incremental_bronze = {
        feed: lake.landed(feed).filter(~is_before_cutoff) for feed in FEEDS
    }
    process_bronze_batch(lake, lexicon, incremental_bronze, "refresh")
    affected_keys = union_by_name(
        touched_minutes(lake.silver(feed).read_batch("refresh"), feed) for feed in FEEDS
    )
    return with_merge_origin(
        lake.gold().read(), existing_keys, affected_keys.distinct().toDF(*MINUTE_KEY)
    )


def lake_sentiment_rescore(
    spark: SparkSession, data_dir: str, scorer: str = "full"
) -> DataFrame:
    """Rescore an existing lake with another scorer and return each minute's old and new sentiment."""
    lake = refine_dataset(spark, data_dir, *FEEDS)
    run_gold(lake)
    old_sentiment = materialize(
        lake.gold()
        .read()
        .selectExpr(*MINUTE_KEY, "combined_sentiment AS old_combined_sentiment")
    )
    rescore(lake, read_lexicon(spark, data_dir, SCORERS[scorer]))
    return lake.gold().read().join(old_sentiment, list(MINUTE_KEY))


def stream_gold_text_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-minute table maintained from all three streams, so late news and posts update earlier minutes."""
    lake = refine_dataset(spark, data_dir, *FEEDS)
    run(start_minute_totals(lake))
    return read_minute_activity(lake)
