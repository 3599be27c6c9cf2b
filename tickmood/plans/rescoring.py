"""Recompute the sentiment in an existing lake with a different scorer or lexicon."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tickmood.concurrency import run_concurrently
from tickmood.functions.columns import all_not_null
from tickmood.operators.lexicon import Lexicon
from tickmood.operators.mutations import collect_distinct_dates, upsert
from tickmood.plans.gold import sentiment_measures, compute_window_totals
from tickmood.plans.history import SilverHistory, save_lexicon_snapshot
from tickmood.plans.silver import SCORED_TEXT_COLUMNS
from tickmood.schemas import MARKET_FEED, MINUTE_KEY, NEWS_FEED, SOCIAL_FEED, Feed
from tickmood.sources.lake import Lake
from tickmood.sources.scratch import ScratchDirectory
from tickmood.sources.tables import DatePartitionedTable, PartitionDate


def rescore(lake: Lake, lexicon: Lexicon) -> None:
    """Rescore the silver articles and posts, then update the sentiment columns in gold and the minute totals.

    Prices, volumes and row counts are unchanged. Gold rows whose source texts have expired from silver are
    rescored from bronze. Each step depends only on the texts and is idempotent, so an interrupted run can
    be retried. The live views pick up the changes on their next run.
    """
    save_lexicon_snapshot(lake, lexicon, replace=True)
    run_concurrently(
        lake.spark,
        [
            partial(_rescore_texts, lake, feed, lexicon)
            for feed in (NEWS_FEED, SOCIAL_FEED)
        ],
    )
    days = lake.gold().days() | lake.minute_totals().days()
    text_dfs = (
        SilverHistory(lake, feed).read(days) for feed in (NEWS_FEED, SOCIAL_FEED)
    )
    with ScratchDirectory(lake.spark) as scratch:
        totals = compute_window_totals(lake.silver(MARKET_FEED).read([]), *text_dfs)
        sentiment_df = scratch.keep(
            totals.select(*MINUTE_KEY, "news_sentiment", "social_sentiment")
        )
        affected_days = collect_distinct_dates(sentiment_df, "window_start")
        run_concurrently(
            lake.spark,
            [
                partial(
                    _update_columns, lake.minute_totals(), sentiment_df, affected_days
                ),
                partial(
                    _update_columns,
                    lake.gold(),
                    sentiment_df.select(*MINUTE_KEY, *sentiment_measures()),
                    affected_days,
                ),
            ],
        )
        social_keys = (
            sentiment_df.filter(all_not_null("social_sentiment"))
            .select(*MINUTE_KEY)
            .toDF("minute", "ticker")
        )
        social_keys.write.parquet(lake.notices(SOCIAL_FEED).path, mode="append")


def _rescore_texts(lake: Lake, feed: Feed, lexicon: Lexicon) -> None:
    table = lake.silver(feed)
    table.finish_rewrites()
    scored_df = lexicon.with_score(
        table.read().drop("sentiment_score"), f"clean_{SCORED_TEXT_COLUMNS[feed.name]}"
    )
    # Materialize first: the rewrite samples rows before sorting them, which would score each text twice.
    with ScratchDirectory(table.spark) as scratch:
        table.replace_days(scratch.keep(scored_df))


def _update_columns(
    table: DatePartitionedTable, values: DataFrame, days: set[PartitionDate]
) -> None:
    """Update matching rows with the non-key columns of ``values``, whose rows must all fall within ``days``."""
    upsert(table, values, MINUTE_KEY, days=days, insert=False)
