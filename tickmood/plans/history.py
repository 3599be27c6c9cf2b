"""Read the full silver history, rebuilding rows deleted by retention from bronze, which never expires."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickmood.functions.clock import (
    date_of_minute,
    epoch_minute,
    instant,
    minute_number,
)
from tickmood.operators.lexicon import Lexicon
from tickmood.plans.silver import (
    filter_bronze_by_dates,
    filter_bronze_by_key,
    silver_rows,
    with_parsed_timestamp,
)
from tickmood.schemas import MARKET_FEED, Feed
from tickmood.sources.files import HadoopPath
from tickmood.sources.lake import Lake
from tickmood.sources.tables import DataFrameFilter, everything


class SilverHistory:
    """Reader for a feed's silver table that also returns expired rows, rebuilt from bronze.

    Bronze is read only when expired data is requested, and then only the partitions for those dates.
    The ``narrow`` filter is applied before scoring and deduplication, so it must use key columns only.
    """

    time_column = "timestamp"

    def __init__(self, lake: Lake, feed: Feed) -> None:
        self._lake = lake
        self._feed = feed
        self._table = lake.silver(feed)
        self._cutoff = self._table.expired_before()

    def read(
        self, days: Iterable[date] | None = None, narrow: DataFrameFilter = everything
    ) -> DataFrame:
        days = None if days is None else set(days)
        silver_df = self._table.read(days, narrow)
        if not self._cutoff:
            return silver_df
        if days is None:
            return self._completed(
                silver_df, with_parsed_timestamp(self._lake.landed(self._feed)), narrow
            )
        expired_days = [day for day in days if day <= self._cutoff.date()]
        return (
            self._completed(silver_df, self._landed_on(expired_days), narrow)
            if expired_days
            else silver_df
        )

    def read_minutes(
        self, minutes: Collection[int], narrow: DataFrameFilter = everything
    ) -> DataFrame:
        silver_df = self._table.read_minutes(minutes, narrow)
        expired_minutes = self._cutoff and [
            m
            for m in minutes
            if m <= minute_number(self._cutoff - timedelta.resolution)
        ]
        if not expired_minutes:
            return silver_df
        bronze_df = self._landed_on(set(map(date_of_minute, expired_minutes)))
        filtered_df = bronze_df.withColumn("number", epoch_minute("timestamp")).filter(
            f"number IN ({', '.join(map(str, expired_minutes))})"
        )
        return self._completed(silver_df, filtered_df.drop("number"), narrow)

    def _landed_on(self, days: Collection[date]) -> DataFrame:
        return filter_bronze_by_dates(self._lake.landed(self._feed, days), days)

    def _completed(
        self, silver_df: DataFrame, bronze_df: DataFrame, narrow: DataFrameFilter
    ) -> DataFrame:
        is_expired = col("timestamp") < instant(self._cutoff)
        lexicon = (
            None if self._feed is MARKET_FEED else load_lexicon_snapshot(self._lake)
        )
        bronze_df = bronze_df.filter(is_expired)
        if narrow is not everything:
            bronze_df = filter_bronze_by_key(bronze_df, self._feed, narrow)
        rebuilt_df = silver_rows(bronze_df, self._feed, lexicon).select(
            self._table.schema.names
        )
        return silver_df.filter(~is_expired).unionByName(rebuilt_df)


def save_lexicon_snapshot(lake: Lake, lexicon: Lexicon, replace: bool = False) -> None:
    """Save a snapshot of the lake's scoring lexicon if none exists yet or ``replace`` is set."""
    snapshots_dir = _get_lexicons_location(lake)
    if replace or not snapshots_dir.names("*/scorer"):
        lexicon.save(snapshots_dir / f"{len(snapshots_dir.names()):06d}")


def load_lexicon_snapshot(lake: Lake) -> Lexicon | None:
    complete_snapshots = _get_lexicons_location(lake).names("*/scorer")
    return (
        Lexicon.load(
            _get_lexicons_location(lake) / complete_snapshots[-1].partition("/")[0]
        )
        if complete_snapshots
        else None
    )


def _get_lexicons_location(lake: Lake) -> HadoopPath:
    return HadoopPath(lake.spark, f"{lake.silver_dir}/lexicons")
