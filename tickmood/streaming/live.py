"""A single streaming query that runs silver, gold and table maintenance for an always-on lake.

The query is the only writer of these tables, so it can apply retention and compact between its own
micro-batches without locking.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from tickmood.concurrency import run_concurrently
from tickmood.functions.clock import EPOCH, epoch_micros, instant
from tickmood.functions.columns import floor_div, all_not_null
from tickmood.operators.joins import union_by_name
from tickmood.operators.lexicon import Lexicon
from tickmood.plans.gold import store_history
from tickmood.plans.history import save_lexicon_snapshot
from tickmood.plans.maintenance import (
    GOLD_RETENTION,
    REPORT,
    SILVER_RETENTION,
    build_maintenance_policies,
    maintain_tables,
)
from tickmood.plans.silver import read_lexicon
from tickmood.schemas import (
    FEEDS,
    TIMESTAMP_NTZ,
    MARKET_FEED,
    MINUTE_KEY,
    Feed,
    build_schema,
)
from tickmood.sources.datasets import read_table, read_parquet_stream
from tickmood.sources.files import HadoopPath
from tickmood.sources.lake import Lake
from tickmood.sources.scratch import ScratchDirectory, new_scratch_path
from tickmood.sources.tables import AppendOnlyTable
from tickmood.streaming.following import AffectedMinutesWithNewDates
from tickmood.streaming.gold import (
    GoldSettings,
    refresh_and_restate,
    refresh_gold,
    recompute_rvol,
)
from tickmood.streaming.runner import MicroBatch, Pace, foreach_batch, run, start
from tickmood.streaming.silver import claim_silver, refine_alone


@dataclass(frozen=True)
class LiveLake:
    """A lake and its streaming settings. Maintenance runs whenever arrival time enters a new ``upkeep_interval``."""

    lake: Lake
    lexicon: Lexicon
    gold: GoldSettings = GoldSettings()
    upkeep_interval: timedelta = timedelta(hours=24)
    silver_retention: timedelta = SILVER_RETENTION
    gold_retention: timedelta = GOLD_RETENTION

    def start(
        self, trigger: Pace = Pace(), bronze_stream: DataFrame | None = None
    ) -> StreamingQuery:
        """Start streaming from the lake's bronze tables, or from a ``bronze_stream`` with the ``union_bronze_feeds`` schema."""
        claim_silver(self.lake, "live")
        save_lexicon_snapshot(self.lake, self.lexicon)
        if bronze_stream is None:
            bronze_stream = union_bronze_feeds(
                {
                    feed: self.lake.landing(feed, trigger.files_per_batch)
                    for feed in FEEDS
                }
            )
        trigger = replace(trigger, interval=self.gold.refresh_interval)
        return start(
            foreach_batch(bronze_stream, self._take),
            self.lake.progress("live"),
            trigger,
        )

    def run(self, trigger: Pace = Pace()) -> None:
        """Run the stream until it terminates, then recompute relative volume."""
        run(self.start(trigger))
        recompute_rvol(self.lake, self.gold)

    def reports(self) -> AppendOnlyTable:
        """Return the report table: one row per maintenance run and table, with the latest arrival time before the run."""
        schema = build_schema(REPORT, arrived_until=TIMESTAMP_NTZ)
        return AppendOnlyTable(
            self.lake.spark,
            f"{self.lake.gold_dir}/upkeep_reports",
            schema,
            "arrived_until",
        )

    def upkeep(self, max_arrival_ts: datetime, batch_tag: str) -> None:
        """Recompute gold, apply retention as of the latest tick, and compact. Must not run while a batch is writing."""
        recompute_rvol(self.lake, self.gold)
        policies = build_maintenance_policies(
            self.lake, self.silver_retention, self.gold_retention
        )
        report = maintain_tables(
            self.lake.spark, policies, self.lake.silver(MARKET_FEED).latest_time()
        )
        self.reports().append(
            report.withColumn("arrived_until", instant(max_arrival_ts)), batch_tag
        )

    def _take(self, batch: MicroBatch) -> None:
        max_arrival_ts = batch.rows.agg(F.max("kafka_arrival_ts")).first()[0]
        if max_arrival_ts is None:
            return
        last_maintenance_ts = self.reports().latest_time()
        maintenance_due = (
            not last_maintenance_ts
            or (max_arrival_ts - EPOCH) // self.upkeep_interval
            > (last_maintenance_ts - EPOCH) // self.upkeep_interval
        )
        with ScratchDirectory(self.lake.spark) as scratch:
            affected_minutes = run_concurrently(
                self.lake.spark,
                [partial(self._refine, feed, batch, scratch) for feed in FEEDS],
            )
            refresh_fn = (
                refresh_and_restate
                if maintenance_due and self.lake.gold().days()
                else refresh_gold
            )
            refresh_fn(
                self.lake,
                self.gold,
                AffectedMinutesWithNewDates(
                    union_by_name(affected_minutes), "minute", scratch, self._new_days()
                ),
            )
        if maintenance_due:
            self.upkeep(max_arrival_ts, batch.tag)

    def _refine(
        self, feed: Feed, batch: MicroBatch, scratch: ScratchDirectory
    ) -> DataFrame:
        bronze = batch.rows.filter(all_not_null(feed.name)).select(f"{feed.name}.*")
        return refine_alone(
            self.lake, feed, self.lexicon, replace(batch, rows=bronze), scratch
        )

    def _new_days(self) -> set[date]:
        """Return the silver dates later than any date ever aggregated. They can only hold rows of the current batch."""
        totals_table = self.lake.minute_totals()
        max_aggregated_date = max(
            {
                (totals_table.expired_before() or datetime.min).date(),
                *totals_table.days(),
            }
        )
        return {
            day
            for feed in FEEDS
            for day in self.lake.silver(feed).days()
            if day > max_aggregated_date
        }


def union_bronze_feeds(bronze_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the bronze feeds, keeping ``kafka_arrival_ts`` and nesting each row in a struct named after its feed."""
    return union_by_name(
        df.select("kafka_arrival_ts", struct("*").alias(feed.name))
        for feed, df in bronze_by_feed.items()
    )


def replay_arrivals(streaming_lake: LiveLake) -> None:
    """Replay all bronze rows through the stream, one maintenance interval at a time, and finish with a maintenance run."""
    spark = streaming_lake.lake.spark
    bronze = union_bronze_feeds(
        {feed: streaming_lake.lake.landed(feed) for feed in FEEDS}
    )
    interval_index = floor_div(
        epoch_micros("kafka_arrival_ts"),
        streaming_lake.upkeep_interval // timedelta.resolution,
    )
    interval_bounds = (
        bronze.groupBy(interval_index)
        .agg(F.min("kafka_arrival_ts"), F.max("kafka_arrival_ts"))
        .collect()
    )
    replay_dir = HadoopPath(spark, new_scratch_path(spark, "arrivals"))
    staging_dir = replay_dir / "draft"
    input_dir = (replay_dir / "inbox").make()
    query = streaming_lake.start(
        Pace(follow=True),
        read_parquet_stream(
            spark, input_dir.path, bronze.schema, recursiveFileLookup=True
        ),
    )
    try:
        for index, min_ts, max_ts in sorted(interval_bounds):
            bronze.filter(
                col("kafka_arrival_ts").between(instant(min_ts), instant(max_ts))
            ).write.parquet(staging_dir.path)
            # Publish by rename so that the stream discovers all of an interval's files at once.
            staging_dir.rename(input_dir / str(index))
            query.processAllAvailable()
        if interval_bounds and streaming_lake.reports().latest_time() < max_ts:
            streaming_lake.upkeep(max_ts, "closing")
    finally:
        query.stop()


def live_lake_upkeep(
    spark: SparkSession,
    data_dir: str,
    upkeep_hours: int = 24,
    silver_days: int = 1,
    gold_days: int = 7,
) -> DataFrame:
    """Stream a lake with periodic maintenance and return its gold table with each minute's retained silver row count."""
    lake = Lake.scratch(spark, data_dir)
    store_history(lake, read_table(spark, data_dir, "gold_history"))
    durations = (
        timedelta(hours=upkeep_hours),
        timedelta(days=silver_days),
        timedelta(days=gold_days),
    )
    replay_arrivals(
        LiveLake(
            lake,
            read_lexicon(spark, data_dir),
            GoldSettings("200 milliseconds"),
            *durations,
        )
    )
    silver_keys = union_by_name(
        lake.silver(feed).read().select("event_window", "ticker").toDF(*MINUTE_KEY)
        for feed in FEEDS
    )
    silver_counts = silver_keys.groupBy(*MINUTE_KEY).agg(
        count("*").alias("silver_rows")
    )
    return (
        lake.gold()
        .read()
        .join(silver_counts, list(MINUTE_KEY), "left")
        .fillna({"silver_rows": 0})
    )
