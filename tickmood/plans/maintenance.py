"""Table maintenance: retention and compaction."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tickmood.concurrency import run_concurrently
from tickmood.operators.mutations import compact, delete_before
from tickmood.plans.gold import store_history
from tickmood.plans.silver import SilverViews, silver_rows
from tickmood.schemas import (
    DATE,
    FEEDS,
    TIMESTAMP_NTZ,
    LONG,
    MARKET_FEED,
    STRING,
    Feed,
    build_schema,
)
from tickmood.sources.datasets import read_table
from tickmood.sources.lake import Lake
from tickmood.sources.scratch import create_small_df
from tickmood.sources.tables import (
    TARGET_FILE_BYTES,
    DatePartitionedTable,
    PartitionDate,
)

log = logging.getLogger(__name__)

SILVER_RETENTION = timedelta(days=1)
GOLD_RETENTION = timedelta(days=7)
# The distinct count holds message IDs in memory, so limit how much of the table each task covers.
COUNTED_BYTES_PER_TASK = 8 * 1024 * 1024

REPORT = build_schema(
    table_name=STRING,
    cutoff=TIMESTAMP_NTZ,
    rows_before=LONG,
    rows_deleted=LONG,
    rows_after=LONG,
    oldest_kept=TIMESTAMP_NTZ,
    status=STRING,
    files_before=LONG,
    files_after=LONG,
)


@dataclass(frozen=True)
class MaintenancePolicy:
    """A table and its retention period. If ``retention`` is None, the table is only compacted."""

    name: str
    table: DatePartitionedTable
    retention: timedelta | None = None


def build_maintenance_policies(
    lake: Lake,
    silver_retention: timedelta = SILVER_RETENTION,
    gold_retention: timedelta = GOLD_RETENTION,
) -> list[MaintenancePolicy]:
    """Build policies for the silver and gold tables, plus the minute totals if a stream has written any."""
    policies = [
        MaintenancePolicy(feed.name, lake.silver(feed), silver_retention)
        for feed in FEEDS
    ]
    policies.append(MaintenancePolicy("gold", lake.gold(), gold_retention))
    if lake.minute_totals().days():
        policies.append(
            MaintenancePolicy("minute_totals", lake.minute_totals(), gold_retention)
        )
    return policies


def maintain_tables(
    spark: SparkSession,
    tables: Sequence[MaintenancePolicy],
    now: datetime | None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Delete each table's expired rows, compact its files, and return one report row per table.

    A failure is logged and reported without stopping the other tables. Overwrites delete replaced
    files immediately, so no vacuum is needed. If ``now`` is None, no rows expire.
    """
    reports = run_concurrently(
        spark, [partial(_maintain_table, policy, now, file_bytes) for policy in tables]
    )
    return create_small_df(
        spark,
        ([report.get(name) for name in REPORT.names] for report in reports),
        REPORT,
    )


def _maintain_table(
    upkeep: MaintenancePolicy, now: datetime | None, file_bytes: int
) -> dict:
    table = upkeep.table
    cutoff = now - upkeep.retention if now and upkeep.retention is not None else None
    report = {"table_name": upkeep.name, "cutoff": cutoff, "status": "failed"}
    try:
        stats_before = _count_by_day(table, table.days())
        report.update(
            files_before=_count_files(table),
            rows_before=sum(stats.rows for stats in stats_before),
        )
        rewritten_days = delete_before(table, cutoff) if cutoff else set()
        rewritten_days |= compact(table, file_bytes)
        stats_after = [
            stats for stats in stats_before if stats.day not in rewritten_days
        ]
        stats_after += _count_by_day(table, rewritten_days & table.days())
        rows_after = sum(stats.rows for stats in stats_after)
        min_timestamp = min(
            (stats.oldest for stats in stats_after if stats.day), default=None
        )
        report.update(
            rows_after=rows_after,
            rows_deleted=report["rows_before"] - rows_after,
            oldest_kept=min_timestamp,
        )
        report.update(files_after=_count_files(table), status="ok")
        for path in table.leftovers():
            log.warning(
                "%s is the staged copy of a run that was stopped, and can be deleted",
                path,
            )
    except Exception:
        log.exception("upkeep of %s at %s failed", upkeep.name, table.path)
    return report


def _count_by_day(table: DatePartitionedTable, days: set[PartitionDate]) -> list[Row]:
    """Return the row count (``rows``) and earliest timestamp (``oldest``) for each ``day`` in ``days``."""
    if not days:
        return []
    time_col = col(table.time_column)
    by_day = table.read(days).groupBy(time_col.cast("date").alias("day"))
    return by_day.agg(
        count("*").alias("rows"), F.min(time_col.cast(TIMESTAMP_NTZ)).alias("oldest")
    ).collect()


def _count_files(table: DatePartitionedTable) -> int:
    return sum(usage.files for usage in table.usage().values())


def compact_ticks(
    table: DatePartitionedTable, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a date-partitioned tick table and return control totals and file counts per partition."""
    usage_before = table.usage()
    compact(table, file_bytes)
    file_counts = create_small_df(
        table.spark,
        (
            (day, usage_before[day].files, usage.files)
            for day, usage in table.usage().items()
        ),
        build_schema(day=DATE, files_before=LONG, files_after=LONG),
    )
    num_partitions = (
        1 + sum(usage.size for usage in usage_before.values()) // COUNTED_BYTES_PER_TASK
    )
    ticks = table.read().select(
        col(table.time_column).cast("date").alias(table.date_column),
        "arrival_id",
        "volume",
    )
    totals = (
        ticks.repartition(num_partitions, table.date_column, "arrival_id")
        .groupBy(table.date_column)
        .agg(
            count("*").alias("row_count"),
            count_distinct("arrival_id").alias("message_count"),
            F.sum("volume").alias("total_volume"),
        )
    )
    return totals.join(file_counts, col(table.date_column).eqNullSafe(col("day"))).drop(
        "day"
    )


def table_maintenance(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Load the dataset's silver and gold tables into a scratch lake, run maintenance, and return the report.

    ``now`` defaults to the latest tick timestamp.
    """
    lake = Lake.scratch(spark)
    silver = SilverViews(spark, data_dir)
    lexicon = silver.lexicon

    def backfill(feed: Feed) -> None:
        table = lake.silver(feed)
        table.upsert(
            silver_rows(silver.bronze(feed), feed, lexicon).select(table.schema.names),
            "backfill",
        )

    history = read_table(spark, data_dir, "gold_history")
    run_concurrently(
        spark,
        [
            *(partial(backfill, feed) for feed in FEEDS),
            partial(store_history, lake, history),
        ],
    )
    now = now or lake.silver(MARKET_FEED).latest_time()
    return maintain_tables(spark, build_maintenance_policies(lake), now)


def gold_retention(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Delete gold rows older than seven days and return the rest. ``now`` defaults to the latest window start."""
    gold = store_history(
        Lake.scratch(spark), read_table(spark, data_dir, "gold_history")
    )
    now = now or gold.latest_time()
    if now:
        delete_before(gold, now - GOLD_RETENTION)
    return gold.read()
