"""Tests for the physical plan properties that determine how the jobs perform on a cluster."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from tests.support import at, make_df, collect_rows
from tickmood.functions.clock import instant, minute_number, add_minutes
from tickmood.operators.quantiles import exact_median
from tickmood.plans import maintenance
from tickmood.reports import discover_reports
from tickmood.schemas import TIMESTAMP_NTZ, MARKET_FEED, STRING, build_schema
from tickmood.session import overridden
from tickmood.sources.scratch import ScratchDirectory, create_small_df
from tickmood.sources.tables import AppendOnlyTable, DatePartitionedTable
from tickmood.streaming.attention import get_buzz_session_table, start_buzz_sessions
from tickmood.streaming.following import AffectedMinutes
from tickmood.streaming.runner import run


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("latest_per_ticker", 1),
        ("payload_schema_drift", 1),
        ("rolling_sentiment_correlation", 1),
        ("smoothed_sentiment", 1),
        ("social_sentiment_by_minute", 2),
        ("price_candles", 3),
    ],
)
def test_report_runs_in_jvm_with_expected_shuffle_count(
    spark, odd_dir, plan, name, shuffles
):
    plan_text = plan(discover_reports()[name](spark, odd_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) == shuffles
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize(
    "name",
    ["running_daily_vwap", "smoothed_sentiment", "trailing_rvol", "news_price_impact"],
)
def test_report_does_not_partition_by_ticker_alone(spark, odd_dir, plan, name):
    assert not re.search(
        r"hashpartitioning\(ticker#\d+, \d+\)",
        plan(discover_reports()[name](spark, odd_dir)),
    )


def test_skew_join_splits_hot_key_between_aggregations_on_same_key(spark, plan):
    skewed_df = spark.range(60_001, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 500) AS key", "double(id) AS value"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with overridden(spark, skew_join_conf):
        medians_df = exact_median(skewed_df, ["key"], "value", "median")
        assert dict(medians_df.collect())[0] == 30_000
        assert "skew=true" in plan(medians_df)


def test_reconciliation_scans_each_bronze_table_once_and_prunes_text_columns(
    spark, odd_dir, plan
):
    plan_text = plan(discover_reports()["layer_reconciliation"](spark, odd_dir))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan_text, re.MULTILINE)) == 3
    assert not re.search("title|body|SortAggregate", plan_text)


def test_ticker_view_pushes_down_filter_and_prunes_columns(spark, odd_dir, plan):
    plan_text = plan(discover_reports()["ticker_headline"](spark, odd_dir))
    assert "EqualTo(ticker,ZYVQ)" in plan_text and "volatility" not in plan_text


def test_baseline_starting_mid_minute_adds_only_one_filtered_scan(spark, odd_dir, plan):
    bronze_scans = [
        node
        for node in plan(discover_reports()["gold_backfill"](spark, odd_dir)).split(
            "\n\n"
        )
        if "bronze_" in node
    ]
    assert (
        len(bronze_scans) == 1
        and "GreaterThanOrEqual(timestamp,2025-03-10)" in bronze_scans[0]
    )


def test_compaction_counts_messages_with_size_based_parallelism(
    spark, tmp_path, plan, monkeypatch
):
    table = AppendOnlyTable(
        spark, str(tmp_path), MARKET_FEED.bronze, "ingestion_date", "ingestion_date"
    )
    days = at().date(), None
    ticks = [
        {"arrival_id": arrival_id, "volume": 2, "ingestion_date": day}
        for arrival_id in range(50)
        for day in days
    ]
    for tag in ("one", "two"):
        table.append(make_df(spark, ticks, MARKET_FEED.bronze), tag)
    total_bytes = sum(usage.size for usage in table.usage().values())
    monkeypatch.setattr(
        maintenance, "COUNTED_BYTES_PER_TASK", total_bytes // 4, raising=False
    )
    totals_df = maintenance.compact_ticks(table)
    assert re.search(r"arrival_id#\d+L, 5\), REPARTITION_BY_NUM", plan(totals_df))
    assert set(collect_rows(totals_df)) == {(day, 100, 50, 200, 2, 1) for day in days}


@contextmanager
def dates_read(table: DatePartitionedTable) -> Iterator[set[str]]:
    scanned_dates = set()
    original_scan = DatePartitionedTable._scan

    def scan_spy(scanned_table: DatePartitionedTable, partition_dirs, *minutes):
        partition_dirs = list(partition_dirs)
        if scanned_table.path == table.path:
            scanned_dates.update(
                re.search(r"date=\d+-([\d-]+)", partition_dir)[1]
                for partition_dir in partition_dirs
            )
        return original_scan(scanned_table, partition_dirs, *minutes)

    with mock.patch.object(DatePartitionedTable, "_scan", scan_spy):
        yield scanned_dates


@pytest.fixture(scope="module")
def busy_table(spark, tmp_path_factory) -> AppendOnlyTable:
    """Create a table with two days of data at 400 rows per minute."""
    schema = build_schema(timestamp=TIMESTAMP_NTZ, ticker=STRING)
    table = AppendOnlyTable(
        spark, str(tmp_path_factory.mktemp("busy")), schema, "timestamp", by_minute=True
    )
    event_time = add_minutes(instant(at()), col("id") % 2880)
    table.append(
        spark.range(400 * 2880).select(
            event_time.alias("timestamp"), lit("A").alias("ticker")
        ),
        "all",
    )
    return table


def test_read_minutes_prunes_date_partitions_and_parquet_pages(busy_table):
    df = busy_table.read_minutes([minute_number(at(90))])
    assert len(df.collect()) == 400
    assert all("2025-03-11" in file for file in df.inputFiles())
    scan_node = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan_node.metrics().apply("numOutputRows").value() < 400 * 1440 / 5


def test_reads_all_scattered_minutes_beyond_filter_limit(spark, busy_table):
    minutes = [at(i * i % 2879) for i in range(300)]
    changes_df = create_small_df(
        spark, [(minute, "A") for minute in minutes], busy_table.schema
    )
    counts_df = (
        AffectedMinutes(changes_df, "timestamp", ScratchDirectory(spark))
        .read(busy_table)
        .groupBy("timestamp")
        .count()
    )
    assert dict(counts_df.collect()) == dict.fromkeys(minutes, 400)
