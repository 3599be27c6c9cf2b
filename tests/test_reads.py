"""Tests that lakehouse jobs minimise scans and still handle edge-case rows correctly."""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import timedelta
from unittest import mock
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import odd_rows
from tests.support import assert_same_rows, at, make_df, collect_rows, stopping
from tickmood.operators.keyed import deduplicate_single_scan
from tickmood.operators.lexicon import Lexicon
from tickmood.operators.mutations import compact, delete_before, upsert
from tickmood.plans.gold import store_history
from tickmood.plans.maintenance import MaintenancePolicy, maintain_tables
from tickmood.plans.rescoring import rescore
from tickmood.plans.silver import silver_rows
from tickmood.schemas import (
    FEEDS,
    TIMESTAMP_NTZ,
    LEXICON_SCHEMA,
    LONG,
    MARKET_FEED,
    SOCIAL_FEED,
    STRING,
    build_schema,
)
from tickmood.sources.datasets import read_table
from tickmood.sources.scratch import ScratchDirectory, materialize, create_small_df
from tickmood.sources.tables import DatePartitionedTable, MergeOnReadTable
from tickmood.streaming.following import AffectedMinutes
from tickmood.streaming.gold import recompute_rvol, process_bronze_batch

SCHEMA = build_schema(time=TIMESTAMP_NTZ, name=STRING, version=LONG, note=STRING)
KEY_COLUMNS = ("time", "name")


@pytest.fixture
def lexicon(spark) -> Lexicon:
    return Lexicon(make_df(spark, odd_rows.LEXICON, LEXICON_SCHEMA))


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from files."""
    sc, job_tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def write_bronze_ticks(
    spark: SparkSession, *ticks: tuple, first_id: int = 0
) -> DataFrame:
    """Write ``(time, ticker, volume)`` tuples to a single file and return them as a bronze DataFrame."""
    rows = (
        {
            "arrival_id": arrival_id,
            "timestamp": str(time),
            "ticker": ticker,
            "price": 1.0,
            "volume": volume,
        }
        for arrival_id, (time, ticker, volume) in enumerate(ticks, first_id)
    )
    return materialize(make_df(spark, rows, MARKET_FEED.bronze).coalesce(1))


@pytest.mark.parametrize("hot_keys", [True, False])
def test_deduplication_scans_once_and_preserves_null_key_rows(spark, capsys, hot_keys):
    null_key_rows = [
        *[(at(), None, 1, "copy")] * 2,
        (at(), None, 1, "other"),
        (at(), None, 2, None),
        (None, "a", 1, ""),
    ]
    latest_row = (at(), "a", 3, None)
    input_df = materialize(
        create_small_df(
            spark,
            [(at(), "a", 1, "old"), latest_row, latest_row, *null_key_rows],
            SCHEMA,
        )
    )
    deduplicated_df = deduplicate_single_scan(
        input_df, KEY_COLUMNS, "version", hot_keys
    )
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Sort [")) == (
        1,
        1,
        1 + hot_keys,
    )
    assert bool(re.search("WindowGroupLimit.*Partial", plan)) == hot_keys
    assert_same_rows(deduplicated_df, [latest_row, *null_key_rows])
    assert deduplicate_single_scan(
        input_df.limit(0), KEY_COLUMNS, "version", hot_keys
    ).isEmpty()


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_single_scan_silver_matches_default_for_edge_cases_and_duplicates(
    spark, odd_dir, lexicon, feed
):
    bronze_df = read_table(spark, odd_dir, feed.bronze_name)
    duplicated_df = bronze_df.union(bronze_df)
    assert_same_rows(
        silver_rows(duplicated_df, feed, lexicon, one_scan=True),
        silver_rows(duplicated_df, feed, lexicon),
    )


def test_maintenance_recounts_only_rewritten_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), SCHEMA, "time")
    times = [at(days=-3), None, *map(at, range(98))]
    table.replace_days(
        create_small_df(spark, [(time, None, 1, None) for time in times], SCHEMA)
    )
    reports = []
    policies = [MaintenancePolicy("dated", table, timedelta(days=1))]
    assert (
        count_rows_read(
            spark, lambda: reports.append(maintain_tables(spark, policies, at()))
        )
        == 100
    )
    assert collect_rows(reports[0]) == [
        ("dated", at(days=-1), 100, 1, 99, at(), "ok", 3, 2)
    ]


def test_retention_scans_only_minutes_up_to_cutoff(spark, tmp_path):
    table = MergeOnReadTable(
        spark,
        str(tmp_path),
        SCHEMA,
        "time",
        by_minute=True,
        key=KEY_COLUMNS,
        version="version",
    )
    rows = [(at(5, 10), None, 1, None), (at(5, 20), "a", 1, None)]
    for batch_id, row in enumerate(rows):
        table.upsert(create_small_df(spark, [row], SCHEMA), str(batch_id))
    assert count_rows_read(spark, lambda: delete_before(table, at(4))) == 0
    assert delete_before(table, at(5, 10)) == set()
    assert delete_before(table, at(5, 20)) == {at().date()}
    assert_same_rows(table.read(), rows[1:])


def test_recompute_rvol_skips_materialization_and_preserves_minutes_without_totals(
    spark, lake, lexicon
):
    history = [(at(), None, 7.0), (at(), "OLD", 8.0), (at(days=-2), "AAA", 9.0)]
    columns = ["window_start", "ticker", "rvol"]
    store_history(
        lake,
        make_df(
            spark, (dict(zip(columns, row)) for row in history), lake.gold().schema
        ),
    )
    process_bronze_batch(
        lake,
        lexicon,
        {MARKET_FEED: write_bronze_ticks(spark, (at(-1), "AAA", 10), (at(), None, 5))},
        "one",
    )
    process_bronze_batch(
        lake,
        lexicon,
        {MARKET_FEED: write_bronze_ticks(spark, (at(), "AAA", 30), first_id=2)},
        "two",
    )
    with mock.patch.object(
        ScratchDirectory, "keep", autospec=True, side_effect=ScratchDirectory.keep
    ) as keep_spy:
        recompute_rvol(lake)
    assert not keep_spy.called
    assert_same_rows(
        lake.gold().read().select(columns),
        [*history, (at(-1), "AAA", 0.5), (at(), "AAA", 1.5)],
    )


def test_retried_refresh_builds_gold_without_rereading_totals(spark, lake, lexicon):
    process_bronze_batch(
        lake,
        lexicon,
        {MARKET_FEED: write_bronze_ticks(spark, (at(), "AAA", 10), (at(1), "AAA", 10))},
        "load",
    )
    last_batch = {
        MARKET_FEED: write_bronze_ticks(
            spark, (at(1), "AAA", 30), (at(1), None, 1), first_id=2
        )
    }
    with stopping(MergeOnReadTable, "upsert", after=True):
        process_bronze_batch(lake, lexicon, last_batch, "refresh")
    compact(lake.silver(MARKET_FEED))
    with mock.patch.object(
        AffectedMinutes, "read", autospec=True, side_effect=AffectedMinutes.read
    ) as read_spy:
        process_bronze_batch(lake, lexicon, last_batch, "refresh")
    assert not any(
        isinstance(call.args[1], DatePartitionedTable)
        for call in read_spy.call_args_list
    )
    assert_same_rows(
        lake.gold().read().select("window_start", "rvol"), [(at(), 1.0), (at(1), 1.5)]
    )


def test_partial_column_update_does_not_insert_or_delete_rows(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), SCHEMA, "time")
    update_rows = [
        (at(), "a", 0, None),
        (at(), None, 0, "keyless"),
        (at(days=1), "a", 0, "unmatched"),
    ]
    updates_df = create_small_df(spark, update_rows, SCHEMA).drop("version")
    upsert(table, updates_df, KEY_COLUMNS, insert=False)
    assert not table.days()

    unchanged_rows = [
        (at(), None, 3, "old"),
        (at(), "b", 4, "old"),
        (None, "a", 5, "old"),
    ]
    table.replace_days(
        create_small_df(
            spark,
            [(at(), "a", 1, "old"), (at(), "a", 2, "old"), *unchanged_rows],
            SCHEMA,
        )
    )
    upsert(table, updates_df, KEY_COLUMNS, insert=False)
    assert_same_rows(
        table.read(), [(at(), "a", 1, None), (at(), "a", 2, None), *unchanged_rows]
    )


def test_rescoring_joins_gold_once(spark, lake, lexicon):
    gold_rows = (
        {"window_start": at(), "ticker": ticker, "rvol": 2.0, "sentiment_gap": 1.0}
        for ticker in ("A", "B", None)
    )
    gold = store_history(lake, make_df(spark, gold_rows, lake.gold().schema))
    post_without_text = {
        "timestamp": at(),
        "ticker": "A",
        "sentiment_score": 1.0,
        "impact_score": 1.0,
        "arrival_id": 1,
    }
    lake.silver(SOCIAL_FEED).upsert(
        make_df(spark, [post_without_text] * 2, lake.silver(SOCIAL_FEED).schema),
        "posts",
    )
    with mock.patch.object(
        DatePartitionedTable,
        "read",
        autospec=True,
        side_effect=DatePartitionedTable.read,
    ) as read_spy:
        rescore(lake, lexicon)
    assert [call.args[0].path for call in read_spy.call_args_list].count(gold.path) == 1
    expected = [("A", 2.0, None), ("B", 2.0, 1.0), (None, 2.0, 1.0)]
    assert_same_rows(gold.read().select("ticker", "rvol", "sentiment_gap"), expected)
