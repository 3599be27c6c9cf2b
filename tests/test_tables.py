"""Tests for table storage and maintenance, including recovery from interrupted writes."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    collect_rows,
    stopping,
)
from tickmood.functions.clock import instant, minute_number, add_minutes
from tickmood.operators.mutations import compact, delete_before, replace_range, upsert
from tickmood.plans.maintenance import (
    MaintenancePolicy,
    maintain_tables,
    table_maintenance,
)
from tickmood.plans.maintenance_sql import MAINTAINED_ROWS
from tickmood.plans.publishing import publish_gold
from tickmood.schemas import TIMESTAMP_NTZ, LONG, STRING, build_schema
from tickmood.session import overridden
from tickmood.sources import tables as stored_tables
from tickmood.sources.scratch import create_small_df
from tickmood.sources.tables import (
    AppendOnlyTable,
    DatePartitionedTable,
    UnmanagedDirectoryError,
    MergeOnReadTable,
    SchemaMismatchError,
    TableLockedError,
)

SCHEMA = build_schema(time=TIMESTAMP_NTZ, name=STRING, version=LONG)
KEY_COLUMNS = ("time", "name")
ROWS = [
    (at(days=-1), "a", 1),
    (at(), "a", 1),
    (at(5), "a", 1),
    (at(5), None, 1),
    (at(days=1), "a", 1),
    (None, "a", 1),
]


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_df(spark, records, SCHEMA)


@pytest.fixture
def dated(spark, tmp_path, rows) -> DatePartitionedTable:
    table = DatePartitionedTable(spark, str(tmp_path / "dated"), SCHEMA, "time")
    table.replace_days(rows(*ROWS))
    return table


@pytest.fixture
def keyed(spark, tmp_path, rows) -> MergeOnReadTable:
    """Return a merge-on-read table containing ``ROWS`` plus a superseded version of one row."""
    table = MergeOnReadTable(
        spark,
        str(tmp_path / "keyed"),
        SCHEMA,
        "time",
        key=KEY_COLUMNS,
        version="version",
    )
    table.upsert(rows(*ROWS), "first")
    table.upsert(rows((at(5), "a", 0)), "overtaken")
    return table


def list_data_files(table: DatePartitionedTable) -> set[Path]:
    return set(Path(table.path).glob("event_date=*/**/*.parquet"))


def test_upsert_rewrites_only_affected_partitions_as_plain_parquet(spark, dated, rows):
    files_before = list_data_files(dated)
    upsert(dated, rows((at(5), "a", None), (at(6), "b", 2)), KEY_COLUMNS)
    expected = [*ROWS[:2], *ROWS[3:], (at(5), "a", None), (at(6), "b", 2)]
    assert_same_rows(dated.read(), expected)
    assert_same_rows(spark.read.parquet(dated.path).select(SCHEMA.names), expected)
    assert {file.parent.name for file in files_before ^ list_data_files(dated)} == {
        "event_date=2025-03-11"
    }


def test_replace_range_clears_partitions_without_replacement_rows(dated, rows):
    replace_range(
        dated, rows((at(7), "inside", 2), (at(1), "outside", 2)), at(5), at(days=2)
    )
    assert_same_rows(dated.read(), [*ROWS[:2], ROWS[-1], (at(7), "inside", 2)])


def test_interrupted_overwrite_loses_no_data(dated, rows):
    updates_df = rows((at(6), "b", 2))
    expected = [*ROWS, (at(6), "b", 2)]
    with stopping(DatePartitionedTable, "_overwrite_day"):
        upsert(dated, updates_df, KEY_COLUMNS)
    # Simulate the worst case: the partition's old files are deleted and the new ones are not yet written.
    for file in Path(dated.path).glob("event_date=2025-03-11/*.parquet"):
        file.unlink()
    assert_same_rows(dated.read(), expected)
    upsert(dated, updates_df, KEY_COLUMNS)
    assert_same_rows(
        dated.spark.read.parquet(dated.path).select(SCHEMA.names), expected
    )


def test_maintenance_logs_staging_data_left_by_interrupted_rewrite(
    spark, dated, rows, caplog
):
    with stopping(DatePartitionedTable, "_overwrite_day"):
        upsert(dated, rows((at(6), "b", 2)), KEY_COLUMNS)
    maintain_tables(spark, [MaintenancePolicy("dated", dated)], at(days=60))
    (leftover_path,) = dated.leftovers()
    assert leftover_path in caplog.text and dated.read().count() == len(ROWS) + 1


def test_published_table_reflects_changes_from_and_to_empty(spark, lake):
    reader_session = spark.newSession()
    gold = lake.gold()
    table_name = publish_gold(lake, "markets")
    assert (
        reader_session.table(table_name).dtypes == gold.read().dtypes
        and reader_session.table(table_name).isEmpty()
    )
    upsert(
        gold,
        make_df(spark, [{"window_start": at(), "ticker": "A"}], gold.schema),
        ["window_start"],
    )
    assert collect_rows(
        reader_session.sql("SELECT window_start, ticker FROM markets.sentiment_impact")
    ) == [(at(), "A")]
    delete_before(gold, at(1))
    assert reader_session.table(table_name).isEmpty()


def test_failed_computation_leaves_table_unchanged(dated):
    with pytest.raises(Exception, match="made to fail"):
        dated.replace_days(
            dated.read().withColumn("version", raise_error("made to fail").cast("long"))
        )
    assert_same_rows(dated.read(), ROWS)
    assert not list(Path(dated.path).glob("_rewrites/*"))


def test_rejects_schema_mismatch_invalid_key_and_unmanaged_directory(
    dated, keyed, rows, tmp_path
):
    with pytest.raises(SchemaMismatchError):
        dated.replace_days(rows(*ROWS).withColumn("version", lit("text")))
    with pytest.raises(SchemaMismatchError):
        keyed.upsert(rows(*ROWS).withColumn("extra", lit(1)), "wider")
    with pytest.raises(ValueError, match="time column"):
        upsert(dated, rows(*ROWS), ["name"])
    with pytest.raises(UnmanagedDirectoryError):
        replace(dated, path=str(tmp_path)).replace_days(rows(*ROWS))


def test_append_is_idempotent_per_batch(spark, tmp_path, rows):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, "time")
    with stopping(AppendOnlyTable, "_write", after=True):
        table.append(rows(*ROWS), "one")
    assert table.read_minutes([minute_number(at())], without_batch="one").isEmpty()
    table.append(rows(*ROWS), "one")
    table.append(rows(*ROWS), "one")
    table.append(rows(*ROWS), "two")
    compact(table)
    table.append(rows(*ROWS), "two")
    assert_same_rows(table.read(), ROWS * 2)


@pytest.mark.parametrize("kind", ["dated", "keyed"])
def test_retention_keeps_rows_at_cutoff_and_null_timestamps(request, kind):
    table = request.getfixturevalue(kind)
    with stopping(type(table), "_overwrite_day", after=True):
        delete_before(table, at(5))
    delete_before(table, at(5))
    assert_same_rows(table.read(), ROWS[2:])
    files = list_data_files(table)
    assert not any("2025-03-10" in str(file) for file in files)
    delete_before(table, at(5))
    assert list_data_files(table) == files


def test_compaction_keeps_latest_rows_in_one_file_per_partition(keyed, rows):
    assert_same_rows(keyed.read(), ROWS)
    with stopping(MergeOnReadTable, "_overwrite_day"):
        compact(keyed)
    with pytest.raises(TableLockedError):
        keyed.upsert(rows((at(5), "a", 2)), "newer")
    compact(keyed)
    assert len(list_data_files(keyed)) == len(keyed.days()) == 4
    assert_same_rows(keyed.read(), ROWS)
    keyed.upsert(rows((at(5), "a", 2)), "newer")
    assert_same_rows(keyed.read(), [*ROWS[:2], (at(5), "a", 2), *ROWS[3:]])


def test_data_files_are_sorted_by_time(spark, tmp_path, rows):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, "time")
    for operation in (
        lambda: table.append(
            rows(*((at(minute), "a", 1) for minute in (5, 1, 9))), "one"
        ),
        lambda: table.append(rows(*((at(minute), "a", 1) for minute in (8, 2))), "two"),
        lambda: compact(table),
    ):
        operation()
        for file in list_data_files(table):
            times = pq.ParquetFile(file).read()["time"].to_pylist()
            assert times == sorted(times)


def test_compaction_approximates_target_file_size(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, "time")
    for batch_id in range(6):
        ids_df = spark.range(batch_id * 2000, (batch_id + 1) * 2000)
        batch_df = ids_df.selectExpr(
            "TIMESTAMP_NTZ '2025-03-11' AS time",
            "sha1(string(id)) AS name",
            "id AS version",
        )
        table.append(batch_df, str(batch_id))
    (usage_before,) = table.usage().values()
    compact(table, file_bytes=int(usage_before.size * 0.4))
    assert [usage.files for usage in table.usage().values()] == [3]
    assert sorted(collect_rows(table.read().select("version"))) == list(
        zip(range(12_000))
    )

    files_within_tolerance = list_data_files(table)
    compact(table, file_bytes=int(usage_before.size * 0.55))
    assert list_data_files(table) == files_within_tolerance


@pytest.mark.parametrize(
    "kind, minutes, files",
    [
        (DatePartitionedTable, 1440, 1),
        (AppendOnlyTable, 1440, 3),
        (AppendOnlyTable, 1, 1),
    ],
)
def test_rewrite_sorts_small_staged_chunks_instead_of_whole_files(
    spark, tmp_path, capsys, kind, minutes, files
):
    time_col = add_minutes(instant(at()), col("id") * 7 % minutes).alias("time")
    input_df = spark.range(8000, numPartitions=1).select(
        time_col, lit("a").alias("name"), col("id").alias("version")
    )
    table = kind(spark, str(tmp_path), SCHEMA, "time")
    table.replace_days(input_df)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with stopping(DatePartitionedTable, "_overwrite_day"):
            table.replace_days(input_df, file_bytes=1, most_files={at().date(): files})
    staged_files = Path(table.path).glob("_rewrites/**/*.parquet")
    assert (
        max(pq.read_metadata(staged_file).num_rows for staged_file in staged_files)
        < 2000
    )

    with mock.patch.object(
        stored_tables, "_writer", wraps=stored_tables._writer
    ) as writer_spy:
        table.finish_rewrites()
    writer_spy.call_args.args[0].explain()
    assert "Sort" not in capsys.readouterr().out
    assert_same_rows(table.read(), input_df)
    assert len(list_data_files(table)) == files
    for file in list_data_files(table):
        times = pq.ParquetFile(file).read()["time"].to_pylist()
        assert times == sorted(times)


def test_compaction_aborts_on_concurrent_write(keyed, rows):
    original_stage = DatePartitionedTable._stage

    def stage_with_concurrent_write(table, *args) -> None:
        original_stage(table, *args)
        keyed.upsert(rows((at(9), "b", 1)), "intruder")

    with mock.patch.object(
        DatePartitionedTable, "_stage", stage_with_concurrent_write
    ), pytest.raises(TableLockedError):
        compact(keyed)
    assert_same_rows(keyed.read(), [*ROWS, (at(9), "b", 1)])


def test_maintenance_reports_failed_table_and_continues(spark, dated, keyed):
    # Simulate a corrupt data file.
    Path(dated.path, "event_date=2025-03-11", "damaged.parquet").write_text(
        "not Parquet"
    )
    policies = [
        MaintenancePolicy("damaged", dated, timedelta(days=1)),
        MaintenancePolicy("sound", keyed, timedelta(days=1)),
    ]
    failed_row, ok_row = collect_rows(maintain_tables(spark, policies, at(5, days=1)))
    assert (failed_row[0], failed_row[6]) == ("damaged", "failed")
    assert ok_row == ("sound", at(5), 6, 2, 4, at(5), "ok", 5, 3)
    assert collect_rows(maintain_tables(spark, policies[1:], at(5, days=1))) == [
        ("sound", at(5), 4, 0, 4, at(5), "ok", 3, 3)
    ]


def test_lake_maintenance_matches_reference_sql_without_increasing_file_count(
    spark, data_dir
):
    report_df = table_maintenance(spark, data_dir)
    assert_matches_sql(
        report_df.drop("files_before", "files_after"), data_dir, MAINTAINED_ROWS
    )
    assert report_df.filter("files_after > files_before").isEmpty()
