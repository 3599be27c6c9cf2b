"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tickmood.schemas import STRING, build_schema
from tickmood.sources.datasets import TABLE_SCHEMAS, get_table_path

START = datetime(2025, 3, 11)

_ONE_HOUR_AGO = time.time() - 3600


def at(minutes: float = 0, seconds: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``, which is at midnight."""
    return START + timedelta(days=days, minutes=minutes, seconds=seconds)


def dataset(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from the rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def evaluate_expression(
    spark: SparkSession,
    expression: Column,
    values: Iterable,
    data_type: DataType = STRING,
) -> list:
    """Evaluate the expression for each value, supplied as column ``x``."""
    df = make_df(spark, ({"x": value} for value in values), build_schema(x=data_type))
    return df.coalesce(1).select(expression).toArrow().column(0).to_pylist()


def write_dataset(directory: Path, **tables: Iterable[Mapping]) -> str:
    """Write a dataset with the given rows and return its path. All other tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            get_table_path(directory, name),
        )
    return str(directory)


def write_stream_file(
    directory: Path, rows: Iterable[Mapping], schema: StructType
) -> None:
    """Add a file to a streaming source directory, with a later modification time than all previous files."""
    directory.mkdir(parents=True, exist_ok=True)
    file_index = len(list(directory.glob("*.parquet")))
    temp_path = directory / ".draft"
    pq.write_table(make_arrow_table(rows, schema), temp_path)
    os.utime(temp_path, (_ONE_HOUR_AGO + file_index,) * 2)
    temp_path.rename(directory / f"{file_index:04d}.parquet")


def split_into_chunks(
    rows: Sequence[Mapping], num_chunks: int
) -> list[Sequence[Mapping]]:
    """Split the rows into at most ``num_chunks`` consecutive chunks."""
    chunk_size = math.ceil(len(rows) / num_chunks)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping(owner: object, name: str, after: bool = False) -> Iterator[None]:
    """Inject a crash before or ``after`` the call to ``owner.name`` and assert that the block fails with it."""
    original = getattr(owner, name)

    def crash(*args, **kwargs) -> None:
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(owner, name, crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = get_table_path(data_dir, name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order and within a float tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected):] + expected[len(actual):])[:3]}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result has the same schema and rows as running ``sql`` in DuckDB."""
    expected = run_sql(data_dir, sql)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(result, expected)


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
