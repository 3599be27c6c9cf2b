"""Tests for the column types, sort order and layout of the dashboard's serving tables."""

from __future__ import annotations

import pyarrow.parquet as pq

from tests.support import assert_same_rows, at, make_df, collect_rows
from tickmood.plans import serving
from tickmood.schemas import GOLD_SCHEMA, STRING, build_schema
from tickmood.sources.datasets import read_minutes


def test_export_history_casts_string_columns_and_sorts_rows(spark, tmp_path):
    rows = [
        {
            "window_start": "2025-03-11 00:01:00",
            "ticker": "A",
            "avg_price": "1.5",
            "vwap": "n/a",
        },
        {"window_start": "2025-03-11T00:00:00Z", "ticker": None, "avg_price": " 2 "},
        {
            "window_start": "2025-03-11 00:00:00.000",
            "ticker": "B",
            "avg_price": "3e0",
            "vwap": "",
        },
    ]
    string_df = make_df(
        spark, rows, build_schema(**dict.fromkeys(GOLD_SCHEMA.names, STRING))
    )
    exported_df = serving.export_history(string_df, str(tmp_path / "export"))
    expected = [
        (1, at(), "B", 3.0, None),
        (2, at(), None, 2.0, None),
        (3, at(1), "A", 1.5, None),
    ]
    assert_same_rows(exported_df.select(exported_df.columns[:5]), expected)
    assert pq.read_table(tmp_path / "export")["ticker"].to_pylist() == ["B", None, "A"]
    assert collect_rows(spark.sql("SELECT sum(avg_price) FROM sentiment_impact")) == [
        (6.5,)
    ]


def test_array_pivot_and_ticker_labels_match_wide_pivot(spark, odd_dir):
    pivot_rows = collect_rows(serving.sentiment_pivot(spark, odd_dir))
    tickers = [
        ticker
        for ticker, _ in collect_rows(
            spark.table("sentiment_pivot_tickers").orderBy("place")
        )
    ]
    wide_df = serving.pivot_sentiment(read_minutes(spark, odd_dir), tickers)
    assert wide_df.columns[1:] == tickers
    assert_same_rows(wide_df, [(minute, *values) for minute, values in pivot_rows])


def test_ticker_filter_matches_exactly_and_series_is_sorted_by_time(spark, odd_dir):
    minutes = [
        row[0] for row in collect_rows(serving.ticker_series(spark, odd_dir, "aaa"))
    ]
    assert minutes == sorted(set(minutes)) and minutes
    assert serving.ticker_headline(spark, odd_dir, "zyvq").isEmpty()
