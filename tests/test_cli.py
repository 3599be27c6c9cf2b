"""End-to-end CLI tests, from vendor data to the dashboard tables."""

from __future__ import annotations

import json

import pytest

from tests import odd_rows
from tests.support import assert_same_rows, collect_rows
from tickmood.cli import main
from tickmood.plans.serving import overview, get_latest_snapshot, ticker_series
from tickmood.schemas import FEEDS
from tickmood.sources.broker import FileBroker
from tickmood.sources.datasets import get_table_path
from tickmood.streaming.attention import get_buzz_window_table
from tickmood.streaming.ticks import get_latest_quote_table


def tickmood(*args) -> int:
    return main([str(arg) for arg in args])


def test_pipeline_runs_from_vendor_data_to_dashboard(spark, odd_dir, lake, tmp_path):
    raw_dir = tmp_path / "raw"
    valid_dir = tmp_path / "sound"
    lake_args = ("--lake", tmp_path / "lake")
    assets_path = tmp_path / "assets.json"
    assets_path.write_text(json.dumps({"assets": odd_rows.ASSETS}))
    producer_args = "--assets", assets_path, "--messages", raw_dir
    commands = [
        (
            "send-bars",
            "--input",
            get_table_path(odd_dir, "polled_bars"),
            *producer_args,
            "--marks",
            tmp_path / "marks",
        ),
        (
            "send-news",
            "--input",
            get_table_path(odd_dir, "fetched_articles"),
            *producer_args,
        ),
        (
            "send-posts",
            "--input",
            get_table_path(odd_dir, "post_archive"),
            *producer_args,
        ),
        ("quarantine", "--messages", raw_dir, *lake_args, "--onward", valid_dir),
        ("bronze", "--messages", valid_dir, *lake_args),
        (
            "silver",
            *lake_args,
            "--lexicon",
            get_table_path(odd_dir, "sentiment_lexicon"),
            "--scorer",
            "full",
        ),
        ("gold", *lake_args),
        ("view", "quotes", *lake_args),
        ("view", "buzz-windows", *lake_args),
        (
            "recompute",
            *lake_args,
            "--start",
            "2025-03-10T23:55",
            "--end",
            "2025-03-10T19:05-05:00",
        ),
        ("upkeep", *lake_args, "--now", "2025-03-11T12:00"),
        (
            "rescore",
            *lake_args,
            "--lexicon",
            get_table_path(odd_dir, "sentiment_lexicon"),
        ),
        ("publish", *lake_args),
        ("dashboard", *lake_args, "--output", tmp_path / "dashboard"),
        ("replay", *lake_args, "--messages", tmp_path / "replayed"),
    ]
    assert [tickmood(*command) for command in commands] == [0] * len(commands)

    traded_tickers = [("AAA",), ("BBB",), ("EEE",), ("ZYVQ",)]
    assert (
        sorted(collect_rows(get_latest_quote_table(lake).read().select("ticker")))
        == traded_tickers
    )
    assert_same_rows(spark.table("sentiment_impact"), lake.gold().read())
    assert not get_buzz_window_table(lake).read().isEmpty()
    assert not lake.gold().read().filter("social_sentiment <> 0").isEmpty()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "dashboard/overview")),
        overview(get_latest_snapshot(lake.gold().read())),
    )
    assert (
        spark.read.parquet(str(tmp_path / "dashboard/correlations")).count()
        == len(traded_tickers) ** 2
    )
    replayed_df = FileBroker(spark, str(tmp_path / "replayed")).table().read()
    assert replayed_df.count() == sum(
        lake.bronze(feed).read().count() for feed in FEEDS
    )


def test_upkeep_exits_nonzero_when_a_table_fails(spark, tmp_path):
    (tmp_path / "silver/news").mkdir(parents=True)
    (tmp_path / "silver/news/notes.txt").write_text("someone else's file")
    assert tickmood("upkeep", "--lake", tmp_path) == 1
    assert (tmp_path / "silver/news/notes.txt").exists()


def test_report_accepts_report_specific_options(spark, odd_dir, tmp_path):
    assert (
        tickmood(
            "report",
            "ticker_series",
            "--data",
            odd_dir,
            "--ticker",
            "BBB",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), ticker_series(spark, odd_dir, "BBB")
    )


def test_help_lists_reports(capsys):
    with pytest.raises(SystemExit):
        tickmood("report", "--help")
    assert "price_candles" in capsys.readouterr().out
