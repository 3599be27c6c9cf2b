"""Tests for the gold metrics, using hand-calculated expected values."""

from __future__ import annotations

import math

import pytest

from tests.support import assert_same_rows, at, make_df
from tickmood.plans.gold import compute_gold
from tickmood.schemas import MARKET_FEED, NEWS_FEED, SOCIAL_FEED


def gold(spark, ticks, articles=(), posts=(), **options):
    """Compute the gold metrics from tuples of silver values.

    Each tuple starts with ticker and timestamp, followed by price and volume for ticks, sentiment score
    for articles, and sentiment and impact scores for posts.
    """
    inputs = [
        (MARKET_FEED, ticks, ["price", "volume"]),
        (NEWS_FEED, articles, ["sentiment_score"]),
        (SOCIAL_FEED, posts, ["sentiment_score", "impact_score"]),
    ]
    silver_dfs = (
        make_df(
            spark,
            (dict(zip(["ticker", "timestamp", *columns], row)) for row in rows),
            feed.silver,
        )
        for feed, rows, columns in inputs
    )
    return compute_gold(*silver_dfs, **options)


def test_metrics_for_windows_with_all_feeds_no_news_and_no_ticks(spark):
    result = gold(
        spark,
        ticks=[
            ("FULL", at(), 10.0, 1),
            ("FULL", at(0, 59), 20.0, 3),
            ("FULL", at(0, 30), None, 4),
            ("IDLE", at(), 7.0, 0),
        ],
        articles=[("FULL", at(), 0.5), ("FULL", at(), 0.0), ("UNTRADED", at(), 1.0)],
        posts=[
            ("FULL", at(), 1.0, 1.0),
            ("FULL", at(), -1.0, 3.0),
            ("IDLE", at(), 0.5, 9.0),
        ],
    )
    assert_same_rows(
        result,
        [
            (at(), "FULL", 15.0, 70 / 8, 3.0, math.sqrt(50), -0.5, 0.25, -0.75, -0.125),
            (at(), "IDLE", 7.0, 7.0, None, 0.0, 0.5, 0.0, None, 0.25),
        ],
    )


@pytest.mark.parametrize(
    "options, rvol",
    [
        ({}, 30 / 20),
        ({"baseline_per": "window", "minutes": 5}, 50 / 30),
        ({"as_of": at(1, 29, days=1)}, 30 / 265),
    ],
)
def test_rvol_baseline_starts_exactly_24_hours_before_latest_tick(spark, options, rvol):
    volumes = {
        at(1, 29.999999): 1000,
        at(1, 30): 10,
        at(0, days=1): 20,
        at(1, days=1): 30,
    }
    ticks = [
        *(("A", timestamp, 1.0, volume) for timestamp, volume in volumes.items()),
        (None, at(1, 30, days=1), 1.0, 5),
    ]
    latest_row = (
        gold(spark, ticks, **options).orderBy("window_start", ascending=False).first()
    )
    assert latest_row.rvol == pytest.approx(rvol)
