"""Tests that compare sketch estimates and PageRank scores with exact results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tests.support import at, collect_rows, run_sql, write_dataset
from tickmood.plans import forum, forum_sql, quality, quality_sql, trading, trading_sql
from tickmood.sources.tables import DatePartitionedTable


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a high-cardinality dataset with more values than any of the sketches can store exactly."""
    rng = random.Random(5)
    rows = [
        {
            "arrival_id": i,
            "timestamp": str(at(seconds=i * 4)),
            "kafka_arrival_ts": at(days=3, seconds=rng.uniform(0, 3000)),
            "ticker": "A",
            "related_tickers": ["A"],
            "volume": int(rng.paretovariate(0.5)) % 10**9,
            "author": f"user{rng.randrange(50_000)}",
            "body": f"#t{int(rng.paretovariate(0.7))} #rare{i}",
        }
        for i in range(60_000)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("crowded"), bronze_market=rows, bronze_social=rows
    )


@pytest.fixture(params=["odd_dir", "crowded_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, quantiles, sorted_values: list) -> None:
    for estimate, quantile in zip(estimates, quantiles.values(), strict=True):
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + 0.005) * len(sorted_values) and upper_rank >= (
            quantile - 0.005
        ) * len(sorted_values)


def test_volume_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact = dict(collect_rows(run_sql(folder, trading_sql.TICK_VOLUMES)))
    for ticker, count, *estimates in collect_rows(
        trading.approx_volume_quantiles(spark, folder)
    ):
        volumes = exact.pop(ticker)
        assert count == len(volumes)
        assert_quantiles(estimates, trading.VOLUME_QUANTILES, volumes)
    assert not exact


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact = {
        (feed, hour): lags
        for feed, hour, lags in collect_rows(run_sql(folder, quality_sql.ARRIVAL_LAGS))
    }
    for feed, hour, count, max_lag, *estimates in collect_rows(
        quality.approx_arrival_lag(spark, folder)
    ):
        lags = exact.pop((feed, hour))
        assert (count, max_lag) == (len(lags), lags[-1])
        assert_quantiles(estimates, quality.LAG_QUANTILES, lags)
    assert not exact


def test_distinct_author_counts_are_within_five_percent_for_any_date_range(
    spark, folder, tmp_path
):
    exact = {
        (ticker, day): count
        for ticker, day, count in collect_rows(
            run_sql(folder, forum_sql.DISTINCT_AUTHORS)
        )
    }
    estimates = collect_rows(
        forum.approx_distinct_authors(spark, folder, str(tmp_path))
    )
    assert {(ticker, day): count for ticker, day, count in estimates} == pytest.approx(
        exact, rel=0.05
    )

    sketch_table = DatePartitionedTable(
        spark, str(tmp_path), forum.AUTHOR_SKETCHES_SCHEMA, "event_date"
    )
    for ticker, _, count in collect_rows(
        forum.estimate_distinct_authors(sketch_table.read([at().date()]))
    ):
        assert count == pytest.approx(exact[ticker, at().date()], rel=0.05)


def test_trending_hashtags_include_frequent_and_exclude_rare_tags(spark, folder):
    trending = {
        (day, tag): rest
        for day, tag, *rest in collect_rows(
            forum.approx_trending_hashtags(spark, folder)
        )
    }
    assert trending
    for day, tag, count, total in collect_rows(
        run_sql(folder, forum_sql.HASHTAG_COUNTS)
    ):
        if (day, tag) in trending:
            estimate, day_total = trending.pop((day, tag))
            assert (
                day_total == total
                and count >= 0.005 * total
                and abs(estimate - count) <= 0.005 * total
            )
        else:
            assert count < 0.01 * total
    assert not trending


def test_author_ticker_rank_matches_exact_pagerank(spark, data_dir):
    edges = collect_rows(run_sql(data_dir, forum_sql.AUTHOR_TICKER_EDGES))
    nodes = sorted(
        {
            node
            for author, ticker, _ in edges
            for node in (("author", author), ("ticker", ticker))
        }
    )
    weights = np.zeros((len(nodes), len(nodes)))
    for author, ticker, weight in edges:
        a = nodes.index(("author", author))
        b = nodes.index(("ticker", ticker))
        weights[a, b] = weights[b, a] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    exact = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    actual = {
        (node_type, node): rank
        for node_type, node, rank in collect_rows(
            forum.author_ticker_rank(spark, data_dir, 1e-9)
        )
    }
    assert actual == pytest.approx(dict(zip(nodes, exact)), rel=1e-9)
