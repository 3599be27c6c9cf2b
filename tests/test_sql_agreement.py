"""Compare every query that can be expressed in SQL against its reference SQL, run in DuckDB."""

from __future__ import annotations

import importlib
import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, dataset
from tickmood.reports import discover_reports

# Approximations, ML models and results that are not fully specified. Other test modules cover each of these.
QUERIES_WITHOUT_SQL = {
    "approx_arrival_lag",
    "approx_distinct_authors",
    "approx_trending_hashtags",
    "approx_volume_quantiles",
    "author_ticker_rank",
    "market_state_clusters",
    "message_replay_encode",
    "news_topics",
    "post_stance_classifier",
    "price_direction_forecast",
    "sector_regime_model",
    "lake_sentiment_rescore",
    "sentiment_factors",
    "table_maintenance",
}


def get_reference_sql(query) -> str | None:
    """Return the SQL constant named after ``query`` from its sibling ``*_sql`` module, if there is one."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), query.__name__.upper(), None
        )
    return None


def test_only_exempt_queries_lack_reference_sql():
    assert {
        name
        for name, query in discover_reports().items()
        if not get_reference_sql(query)
    } == QUERIES_WITHOUT_SQL


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since each one's small Spark jobs leave most cores idle."""
    reports = discover_reports()

    def compare(name: str, data: str) -> None:
        data_dir = odd_dir if data == "odd" else dataset(data)
        assert_matches_sql(
            reports[name](spark, data_dir), data_dir, get_reference_sql(reports[name])
        )

    selected_items = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params)
        for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", sorted(discover_reports().keys() - QUERIES_WITHOUT_SQL)
)
@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_query_matches_reference_sql(request, comparisons, data, name):
    comparisons[request.node.nodeid].result()
