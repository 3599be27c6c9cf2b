"""Edge-case tests for the reports, using small synthetic datasets and hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import datetime
from itertools import count

import pytest

from tests.support import assert_same_rows, at, write_dataset
from tickmood.reports import discover_reports
from tickmood.schemas import POLLED_BAR_SCHEMA

DAY, DAY_BEFORE = at().date(), at(-1).date()
# These valences give the scores 0.25, -0.25 and 0.875.
LEXICON = [
    {"token": token, "valence": valence}
    for token, valence in {"up": 1, "down": -1, "moon": 7, "flat": 0}.items()
]

_arrival_counter = count()


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, **tables):
        return discover_reports()[name](
            spark, write_dataset(tmp_path / name, sentiment_lexicon=LEXICON, **tables)
        )

    return run_report


def landed(event_time: datetime | str, **payload) -> dict:
    return {
        "arrival_id": next(_arrival_counter),
        "timestamp": str(event_time),
        "kafka_arrival_ts": at(),
        **payload,
    }


def tick(
    event_time: datetime | str,
    price: float | None = 1.0,
    volume: int | None = 1,
    ticker: str | None = "A",
) -> dict:
    return landed(event_time, price=price, volume=volume, ticker=ticker)


def article(
    event_time: datetime,
    title: str = "",
    source: str = "wire",
    tickers: str = "A",
    url: str | None = "u",
) -> dict:
    return landed(
        event_time, title=title, source=source, related_tickers=list(tickers), url=url
    )


def make_post(
    event_time: datetime,
    author: str | None,
    body: str = "",
    tickers: str = "A",
    votes: int = 0,
) -> dict:
    engagement = {"score": votes, "upvote_ratio": 1.0, "num_comments": 0}
    return landed(
        event_time,
        author=author,
        body=body,
        related_tickers=list(tickers),
        **engagement,
    )


def minute(offset: int, ticker: str | None = "A", **metrics) -> dict:
    default_sentiments = dict.fromkeys(
        ["social_sentiment", "news_sentiment", "combined_sentiment"], 0.0
    )
    return {
        "window_start": at(offset),
        "ticker": ticker,
        **default_sentiments,
        **metrics,
    }


def make_bars(*rows: tuple) -> list[dict]:
    return [dict(zip(POLLED_BAR_SCHEMA.names, row)) for row in rows]


def test_anchor_price_uses_latest_bar_with_valid_price(report):
    bars = make_bars(
        (1, at(9), at(2), "A", math.nan, 5.0),
        (1, at(8), at(0), "A", 1.0, 5.0),
        (1, at(3), at(1), "A", 2.0, 5.0),
        (2, at(3), at(1), "A", 3.005, 7.9),
        (1, at(), at(), "B", 4.0, math.nan),
        (1, at(), at(), "X", 5.0, 1.0),
    )
    result = report(
        "anchor_prices",
        polled_bars=bars,
        assets=[{"ticker": ticker} for ticker in "ABC"],
    )
    assert_same_rows(
        result, [("A", at(1), 3.005, 7), ("B", at(), 4.0, 1), ("C", None, 100.0, 1000)]
    )


def test_bar_feed_rounds_prices_by_exact_binary_value(report):
    rounded = {
        2.675: 2.67,
        0.125: 0.12,
        0.375: 0.38,
        1.005: 1.0,
        8.345: 8.35,
        -2.675: -2.67,
        0.285: 0.28,
        1e300: 1e300,
    }
    bars = make_bars(*((1, at(), at(), str(price), price, 1.0) for price in rounded))
    result = report("market_bar_feed", polled_bars=bars).select("ticker", "price")
    assert_same_rows(
        result,
        [(str(price), expected) for price, expected in rounded.items()],
        tolerance=0,
    )


def test_bar_revisions_compare_against_latest_poll(report):
    bars = make_bars(
        (1, at(1), at(0), "A", 11.0, 2.0),
        (1, at(2), at(0), "A", 10.0, 6.0),
        (1, at(2), at(1), "A", 9.0, 4.0),
    )
    assert_same_rows(
        report("sent_bar_revisions", polled_bars=bars), [("A", 2, 1, 0.05, 0.6)]
    )


def test_keyword_audit_distinguishes_substring_from_phrase_matches(report):
    titles = ["A SOLID year", "sol", "Solaris, or sol.", None]
    assets = [
        {
            "ticker": "S",
            "name": "Solaris",
            "search_keywords": ["SOL", "sol", "", None, "unseen"],
        }
    ]
    result = report(
        "keyword_match_audit",
        assets=assets,
        fetched_articles=[{"title": title} for title in titles],
    )
    assert_same_rows(
        result,
        [("S", "sol", 3, 1, 2), ("S", "solaris", 1, 0, 0), ("S", "unseen", 0, 0, 0)],
    )


def test_reconciliation_accounts_for_every_bronze_row(report):
    ticks = [
        tick(at()),
        tick(at(), ticker="A-USD"),
        tick("soon"),
        tick(at(), ticker=None),
    ]
    articles = [article(at(), tickers="AAB"), article(at(), tickers=""), article(at(1))]
    result = report("layer_reconciliation", bronze_market=ticks, bronze_news=articles)
    assert_same_rows(
        result,
        [("market", DAY, 4, 1, 0, 3, 1, 2, 1), ("news", DAY, 3, 0, 1, 4, 1, 3, 2)],
    )


def test_feed_gaps_are_bounded_by_ticks_and_count_minutes_with_other_tickers(report):
    ticks = [
        tick(at(-2)),
        tick(at(3), None, None),
        tick(at(4)),
        tick(at(0), ticker="B"),
        tick(at(1), ticker=None),
    ]
    assert_same_rows(
        report("feed_gaps", bronze_market=ticks), [("A", at(-1), at(3), 4, 1)]
    )


def test_trailing_baseline_spans_exactly_1440_minutes(report):
    ticks = [
        tick(at(0), volume=10),
        tick(at(0, 1), volume=20),
        tick(at(1439), volume=60),
        tick(at(1440), volume=0),
    ]
    result = report(
        "trailing_rvol",
        bronze_market=[
            *ticks,
            tick(at(5), volume=None),
            tick(at(), volume=0, ticker="B"),
        ],
    )
    expected = [
        (at(), "A", 30, 2.0, 1.0),
        (at(1439), "A", 60, 2.0, 4 / 3),
        (at(1440), "A", 0, 0.0, 0.0),
    ]
    assert_same_rows(result, [*expected, (at(), "B", 0, None, None)])


def test_candles_order_ticks_by_event_time_and_exclude_window_end(report):
    ticks = [
        tick(at(4, 59), 2.0, 3),
        tick(at(0), 6.0, 1),
        tick(at(1), 9.0, None),
        tick(at(2), None, 8),
        tick(at(5), 5.0, 0),
    ]
    result = report("price_candles", bronze_market=ticks).filter(
        "width_minutes IN (5, 1440)"
    )
    assert_same_rows(
        result,
        [
            (5, at(0), "A", 6.0, 9.0, 2.0, 2.0, 3, 4, 3.0),
            (5, at(5), "A", 5.0, 5.0, 5.0, 5.0, 1, 0, 5.0),
            (1440, at(0), "A", 6.0, 9.0, 2.0, 5.0, 4, 4, 3.0),
        ],
    )


def test_running_vwap_resets_at_midnight(report):
    ticks = [
        tick(at(0, -1), 9.0, 5),
        tick(at(0), 2.0, None),
        tick(at(1), 4.0, 0),
        tick(at(70), 5.0, 1),
        tick(at(71), 1.0, 3),
    ]
    result = report("running_daily_vwap", bronze_market=ticks).select(
        "price", "day_volume", "day_vwap"
    )
    assert_same_rows(
        result,
        [(9.0, 5, 9.0), (2.0, 0, 2.0), (4.0, 0, 3.0), (5.0, 1, 5.0), (1.0, 4, 2.0)],
    )


def test_misquoted_ticks_deviate_from_median_by_more_than_factor_of_three(report):
    ticks = [
        tick(at(offset), price)
        for offset, price in enumerate([10.0, 10.0, 10.0, 30.0, 31.0, 0.0])
    ]
    result = report("misquoted_ticks", bronze_market=[*ticks, tick(at(15), 500.0)])
    assert_same_rows(
        result, [("A", at(4), 31.0, 10.0, 3.1), ("A", at(5), 0.0, 10.0, 0.0)]
    )


def test_misspelled_ticker_is_fuzzy_matched_to_catalog(report):
    ticks = [tick(at(), ticker=ticker) for ticker in ("COIN", "COIM", "XYZW")]
    result = report(
        "uncatalogued_tickers", bronze_market=ticks, assets=[{"ticker": "COIN-USD"}]
    )
    assert_same_rows(
        result.select("ticker", result.columns[-1]), [("COIM", "COIN"), ("XYZW", None)]
    )


def test_rollup_uses_min_sector_per_ticker_and_computes_subtotals(report):
    assets = [
        {"ticker": "a-USD", "sector": "Coins"},
        {"ticker": "A", "sector": "Metals"},
    ]
    history = [
        minute(-1, combined_sentiment=0.5, rvol=2.0),
        minute(0),
        minute(0, "B", combined_sentiment=0.1),
        minute(0, None),
    ]
    result = report(
        "sector_sentiment_rollup", gold_history=history, assets=assets
    ).filter("rollup_level <> 'day_sector'")
    assert_same_rows(
        result,
        [
            ("day", DAY_BEFORE, None, 1, 1, 0.5, None, 2.0),
            ("day", DAY, None, 2, 2, 0.05, None, None),
            ("sector", None, "Coins", 2, 1, 0.25, None, 2.0),
            ("sector", None, "Unknown", 1, 1, 0.1, None, None),
            ("all", None, None, 3, 2, 0.2, None, 2.0),
        ],
    )


def test_source_bias_compares_against_other_sources_in_same_hour(report):
    articles = [
        article(at(0), "up"),
        article(at(1), "moon"),
        article(at(59), "down", "Wire"),
        article(at(60), "", "solo"),
    ]
    expected = [
        ("wire", 2, 0.5625, 2, 0.8125),
        ("Wire", 1, -0.25, 1, -0.8125),
        ("solo", 1, 0.0, 0, None),
    ]
    assert_same_rows(report("news_source_bias", bronze_news=articles), expected)


def test_co_mentions_merge_tickers_across_document_versions(report):
    articles = [
        article(at(), tickers="AA"),
        article(at(), tickers="B"),
        article(at(1)),
        article(at(2), tickers="AB", url=None),
    ]
    result = report(
        "ticker_co_mentions",
        bronze_news=articles,
        bronze_social=[make_post(at(), "ann", tickers="BA")],
    )
    assert_same_rows(result, [("A", "B", 1, 1, 2 / 3)])


def test_author_predictions_are_scored_on_five_minute_close_to_close_return(report):
    ticks = [
        tick(at(0), 99.0),
        tick(at(0, 30), 10.0),
        tick(at(0, 50), 0.0),
        tick(at(5), 11.0),
        tick(at(10), 11.0),
    ]
    posts = [
        make_post(at(0), "ann", "up"),
        make_post(at(5), "ann", "up"),
        make_post(at(1), "ann", "up"),
        make_post(at(0), "bob", "down"),
    ]
    posts += [make_post(at(0), "[gone]", "up"), make_post(at(0), "cy", "flat")]
    result = report("author_track_record", bronze_market=ticks, bronze_social=posts)
    assert_same_rows(result, [("ann", 2, 1, 0.5, 0.05), ("bob", 1, 0, 0.0, -0.1)])


def test_deleted_authors_count_toward_total_impact_but_are_not_ranked(report):
    posts = [
        make_post(at(0), "bob", "up", votes=3),
        make_post(at(1), "bob", "down"),
        make_post(at(), "ann", votes=4),
        make_post(at(), "[gone]", votes=8),
    ]
    expected = [
        ("A", "ann", 1, 1, 4.0, 0.25, 0.0),
        ("A", "bob", 2, 2, 4.0, 0.25, 0.125),
    ]
    assert_same_rows(report("top_authors_per_ticker", bronze_social=posts), expected)


def test_sentiment_driver_words_count_every_occurrence(report):
    posts = [
        make_post(at(), "ann", "Up up! down flat other"),
        make_post(at(), None, "down moon"),
    ]
    expected = [
        ("A", "moon", 1, 1, 1, 7.0),
        ("A", "down", 2, 2, 2, -2.0),
        ("A", "up", 3, 2, 1, 2.0),
    ]
    assert_same_rows(report("sentiment_driver_words", bronze_social=posts), expected)


def test_rings_transitively_link_authors_of_duplicate_long_posts_in_same_minute(report):
    first_body = "x" * 40
    second_body = "y" * 40
    short_body = "z" * 39
    posts = [
        make_post(at(), "cy", first_body),
        make_post(at(0, 59), "bob", f"<b>{first_body.upper()}"),
        make_post(at(1), "dee", first_body),
    ]
    posts += [
        make_post(at(7), name, second_body) for name in ("bob", "ann", "[gone]")
    ] + [make_post(at(), name, short_body) for name in "ef"]
    assert_same_rows(
        report("copy_posting_rings", bronze_social=posts),
        [(name, "ann", 3) for name in ("ann", "bob", "cy")],
    )


def make_sentiment_driven_rows(sentiments: list[float]) -> list[dict]:
    """Build gold rows whose next log return is 0.001 + 0.02 * social - 0.01 * news sentiment.

    Only the fifth row has non-zero news sentiment.
    """
    history, price = [], 100.0
    for i, sentiment in enumerate(sentiments):
        history.append(
            minute(
                i - 3,
                avg_price=price,
                social_sentiment=sentiment,
                news_sentiment=float(i == 4),
            )
        )
        price *= math.exp(0.001 + 0.02 * sentiment - 0.01 * (i == 4))
    return history


def test_lag_is_positive_when_sentiment_leads_returns(report):
    result = report(
        "sentiment_lead_lag",
        gold_history=make_sentiment_driven_rows([0.5, -0.5, 0.25, 0.0]),
    )
    expected = [
        ("A", "social", 1, 3, 1.0),
        ("A", "news", 1, 3, None),
        ("A", "social", 2, 2, None),
        ("A", "news", 2, 2, None),
    ]
    assert_same_rows(result.filter("lag_minutes IN (1, 2)"), expected)


def test_regression_requires_ten_samples_and_recovers_exact_coefficients(report):
    history = make_sentiment_driven_rows(
        [0.5, -0.5, 0.25, 0.0, 0.1, 0.9, -0.3, 0.0, 0.2, -1.0, 0.0]
    )
    result = report(
        "sentiment_return_regression",
        gold_history=history + [row | {"ticker": "B"} for row in history[1:]],
    )
    assert_same_rows(result, [("A", 10, 0.001, 0.02, -0.01, 1.0)])


def test_backtest_threshold_is_inclusive(report):
    result = report(
        "sentiment_backtest",
        gold_history=make_sentiment_driven_rows([0.5, -0.5, 0.25, 0.9]),
    ).filter("threshold = 0.5")
    assert_same_rows(
        result,
        [(DAY_BEFORE, "social_sentiment", 0.5, 2, 1.0, 0.01, 0.001 * math.sqrt(2))],
    )


def test_rolling_correlation_uses_thirty_minute_range_window(report):
    history = [
        minute(n - 3, avg_price=math.exp(n % 2), combined_sentiment=-(n % 2) / 2)
        for n in range(6)
    ]
    result = report(
        "rolling_sentiment_correlation", gold_history=[*history, minute(30), minute(31)]
    )
    expected = [
        (4, math.sqrt(4 / 3), None),
        (5, math.sqrt(1.2), -1.0),
        (2, math.sqrt(2), None),
        (1, None, None),
    ]
    assert_same_rows(
        result.filter("minute(window_start) BETWEEN 1 AND 31").drop(
            "window_start", "ticker"
        ),
        expected,
    )


def test_gap_episodes_span_midnight_but_end_at_missing_minutes(report):
    gaps = {-1: 0.5, 0: 0.9, 1: -0.5, 2: -0.6, 4: -0.7, 5: None, 6: -0.8, 7: -0.49}
    result = report(
        "sentiment_gap_episodes",
        gold_history=[minute(n, sentiment_gap=gap) for n, gap in gaps.items()],
    )
    assert_same_rows(
        result,
        [
            ("A", at(-1), at(0), "social_higher", 2, 0.9),
            ("A", at(1), at(2), "news_higher", 2, -0.6),
        ],
    )


def test_volume_spike_uses_five_times_median_threshold_and_five_minute_lookback(report):
    history = [
        minute(n, rvol=rvol, social_sentiment=n / 10)
        for n, rvol in {-4: 1.0, -3: 1.0, -1: None, 2: 10.0, 3: 3.0}.items()
    ]
    assert_same_rows(
        report("volume_spike_context", gold_history=history),
        [(at(2), "A", 10.0, 2.0, 2, -0.2, 0.0)],
    )


def test_smoothing_state_carries_over_between_days(report):
    sentiments = {-1450: 1.0, -1440: 0.0, -1430: 0.0, -10: 0.8, 10: 0.0, 9000: -0.5}
    result = report(
        "smoothed_sentiment",
        gold_history=[
            minute(n, combined_sentiment=sentiment)
            for n, sentiment in sentiments.items()
        ],
    )
    assert_same_rows(
        result,
        [
            (at(n), "A", value)
            for n, value in zip(sentiments, [1.0, 0.5, 0.25, 0.8, 0.2, -0.5])
        ],
    )
