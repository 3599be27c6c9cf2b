"""A small edge-case dataset. All of it, including the malformed messages, is synthetic test data.

Event times cluster around two midnights and New York's daylight saving gap. The feeds are skewed, with a
third of their rows on one ticker, and include late arrivals, redeliveries, corrections and rows ingested twice.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta

from tests.support import at
from tickmood.functions.valence import COMMON_PHRASES
from tickmood.schemas import FEEDS, MARKET_FEED, NEWS_FEED, SOCIAL_FEED

_random = random.Random(7)
_NAN = float("nan")

LEXICON = [
    {"token": token, "valence": valence, "boost": boost, "negates": negates}
    for token, valence, boost, negates in [
        ("good", 1.9, None, False),
        ("great", 3.1, None, False),
        ("fine", 0.83, None, False),
        ("bad", -2.5, None, False),
        ("awful", -3.37, None, False),
        ("bomb", -2.21, None, False),
        ("doubt", -1.53, None, False),
        ("no", -1.27, None, False),
        ("flat", 0.0, None, False),
        ("very", None, 0.293, False),
        ("slightly", None, -0.293, False),
        ("truly", 1.61, 0.293, False),
        ("not", None, None, True),
        ("never", None, None, True),
        ("without", None, None, True),
        ("hardly", None, -0.293, True),
        ("isnt", None, None, True),
    ]
]

PHRASES = [
    dict(zip(("phrase", "valence", "boost", "factor", "reach"), phrase))
    for phrase in [
        *COMMON_PHRASES,
        ("the bomb at the very bad end", -1.0, None, None, 0),
        ("right good", 2.2, None, None, 0),
        ("but this", None, None, -0.74, 3),
        ("so so", 0.0, None, None, 0),
    ]
]

ASSETS = [
    dict(zip(("ticker", "name", "search_keywords", "sector", "type"), asset))
    for asset in [
        ("ZYVQ", "Zyvarq", ["zyv", "Fast Chips", "shared"], "Machines", "stock"),
        (
            "AAA",
            "Émile & Co.",
            ["c++", "(a)", "", None, "shared", "SHARED"],
            "Metals",
            "stock",
        ),
        ("BBB-USD", "Bee", None, "Coins", "crypto"),
        ("BBB", None, [], "Banks", "stock"),
        ("DDD", "Never Named", ["unseen"], None, None),
    ]
]

_TICKER_POOL = ["ZYVQ"] * 5 + [
    "AAA",
    "AAA",
    "BBB-USD",
    "BBB",
    "bbb-usd",
    " AAA",
    "BBB-USDT",
    "A/B=%",
    "",
    None,
]
_WORDS = [entry["token"] for entry in LEXICON] + [
    "but",
    "BUT",
    "so",
    "this",
    "the",
    "least",
    "at",
    "or",
    "kind of",
    "the bomb",
    "yeah right",
    "Isn't",
    "GOOD!!",
    "bad?",
    "great.",
    "??",
    "#up",
    "#Up#down",
    "a.b",
    "<b>good</b>",
    "<i\nx>",
    "<",
    "http://x.example/bad",
    "http",
    "café",
    "🚀",
    "株価",
    '"quoted", \\',
    "Zyvarq",
    "zyvarq,",
    "fast chips",
    "ÉMILE & CO.",
    "c++",
    "(a)",
    "beetle",
    "aaa",
    "bbb-usd",
    "shared",
]
_COPYPASTA_TEXTS = [
    "this very long text is pasted by many accounts at once",
    "another long text that a second ring is pasting",
]


def pick(*choices):
    return _random.choice(choices)


def text(max_words: int = 14) -> str | None:
    words = _random.choices(_WORDS, k=_random.randint(0, max_words))
    joined = "".join(
        word + pick(" ", " ", " ", " ", "  ", "\xa0", "\r\n", " ") for word in words
    )
    return None if _random.random() < 0.05 else joined


def _random_timestamp() -> datetime:
    base_time = pick(
        at(), at(), at(), at(days=1), at(days=1), datetime(2025, 3, 9, 2, 30)
    )
    seconds = pick(0, 0, 30, 59.999999, _random.uniform(0, 60))
    return base_time + timedelta(minutes=_random.randint(-9, 9), seconds=seconds)


def _random_timestamp_string(timestamp: datetime) -> str | None:
    if _random.random() < 0.06:
        return pick(
            None,
            "",
            "2025-02-30T10:00:00",
            "2025-03-11T25:00:00",
            "11/03/2025 14:05",
            "2025",
            "10:00:00",
        )
    behind_utc = timestamp - timedelta(hours=5)
    ahead_of_utc = timestamp + timedelta(hours=5, minutes=30)
    return pick(
        timestamp.isoformat(),
        f" {timestamp} ",
        f"{timestamp.isoformat()}Z",
        f"{behind_utc}-05:00",
        f"{ahead_of_utc}+05:30",
    )


def _random_tickers() -> list | None:
    return pick(
        None,
        [],
        *(_random.choices(_TICKER_POOL, k=count) for count in (1, 1, 1, 2, 2, 3, 6)),
    )


def _random_tick_fields() -> dict:
    price = pick(
        None,
        0.0,
        1000.0,
        100.0,
        *(round(_random.uniform(98, 102), 2) for _ in range(14)),
    )
    volume = pick(None, 0, 2**33, *(_random.randint(1, 500) for _ in range(9)))
    return {
        "price": price,
        "volume": volume,
        "sector": pick("Metals", None),
        "name": pick("Émile", None),
    }


def _random_article_fields() -> dict:
    source = pick("Wire", "Wire", "wire", "Post", None)
    return {
        "source": source,
        "title": text(6),
        "description": text(),
        "related_tickers": _random_tickers(),
    }


def _random_engagement() -> dict:
    return {
        "score": pick(None, -40, 0, 7, 31, 113, 2**31 - 1),
        "num_comments": pick(None, 0, 1, 3, 12),
        "upvote_ratio": pick(None, 0.0, 0.37, 0.91, 1.0),
    }


def _random_post_fields() -> dict:
    body = pick(
        text(),
        text(),
        text(40),
        *_COPYPASTA_TEXTS,
        f"<p>{_COPYPASTA_TEXTS[0].upper()} 🚀",
    )
    return {
        "title": text(4),
        "body": body,
        **_random_engagement(),
        "related_tickers": _random_tickers(),
        "source": pick("forum", None),
    }


def _random_author() -> str | None:
    return pick(
        None, "[gone]", "", "ZYVQ", "Ann", "ann", *(f"user{i}" for i in range(14))
    )


def _make_bronze_rows(
    count: int, make_key: Callable[[], dict], make_values: Callable[[], dict]
) -> list[dict]:
    """Generate bronze rows in arrival order."""
    events = []
    for _ in range(count):
        event_time = _random_timestamp()
        payload = make_key() | make_values()
        for _ in range(pick(1, 1, 1, 2, 4)):
            delay = timedelta(minutes=pick(-60, 0, 0, 0.1, 0.1, 1, 2, 6, 7, 20, 1500))
            events.append(
                {
                    **payload,
                    "timestamp": _random_timestamp_string(event_time),
                    "kafka_arrival_ts": event_time + delay,
                }
            )
            payload = pick(payload, payload | make_values())
    events.append({"kafka_arrival_ts": at()})
    events.sort(key=lambda row: row["kafka_arrival_ts"])
    rows = []
    for arrival_id, row in enumerate(events):
        ingestion_date = pick(None, *[row["kafka_arrival_ts"].date()] * 9)
        rows += [
            {"arrival_id": arrival_id, **row, "ingestion_date": ingestion_date}
        ] * pick(*[1] * 9, 2)
    return rows


BRONZE = {
    MARKET_FEED: _make_bronze_rows(
        450, lambda: {"ticker": pick(*_TICKER_POOL)}, _random_tick_fields
    ),
    NEWS_FEED: _make_bronze_rows(
        110,
        lambda: {"url": pick(None, "withdrawn", *(f"u{n}" for n in range(6)))},
        _random_article_fields,
    ),
    SOCIAL_FEED: _make_bronze_rows(
        260, lambda: {"author": _random_author()}, _random_post_fields
    ),
}

_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"[]",
    b"{}",
    b"null",
    b"plain text",
    b"\xff\xfe{}",
    b'{"ticker": "AAA", "price": 1',
    b'[{"ticker": "AAA"}]',
    b'{"ticker": "AAA"} trailing',
    b"{'ticker': 'AAA'}",
    b'{"ticker": "\xe9"}',
    b'{"timestamp": "2025-03-11T00:01:00", "ticker": 5, "price": "1.5", "volume": 2.5, "extra": {"a": [1]}}',
    b'{"timestamp": "2025-03-11T00:02:00",\n"Ticker": "AAA", "related_tickers": [null], "sure": true}\n',
    b'{"timestamp": "2025-03-11T00:03:00", "related_tickers": "AAA", "score": 3000000000, "author": "a}"}',
]


def _messages() -> list[dict]:
    messages = [
        (topic, value, at(5))
        for topic in ("market", "news", "social", "Market")
        for value in _MALFORMED_PAYLOADS
    ]
    for feed in FEEDS:
        for row in BRONZE[feed]:
            payload = {name: row[name] for name in feed.payload.names if name in row}
            value = json.dumps(payload, ensure_ascii=pick(True, False)).encode()
            messages.append((feed.name, value, row["kafka_arrival_ts"]))
    return [
        {
            "arrival_id": arrival_id,
            "topic": topic,
            "key": pick(None, b"key"),
            "value": value,
            "timestamp": arrival_time,
        }
        for arrival_id, (topic, value, arrival_time) in enumerate(
            sorted(messages, key=lambda message: message[2])
        )
    ]


def _make_polled_bars() -> list[dict]:
    rows = []
    for poller_id in (1, 2):
        for poll_minute in [*range(-8, 4), 11, 12]:
            latest_bar_minute = poll_minute - pick(0, 0, 0, 3)
            for bar_minute in range(latest_bar_minute - 4, latest_bar_minute + 1):
                for ticker in _random.sample(
                    ["ZYVQ", "AAA", "BBB-USD", "BBB", "EEE"], 4
                ):
                    row = {
                        "poller_id": poller_id,
                        "polled_at": at(poll_minute, 20),
                        "bar_time": at(bar_minute, 0.25 if bar_minute == 2 else 0),
                        "ticker": ticker,
                        "close_price": pick(
                            None,
                            _NAN,
                            0.125,
                            0.375,
                            _random.uniform(1, 9),
                            _random.uniform(1, 9),
                        ),
                        "volume": pick(None, _NAN, 0.0, 10.9, 250.0, 5e9),
                    }
                    rows += [row] * pick(1, 1, 1, 2)
    return rows


def _make_history_rows() -> list[dict]:
    rows = []
    minutes = [
        at(minute, days=day) for day in (-30, -7, 0) for minute in range(-25, 15)
    ]
    shared_sentiment = {minute: _random.uniform(-1, 1) for minute in minutes}
    for ticker in ("ZYVQ", "AAA", "aaa", "BBB", "DDD", "FLAT", "RARE", "Ü", None):
        for minute in _random.sample(minutes, 2 if ticker == "RARE" else 108):
            social = (
                shared_sentiment[minute]
                if ticker in ("ZYVQ", "AAA", "BBB")
                else _random.uniform(-1, 1)
            )
            social, news = (
                (0.0, 0.0)
                if ticker == "FLAT"
                else (social, pick(0.0, *[_random.uniform(-0.6, 0.6)] * 3))
            )
            price = (
                5.0
                if ticker == "DDD"
                else pick(None, 0.0, *[_random.uniform(99, 101)] * 20)
            )
            rows.append(
                {
                    "window_start": minute,
                    "ticker": ticker,
                    "avg_price": price,
                    "vwap": pick(None, price),
                    "rvol": (
                        None
                        if ticker == "aaa"
                        else pick(None, 0.0, 40.0, *[_random.uniform(0.5, 3)] * 9)
                    ),
                    "volatility": pick(0.0, _random.random()),
                    "social_sentiment": social,
                    "news_sentiment": news,
                    "sentiment_gap": social - news if news else None,
                    "combined_sentiment": (social + news) / 2,
                }
            )
    return rows


TABLES = {
    **{feed.bronze_name: rows for feed, rows in BRONZE.items()},
    "topic_messages": _messages(),
    "polled_bars": _make_polled_bars(),
    "gold_history": _make_history_rows(),
    "assets": ASSETS,
    "sentiment_lexicon": LEXICON,
    "fetched_articles": [
        {
            "fetch_id": i,
            "fetched_at": at(i),
            "source": pick(None, {"id": None, "name": "Wire"}),
            "title": text(4),
            "description": text(),
            "url": pick(None, f"u{i % 9}"),
            "published_at": _random_timestamp_string(_random_timestamp()),
        }
        for i in range(80)
    ],
    "sentiment_phrases": PHRASES,
    "post_archive": [
        {
            "record_id": i,
            "id": pick(None, f"p{i % 90}"),
            "author": pick(None, "Ann", "ann"),
            "created_at": pick(
                None, at(days=-3), _random_timestamp(), _random_timestamp()
            ),
            "title": text(4),
            "selftext": "🚀 fine " * 600 + "awful zyv" if i % 50 == 0 else text(30),
            **_random_engagement(),
            "stance": pick(None, "bullish", "bearish", "neutral", "Bullish"),
        }
        for i in range(200)
    ],
}
