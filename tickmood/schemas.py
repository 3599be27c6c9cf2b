"""Explicit schemas for messages and tables. The library never relies on schema inference.

All timestamps are ``timestamp_ntz`` values in UTC.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Placeholder author that the forum shows for all deleted accounts.
DELETED_AUTHOR = "[gone]"
# Sentiment labels that authors can assign to their own posts.
SENTIMENT_LABELS = ("bullish", "bearish", "neutral")


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


MESSAGE_SCHEMA = build_schema(
    arrival_id=LONG, topic=STRING, key=BINARY, value=BINARY, timestamp=TIMESTAMP_NTZ
)


@dataclass(frozen=True)
class Feed:
    """Payload schema and per-layer storage layout for one of the three live feeds.

    Keys start with the timestamp because Spark sorts twice as fast when the leading column has high cardinality.
    """

    name: str
    payload: StructType
    silver: StructType
    silver_key: tuple[str, ...]
    bronze_folders: tuple[str, ...] = ("ingestion_date",)

    @property
    def bronze(self) -> StructType:
        return build_schema(
            build_schema(arrival_id=LONG),
            self.payload,
            kafka_arrival_ts=TIMESTAMP_NTZ,
            ingestion_date=DATE,
        )

    @property
    def bronze_name(self) -> str:
        return f"bronze_{self.name}"


MARKET_FEED = Feed(
    name="market",
    payload=build_schema(
        timestamp=STRING,
        ticker=STRING,
        price=DOUBLE,
        volume=LONG,
        sector=STRING,
        name=STRING,
    ),
    silver=build_schema(
        timestamp=TIMESTAMP_NTZ,
        ticker=STRING,
        price=DOUBLE,
        volume=LONG,
        sector=STRING,
        name=STRING,
        ingestion_date=DATE,
        event_window=TIMESTAMP_NTZ,
    ),
    silver_key=("timestamp", "ticker"),
    bronze_folders=("ingestion_date", "ticker"),
)
NEWS_FEED = Feed(
    name="news",
    payload=build_schema(
        timestamp=STRING,
        source=STRING,
        title=STRING,
        description=STRING,
        url=STRING,
        related_tickers=STRING_ARRAY,
    ),
    silver=build_schema(
        timestamp=TIMESTAMP_NTZ,
        event_window=TIMESTAMP_NTZ,
        date=DATE,
        ticker=STRING,
        source=STRING,
        clean_title=STRING,
        sentiment_score=FLOAT,
        url=STRING,
    ),
    silver_key=("timestamp", "ticker", "url"),
)
SOCIAL_FEED = Feed(
    name="social",
    payload=build_schema(
        timestamp=STRING,
        author=STRING,
        title=STRING,
        body=STRING,
        score=INT,
        num_comments=INT,
        upvote_ratio=DOUBLE,
        related_tickers=STRING_ARRAY,
        source=STRING,
    ),
    silver=build_schema(
        timestamp=TIMESTAMP_NTZ,
        event_window=TIMESTAMP_NTZ,
        date=DATE,
        ticker=STRING,
        author=STRING,
        sentiment_score=FLOAT,
        impact_score=DOUBLE,
        clean_body=STRING,
    ),
    silver_key=("timestamp", "ticker", "author"),
)
FEEDS = (MARKET_FEED, NEWS_FEED, SOCIAL_FEED)

MINUTE_KEY = ("window_start", "ticker")
GOLD_METRICS = (
    "avg_price",
    "vwap",
    "rvol",
    "volatility",
    "social_sentiment",
    "news_sentiment",
    "sentiment_gap",
    "combined_sentiment",
)
GOLD_SCHEMA = build_schema(
    window_start=TIMESTAMP_NTZ, ticker=STRING, **dict.fromkeys(GOLD_METRICS, DOUBLE)
)

ASSET_SCHEMA = build_schema(
    ticker=STRING, name=STRING, search_keywords=STRING_ARRAY, sector=STRING, type=STRING
)
LEXICON_SCHEMA = build_schema(
    token=STRING, valence=DOUBLE, boost=DOUBLE, negates=BOOLEAN
)
PHRASE_SCHEMA = build_schema(
    phrase=STRING, valence=DOUBLE, boost=DOUBLE, factor=DOUBLE, reach=INT
)
CHAT_POST_SCHEMA = build_schema(
    post_id=LONG, posted_at=TIMESTAMP_NTZ, author=STRING, body=STRING
)
POLLED_BAR_SCHEMA = build_schema(
    poller_id=LONG,
    polled_at=TIMESTAMP_NTZ,
    bar_time=TIMESTAMP_NTZ,
    ticker=STRING,
    close_price=DOUBLE,
    volume=DOUBLE,
)
FETCHED_ARTICLE_SCHEMA = build_schema(
    fetch_id=LONG,
    fetched_at=TIMESTAMP_NTZ,
    source=build_schema(id=STRING, name=STRING),
    title=STRING,
    description=STRING,
    url=STRING,
    published_at=STRING,
)
POST_ARCHIVE_SCHEMA = build_schema(
    record_id=LONG,
    id=STRING,
    author=STRING,
    created_at=TIMESTAMP_NTZ,
    title=STRING,
    selftext=STRING,
    score=INT,
    num_comments=INT,
    upvote_ratio=DOUBLE,
    stance=STRING,
)
