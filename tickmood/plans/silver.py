"""Bronze-to-silver transformations: standardize tickers and timestamps, score sentiment, and deduplicate by key."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, explode, isnull, lit, size

from tickmood.functions.clock import dates_around, parse_instant, window_start
from tickmood.functions.columns import pushdown_barrier, all_not_null
from tickmood.functions.market import impact_score, standard_ticker
from tickmood.functions.text import clean_text
from tickmood.functions.valence import Scorer, full_rule_score, plain_score
from tickmood.operators.keyed import latest_per_key
from tickmood.operators.lexicon import Lexicon
from tickmood.schemas import MARKET_FEED, NEWS_FEED, SOCIAL_FEED, Feed
from tickmood.sources.datasets import read_table

# Sentiment is scored on the title only for articles, and on the body only for posts.
SCORED_TEXT_COLUMNS = {NEWS_FEED.name: "title", SOCIAL_FEED.name: "body"}


def with_parsed_timestamp(bronze: DataFrame) -> DataFrame:
    """Parse the ``timestamp`` string as a UTC timestamp, dropping rows where it is null or unparseable."""
    if dict(bronze.dtypes)["timestamp"] == "string":
        bronze = bronze.withColumn(
            "timestamp", pushdown_barrier(parse_instant("timestamp"))
        )
    return bronze.filter(all_not_null("timestamp"))


def filter_bronze_by_dates(bronze: DataFrame, dates: Collection[date]) -> DataFrame:
    """Apply ``with_parsed_timestamp`` and keep the given UTC dates, using a prefilter that pushes down to the scan.

    A timestamp string starts with the producer's local date, which is at most one day from the UTC date.
    """
    timestamp = col("timestamp")
    local_dates = dates_around(dates, 1, 1) or [date.min]
    candidates = bronze.filter(
        timestamp.between(f"{min(local_dates)}", f"{max(local_dates)}~")
        | timestamp.startswith(" ")
    )
    return with_parsed_timestamp(candidates).filter(
        timestamp.cast("date").isin(sorted(dates))
    )


def get_latest_bronze_timestamp(bronze: DataFrame) -> datetime | None:
    return with_parsed_timestamp(bronze).agg(F.max("timestamp")).first()[0]


def standardize(
    bronze: DataFrame, feed: Feed, lexicon: Lexicon | None = None
) -> DataFrame:
    """Standardize bronze rows into silver rows, without deduplicating them.

    Each text is cleaned and scored once, then exploded into one row per related ticker. Without a
    lexicon, ``sentiment_score`` is null, which suits jobs that don't use it.
    """
    if feed is MARKET_FEED:
        return with_parsed_timestamp(bronze).withColumn(
            "ticker", standard_ticker("ticker")
        )
    text_col = SCORED_TEXT_COLUMNS[feed.name]
    df = with_parsed_timestamp(bronze.filter(size("related_tickers") > 0)).withColumn(
        f"clean_{text_col}", clean_text(text_col)
    )
    if lexicon:
        df = lexicon.with_score(df, f"clean_{text_col}")
    else:
        df = df.withColumn("sentiment_score", lit(None).cast("float"))
    if feed is SOCIAL_FEED:
        df = df.withColumn(
            "impact_score", impact_score("score", "upvote_ratio", "num_comments")
        )
    return df.withColumn("ticker", explode("related_tickers")).withColumn(
        "ticker", standard_ticker("ticker")
    )


def filter_bronze_by_key(
    bronze: DataFrame, feed: Feed, key_filter: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Keep the rows whose silver key passes ``key_filter``.

    Expects the output of ``with_parsed_timestamp``. Articles and posts yield one row per matching ticker.
    """
    raw_ticker = col("ticker") if feed is MARKET_FEED else explode("related_tickers")
    filtered = key_filter(
        bronze.withColumn("spelling", raw_ticker).withColumn(
            "ticker", standard_ticker("spelling")
        )
    )
    raw_columns = (
        {"ticker": col("spelling")}
        if feed is MARKET_FEED
        else {"related_tickers": array("spelling")}
    )
    return filtered.withColumns(raw_columns).select(bronze.columns)


def tick_versions(bronze_market: DataFrame) -> DataFrame:
    """Standardize all ticks with a non-null ticker and a valid timestamp. Also supports streaming DataFrames."""
    return standardize(bronze_market.filter(all_not_null("ticker")), MARKET_FEED)


def silver_rows(
    bronze: DataFrame,
    feed: Feed,
    lexicon: Lexicon | None = None,
    keyless: bool = True,
    one_scan: bool = False,
) -> DataFrame:
    """Build the feed's deduplicated silver rows, including the bronze ``arrival_id`` and ``kafka_arrival_ts``.

    The latest arrival is kept for each key. Rows with a null key column are never deduplicated, and are
    dropped only if ``keyless`` is false. They bypass the shuffle through a second scan, filtered before
    parsing and scoring to avoid repeating that work. The second scan is cheap only on plain files, so
    set ``one_scan`` (e.g. for a micro-batch) to process them together with the other rows.
    """
    if feed is MARKET_FEED:
        has_null_key = col("ticker").isNull()
    else:
        has_null_key = col(feed.silver_key[-1]).isNull() | exists(
            "related_tickers", isnull
        )
    versions = standardize(bronze.withColumn("incomplete", has_null_key), feed, lexicon)
    columns = [
        name for name in feed.silver.names if name not in ("event_window", "date")
    ]
    columns += ["arrival_id", "kafka_arrival_ts"]
    deduped = latest_per_key(
        versions.select(columns), feed.silver_key, "arrival_id", keyless and one_scan
    )
    if keyless and not one_scan:
        deduped = deduped.unionByName(
            versions.filter(col("incomplete") & ~all_not_null(*feed.silver_key)).select(
                columns
            )
        )
    silver = deduped.withColumns(
        {
            "event_window": window_start("timestamp"),
            "date": col("timestamp").cast("date"),
        }
    )
    return silver.select(*feed.silver.names, "arrival_id", "kafka_arrival_ts")


class SilverViews:
    """Unmaterialized views of the silver rows with a non-null ticker, computed from a dataset directory."""

    def __init__(self, spark: SparkSession, data_dir: str, scored: bool = True) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._scored = scored

    @cached_property
    def lexicon(self) -> Lexicon | None:
        return read_lexicon(self._spark, self._data_dir) if self._scored else None

    def bronze(self, feed: Feed) -> DataFrame:
        return read_table(self._spark, self._data_dir, feed.bronze_name)

    def ticks(self) -> DataFrame:
        return silver_rows(
            self.bronze(MARKET_FEED).filter(all_not_null("ticker")),
            MARKET_FEED,
            keyless=False,
        )

    def articles(self, keyless: bool = True) -> DataFrame:
        """Return the silver news rows, including those with a null URL if ``keyless`` is true."""
        return silver_rows(
            self.bronze(NEWS_FEED), NEWS_FEED, self.lexicon, keyless
        ).filter(all_not_null("ticker"))

    def posts(self, keyless: bool = True) -> DataFrame:
        """Return the silver social rows, including those with a null author if ``keyless`` is true."""
        return silver_rows(
            self.bronze(SOCIAL_FEED), SOCIAL_FEED, self.lexicon, keyless
        ).filter(all_not_null("ticker"))


def read_lexicon(
    spark: SparkSession, data_dir: str, scorer: Scorer = plain_score
) -> Lexicon:
    phrases = (
        read_table(spark, data_dir, "sentiment_phrases")
        if scorer is full_rule_score
        else None
    )
    return Lexicon(read_table(spark, data_dir, "sentiment_lexicon"), scorer, phrases)
