"""DuckDB SQL reference implementations of the queries in ``gold``."""

from tickmood.plans.bronze_sql import BRONZE_CTES
from tickmood.plans.feeds_sql import FEED_BRONZE_CTES
from tickmood.plans.gold_sql import GOLD_CTES, NEWS_MINUTES, SOCIAL_MINUTES
from tickmood.plans.silver_sql import SILVER_CTES, instant, standardize_ticker_sql

GOLD_SENTIMENT_IMPACT = f"WITH {GOLD_CTES} FROM gold"

MESSAGES_TO_GOLD = f"WITH {BRONZE_CTES}, {GOLD_CTES} FROM gold"

FEEDS_TO_GOLD = f"WITH {FEED_BRONZE_CTES}, {GOLD_CTES} FROM gold"

_BEFORE_CUTOFF_FILTER = "kafka_arrival_ts < TIMESTAMP '2025-03-13 00:49:00'"
_INITIAL_BRONZE_CTES = ", ".join(
    f"bronze_{feed} AS (FROM main.bronze_{feed} WHERE {_BEFORE_CUTOFF_FILTER})"
    for feed in ("market", "news", "social")
)
GOLD_INCREMENTAL_REFRESH = f"""
WITH stored AS (WITH {_INITIAL_BRONZE_CTES}, {GOLD_CTES} FROM gold),
finished AS (WITH {GOLD_CTES} FROM gold),
touched AS (
    SELECT date_trunc('minute', {instant("timestamp")}) AS window_start, {standardize_ticker_sql("unnest(tickers)")} AS ticker
    FROM (
        SELECT kafka_arrival_ts, timestamp, [ticker] AS tickers FROM bronze_market
        UNION ALL SELECT kafka_arrival_ts, timestamp, related_tickers FROM bronze_news
        UNION ALL SELECT kafka_arrival_ts, timestamp, related_tickers FROM bronze_social
    )
    WHERE NOT {_BEFORE_CUTOFF_FILTER}
),
refreshed AS (FROM finished SEMI JOIN touched USING (window_start, ticker))
SELECT *, 'kept' AS origin FROM stored ANTI JOIN touched USING (window_start, ticker)
UNION ALL SELECT *, 'updated' FROM refreshed SEMI JOIN stored USING (window_start, ticker)
UNION ALL SELECT *, 'inserted' FROM refreshed ANTI JOIN stored USING (window_start, ticker)"""

STREAM_GOLD_TEXT_REFRESH = f"""
WITH {SILVER_CTES}
SELECT window_start, ticker, coalesce(tick_count, 0) AS tick_count, coalesce(article_count, 0) AS article_count,
       coalesce(post_count, 0) AS post_count, avg_price, news_sentiment, social_sentiment
FROM (
    SELECT event_window AS window_start, ticker, count(*) AS tick_count, avg(price) AS avg_price FROM ticks GROUP BY ALL
)
FULL JOIN ({NEWS_MINUTES}) USING (window_start, ticker)
FULL JOIN ({SOCIAL_MINUTES}) USING (window_start, ticker)"""
