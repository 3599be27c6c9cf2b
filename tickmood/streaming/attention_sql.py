"""DuckDB SQL reference implementations of the queries in ``attention``."""

from tickmood.plans.silver_sql import (
    NEWS_ROWS_CTE,
    POSTS_CTES,
    SOCIAL_ROWS_CTE,
    TICKS_CTES,
    WEIGHTED_SCORE_EXPR,
)

STREAM_SLIDING_SENTIMENT = f"""
WITH {POSTS_CTES}
SELECT time_bucket(INTERVAL 5 MINUTES, timestamp) - to_minutes(back) AS window_start, ticker, count(*) AS post_count,
       count(*) FILTER (sentiment_score > 0) AS bullish_count, count(*) FILTER (sentiment_score < 0) AS bearish_count,
       {WEIGHTED_SCORE_EXPR} AS social_sentiment
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM posts) GROUP BY ALL"""

STREAM_BUZZ_SESSIONS = f"""
WITH {SOCIAL_ROWS_CTE},
marked AS (
    SELECT ticker, timestamp, author,
           timestamp > lag(timestamp) OVER (PARTITION BY ticker ORDER BY timestamp) + INTERVAL 2 MINUTES AS opens
    FROM social_rows WHERE ticker IS NOT NULL AND author IS NOT NULL
)
SELECT ticker, min(timestamp) AS first_post, max(timestamp) AS last_post, count(*) AS post_count,
       count(DISTINCT author) AS author_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ticker ORDER BY timestamp) AS burst FROM marked)
GROUP BY ticker, burst"""

STREAM_NEWS_TICK_JOIN = f"""
WITH {TICKS_CTES}, {NEWS_ROWS_CTE}
SELECT a.ticker, a.timestamp, url, count(t.timestamp) AS tick_count, sum(volume)::BIGINT AS sum_volume,
       min(price) AS low_price, max(price) AS high_price
FROM news_rows a LEFT JOIN ticks t
    ON t.ticker = a.ticker AND t.timestamp >= a.timestamp AND t.timestamp < a.timestamp + INTERVAL 60 SECONDS
WHERE a.ticker IS NOT NULL AND url IS NOT NULL GROUP BY ALL"""
