"""DuckDB reference SQL for the queries in ``news``."""

from tickmood.plans.silver_sql import (
    ARTICLES_CTES,
    NEWS_ROWS_CTE,
    SOCIAL_ROWS_CTE,
    TICKS_CTES,
)

NEWS_PRICE_IMPACT = f"""
WITH {TICKS_CTES}, {ARTICLES_CTES}
SELECT a.ticker, a.timestamp, url, sentiment_score,
       arg_max(price, t.timestamp) FILTER (t.timestamp <= a.timestamp) AS price_before,
       arg_max(price, t.timestamp) FILTER (t.timestamp > a.timestamp) AS price_after,
       price_after / price_before - 1 AS price_change
FROM articles a LEFT JOIN (FROM ticks WHERE price > 0) t ON t.ticker = a.ticker
    AND t.timestamp BETWEEN a.timestamp - INTERVAL 5 MINUTES AND a.timestamp + INTERVAL 5 MINUTES
WHERE url IS NOT NULL GROUP BY 1, 2, 3, 4"""

NEWS_SOURCE_BIAS = f"""
WITH {ARTICLES_CTES},
sourced AS (SELECT *, date_trunc('hour', timestamp) AS clock_hour FROM articles WHERE source IS NOT NULL),
compared AS (
    SELECT source, sentiment_score, (
        SELECT avg(peer.sentiment_score) FROM sourced peer
        WHERE peer.ticker = own.ticker AND peer.clock_hour = own.clock_hour AND peer.source <> own.source
    ) AS peer_mean
    FROM sourced own
)
SELECT source, count(*) AS row_count, avg(sentiment_score) AS mean_sentiment, count(peer_mean) AS compared_count,
       avg(sentiment_score - peer_mean) AS bias
FROM compared GROUP BY source"""

TICKER_CO_MENTIONS = f"""
WITH {NEWS_ROWS_CTE}, {SOCIAL_ROWS_CTE},
mentions AS (
    SELECT *, count(*) OVER (PARTITION BY ticker) AS texts
    FROM (
        SELECT 'article' AS kind, timestamp, url AS origin, ticker FROM news_rows
        UNION SELECT 'post', timestamp, author, ticker FROM social_rows
    )
    WHERE origin IS NOT NULL AND ticker IS NOT NULL
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) FILTER (kind = 'article') AS article_count,
       count(*) FILTER (kind = 'post') AS post_count, count(*) / (max(a.texts + b.texts) - count(*)) AS overlap
FROM mentions a JOIN mentions b USING (kind, timestamp, origin) WHERE a.ticker < b.ticker GROUP BY ALL"""
