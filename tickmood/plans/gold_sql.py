"""DuckDB reference SQL for the queries in ``gold``."""

from tickmood.plans.silver_sql import (
    ARTICLES_CTES,
    POSTS_CTES,
    SILVER_CTES,
    TICKS_CTES,
    WEIGHTED_SCORE_EXPR,
)

_LOOKBACK_PREDICATE = (
    "timestamp >= (SELECT max(timestamp) FROM market_rows) - INTERVAL 24 HOURS"
)

SOCIAL_MINUTES = f"""
SELECT event_window AS window_start, ticker, count(*) AS post_count, sum(impact_score) AS total_impact,
       {WEIGHTED_SCORE_EXPR} AS social_sentiment
FROM posts GROUP BY ALL"""

NEWS_MINUTES = """
SELECT event_window AS window_start, ticker, count(*) AS article_count, avg(sentiment_score) AS news_sentiment
FROM articles GROUP BY ALL"""

GOLD_CTES = f"""{SILVER_CTES},
gold AS (
    SELECT window_start, ticker, avg_price,
           CASE WHEN volume > 0 THEN traded / volume ELSE avg_price END AS vwap,
           volume / nullif(usual, 0) AS rvol,
           coalesce(deviation, 0) AS volatility,
           coalesce(social.social_sentiment, 0) AS social_sentiment,
           coalesce(news.news_sentiment, 0) AS news_sentiment,
           social.social_sentiment - news.news_sentiment AS sentiment_gap,
           (coalesce(social.social_sentiment, 0) + coalesce(news.news_sentiment, 0)) / 2 AS combined_sentiment
    FROM (
        SELECT event_window AS window_start, ticker, avg(price) AS avg_price, sum(price * volume) AS traded,
               sum(volume) AS volume, stddev_samp(price) AS deviation
        FROM ticks GROUP BY ALL
    )
    LEFT JOIN (SELECT ticker, avg(volume) AS usual FROM ticks WHERE {_LOOKBACK_PREDICATE} GROUP BY ALL) USING (ticker)
    LEFT JOIN ({SOCIAL_MINUTES}) social USING (window_start, ticker)
    LEFT JOIN ({NEWS_MINUTES}) news USING (window_start, ticker)
)"""

GOLD_BACKFILL = f"WITH {GOLD_CTES} FROM gold"

VOLUME_BASELINE_24H = f"""
WITH {TICKS_CTES}
SELECT ticker, count(*) AS tick_count, avg(volume) AS historical_avg_volume,
       sum(volume) / count(DISTINCT event_window) FILTER (volume IS NOT NULL) AS avg_minute_volume
FROM ticks WHERE {_LOOKBACK_PREDICATE} GROUP BY ticker"""

SOCIAL_SENTIMENT_BY_MINUTE = f"WITH {POSTS_CTES} {SOCIAL_MINUTES}"

NEWS_SENTIMENT_BY_MINUTE = f"WITH {ARTICLES_CTES} {NEWS_MINUTES}"

GOLD_HISTORY_MERGE = f"""
WITH {GOLD_CTES}
SELECT *, 'kept' AS origin FROM gold_history ANTI JOIN gold USING (window_start, ticker)
UNION ALL SELECT *, 'updated' FROM gold SEMI JOIN gold_history USING (window_start, ticker)
UNION ALL SELECT *, 'inserted' FROM gold ANTI JOIN gold_history USING (window_start, ticker)"""

_RANGE_PREDICATE = "window_start >= TIMESTAMP '2025-03-10 23:50:00' AND window_start < TIMESTAMP '2025-03-12'"
GOLD_RANGE_RECOMPUTE = f"WITH {GOLD_CTES} FROM gold_history WHERE NOT ({_RANGE_PREDICATE}) UNION ALL FROM gold WHERE {_RANGE_PREDICATE}"
