"""DuckDB SQL reference implementations of the queries in ``silver``."""

from tickmood.plans.silver_sql import (
    ARTICLES_CTES,
    IMPACT_EXPR,
    POSTS_CTES,
    SILVER_CTES,
    TICKS_CTES,
)
from tickmood.schemas import MARKET_FEED, NEWS_FEED, SOCIAL_FEED

SILVER_MARKET_UPSERT = (
    f"WITH {TICKS_CTES} SELECT {', '.join(MARKET_FEED.silver.names)} FROM market_rows"
)

SILVER_NEWS_UPSERT = (
    f"WITH {ARTICLES_CTES} SELECT {', '.join(NEWS_FEED.silver.names)} FROM news_scored"
)

SILVER_SOCIAL_UPSERT = f"""
WITH {POSTS_CTES} SELECT {", ".join(SOCIAL_FEED.silver.names)} FROM (SELECT *, {IMPACT_EXPR} AS impact_score FROM social_scored)"""

SILVER_REFINE_ALL = f"""
WITH {SILVER_CTES}
SELECT table_name, timestamp::DATE AS event_date, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count,
       min(timestamp) AS first_event, max(timestamp) AS last_event, avg(sentiment_score) AS mean_sentiment
FROM (
    SELECT 'market' AS table_name, timestamp, ticker, NULL AS sentiment_score FROM market_rows
    UNION ALL SELECT 'news', timestamp, ticker, sentiment_score FROM news_scored
    UNION ALL SELECT 'social', timestamp, ticker, sentiment_score FROM social_scored
)
GROUP BY ALL"""
