"""DuckDB reference SQL for the queries in ``publishing``."""

from tickmood.plans.gold_sql import GOLD_HISTORY_MERGE

GOLD_SQL_PUBLISH = f"""
WITH merged AS (SELECT * EXCLUDE (origin) FROM ({GOLD_HISTORY_MERGE}))
SELECT stage, ticker, count(*) AS row_count, min(window_start) AS first_minute, max(window_start) AS last_minute,
       avg(avg_price) AS mean_price, avg(combined_sentiment) AS mean_sentiment
FROM (
    SELECT 'published' AS stage, * FROM gold_history
    UNION ALL SELECT 'refreshed', * FROM merged
    UNION ALL SELECT 'trimmed', * FROM merged QUALIFY window_start >= max(window_start) OVER () - INTERVAL 7 DAYS
)
GROUP BY ALL"""
