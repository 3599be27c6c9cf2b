"""DuckDB reference SQL for the queries in ``maintenance``."""

from tickmood.plans.silver_sql import NEWS_ROWS_CTE, SOCIAL_ROWS_CTE, TICKS_CTES

GOLD_RETENTION = """
FROM gold_history WHERE window_start >= (SELECT max(window_start) FROM gold_history) - INTERVAL 7 DAYS"""

# The maintenance report without the file counts, which cannot be derived in SQL.
MAINTAINED_ROWS = f"""
WITH {TICKS_CTES}, {NEWS_ROWS_CTE}, {SOCIAL_ROWS_CTE},
stored AS (
    SELECT *, (SELECT max(timestamp) FROM market_rows) - to_days(kept_days) AS cutoff
    FROM (
        SELECT 'market' AS table_name, timestamp, 1 AS kept_days FROM market_rows
        UNION ALL SELECT 'news', timestamp, 1 FROM news_rows
        UNION ALL SELECT 'social', timestamp, 1 FROM social_rows
        UNION ALL SELECT 'gold', window_start, 7 FROM gold_history
    )
)
SELECT table_name, cutoff, count(*) AS rows_before, count(*) FILTER (timestamp < cutoff) AS rows_deleted,
       count(*) FILTER (timestamp >= cutoff) AS rows_after,
       min(timestamp) FILTER (timestamp >= cutoff) AS oldest_kept, 'ok' AS status
FROM stored GROUP BY table_name, cutoff"""
