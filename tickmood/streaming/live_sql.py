"""DuckDB SQL reference implementations of the queries in ``live``."""

from tickmood.plans.gold_sql import GOLD_CTES

LIVE_LAKE_UPKEEP = f"""
WITH {GOLD_CTES},
latest AS (SELECT coalesce(max(timestamp), '-infinity') FROM market_rows),
silver AS (
    SELECT timestamp, ticker FROM market_rows
    UNION ALL SELECT timestamp, ticker FROM news_rows
    UNION ALL SELECT timestamp, ticker FROM social_rows
)
SELECT * REPLACE (coalesce(silver_rows, 0) AS silver_rows)
FROM (FROM gold UNION ALL FROM gold_history ANTI JOIN gold USING (window_start, ticker))
LEFT JOIN (
    SELECT date_trunc('minute', timestamp) AS window_start, ticker, count(*) AS silver_rows
    FROM silver WHERE timestamp >= (FROM latest) - INTERVAL 1 DAY GROUP BY ALL
) USING (window_start, ticker)
WHERE window_start >= (FROM latest) - INTERVAL 7 DAYS"""
