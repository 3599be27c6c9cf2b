"""DuckDB SQL reference implementations of the queries in ``ticks``."""

from tickmood.plans.silver_sql import TICKS_CTES

STREAM_TICK_DEDUP = f"""
WITH {TICKS_CTES} SELECT DISTINCT ticker, timestamp, price, volume FROM tick_versions WHERE ticker IS NOT NULL"""

STREAM_LATEST_QUOTE = f"""
WITH {TICKS_CTES}
SELECT ticker, timestamp, price, volume, max(price) OVER same_day AS day_high, min(price) OVER same_day AS day_low
FROM tick_versions WHERE ticker IS NOT NULL AND price IS NOT NULL
WINDOW same_day AS (PARTITION BY ticker, timestamp::DATE)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY timestamp DESC, arrival_id DESC) = 1"""

STREAM_PRICE_SHOCKS = f"""
WITH {TICKS_CTES},
accepted AS (
    FROM (SELECT DISTINCT * FROM tick_versions WHERE ticker IS NOT NULL AND price > 0 AND timestamp <= kafka_arrival_ts)
    QUALIFY timestamp > coalesce(max(timestamp) OVER (
        PARTITION BY ticker ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), '-infinity')
)
SELECT arrival_id, ticker, timestamp, lag(price) OVER (PARTITION BY ticker ORDER BY arrival_id) AS previous_price,
       price, price / previous_price - 1 AS price_change
FROM accepted QUALIFY abs(price_change) >= 0.01"""

TICK_CHANGE_LOG = f"""
WITH {TICKS_CTES}
SELECT arrival_id, ticker, timestamp,
       CASE WHEN row_number() OVER versions = 1 THEN 'insert' ELSE 'update' END AS change_type,
       lag(price) OVER versions AS old_price, lag(volume) OVER versions AS old_volume, price, volume
FROM (SELECT DISTINCT * FROM tick_versions WHERE ticker IS NOT NULL)
WINDOW versions AS (PARTITION BY ticker, timestamp ORDER BY arrival_id)
QUALIFY change_type = 'insert' OR price IS DISTINCT FROM old_price OR volume IS DISTINCT FROM old_volume"""
