"""DuckDB SQL reference implementations of the queries in ``trading``."""

from tickmood.plans.silver_sql import TICKS_CTES

_PRICED_TICKS_CTE = "priced AS (SELECT * REPLACE (coalesce(volume, 0) AS volume) FROM ticks WHERE price IS NOT NULL)"

TRAILING_RVOL = f"""
WITH {TICKS_CTES},
minutes AS (
    SELECT event_window AS window_start, ticker, sum(volume)::BIGINT AS minute_volume, count(*) AS tick_count
    FROM ticks WHERE volume IS NOT NULL GROUP BY ALL
)
SELECT window_start, ticker, minute_volume,
       minute_volume / nullif(sum(minute_volume) OVER past / sum(tick_count) OVER past, 0) AS rvol,
       minute_volume / nullif(avg(minute_volume) OVER past, 0) AS rvol_per_minute
FROM minutes WINDOW past AS (PARTITION BY ticker ORDER BY window_start RANGE INTERVAL 1439 MINUTES PRECEDING)"""

PRICE_CANDLES = f"""
WITH {TICKS_CTES}, {_PRICED_TICKS_CTE}
SELECT width_minutes, time_bucket(to_minutes(width_minutes), timestamp) AS window_start, ticker,
       arg_min(price, timestamp) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, timestamp) AS close_price, count(*) AS tick_count, sum(volume)::BIGINT AS volume,
       CASE WHEN sum(volume) > 0 THEN sum(price * volume) / sum(volume) ELSE avg(price) END AS vwap
FROM (SELECT *, unnest([1, 5, 60, 1440]) AS width_minutes FROM priced) GROUP BY 1, 2, 3"""

RUNNING_DAILY_VWAP = f"""
WITH {TICKS_CTES}, {_PRICED_TICKS_CTE}
SELECT ticker, timestamp, price, (sum(volume) OVER so_far)::BIGINT AS day_volume,
       CASE WHEN day_volume > 0 THEN sum(price * volume) OVER so_far / day_volume
            ELSE avg(price) OVER so_far END AS day_vwap
FROM priced WINDOW so_far AS (PARTITION BY ticker, timestamp::DATE ORDER BY timestamp)"""

# All tick volumes per ticker, sorted, for checking the rank error of the approximate quantiles.
TICK_VOLUMES = f"""
WITH {TICKS_CTES} SELECT ticker, list_sort(list(volume)) AS volumes FROM ticks WHERE volume IS NOT NULL GROUP BY 1"""

MISQUOTED_TICKS = f"""
WITH {TICKS_CTES}
SELECT *, price / median_price AS price_ratio
FROM (
    SELECT ticker, timestamp, price, median(price) FILTER (price > 0) OVER quarter AS median_price
    FROM ticks WHERE NOT isnan(price)
    WINDOW quarter AS (PARTITION BY ticker, time_bucket(INTERVAL 15 MINUTES, timestamp))
)
WHERE price_ratio > 3 OR price_ratio * 3 < 1"""
