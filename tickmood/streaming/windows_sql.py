"""DuckDB SQL reference implementations of the queries in ``windows``."""

from tickmood.plans.silver_sql import TICKS_CTES

STREAM_MARKET_WINDOWS = f"""
WITH {TICKS_CTES}
SELECT event_window AS window_start, ticker, count(*) AS tick_count, avg(price) AS avg_price,
       CASE WHEN sum(volume) > 0 THEN sum(price * volume) / sum(volume) ELSE avg(price) END AS vwap,
       sum(volume)::BIGINT AS sum_volume, coalesce(stddev_samp(price), 0) AS volatility
FROM (SELECT DISTINCT * FROM tick_versions) WHERE ticker IS NOT NULL GROUP BY ALL"""

# Assumes all ticks arrive in a single micro-batch, so the watermark drops none as late.
STREAM_WATERMARK_WINDOWS = f"""
WITH {TICKS_CTES}, plausible AS (FROM tick_versions WHERE ticker IS NOT NULL AND timestamp <= kafka_arrival_ts)
SELECT event_window AS window_start, ticker, count(*) AS tick_count, max(price) AS high_price, min(price) AS low_price
FROM plausible WHERE event_window + INTERVAL 6 MINUTES <= (SELECT max(timestamp) FROM plausible) GROUP BY ALL"""

STREAM_LATE_TICK_WINDOWS = f"""
WITH {TICKS_CTES}
SELECT event_window AS window_start, ticker,
       count(*) FILTER (NOT late) AS on_time_count, count(*) FILTER (late) AS late_count,
       avg(price) FILTER (NOT late) AS avg_price, (sum(volume) FILTER (NOT late))::BIGINT AS sum_volume
FROM (
    SELECT DISTINCT *, kafka_arrival_ts > event_window + INTERVAL 6 MINUTES AS late
    FROM tick_versions WHERE ticker IS NOT NULL
)
GROUP BY ALL"""
