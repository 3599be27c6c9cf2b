"""DuckDB reference SQL for the queries in ``quality``."""

from tickmood.plans.bronze_sql import JSON_OBJECTS_CTE
from tickmood.plans.silver_sql import (
    NEWS_ROWS_CTE,
    SOCIAL_ROWS_CTE,
    TICKS_CTES,
    instant,
    standardize_ticker_sql,
)
from tickmood.schemas import FEEDS, MARKET_FEED

_DECLARED_FIELD_PREDICATE = " OR ".join(
    f"(topic = '{feed.name}' AND field_name IN {tuple(feed.payload.names)})"
    for feed in FEEDS
)

PAYLOAD_SCHEMA_DRIFT = f"""
WITH {JSON_OBJECTS_CTE},
fields AS (
    SELECT topic, kafka_arrival_ts, doc, unnest(list_distinct(json_keys(doc))) AS field_name
    FROM objects WHERE topic IN ('market', 'news', 'social')
)
SELECT topic, field_name,
       CASE json_type(doc -> field_name)
           WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'decimal' WHEN 'BIGINT' THEN 'integer'
           WHEN 'UBIGINT' THEN 'integer' ELSE lower(json_type(doc -> field_name))
       END AS json_type,
       {_DECLARED_FIELD_PREDICATE} AS declared,
       count(*) AS message_count, min(kafka_arrival_ts) AS first_seen, max(kafka_arrival_ts) AS last_seen
FROM fields GROUP BY ALL"""

_BRONZE_ROWS_UNION = " UNION ALL ".join(
    f"""SELECT '{feed.name}' AS feed, kafka_arrival_ts, {instant("timestamp")} AS timestamp,
               {1 if feed is MARKET_FEED else "coalesce(len(related_tickers), 0)"} AS entries
        FROM {feed.bronze_name}"""
    for feed in FEEDS
)
_SILVER_ROWS_UNION = " UNION ALL ".join(
    f"SELECT '{feed.name}' AS feed, kafka_arrival_ts, ticker, event_window FROM {feed.name}_rows"
    for feed in FEEDS
)

LAYER_RECONCILIATION = f"""
WITH {TICKS_CTES}, {NEWS_ROWS_CTE}, {SOCIAL_ROWS_CTE},
intake AS (
    SELECT feed, kafka_arrival_ts::DATE AS arrival_date, count(*) AS bronze_rows,
           count(*) FILTER (timestamp IS NULL) AS unreadable_rows,
           count(timestamp) FILTER (entries = 0) AS untagged_rows,
           coalesce(sum(entries) FILTER (timestamp IS NOT NULL), 0)::BIGINT AS expanded_rows
    FROM ({_BRONZE_ROWS_UNION}) GROUP BY ALL
),
outcome AS (
    SELECT feed, kafka_arrival_ts::DATE AS arrival_date, count(*) AS kept, count(*) - count(traded) AS outside
    FROM ({_SILVER_ROWS_UNION})
    LEFT JOIN (SELECT DISTINCT ticker, event_window, true AS traded FROM ticks) USING (ticker, event_window)
    GROUP BY ALL
)
SELECT intake.*, expanded_rows - coalesce(kept, 0) AS superseded_rows, coalesce(kept, 0) AS silver_rows,
       coalesce(outside, 0) AS outside_gold_rows
FROM intake LEFT JOIN outcome USING (feed, arrival_date)"""

FEED_GAPS = f"""
WITH {TICKS_CTES},
gaps AS (
    SELECT ticker, lag(event_window) OVER (PARTITION BY ticker ORDER BY event_window) + INTERVAL 1 MINUTE AS gap_start,
           event_window AS gap_end
    FROM (SELECT DISTINCT ticker, event_window FROM ticks) QUALIFY gap_start < gap_end
)
SELECT *, date_diff('minute', gap_start, gap_end) AS missing_minutes,
       (SELECT count(*) FROM (SELECT DISTINCT event_window FROM ticks)
        WHERE event_window >= gap_start AND event_window < gap_end) AS live_minutes
FROM gaps"""

UNCATALOGUED_TICKERS = f"""
WITH known AS (SELECT {standardize_ticker_sql("ticker")} AS name FROM assets),
mentions AS (
    SELECT {standardize_ticker_sql("ticker")} AS ticker, {instant("timestamp")} AS timestamp
    FROM (
        SELECT ticker, timestamp FROM bronze_market
        UNION ALL SELECT unnest(related_tickers), timestamp FROM bronze_news
        UNION ALL SELECT unnest(related_tickers), timestamp FROM bronze_social
    )
),
strays AS (
    SELECT ticker, count(*) AS mentions, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
           {standardize_ticker_sql("trim(ticker, ' ')")} AS tidied
    FROM mentions WHERE timestamp IS NOT NULL AND ticker IS NOT NULL AND ticker NOT IN (FROM known) GROUP BY ticker
)
SELECT * EXCLUDE (tidied), (
    SELECT name FROM known WHERE levenshtein(name, tidied) <= 1 ORDER BY levenshtein(name, tidied), name LIMIT 1
) AS likely_ticker
FROM strays"""

# All lag values in sorted order, used to check the rank error of the approximate quantiles.
ARRIVAL_LAGS = f"""
SELECT feed, date_trunc('hour', kafka_arrival_ts) AS arrival_hour,
       list_sort(list(epoch_us(kafka_arrival_ts) - epoch_us(timestamp))) AS lags
FROM ({_BRONZE_ROWS_UNION}) WHERE timestamp IS NOT NULL GROUP BY ALL"""
