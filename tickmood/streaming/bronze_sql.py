"""DuckDB SQL reference implementations of the queries in ``bronze``."""

from tickmood.plans.bronze_sql import BRONZE_CTES
from tickmood.plans.silver_sql import instant
from tickmood.schemas import FEEDS, MARKET_FEED, Feed

BRONZE_MARKET_INGEST = f"WITH {BRONZE_CTES} FROM bronze_market"
BRONZE_NEWS_INGEST = f"WITH {BRONZE_CTES} FROM bronze_news"
BRONZE_SOCIAL_INGEST = f"WITH {BRONZE_CTES} FROM bronze_social"


def _build_summary_sql(feed: Feed) -> str:
    is_payload_null = " AND ".join(f"{name} IS NULL" for name in feed.payload.names)
    return f"""
    SELECT '{feed.name}' AS table_name, ingestion_date, count(*) AS row_count, count(*) FILTER ({is_payload_null}) AS blank_rows,
           min(kafka_arrival_ts) AS first_arrival, max(kafka_arrival_ts) AS last_arrival
    FROM {feed.bronze_name} GROUP BY ingestion_date"""


BRONZE_INGEST_ALL = (
    f"WITH {BRONZE_CTES} {' UNION ALL '.join(map(_build_summary_sql, FEEDS))}"
)


def _build_validation_sql(feed: Feed) -> str:
    has_type_mismatch = " OR ".join(
        f"(json_type(doc, '$.{name}') <> 'NULL' AND {name} IS NULL)"
        for name in feed.payload.names
    )
    tickers = "[ticker]" if feed is MARKET_FEED else "related_tickers"
    return f"""
    SELECT arrival_id, CASE WHEN {has_type_mismatch} THEN 'wrong_type'
                            WHEN {instant("timestamp")} IS NULL THEN 'bad_timestamp'
                            WHEN coalesce(list_count({tickers}), 0) = 0 THEN 'no_ticker' END AS fault
    FROM {feed.bronze_name} JOIN objects USING (arrival_id)"""


MESSAGE_QUARANTINE = f"""
WITH {BRONZE_CTES}
SELECT arrival_id, topic,
       CASE WHEN topic NOT IN ('market', 'news', 'social') THEN 'unknown_topic'
            WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'malformed' ELSE fault END AS reason,
       value, kafka_arrival_ts
FROM objects LEFT JOIN ({" UNION ALL ".join(map(_build_validation_sql, FEEDS))}) USING (arrival_id)
WHERE reason IS NOT NULL"""
