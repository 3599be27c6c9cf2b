"""DuckDB SQL reference implementations of the queries in ``comovement``."""

from tickmood.plans.serving_sql import GRID_CTES

SENTIMENT_CORRELATION_MATRIX = f"""
WITH {GRID_CTES}
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM grid a JOIN grid b USING (window_start) GROUP BY ALL"""

SENTIMENT_CLUSTERS = f"""
WITH RECURSIVE links AS (FROM ({SENTIMENT_CORRELATION_MATRIX}) WHERE correlation >= 0.5 AND ticker_a <> ticker_b),
reach AS (
    SELECT DISTINCT ticker, ticker AS other FROM gold_history WHERE ticker IS NOT NULL
    UNION SELECT ticker, ticker_b FROM reach JOIN links ON ticker_a = other
)
SELECT ticker, min(other) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE ticker_a = ticker) AS link_count
FROM reach GROUP BY ticker"""
