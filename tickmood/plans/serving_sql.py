"""DuckDB SQL reference implementations of the queries in ``serving``."""

from tickmood.plans.silver_sql import standardize_ticker_sql
from tickmood.schemas import GOLD_METRICS

MINUTES_CTE = "minutes AS (FROM gold_history WHERE ticker IS NOT NULL)"

GRID_CTES = f"""{MINUTES_CTE},
grid AS (
    SELECT window_start, ticker, coalesce(combined_sentiment, 0) AS value
    FROM (SELECT window_start, unnest((SELECT list(DISTINCT ticker) FROM minutes)) AS ticker FROM minutes GROUP BY 1)
    LEFT JOIN minutes USING (window_start, ticker)
)"""

DASHBOARD_HISTORY_LOAD = """
SELECT row_number() OVER (ORDER BY window_start, ticker NULLS LAST) AS row_no, * FROM gold_history"""

_LAST_NON_NULL_EXPRS = [
    f"arg_max({name}, window_start) FILTER ({name} IS NOT NULL) AS {name}"
    for name in GOLD_METRICS
]
LATEST_PER_TICKER = f"""
WITH {MINUTES_CTE} SELECT ticker, max(window_start) AS window_start, {", ".join(_LAST_NON_NULL_EXPRS)} FROM minutes GROUP BY 1"""

TOP_SENTIMENT_TICKERS = f"""
SELECT row_number() OVER (ORDER BY combined_sentiment DESC, ticker)::INTEGER AS place,
       ticker, avg_price, combined_sentiment
FROM ({LATEST_PER_TICKER}) QUALIFY place <= 5"""

RISK_SENTIMENT_POINTS = (
    f"SELECT ticker, combined_sentiment, volatility, rvol FROM ({LATEST_PER_TICKER})"
)

ASSET_OVERVIEW = f"SELECT ticker, avg_price, vwap, combined_sentiment, rvol, volatility FROM ({LATEST_PER_TICKER})"

TICKER_LIST = f"SELECT ticker, row_number() OVER (ORDER BY ticker)::INTEGER AS place FROM ({LATEST_PER_TICKER})"

TICKER_HEADLINE = f"""
SELECT ticker, avg_price, vwap, rvol, combined_sentiment FROM ({LATEST_PER_TICKER}) WHERE ticker = 'ZYVQ'"""

TICKER_SERIES = """
SELECT window_start, avg_price, vwap, social_sentiment, news_sentiment
FROM gold_history WHERE ticker = 'ZYVQ' ORDER BY window_start"""

SENTIMENT_PIVOT = f"WITH {GRID_CTES} SELECT window_start, list(value ORDER BY ticker) AS sentiments FROM grid GROUP BY 1"

SECTOR_SENTIMENT_ROLLUP = f"""
WITH {MINUTES_CTE},
labelled AS (
    SELECT minutes.*, window_start::DATE AS event_date, coalesce(sector, 'Unknown') AS sector
    FROM minutes
    LEFT JOIN (SELECT {standardize_ticker_sql("ticker")} AS ticker, min(sector) AS sector FROM assets GROUP BY 1) USING (ticker)
)
SELECT ['day_sector', 'day', 'sector', 'all'][grouping(event_date, sector) + 1] AS rollup_level, event_date, sector,
       count(*) AS minute_rows, count(DISTINCT ticker) AS ticker_count,
       avg(combined_sentiment) AS mean_sentiment, avg(sentiment_gap) AS mean_gap, avg(rvol) AS mean_rvol
FROM labelled GROUP BY CUBE (event_date, sector)"""
