"""DuckDB SQL reference implementations of the queries in ``signals``."""

from tickmood.plans.serving_sql import MINUTES_CTE

_RETURNS_CTES = f"""{MINUTES_CTE},
returns AS (
    SELECT now.window_start, now.ticker, now.combined_sentiment, ln(now.avg_price / before.avg_price) AS move
    FROM minutes now
    JOIN minutes before ON before.ticker = now.ticker AND before.window_start = now.window_start - INTERVAL 1 MINUTE
    WHERE now.avg_price > 0 AND before.avg_price > 0
)"""


def _correlation_sql(column: str, min_pairs: int) -> str:
    has_variance = f"count(DISTINCT {column}) FILTER (move IS NOT NULL) > 1 AND count(DISTINCT move) > 1"
    return f"CASE WHEN count(move) >= {min_pairs} AND {has_variance} THEN corr({column}, move) END"


SENTIMENT_LEAD_LAG = f"""
WITH {_RETURNS_CTES},
lagged AS (
    SELECT *, unnest(range(-5, 6))::INTEGER AS lag_minutes
    FROM (
        SELECT window_start, ticker, unnest(['social', 'news']) AS channel,
               unnest([social_sentiment, news_sentiment]) AS sentiment
        FROM minutes
    )
)
SELECT lagged.ticker, channel, lag_minutes, count(move) AS pair_count, {_correlation_sql("sentiment", 3)} AS correlation
FROM lagged
LEFT JOIN returns ON returns.ticker = lagged.ticker
    AND returns.window_start = lagged.window_start + to_minutes(lag_minutes)
GROUP BY ALL"""

ROLLING_SENTIMENT_CORRELATION = f"""
WITH {_RETURNS_CTES}
SELECT minutes.window_start, minutes.ticker, count(move) AS pair_count, stddev_samp(move) AS return_volatility,
       {_correlation_sql("returns.combined_sentiment", 5)} AS correlation
FROM minutes LEFT JOIN returns ON returns.ticker = minutes.ticker
    AND returns.window_start BETWEEN minutes.window_start - INTERVAL 29 MINUTES AND minutes.window_start
GROUP BY ALL"""

SENTIMENT_GAP_EPISODES = f"""
WITH {MINUTES_CTE},
runs AS (
    SELECT *, CASE WHEN sentiment_gap > 0 THEN 'social_higher' ELSE 'news_higher' END AS direction,
           window_start - to_minutes(row_number() OVER (PARTITION BY ticker, direction ORDER BY window_start)) AS run
    FROM minutes WHERE abs(sentiment_gap) >= 0.5
)
SELECT ticker, min(window_start) AS first_minute, max(window_start) AS last_minute, direction,
       count(*) AS minute_count, arg_max(sentiment_gap, abs(sentiment_gap)) AS peak_gap
FROM runs GROUP BY ticker, direction, run HAVING count(*) >= 2"""

VOLUME_SPIKE_CONTEXT = f"""
WITH {MINUTES_CTE}
SELECT window_start, ticker, rvol, median(rvol) OVER (PARTITION BY ticker) AS median_rvol,
       count(*) OVER before AS prior_minutes, avg(social_sentiment) OVER before AS prior_social,
       avg(news_sentiment) OVER before AS prior_news
FROM minutes
WINDOW before AS (
    PARTITION BY ticker ORDER BY window_start RANGE BETWEEN INTERVAL 5 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING
)
QUALIFY median_rvol > 0 AND rvol >= 5 * median_rvol"""

SMOOTHED_SENTIMENT = f"""
WITH RECURSIVE {MINUTES_CTE},
steps AS (
    SELECT *, row_number() OVER series AS step,
           pow(0.5, date_diff('minute', lag(window_start) OVER series, window_start) / 10) AS kept
    FROM minutes WINDOW series AS (PARTITION BY ticker ORDER BY window_start)
),
walk AS (
    SELECT window_start, ticker, combined_sentiment AS smoothed, step FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.window_start, steps.ticker, kept * smoothed + (1 - kept) * combined_sentiment, steps.step
    FROM walk JOIN steps ON steps.ticker = walk.ticker AND steps.step = walk.step + 1
)
SELECT window_start, ticker, smoothed FROM walk"""

SENTIMENT_RETURN_REGRESSION = f"""
WITH {_RETURNS_CTES},
examples AS (
    SELECT minutes.ticker, social_sentiment AS s, news_sentiment AS n, move AS y
    FROM minutes
    JOIN returns ON returns.ticker = minutes.ticker AND returns.window_start = minutes.window_start + INTERVAL 1 MINUTE
),
residuals AS (
    SELECT *, s - n * regr_slope(s, n) OVER own AS s_alone, n - s * regr_slope(n, s) OVER own AS n_alone
    FROM examples WINDOW own AS (PARTITION BY ticker)
),
fits AS (
    SELECT ticker, count(*) AS example_count,
           count(DISTINCT s) > 1 AND count(DISTINCT n) > 1 AND abs(corr(s, n)) <= 0.999 AS solvable,
           CASE WHEN solvable THEN regr_slope(y, s_alone) END AS social_beta,
           CASE WHEN solvable THEN regr_slope(y, n_alone) END AS news_beta,
           avg(y) - social_beta * avg(s) - news_beta * avg(n) AS intercept,
           CASE WHEN solvable AND count(DISTINCT y) > 1 THEN corr(y, s) ** 2 + corr(y, n_alone) ** 2 END AS r_squared
    FROM residuals GROUP BY ticker HAVING count(*) >= 10
)
SELECT ticker, example_count, intercept, social_beta, news_beta, r_squared FROM fits"""

SENTIMENT_BACKTEST = f"""
WITH {_RETURNS_CTES},
offers AS (
    SELECT minutes.window_start::DATE AS event_date, move,
           unnest(['social_sentiment', 'news_sentiment', 'combined_sentiment']) AS signal,
           unnest([social_sentiment, news_sentiment, minutes.combined_sentiment]) AS sentiment
    FROM minutes
    JOIN returns ON returns.ticker = minutes.ticker AND returns.window_start = minutes.window_start + INTERVAL 1 MINUTE
)
SELECT event_date, signal, threshold, count(*) AS bet_count, avg((gain > 0)::INTEGER) AS hit_rate,
       avg(gain) AS mean_gain, stddev_samp(gain) AS gain_deviation
FROM (SELECT *, if(sentiment > 0, move, -move) AS gain, unnest([0.05, 0.25, 0.5]::DOUBLE[]) AS threshold FROM offers)
WHERE abs(sentiment) >= threshold GROUP BY ALL"""
