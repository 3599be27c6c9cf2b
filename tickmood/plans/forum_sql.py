"""DuckDB reference SQL for the queries in ``forum``, with exact results for the approximate ones."""

from tickmood.plans.silver_sql import (
    IMPACT_EXPR,
    POSTS_CTES,
    SOCIAL_ROWS_CTE,
    TICKS_CTES,
    WEIGHTED_SCORE_EXPR,
    clean_text_sql,
    instant,
    tokens,
)

_NAMED_POSTS_CTES = f"{SOCIAL_ROWS_CTE}, named AS (FROM social_rows WHERE ticker IS NOT NULL AND author <> '[gone]')"

AUTHOR_TRACK_RECORD = f"""
WITH {TICKS_CTES}, {POSTS_CTES},
closes AS (SELECT ticker, event_window, arg_max(price, timestamp) AS price FROM ticks WHERE price > 0 GROUP BY ALL)
SELECT author, count(*) AS call_count,
       count(*) FILTER (sentiment_score * (later.price - now.price) > 0) AS hit_count,
       hit_count / call_count AS hit_rate, avg(sign(sentiment_score) * (later.price / now.price - 1)) AS mean_gain
FROM posts JOIN closes now USING (ticker, event_window)
JOIN closes later ON later.ticker = now.ticker AND later.event_window = now.event_window + INTERVAL 5 MINUTES
WHERE sentiment_score <> 0 AND author <> '[gone]' GROUP BY author"""

TOP_AUTHORS_PER_TICKER = f"""
WITH {POSTS_CTES},
authors AS (
    SELECT ticker, author, count(*) AS post_count, sum(impact_score) AS total_impact,
           total_impact / sum(total_impact) OVER (PARTITION BY ticker) AS impact_share, {WEIGHTED_SCORE_EXPR} AS sentiment
    FROM posts GROUP BY ticker, author
)
SELECT ticker, author,
       row_number() OVER (PARTITION BY ticker ORDER BY round(total_impact, 2) DESC, author)::INTEGER AS place,
       post_count, total_impact, impact_share, sentiment
FROM authors WHERE author <> '[gone]' QUALIFY place <= 10"""

SENTIMENT_DRIVER_WORDS = f"""
WITH {POSTS_CTES},
totals AS (
    SELECT ticker, token, count(*) AS occurrences, count(DISTINCT post) AS post_count,
           count(*) * valence AS total_valence
    FROM (SELECT row_number() OVER () AS post, ticker, unnest({tokens("clean_body")}) AS token FROM posts)
    JOIN sentiment_lexicon USING (token) WHERE valence <> 0 GROUP BY ticker, token, valence
)
SELECT ticker, token, row_number() OVER (PARTITION BY ticker ORDER BY abs(total_valence) DESC, token)::INTEGER AS place,
       occurrences, post_count, total_valence
FROM totals QUALIFY place <= 10"""

COPY_POSTING_RINGS = f"""
WITH RECURSIVE {_NAMED_POSTS_CTES},
links AS (
    SELECT DISTINCT a.author, b.author AS other FROM named a JOIN named b USING (ticker, event_window, clean_body)
    WHERE a.author <> b.author AND length(clean_body) >= 40
),
reach AS (FROM links UNION SELECT reach.author, links.other FROM reach JOIN links ON links.author = reach.other)
SELECT author, min(other) AS ring_id, count(*) AS ring_size FROM reach GROUP BY author"""

AUTHOR_TICKER_EDGES = f"WITH {_NAMED_POSTS_CTES} SELECT author, ticker, sum({IMPACT_EXPR}) AS weight FROM named GROUP BY ALL"

DISTINCT_AUTHORS = f"""
WITH {_NAMED_POSTS_CTES}
SELECT ticker, date AS event_date, count(DISTINCT author) AS authors FROM named GROUP BY ticker, ROLLUP (date)"""

HASHTAG_COUNTS = f"""
SELECT event_date, hashtag, count(*) AS uses, (sum(count(*)) OVER (PARTITION BY event_date))::BIGINT AS day_total
FROM (
    SELECT {instant("timestamp")}::DATE AS event_date,
           unnest(regexp_extract_all({clean_text_sql("body")}, '#[a-z0-9]+')) AS hashtag
    FROM bronze_social
)
WHERE event_date IS NOT NULL GROUP BY event_date, hashtag"""
