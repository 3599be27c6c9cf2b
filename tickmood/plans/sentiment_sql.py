"""DuckDB reference SQL for the queries in ``sentiment``."""

from tickmood.plans.feeds_sql import POST_ARCHIVE_FEED
from tickmood.plans.silver_sql import (
    POSTS_CTES,
    WEIGHTED_SCORE_EXPR,
    clean_text_sql,
    tokens,
)

TEXT_CLEANING = f"""
SELECT record_id, {clean_text_sql("title")} AS clean_title, {clean_text_sql("selftext")} AS clean_body FROM post_archive"""

_WORDS_CTES = f"""
texts AS ({TEXT_CLEANING}),
words AS (
    FROM (
        SELECT record_id, unnest(listed) AS token, generate_subscripts(listed, 1) AS place
        FROM (SELECT record_id, {tokens("clean_body")} AS listed FROM texts)
    ) LEFT JOIN sentiment_lexicon USING (token)
)"""

LEXICON_SENTIMENT = f"""
WITH {_WORDS_CTES}
SELECT record_id, count(token)::INTEGER AS token_count, count(valence)::INTEGER AS matched_count,
       coalesce(sum(valence) / sqrt(sum(valence) ** 2 + 15), 0)::FLOAT AS sentiment_score
FROM texts LEFT JOIN words USING (record_id) GROUP BY ALL"""

RULE_SENTIMENT = f"""
WITH {_WORDS_CTES},
valued AS (
    SELECT record_id, place, min(place) FILTER (token = 'but') OVER (PARTITION BY record_id) AS but,
           (valence + sign(valence) * (
               coalesce(lag(boost, 1) OVER text, 0)
               + 0.95 * coalesce(lag(boost, 2) OVER text, 0)
               + 0.9 * coalesce(lag(boost, 3) OVER text, 0)
           )) * pow(-0.74, count(*) FILTER (negates) OVER (text ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)) AS value
    FROM words WINDOW text AS (PARTITION BY record_id ORDER BY place)
),
sums AS (
    SELECT record_id, sum(value * CASE WHEN place < but THEN 0.5 WHEN place > but THEN 1.5 ELSE 1 END) AS total
    FROM valued GROUP BY ALL
),
stressed AS (
    SELECT record_id, len(regexp_extract_all(clean_body, '[?]')) AS questions,
           0.292 * least(len(regexp_extract_all(clean_body, '!')), 4)
               + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END AS emphasis,
           CASE WHEN abs(total) > 1e-9 THEN total + sign(total) * emphasis ELSE 0 END AS s
    FROM texts LEFT JOIN sums USING (record_id)
)
SELECT record_id, (s / sqrt(s * s + 15))::FLOAT AS sentiment_score FROM stressed"""

ARCHIVE_SENTIMENT_BACKFILL = f"""
WITH bronze_social AS (
    SELECT * REPLACE (timestamp::VARCHAR AS timestamp), record_id AS arrival_id FROM ({POST_ARCHIVE_FEED})
), {POSTS_CTES}
SELECT date AS event_date, ticker, count(*) AS post_count, sum(impact_score) AS total_impact,
       {WEIGHTED_SCORE_EXPR} AS social_sentiment
FROM posts GROUP BY ALL"""
