"""DuckDB SQL equivalent of the lexicon query in ``stance``."""

from tickmood.plans.silver_sql import clean_text_sql, tokens

LEARNED_LEXICON = f"""
WITH sided AS (FROM post_archive WHERE stance IN ('bullish', 'bearish')),
words AS (
    SELECT record_id, stance, unnest({tokens(clean_text_sql("title"))}) AS token FROM sided
    UNION SELECT record_id, stance, unnest({tokens(clean_text_sql("selftext"))}) FROM sided
)
SELECT token, count(*) FILTER (stance = 'bullish') AS bullish_posts,
       count(*) FILTER (stance = 'bearish') AS bearish_posts,
       ln((bullish_posts + 1) / (SELECT count(*) + 2 FROM sided WHERE stance = 'bullish'))
           - ln((bearish_posts + 1) / (SELECT count(*) + 2 FROM sided WHERE stance = 'bearish')) AS learned_valence,
       max(valence) AS known_valence
FROM words LEFT JOIN sentiment_lexicon USING (token) GROUP BY token HAVING count(*) >= 5"""
