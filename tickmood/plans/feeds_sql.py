"""DuckDB reference SQL for the queries in ``feeds``."""


def _build_terms_cte(*extra_columns: str) -> str:
    term_list_expr = f"list_concat([{', '.join(['name', *extra_columns])}], coalesce(search_keywords, []))"
    terms_query = (
        f"SELECT ticker, sector, lower(unnest({term_list_expr})) AS term FROM assets"
    )
    return f"terms AS (SELECT DISTINCT * FROM ({terms_query}) WHERE term <> '')"


_ARTICLE_TEXTS_CTE = "texts AS (SELECT *, lower(concat(title, ' ', description)) AS text FROM fetched_articles)"

_SENT_BARS_CTE = """
sent AS (
    FROM (SELECT DISTINCT * FROM polled_bars)
    QUALIFY dense_rank() OVER (PARTITION BY poller_id, polled_at ORDER BY bar_time DESC) <= 3
        AND bar_time > coalesce(max(bar_time) OVER (
            PARTITION BY poller_id ORDER BY polled_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
        ), '-infinity')
        AND NOT isnan(close_price) AND volume IS NOT NULL
)"""

MARKET_BAR_FEED = f"""
WITH {_SENT_BARS_CTE}
SELECT poller_id, replace(strftime(bar_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00' AS timestamp, ticker,
       printf('%.2f', close_price)::DOUBLE AS price,
       CASE WHEN isnan(volume) THEN 0 ELSE trunc(volume)::BIGINT END AS volume,
       coalesce(sector, 'Unknown') AS sector, coalesce(name, ticker) AS name
FROM sent LEFT JOIN assets USING (ticker)"""

SENT_BAR_REVISIONS = f"""
WITH {_SENT_BARS_CTE},
final AS (
    FROM polled_bars WHERE NOT isnan(close_price) AND NOT isnan(volume)
    QUALIFY row_number() OVER (PARTITION BY poller_id, ticker, bar_time ORDER BY polled_at DESC) = 1
)
SELECT ticker, count(*) AS bar_count,
       count(*) FILTER (early.close_price <> final.close_price OR early.volume <> final.volume) AS revised_count,
       avg(abs(early.close_price / nullif(final.close_price, 0) - 1)) AS mean_price_error,
       sum(early.volume) / nullif(sum(final.volume), 0) AS sent_volume_share
FROM (SELECT * REPLACE (if(isnan(volume), 0, volume) AS volume) FROM sent) early
JOIN final USING (poller_id, ticker, bar_time)
GROUP BY ticker"""

NEWS_TAGGING_FEED = f"""
WITH {_build_terms_cte()}, {_ARTICLE_TEXTS_CTE},
tags AS (
    SELECT fetch_id, list_sort(list_distinct(list(ticker))) AS tickers,
           list_sort(list_distinct(list(sector))) AS sectors
    FROM texts JOIN terms ON contains(text, term) GROUP BY ALL
)
SELECT fetch_id, published_at AS timestamp, source.name AS source, title, coalesce(description, '') AS description, url,
       coalesce(tickers, []) AS related_tickers, coalesce(sectors, []) AS sector_tags
FROM texts LEFT JOIN tags USING (fetch_id)"""

POST_ARCHIVE_FEED = f"""
WITH {_build_terms_cte("ticker")},
tags AS (
    SELECT record_id, list_sort(list_distinct(list(ticker))) AS related_tickers
    FROM (SELECT record_id, lower(concat(' ', title, ' ', selftext, ' ')) AS text FROM post_archive)
    JOIN terms ON contains(text, ' ' || term || ' ') GROUP BY ALL
)
SELECT record_id, created_at AS timestamp, id AS original_id, author, title, left(coalesce(selftext, ''), 3000) AS body,
       score, num_comments, upvote_ratio, related_tickers
FROM post_archive JOIN tags USING (record_id)"""

REPLAYED_POSTS = f"""
SELECT row_number() OVER (ORDER BY record_id) AS send_no,
       strftime(TIMESTAMP '2025-03-10 22:10' + to_seconds(2 * (send_no - 1)), '%Y-%m-%dT%H:%M:%S+00:00') AS timestamp,
       nullif(original_id, '') AS original_id, nullif(author, '') AS author, nullif(title, '') AS title,
       body, score, num_comments, upvote_ratio, related_tickers
FROM ({POST_ARCHIVE_FEED})"""

# The bronze tables ingested from the three feeds' messages, modeled only as far as the silver layer needs.
FEED_BRONZE_CTES = f"""{_SENT_BARS_CTE},
bronze_market AS (
    SELECT row_number() OVER (ORDER BY polled_at, poller_id, ticker) AS arrival_id, bar_time::TEXT AS timestamp, ticker,
           printf('%.2f', close_price)::DOUBLE AS price, if(isnan(volume), 0, trunc(volume))::BIGINT AS volume
    FROM sent
),
bronze_news AS (SELECT fetch_id AS arrival_id, * FROM ({NEWS_TAGGING_FEED})),
bronze_social AS (SELECT send_no AS arrival_id, * FROM ({REPLAYED_POSTS}))"""

ANCHOR_PRICES = """
SELECT ticker, bar_time, coalesce(close_price, 100) AS price,
       CASE WHEN bar_time IS NULL THEN 1000 WHEN NOT isnan(volume) THEN trunc(volume)::BIGINT ELSE 1 END AS volume
FROM assets LEFT JOIN (
    FROM polled_bars WHERE NOT isnan(close_price)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_time DESC, polled_at DESC, poller_id DESC) = 1
) USING (ticker)"""

KEYWORD_MATCH_AUDIT = f"""
WITH {_build_terms_cte()}, {_ARTICLE_TEXTS_CTE},
hits AS (
    SELECT ticker, term, contains(' ' || text || ' ', ' ' || term || ' ') AS phrase,
           count(*) OVER (PARTITION BY fetch_id, ticker) = 1 AS sole
    FROM texts JOIN terms ON contains(text, term)
)
SELECT ticker, term, count(phrase) AS substring_hits, count(*) FILTER (phrase) AS phrase_hits,
       count(*) FILTER (sole) AS sole_hits
FROM terms LEFT JOIN hits USING (ticker, term) GROUP BY ALL"""
