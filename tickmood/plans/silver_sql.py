"""DuckDB SQL reference implementation of the silver layer, as common table expressions."""

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def instant(expr: str) -> str:
    """Build a SQL expression that parses an ISO-8601 string as a UTC timestamp, or null if it is invalid."""
    pattern = r"^ *(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d):(\d\d))?)? *$"
    date_part, time_part, sign, hours, minutes = (
        f"regexp_extract({expr}, '{pattern}', {group})" for group in range(1, 6)
    )
    offset = f"try_cast({sign} || {hours} AS INTEGER) * 60 + try_cast({sign} || {minutes} AS INTEGER)"
    return f"(try_cast(trim({date_part} || ' ' || {time_part}) AS TIMESTAMP) - to_minutes(coalesce({offset}, 0)))"


def clean_text_sql(expr: str) -> str:
    patterns = (
        "<[^>]+>",
        f"http[^{_WHITESPACE_CHARS}]+",
        f"[^a-zA-Z0-9!?.#{_WHITESPACE_CHARS}]",
        f"^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$",
    )
    expr = f"coalesce({expr}, '')"
    for pattern in patterns:
        expr = f"regexp_replace({expr}, '{pattern}', '', 'g')"
    return f"lower({expr})"


def tokens(clean_expr: str) -> str:
    raw_tokens = f"regexp_split_to_array({clean_expr}, '[{_WHITESPACE_CHARS}]+')"
    return (
        f"[trim(piece, '!?.#') FOR piece IN {raw_tokens} IF trim(piece, '!?.#') <> '']"
    )


def standardize_ticker_sql(ticker: str) -> str:
    return f"upper(replace({ticker}, '-USD', ''))"


def _build_mentions_cte(feed: str, text_col: str, key_col: str) -> str:
    return f"""
{feed}_rows AS (
    SELECT *, date_trunc('minute', timestamp) AS event_window, timestamp::DATE AS date, {clean_text_sql(text_col)} AS clean_{text_col}
    FROM (
        SELECT * REPLACE ({instant("timestamp")} AS timestamp), {standardize_ticker_sql("unnest(related_tickers)")} AS ticker
        FROM bronze_{feed}
    )
    WHERE timestamp IS NOT NULL
    QUALIFY ticker IS NULL OR {key_col} IS NULL
        OR row_number() OVER (PARTITION BY ticker, timestamp, {key_col} ORDER BY arrival_id DESC) = 1
)"""


def _scored(feed: str, clean_col: str) -> str:
    return f"""
{feed}_scored AS (
    SELECT {feed}_rows.*, coalesce(total / sqrt(total * total + 15), 0)::FLOAT AS sentiment_score
    FROM {feed}_rows LEFT JOIN (
        SELECT {clean_col}, sum(valence) AS total
        FROM (SELECT {clean_col}, unnest({tokens(clean_col)}) AS token FROM (SELECT DISTINCT {clean_col} FROM {feed}_rows))
        JOIN sentiment_lexicon USING (token)
        GROUP BY ALL
    ) USING ({clean_col})
)"""


IMPACT_EXPR = "greatest(coalesce((score * upvote_ratio + num_comments * 1.5::DOUBLE)::FLOAT::DOUBLE, 1), 1)"
WEIGHTED_SCORE_EXPR = "sum(sentiment_score::DOUBLE * impact_score) / sum(impact_score)"

TICKS_CTES = f"""
tick_versions AS (
    SELECT *, date_trunc('minute', timestamp) AS event_window
    FROM (SELECT * REPLACE ({instant("timestamp")} AS timestamp, {standardize_ticker_sql("ticker")} AS ticker) FROM bronze_market)
    WHERE timestamp IS NOT NULL
),
market_rows AS (
    FROM tick_versions
    QUALIFY ticker IS NULL OR row_number() OVER (PARTITION BY ticker, timestamp ORDER BY arrival_id DESC) = 1
),
ticks AS (FROM market_rows WHERE ticker IS NOT NULL)"""

NEWS_ROWS_CTE = _build_mentions_cte("news", "title", "url")
ARTICLES_CTES = f"""{NEWS_ROWS_CTE}, {_scored("news", "clean_title")},
articles AS (FROM news_scored WHERE ticker IS NOT NULL)"""

SOCIAL_ROWS_CTE = _build_mentions_cte("social", "body", "author")
POSTS_CTES = f"""{SOCIAL_ROWS_CTE}, {_scored("social", "clean_body")},
posts AS (SELECT *, {IMPACT_EXPR} AS impact_score FROM social_scored WHERE ticker IS NOT NULL)"""

SILVER_CTES = f"{TICKS_CTES}, {ARTICLES_CTES}, {POSTS_CTES}"
