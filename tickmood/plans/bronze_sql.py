"""DuckDB SQL reference CTEs for bronze rows and message validation errors."""

from tickmood.schemas import DOUBLE, FEEDS, INT, LONG, STRING, STRING_ARRAY, Feed

_JSON_EXTRACT_BY_TYPE = {
    STRING: "doc ->> '$.{0}'",
    DOUBLE: "CASE WHEN json_type(doc, '$.{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> '$.{0}')::DOUBLE END",
    LONG: "CASE WHEN json_type(doc, '$.{0}') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> '$.{0}' AS BIGINT) END",
    INT: "CASE WHEN json_type(doc, '$.{0}') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> '$.{0}' AS INTEGER) END",
    STRING_ARRAY: "CASE WHEN json_type(doc, '$.{0}') = 'ARRAY' THEN doc ->> '$.{0}[*]' END",
}

JSON_OBJECTS_CTE = """
objects AS (
    SELECT * EXCLUDE (text), CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc
    FROM (
        SELECT arrival_id, topic, value, timestamp AS kafka_arrival_ts, try(decode(value)) AS text
        FROM topic_messages
    )
)"""


def _build_bronze_cte(feed: Feed) -> str:
    select_list = ", ".join(
        f'{_JSON_EXTRACT_BY_TYPE[field.dataType].format(field.name)} AS "{field.name}"'
        for field in feed.payload
    )
    return rf"""
{feed.bronze_name} AS (
    SELECT *, try_cast(regexp_extract(timestamp, '^ *(\d{{4}}-\d\d-\d\d)([T ]|$)', 1) AS DATE) AS ingestion_date
    FROM (SELECT arrival_id, {select_list}, kafka_arrival_ts FROM objects WHERE topic = '{feed.name}')
)"""


# These CTEs have the same names as the dataset's bronze tables, so they shadow those tables.
BRONZE_CTES = ",".join([JSON_OBJECTS_CTE, *map(_build_bronze_cte, FEEDS)])
