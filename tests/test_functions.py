"""Tests for column expressions, using worked examples and pure Python reference implementations."""

from __future__ import annotations

import random
import re
from datetime import date, datetime

from pyspark.sql.functions import col, element_at

from tests.support import evaluate_expression
from tickmood.functions import clock, market, payloads, text
from tickmood.schemas import (
    DOUBLE,
    TIMESTAMP_NTZ,
    INT,
    MARKET_FEED,
    NEWS_FEED,
    SOCIAL_FEED,
    build_schema,
)


def assert_evaluates_to(spark, expression, examples: dict, *data_type) -> None:
    assert (
        dict(
            zip(examples, evaluate_expression(spark, expression, examples, *data_type))
        )
        == examples
    )


def test_iso_timestamps_are_parsed_to_utc(spark):
    assert_evaluates_to(
        spark,
        clock.parse_instant("x"),
        {
            "2025-03-11T10:20:30": datetime(2025, 3, 11, 10, 20, 30),
            "  2025-03-11 10:20:30.5 ": datetime(2025, 3, 11, 10, 20, 30, 500000),
            "2025-03-11T10:20:30.123456789Z": datetime(2025, 3, 11, 10, 20, 30, 123456),
            "2025-03-11T23:30:00-05:00": datetime(2025, 3, 12, 4, 30),
            "2025-03-11T00:10:00+0530": datetime(2025, 3, 10, 18, 40),
            "2025-03-11T10:20+01": datetime(2025, 3, 11, 9, 20),
            "2025-03-11 10:20": datetime(2025, 3, 11, 10, 20),
            "2025-03-11T10Z": datetime(2025, 3, 11, 10),
            "2025-03-11": datetime(2025, 3, 11),
            "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
            "1969-12-31T23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500000),
            "0001-01-01T00:00:00+00:00": datetime.min,
            "9999-12-31T23:59:59.999999": datetime.max,
        },
    )


def test_invalid_timestamps_parse_to_null(spark):
    invalid_timestamps = [
        None,
        "",
        "now",
        "2025",
        "2025-03",
        "2025-3-1",
        "10:00:00",
        "1741700000",
        "11/03/2025 14:05",
        "2025-03-11T",
        "2025-02-30T10:00:00",
        "2025-03-11T25:00:00",
        "2025-03-11T10:00:00 UTC",
        "2025-03-11T10:00:00+25:00",
        "2025-03-11T10:00:00\n",
        "0000-01-01",
        "0001-01-01T00:00:00+01:00",
        "9999-12-31T23:30:00-05:00",
    ]
    assert_evaluates_to(
        spark, clock.parse_instant("x"), dict.fromkeys(invalid_timestamps)
    )


def test_parse_local_date_ignores_time_and_offset(spark):
    assert_evaluates_to(
        spark,
        clock.parse_local_date("x"),
        {
            "2025-03-11T23:30:00-05:00": date(2025, 3, 11),
            " 2025-03-11 25:61": date(2025, 3, 11),
            "2025-03-11": date(2025, 3, 11),
            "2025-03-110": None,
            "2025-02-30T10:00:00": None,
            None: None,
        },
    )


def test_windows_are_epoch_aligned_before_and_after_1970(spark):
    assert_evaluates_to(
        spark,
        clock.window_start("x", 15),
        {
            datetime(2025, 3, 9, 2, 44, 59, 999999): datetime(2025, 3, 9, 2, 30),
            datetime(2025, 11, 2, 1, 45): datetime(2025, 11, 2, 1, 45),
            datetime(1969, 12, 31, 23, 59, 59): datetime(1969, 12, 31, 23, 45),
        },
        TIMESTAMP_NTZ,
    )


def test_fractional_seconds_are_formatted_as_six_digits_or_omitted(spark):
    assert_evaluates_to(
        spark,
        clock.format_iso_timestamp("x"),
        {
            datetime(2025, 3, 9, 2, 30): "2025-03-09T02:30:00+00:00",
            datetime(2025, 3, 9, 2, 30, 0, 250000): "2025-03-09T02:30:00.250000+00:00",
        },
        TIMESTAMP_NTZ,
    )


def test_quote_currency_suffix_is_removed_before_uppercasing(spark):
    examples = {
        "arg-USD": "ARG",
        "arg-usd": "ARG-USD",
        "QVX-USDT": "QVXT",
        " a ": " A ",
        None: None,
    }
    assert_evaluates_to(spark, market.standard_ticker("x"), examples)


def test_impact_score_has_single_precision_and_a_lower_bound(spark):
    examples = {
        (1, 0.69, 2): 3.690000057220459,
        (-50, 0.5, 1): 1.0,
        (None, 0.5, 9): 1.0,
        (9, None, 9): 1.0,
    }
    assert_evaluates_to(
        spark,
        market.impact_score("x.a", "x.b", "x.c"),
        examples,
        build_schema(a=INT, b=DOUBLE, c=INT),
    )


def test_volumes_are_truncated_filled_and_clamped(spark):
    volumes = [10.9, 0.2, float("nan"), None]
    assert evaluate_expression(
        spark, market.to_integer_volume("x", missing=0), volumes, DOUBLE
    ) == [10, 0, 0, 0]
    assert evaluate_expression(
        spark, market.to_integer_volume("x", missing=0, least=1), volumes, DOUBLE
    ) == [10, 1, 1, 1]


def reference_clean_text(raw: str) -> str:
    """Clean text character by character, as a reference for ``text.clean_text``."""
    without_tags, position = "", 0
    while position < len(raw):
        tag_end = raw.find(">", position)
        if raw[position] == "<" and tag_end > position + 1:
            position = tag_end
        else:
            without_tags += raw[position]
        position += 1
    without_urls = ""
    for token in re.split(f"([{text.WHITE_SPACE}])", without_tags):
        url_start = token[:-1].find("http")
        without_urls += token if url_start < 0 else token[:url_start]
    allowed_chars = (
        c
        for c in without_urls
        if (c.isascii() and c.isalnum()) or c in "!?.#" + text.WHITE_SPACE
    )
    return "".join(allowed_chars).strip(text.WHITE_SPACE).lower()


def test_cleaning_and_tokenization_match_reference(spark):
    fragments = [
        "<",
        ">",
        "ht",
        "tp",
        "http",
        "HTTP",
        "a",
        "Z",
        "7",
        "é",
        "İ",
        "🚀",
        "'",
        "!",
        ".",
        "#",
        "$1",
        "\\",
    ]
    fragments += [" ", "\n", "\xa0", "\x85", "\x1c", "​", "　"]
    rng = random.Random(1)
    raw_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 16))) for _ in range(4000)
    ]
    cleaned_texts = [reference_clean_text(raw) for raw in raw_texts]
    assert evaluate_expression(spark, text.clean_text("x"), [*raw_texts, None]) == [
        *cleaned_texts,
        "",
    ]

    expected_tokens = [
        [token for word in cleaned.split() if (token := word.strip("!?.#"))]
        for cleaned in cleaned_texts
    ]
    assert (
        evaluate_expression(spark, text.tokens("x"), cleaned_texts) == expected_tokens
    )


def test_very_long_texts_are_not_truncated(spark):
    raw_texts = [
        "<" * 500_000 + " end",
        "a" + "." * 500_000 + " end",
        "<" + "x" * 500_000 + ">end",
        "go " * 200_000 + "end",
    ]
    assert (
        evaluate_expression(
            spark, element_at(text.tokens(text.clean_text("x")), -1), raw_texts
        )
        == ["end"] * 4
    )


def parse_messages(spark, feed, messages: list[str]) -> list[dict | None]:
    results = evaluate_expression(
        spark, payloads.parse_payload(col("x"), feed.payload), messages
    )
    return [
        row
        and {name: row[name] for name in feed.payload.names if row[name] is not None}
        for row in results
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    # These malformed messages are synthetic test data.
    assert parse_messages(
        spark,
        MARKET_FEED,
        [
            '{"price": "1.5", "ticker": "A", "volume": 1e3}',
            '{"price": 2, "Ticker": "A", "volume": 2.0, "name": {"a": [1, true]}}',
            '{"volume": 9223372036854775808, "price": [1], "sector": false}',
            '{"price": "NaN", "ticker": "A"}',
            '{"price": "-Infinity", "volume": "", "ticker": "\\u00e9"}',
            '{"ticker": "A", "_unparsed": "x"}',
        ],
    ) == [
        {"ticker": "A"},
        {"price": 2.0, "name": '{"a":[1,true]}'},
        {"sector": "false"},
        {"ticker": "A"},
        {"ticker": "é"},
        {"ticker": "A"},
    ]
    assert parse_messages(
        spark,
        SOCIAL_FEED,
        ['{"score": 2147483648, "num_comments": {"a": 1}, "body": "a"}'],
    ) == [{"body": "a"}]
    assert parse_messages(
        spark,
        NEWS_FEED,
        [
            '{"related_tickers": "A", "url": "u"}',
            '{"related_tickers": {"title": "inner"}, "url": "u"}',
            '{"related_tickers": ["B", null, "B", 7]}',
        ],
    ) == [{"url": "u"}, {"url": "u"}, {"related_tickers": ["B", None, "B", "7"]}]


def test_payload_must_be_a_single_well_formed_json_object(spark):
    # These malformed messages are synthetic test data.
    malformed = [
        None,
        "",
        "[]",
        "7",
        '"text"',
        '[{"ticker": "A"}]',
        '{"ticker": "A"',
        '{"ticker": "A", "price": }',
        '{"ticker": "A"} x',
        '{"ticker": "A"}{"ticker": "B"}',
        '{"ticker": "A"}, 1',
        '{"ticker": "A"}]',
        "{'ticker': 'A'}",
        '{"ticker": "A", "price": NaN}',
        '{"ticker": "A",}',
    ]
    assert parse_messages(spark, MARKET_FEED, malformed) == [None] * len(malformed)
    assert parse_messages(spark, MARKET_FEED, [' {\n"ticker": "}"\n}\n', "{}"]) == [
        {"ticker": "}"},
        {},
    ]


def test_type_inference_distinguishes_numbers_from_strings_and_uses_last_duplicate_key(
    spark,
):
    document = r'{"a": 1, "a": "1", "b": 1.0, "c": 123456789012345678901234, "d": 1e2, "e\"": null, "f": [], "g": {}}'
    (fields,) = evaluate_expression(
        spark, payloads.infer_field_types(col("x")), [document]
    )
    assert {field["field_name"]: field["json_type"] for field in fields} == {
        "a": "string",
        "b": "decimal",
        "c": "integer",
        "d": "decimal",
        'e"': "null",
        "f": "array",
        "g": "object",
    }
    assert len(fields) == 7
