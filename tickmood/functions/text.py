"""Text cleaning and tokenization for titles and post bodies."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from tickmood.functions.columns import ColumnOrName, column

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex matches explicitly listed ASCII characters with one table lookup, but checks ranges sequentially.
_WORD_CHARS = string.ascii_lowercase + string.digits
_PUNCTUATION = "!?.#"

# Removed in this order: HTML tags, URLs, and anything but letters, digits, whitespace and allowed punctuation.
# The tag pattern's second branch captures an unclosed "<" with the rest of the text and restores both,
# so that a text full of "<" is scanned once instead of once per occurrence.
_HTML_TAG_PATTERN = r"<(?:[^>]++>|(?<=(<))([^>]*+)\z)"
_URL_PATTERN = r"http\P{IsWhite_Space}+"
_DISALLOWED_CHAR_PATTERN = (
    rf"[^{_WORD_CHARS}{string.ascii_uppercase}{_PUNCTUATION} ](?<!\p{{IsWhite_Space}})"
)

_TOKEN_PATTERN = f"[{_WORD_CHARS}][{_WORD_CHARS}{_PUNCTUATION}]*(?<=[{_WORD_CHARS}])"
_HASHTAG_PATTERN = f"#[{_WORD_CHARS}]+"


def or_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def concat_texts(*texts: ColumnOrName) -> Column:
    """Concatenate texts with a space separator. Nulls are treated as empty strings and keep their separator."""
    return concat_ws(" ", *map(or_empty, texts))


def padded(text: ColumnOrName) -> Column:
    """Add a leading and a trailing space, so that a padded phrase only matches whole words."""
    return concat(lit(" "), text, lit(" "))


def clean_text(text: ColumnOrName) -> Column:
    """Strip HTML tags, URLs, emoji and special characters, then trim and lowercase. Null becomes an empty string."""
    text = or_empty(text)
    without_tags = when(
        text.contains("<"), regexp_replace(text, _HTML_TAG_PATTERN, "$1$2")
    ).otherwise(text)
    cleaned = regexp_replace(
        regexp_replace(without_tags, _URL_PATTERN, ""), _DISALLOWED_CHAR_PATTERN, ""
    )
    return lower(btrim(cleaned, lit(WHITE_SPACE)))


def tokens(cleaned_text: ColumnOrName) -> Column:
    """Split cleaned text on whitespace, stripping leading and trailing punctuation from each token."""
    return regexp_extract_all(cleaned_text, lit(_TOKEN_PATTERN), 0)


def extract_hashtags(cleaned_text: ColumnOrName) -> Column:
    """Extract every hashtag occurrence from cleaned text, including the leading ``#``."""
    return regexp_extract_all(cleaned_text, lit(_HASHTAG_PATTERN), 0)


def count_char(text: ColumnOrName, char: str) -> Column:
    """Count the occurrences of the ASCII character ``char``."""
    return octet_length(text) - octet_length(replace(column(text), lit(char)))
