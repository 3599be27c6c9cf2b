"""Column expressions for tickers, prices, volumes and post engagement metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    isnan,
    lit,
    ln,
    replace,
    rint,
    signum,
    try_divide,
    upper,
    when,
)

from tickmood.functions.columns import ColumnOrName, column
from tickmood.schemas import DELETED_AUTHOR

# Quote currency suffix that vendors append to crypto tickers, and the default sector for tickers not in the catalog.
QUOTE_SUFFIX = "-USD"
UNKNOWN_SECTOR = "Unknown"

# The impact score counts each comment as 1.5 votes and has a minimum of 1.
COMMENT_WEIGHT = 1.5
MIN_IMPACT = 1.0


def standard_ticker(ticker: ColumnOrName) -> Column:
    """Remove every ``-USD``, then uppercase. The match is case-sensitive, so a lowercase suffix is not removed."""
    return upper(replace(ticker, lit(QUOTE_SUFFIX)))


def impact_score(
    score: ColumnOrName, upvote_ratio: ColumnOrName, num_comments: ColumnOrName
) -> Column:
    """Compute a post's social sentiment weight, rounded to single precision. Any null input gives ``MIN_IMPACT``."""
    engagement = (
        column(score) * column(upvote_ratio) + column(num_comments) * COMMENT_WEIGHT
    )
    return greatest(engagement.cast("float").cast("double"), lit(MIN_IMPACT))


def is_named_author(author: ColumnOrName = "author") -> Column:
    """Return true for a named author, false for the shared deleted-account placeholder and null for a null author."""
    return column(author) != DELETED_AUTHOR


def is_number(value: ColumnOrName) -> Column:
    return column(value).isNotNull() & ~isnan(value)


def is_positive(value: ColumnOrName) -> Column:
    """Check that the value is greater than zero and not NaN, which Spark orders above every number."""
    return (column(value) > 0) & ~isnan(value)


def round_price(price: ColumnOrName, decimals: int) -> Column:
    """Round a double's exact binary value half to even, e.g. 2.675 to 2.67. ``decimals`` must be at most 8.

    Spark's ``bround`` rounds the shortest decimal representation instead. Scaling can turn a near tie into an
    exact tie, so the product's rounding error is computed exactly by splitting the price into high and low
    parts (Dekker, 1971).
    """
    price, scale = column(price), 10.0**decimals
    scaled = price * scale
    split_product = price * (2.0**27 + 1)
    high = split_product - (split_product - price)
    error = (high * scale - scaled) + (price - high) * scale
    rounded = rint(
        when(F.abs(scaled % 1) == 0.5, scaled + signum(error) / 2).otherwise(scaled)
    )
    return when(F.abs(scaled) < 2.0**53, rounded / scale).otherwise(price)


def to_integer_volume(
    volume: ColumnOrName, missing: int, least: int | None = None
) -> Column:
    """Truncate a vendor's fractional volume to an integer, replacing null and NaN with ``missing``."""
    int_volume = when(is_number(volume), column(volume).try_cast("long")).otherwise(
        missing
    )
    return int_volume if least is None else greatest(int_volume, lit(least))


def vwap(
    traded_value: ColumnOrName, volume: ColumnOrName, mean_price: ColumnOrName
) -> Column:
    """Compute the volume-weighted average price, falling back to ``mean_price`` when there is no volume."""
    return when(column(volume) > 0, try_divide(traded_value, volume)).otherwise(
        column(mean_price)
    )


def log_return(start_price: ColumnOrName, end_price: ColumnOrName) -> Column:
    """Compute the log return, or null unless both prices are positive."""
    return when(
        is_positive(start_price) & is_positive(end_price),
        ln(try_divide(end_price, start_price)),
    )


def relative_change(start_value: ColumnOrName, end_value: ColumnOrName) -> Column:
    return try_divide(end_value, start_value) - 1
