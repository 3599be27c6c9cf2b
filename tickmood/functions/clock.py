"""UTC date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and return
incorrect results in its daylight-saving gaps. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    overlay,
    pmod,
    regexp_extract,
    replace,
    rpad,
    timestamp_add,
    timestamp_micros,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

from tickmood.functions.columns import ColumnOrName, column, floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MINUTES_PER_DAY = 1440
MICROS_PER_DAY = MINUTES_PER_DAY * MICROS_PER_MINUTE
EPOCH = datetime(1970, 1, 1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_SECOND_PRECISION_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_MINUTE_PRECISION_PATTERN = r"[T ]\d\d(?::\d\d)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
# Reject timestamps whose offset could shift them outside years 1 to 9999, where no date partition exists.
_RANGE_GUARD_PATTERN = r"^(?!(?:0001-01-01.*\+|9999-12-31.*-)(?!00:?00))"


def instant(dt: datetime | None) -> Column:
    """Convert a naive UTC ``datetime`` to a ``timestamp_ntz`` literal."""
    return lit(dt and dt.isoformat()).cast("timestamp_ntz")


def epoch_micros(time: ColumnOrName) -> Column:
    return call_function(
        "div", column(time) - instant(EPOCH), expr("INTERVAL '0.000001' SECOND")
    )


def from_epoch_micros(micros: ColumnOrName) -> Column:
    return timestamp_add("MICROSECOND", micros, instant(EPOCH))


def epoch_minute(time: ColumnOrName) -> Column:
    """Return ``time`` as minutes since the Unix epoch, rounded down."""
    return floor_div(epoch_micros(time), MICROS_PER_MINUTE)


def minute_number(dt: datetime) -> int:
    """Return the ``epoch_minute`` of a naive UTC ``datetime``."""
    return (dt - EPOCH) // timedelta(minutes=1)


def date_of_minute(minute: int) -> date:
    return EPOCH.date() + timedelta(days=minute // MINUTES_PER_DAY)


def dates_around(dates: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Expand each date by ``before`` days back and ``after`` days forward, within the supported date range."""
    ordinals = {
        day.toordinal() + offset
        for day in dates
        for offset in range(-before, after + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def dates_between(start: datetime, end: datetime) -> set[date]:
    return dates_around([start.date()], after=(end.date() - start.date()).days)


def from_epoch_minute(minute: ColumnOrName) -> Column:
    return from_epoch_micros(column(minute) * MICROS_PER_MINUTE)


def add_minutes(time: ColumnOrName, minutes: Column | int) -> Column:
    return timestamp_add("MINUTE", lit(minutes), time)


def window_start(time: ColumnOrName, minutes: Column | int = 1) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``time``."""
    window_micros = lit(minutes).cast("long") * MICROS_PER_MINUTE
    return timestamp_add("MICROSECOND", -pmod(epoch_micros(time), window_micros), time)


def to_zoned(time: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that watermarks accept."""
    return timestamp_micros(epoch_micros(time))


def from_zoned(time: ColumnOrName) -> Column:
    return from_epoch_micros(unix_micros(time))


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 date with optional time, fractional seconds and offset into a UTC timestamp.

    A missing offset means UTC. Invalid dates and other formats return null. The patterns reject inputs
    that a plain cast would accept, such as a bare year or a time of day. Formats are checked most common
    first and normalized to include seconds and an offset, so a single cast handles them all.
    """
    text = trim(text)
    as_utc = concat(text, lit("Z"))
    with_seconds = concat(
        overlay(
            lit("YYYY-MM-DDT00:00:00"), regexp_extract(text, r"^.{10}[T \d:]*", 0), 1
        ),
        regexp_extract(as_utc, rf"^.{{10}}[T \d:]*({_OFFSET_PATTERN})", 1),
    )
    normalized = (
        when(text.rlike(rf"^{_DATE_PATTERN}{_SECOND_PRECISION_PATTERN}\z"), as_utc)
        .when(
            text.rlike(
                rf"{_RANGE_GUARD_PATTERN}{_DATE_PATTERN}{_SECOND_PRECISION_PATTERN}{_OFFSET_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(
                rf"{_RANGE_GUARD_PATTERN}{_DATE_PATTERN}(?:{_MINUTE_PRECISION_PATTERN}{_OFFSET_PATTERN}?)?\z"
            ),
            with_seconds,
        )
    )
    return from_zoned(try_to_timestamp(normalized))


def parse_local_date(text: ColumnOrName) -> Column:
    """Parse the leading date of a timestamp string, ignoring its offset. Return null if there is none."""
    return regexp_extract(text, rf"^ *+({_DATE_PATTERN})(?:[T ]|\z)", 1).try_cast(
        "date"
    )


def format_iso_timestamp(time: ColumnOrName) -> Column:
    """Format as ``YYYY-MM-DDThh:mm:ss+00:00``, with six fractional digits unless the fraction is zero."""
    unpadded = replace(column(time).cast("string"), lit(" "), lit("T"))
    padded = when(
        unpadded.contains("."), rpad(unpadded, len("YYYY-MM-DDThh:mm:ss.ffffff"), "0")
    ).otherwise(unpadded)
    return concat(padded, lit("+00:00"))
