"""Column expressions for merging spans and removing them from a text. Span ends are exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from tickmood.functions.columns import bind

SPANS_TYPE = "array<struct<start: int, end: int>>"


def empty_spans() -> Column:
    return array().cast(SPANS_TYPE)


def merged(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of disjoint spans.

    Starts and ends are sorted independently: a merged span then ends exactly where an end precedes the next start.
    """

    def merge_sorted(bounds: Column) -> Column:
        sorted_starts = bounds["opens"]
        sorted_ends = bounds["closes"]
        merged_starts = F.filter(
            sorted_starts, lambda start, i: (i == 0) | (start > get(sorted_ends, i - 1))
        )
        merged_ends = F.filter(
            sorted_ends,
            lambda end, i: (i == size(sorted_ends) - 1)
            | (end < get(sorted_starts, i + 1)),
        )
        return arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    return bind(
        struct(sort_array(starts).alias("opens"), sort_array(ends).alias("closes")),
        merge_sorted,
    )


def covered(spans: Column) -> Column:
    """Return the total length of ``spans``, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda acc, span: acc + (span["end"] - span["start"]),
    )


def replace_spans(data: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each of the sorted ``spans`` in the binary column ``data`` with ``replacement``."""
    starts = array_prepend(spans["end"], 0)

    def extract_remaining_segments(content: Column) -> Column:
        ends = array_append(spans["start"], length(content))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )

    return when(
        size(spans) > 0,
        array_join(bind(data, extract_remaining_segments), replacement).cast("binary"),
    ).otherwise(data)
