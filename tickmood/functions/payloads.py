"""Parsing and serialization of the JSON payloads in broker messages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    from_json,
    instr,
    length,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    struct,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickmood.functions.columns import ColumnOrName, any_of, bind
from tickmood.schemas import STRING, build_schema

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def decode_payload(value: ColumnOrName) -> Column:
    """Decode message bytes to a string, or null if they are not valid UTF-8."""
    return try_validate_utf8(value)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object. Never returns null.

    ``from_json`` stops after the first value and ignores trailing content. To detect it, the text is
    parsed as the first element of an array, followed by a sentinel (a hash of the text). The sentinel
    is the second and last element only if there is no trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    items = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return coalesce(
        text.rlike(r"^[ \t\r\n]*+\{") & (F.slice(items, 2, 2) == array(sentinel)),
        lit(False),
    )


def parse_payload(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct with the fields of ``schema``, or null if it is not a well-formed object.

    A field with the wrong type becomes null without affecting the others. Typical messages parse cleanly
    and end at their only closing brace, so they take a fast path; only the rest are parsed a second time.
    """

    def null_if_malformed(parsed: Column) -> Column:
        is_fast_path = parsed[_CORRUPT_RECORD_COLUMN].isNull() & (
            instr(text, "}") == length(text)
        )
        return when(is_fast_path | is_json_object(text), parsed)

    return bind(
        from_json(
            text,
            build_schema(schema, **{_CORRUPT_RECORD_COLUMN: STRING}),
            _STRICT_JSON_OPTIONS,
        ),
        null_if_malformed,
    )


def has_type_mismatch(text: Column, payload: Column, schema: StructType) -> Column:
    """Check whether any field that is non-null in ``text`` is null in ``payload``, its ``parse_payload`` result."""
    raw_fields = from_json(
        text, build_schema(**dict.fromkeys(schema.names, STRING)), _STRICT_JSON_OPTIONS
    )
    has_nulled_field = bind(
        raw_fields,
        lambda raw: any_of(
            raw[n].isNotNull() & payload[n].isNull() for n in schema.names
        ),
    )
    return payload[_CORRUPT_RECORD_COLUMN].isNotNull() & has_nulled_field


def infer_field_types(text: Column) -> Column:
    """Return the top-level fields of a well-formed JSON object as an array of ``(field_name, json_type)``.

    The string "1" and the number 1 are indistinguishable when parsed as strings, so every JSON string is
    first prefixed with ``s``. For duplicate keys, the last value is used.
    """
    prefixed_fields = from_json(
        regexp_replace(text, _JSON_STRING_PATTERN, '"s$1"'),
        "map<string,string>",
        _STRICT_JSON_OPTIONS,
    )

    def infer_entry_type(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            when(value.isNull(), "null")
            .when(value.startswith("s"), "string")
            .when(value.startswith("["), "array")
            .when(value.startswith("{"), "object")
            .when(value.isin("true", "false"), "boolean")
            .when(value.rlike(r"^-?\d++\z"), "integer")
            .otherwise("decimal")
        )
        return struct(
            substr(entry["key"], lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )

    def deduplicate_by_key(entries: Column) -> Column:
        return bind(
            entries["key"],
            lambda keys: F.filter(
                entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
            ),
        )

    return transform(
        bind(reverse(map_entries(prefixed_fields)), deduplicate_by_key),
        infer_entry_type,
    )


def encode_payload(fields: Iterable[ColumnOrName]) -> Column:
    """Serialize the columns to a JSON object keyed by column name, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
