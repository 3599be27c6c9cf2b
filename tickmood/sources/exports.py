"""Readers for external files: the asset catalog and forum exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from tickmood.schemas import (
    ASSET_SCHEMA,
    POST_ARCHIVE_SCHEMA,
    STRING,
    STRING_ARRAY,
    build_schema,
)
from tickmood.sources.split_csv import read_split_csv

BASE_POST_COLUMNS = (
    "id",
    "author",
    "title",
    "selftext",
    "score",
    "num_comments",
    "upvote_ratio",
)
POST_COLUMNS = ("record_id", *BASE_POST_COLUMNS)
DATED_POST_COLUMNS = (*POST_COLUMNS, "created_at")

# RFC 4180: double-quoted fields may span lines, and embedded quotes are escaped by doubling.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Files up to this size are read by a single task, which avoids a shuffle.
MAX_UNSPLIT_FILE_BYTES = 256 << 20


class MissingColumns(ValueError):
    """Raised when an export is missing a required column."""


def read_asset_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON document ``{"assets": [...]}`` as one row per asset. Malformed JSON raises an error."""
    reader = spark.read.schema(build_schema(assets=ArrayType(ASSET_SCHEMA)))
    assets_df = reader.json(path, multiLine=True, mode="FAILFAST").select(
        inline("assets")
    )
    return assets_df.withColumn(
        "search_keywords", coalesce("search_keywords", array().cast(STRING_ARRAY))
    )


def read_post_export(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = POST_COLUMNS,
    whole_file_bytes: int = MAX_UNSPLIT_FILE_BYTES,
) -> DataFrame:
    """Read ``columns`` from a CSV forum export, using the data types in ``POST_ARCHIVE_SCHEMA``.

    Columns are matched by header name in any order, and extra columns are ignored; all files in an export
    must have the same header. Empty fields and unparseable numbers become null. Records may span
    lines. Files larger than ``whole_file_bytes`` are split across tasks and must be quoted correctly.
    """
    return _read_posts_with_position(spark, path, columns, whole_file_bytes).drop(
        "place"
    )


def read_post_export_without_ids(
    spark: SparkSession, path: str, whole_file_bytes: int = MAX_UNSPLIT_FILE_BYTES
) -> DataFrame:
    """Read an export that has no record IDs, generating a ``record_id`` that sorts by file name and row position."""
    return _read_posts_with_position(
        spark, path, BASE_POST_COLUMNS, whole_file_bytes
    ).withColumnRenamed("place", "record_id")


def _read_posts_with_position(
    spark: SparkSession, path: str, columns: Sequence[str], whole_file_bytes: int
) -> DataFrame:
    options = {**CSV_OPTIONS, "multiLine": True, "enforceSchema": False}
    first_line = spark.read.text(path, lineSep="\n").first()
    if first_line and first_line.value.endswith("\r"):
        # Set CRLF explicitly: with auto-detection, the parser also normalizes it to LF inside quoted fields.
        options["lineSep"] = "\r\n"
    header = spark.read.options(**options).csv(path).columns
    missing_columns = [name for name in columns if name not in header]
    if missing_columns:
        raise MissingColumns(
            f"the export at {path} lacks the columns {missing_columns}; its header is {header}"
        )
    if (
        not spark.read.format("binaryFile")
        .load(path)
        .filter(col("length") > whole_file_bytes)
        .isEmpty()
    ):
        return read_split_csv(
            spark,
            path,
            header,
            StructType([POST_ARCHIVE_SCHEMA[name] for name in columns]),
        )
    schema = build_schema(
        **{
            name: POST_ARCHIVE_SCHEMA[name].dataType if name in columns else STRING
            for name in header
        }
    )
    position = struct(
        col("_metadata.file_path").alias("file"),
        monotonically_increasing_id().alias("row"),
    )
    return (
        spark.read.options(**options)
        .schema(schema)
        .csv(path)
        .select(*columns, position.alias("place"))
    )
