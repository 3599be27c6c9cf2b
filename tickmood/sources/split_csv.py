"""Parallel reader for large CSV files with multiline records.

In RFC 4180, a line break is inside a field if and only if an odd number of quotes precedes it. The first
scan counts the quotes in each input split to locate the split's first record boundary. The second scan
reassigns the lines before that boundary to the split where their record started.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    from_csv,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.types import DataType, StructType

from tickmood.functions.columns import all_of, pushdown_barrier
from tickmood.schemas import STRING

# Matches a comma-terminated field, quoted or unquoted, anchored to the end of the previous match.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'


def read_split_csv(
    spark: SparkSession, path: str, header: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the ``schema`` columns from files with this ``header``, adding a ``place`` that sorts by file and position.

    As in Spark's CSV reader, blank lines are skipped, and empty, missing and unparseable values become null.
    A misplaced quote raises an error because it would shift all subsequent record boundaries. A file whose
    header has a requested column in a different position also raises an error.
    """
    record = col("record")
    is_header = col("is_header")
    fields = regexp_extract_all(concat(record, lit(",")), lit(_CSV_FIELD_PATTERN))
    records_df = _read_raw_records(spark, path).withColumn(
        "fields", pushdown_barrier(fields)
    )

    def parse_field(name: str, data_type: DataType = STRING) -> Column:
        raw_value = get("fields", header.index(name))
        if data_type != STRING:
            return from_csv(raw_value, f"value {data_type.simpleString()}")["value"]
        unquoted = replace(
            substring(raw_value, 2, length(raw_value) - 2), lit('""'), lit('"')
        )
        return when(
            ~raw_value.isin("", '""'),
            when(raw_value.startswith('"'), unquoted).otherwise(raw_value),
        )

    def raise_parse_error(reason: str) -> Column:
        return raise_error(
            concat("place.file", lit(f" has {reason}: "), left(record, lit(200)))
        )

    is_data_row = (
        when(
            array_join("fields", ",") != record,
            raise_parse_error("a quote out of place"),
        )
        .when(
            is_header
            & ~all_of(parse_field(name).eqNullSafe(name) for name in schema.names),
            raise_parse_error("another header"),
        )
        .otherwise(~is_header & (record != ""))
    )
    return records_df.filter(is_data_row).select(
        *(
            parse_field(field.name, field.dataType).alias(field.name)
            for field in schema
        ),
        "place",
    )


def _read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each unparsed ``record`` without its line terminator, plus its position (``place``) and ``is_header`` flag."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        "value",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        # Line IDs are deterministic because both scans, and any retries, read the same splits in the same order.
        monotonically_increasing_id().alias("line"),
        (regexp_count("value", lit('"')) % 2).alias("odd"),
    )

    def starts_inside_quotes(cumulative_window: WindowSpec) -> Column:
        return (F.sum("odd").over(cumulative_window) - col("odd")) % 2 == 1

    splits_df = lines_df.groupBy("file", "split").agg(
        F.sum("odd").alias("odd"),
        F.min(when(col("odd") == 1, col("line"))).alias("first_odd"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    splits_df = splits_df.withColumn(
        "inside", starts_inside_quotes(file_window)
    ).select(
        "file",
        "split",
        count_if(~col("inside") | col("first_odd").isNotNull())
        .over(file_window)
        .alias("part"),
        when(col("inside"), col("first_odd")).alias("last_carried"),
    )
    part_offset = when(col("line") <= col("last_carried"), 1).otherwise(0)
    parts_df = lines_df.join(splits_df, ["file", "split"]).withColumn(
        "part", col("part") - part_offset
    )

    part_window = Window.partitionBy("file", "part").orderBy("split", "line")
    parts_df = parts_df.withColumn(
        "opens", ~starts_inside_quotes(part_window)
    ).withColumn("row", count_if("opens").over(part_window))
    record_text = array_join(
        sort_array(collect_list(struct("split", "line", "value")))["value"], "\n"
    )
    return (
        parts_df.groupBy("file", "part", "row")
        .agg(record_text.alias("text"))
        .select(
            regexp_replace("text", r"\r\z", "").alias("record"),
            struct("file", "part", "row").alias("place"),
            ((col("part") == 1) & (col("row") == 1)).alias("is_header"),
        )
    )
