"""Shard rows along a Hilbert curve, so that a filter on any of several dimensions skips most files.

Each dimension is quantised by its exact quantiles, the rows are sorted by their cell's Hilbert index,
and the sorted rows are split into equal-sized shards. Only native DataFrame expressions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    col,
    count,
    crc32,
    explode,
    expr,
    least,
    length,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tickmood.functions.columns import ColumnOrName, bind, column, floor_div
from tickmood.llm.corpus import read_corpus, temp_column_name, utf8_bytes
from tickmood.operators.numbering import write_with_row_numbers
from tickmood.sources.scratch import materialize

NUM_SHARDS = 16
CELL_BITS = 8
MAX_DIMENSIONS = 5


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a point whose coordinates have ``bits`` bits each."""
    num_dims = len(cells)
    if not 1 <= num_dims <= MAX_DIMENSIONS or not 1 <= bits <= 12:
        raise ValueError(
            f"the curve takes 1 to {MAX_DIMENSIONS} dimensions of 1 to 12 bits"
        )
    digits, next_states = (
        expr(f"array({', '.join(map(str, table))})")
        for table in _build_hilbert_tables(num_dims)
    )

    def encode_point(point: Column) -> Column:
        def encode_level(acc: Column, level: Column) -> Column:
            corner = sum(
                bit_get(point[axis], level).cast("int") * (1 << axis)
                for axis in range(num_dims)
            )
            table_index = acc["state"] * (1 << num_dims) + corner
            return struct(
                next_states[table_index].alias("state"),
                (acc["index"] * (1 << num_dims) + digits[table_index]).alias("index"),
            )

        initial = struct(lit(0).alias("state"), lit(0).cast("long").alias("index"))
        return aggregate(
            sequence(lit(bits - 1), lit(0), lit(-1)), initial, encode_level
        )["index"]

    return bind(array(*cells), encode_point)


def _build_hilbert_tables(num_dims: int) -> tuple[list[int], list[int]]:
    """Build lookup tables that map each state and cube corner to an index digit and the next state.

    A state is a cube orientation: an entry corner and an axis (Hamilton, "Compact Hilbert indices", 2006).
    """
    num_corners = 1 << num_dims
    gray_codes = [digit ^ digit >> 1 for digit in range(num_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        shift %= num_dims
        return (corner << shift | corner >> num_dims - shift) % num_corners

    digits, next_states = [], []
    for state in range(num_corners * num_dims):
        entry, axis = divmod(state, num_dims)
        for corner in range(num_corners):
            digit = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
            subcube_entry = gray_codes[(digit - 1) & ~1] if digit else 0
            odd_digit = (digit - 1) | 1
            subcube_axis = (odd_digit ^ odd_digit + 1).bit_length() - 1 if digit else 0
            digits.append(digit)
            next_states.append(
                (entry ^ rotate_left(subcube_entry, axis + 1)) * num_dims
                + (axis + subcube_axis + 1) % num_dims
            )
    return digits, next_states


def quantise_dimensions(
    df: DataFrame, dimensions: Sequence[Column], tie_break: Column, bits: int
) -> list[Column]:
    """Map each dimension to a cell in ``[0, 2 ** bits)`` by its value's mid-rank, with nulls first.

    A single sort ranks all dimensions, salted by ``tie_break`` to avoid skew. Only the quantile boundaries are collected.
    """
    num_cells = 1 << bits
    ranked_df = df.select(
        struct(
            *(value.alias(f"value_{axis}") for axis, value in enumerate(dimensions))
        ).alias("point"),
        tie_break.alias("tie"),
        explode(lit(list(range(len(dimensions))))).alias("axis"),
    )
    field_names = ranked_df.schema["point"].dataType.names
    value_cols = [
        when(col("axis") == axis, col("point")[name]).alias(name)
        for axis, name in enumerate(field_names)
    ]
    ranked_df, total_rows = write_with_row_numbers(
        ranked_df.select("axis", *value_cols, "tie"),
        ["axis", *field_names, "tie"],
        "place",
    )
    rows_per_axis = max(1, total_rows // len(dimensions))
    rank = (col("place") - 1) % rows_per_axis
    # With fewer rows than cells, one row can supply several quantile boundaries.
    boundary_count = floor_div((rank + 1) * num_cells, rows_per_axis) - floor_div(
        rank * num_cells, rows_per_axis
    )
    boundary_rows = sorted(
        ranked_df.withColumn("cuts", boundary_count).filter(col("cuts") > 0).collect(),
        key=lambda row: row.place,
    )

    def assign_cell(axis: int, value: Column) -> Column:
        boundaries = [
            row[field_names[axis]]
            for row in boundary_rows
            if row.axis == axis
            for _ in range(row.cuts)
        ]
        non_null_boundaries = lit(
            [boundary for boundary in boundaries if boundary is not None]
        )
        num_below, num_at_or_below = (
            size(F.filter(non_null_boundaries, predicate))
            for predicate in (lambda x: x < value, lambda x: x <= value)
        )
        num_nulls = boundaries.count(None)
        mid_rank = when(value.isNull(), num_nulls // 2).otherwise(
            num_nulls + shiftright(num_below + num_at_or_below, 1)
        )
        return least(mid_rank, lit(num_cells - 1))

    return [
        bind(value, lambda bound_value: assign_cell(axis, bound_value))
        for axis, value in enumerate(dimensions)
    ]


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[ColumnOrName],
    tie_break: Sequence[ColumnOrName] = ("doc_id",),
    shards: int = NUM_SHARDS,
    bits: int = CELL_BITS,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` to every row, replacing existing columns with those names.

    Shard row counts differ by at most one, and slots are numbered from 0 in curve order. Dimensions may be
    of any orderable type; nulls sort first. Rows within a cell are ordered by ``tie_break``, so a skewed cell
    can be split across shards. Duplicate rows each get their own slot. With fewer rows than shards, some
    shards are empty.
    """
    dimensions, index_col, row_number_col = (
        [column(value) for value in dimensions],
        temp_column_name(),
        temp_column_name(),
    )
    cells = quantise_dimensions(df, dimensions, xxhash64(*tie_break), bits)
    sorted_df, num_rows = write_with_row_numbers(
        df.withColumn(index_col, hilbert_index(cells, bits)),
        [index_col, *tie_break],
        row_number_col,
    )
    shard = floor_div((col(row_number_col) - 1) * shards, max(1, num_rows))
    slot = col(row_number_col) - 1 - floor_div(shard * num_rows + shards - 1, shards)
    new_columns = {
        "curve_index": col(index_col),
        "shard": shard.cast("int"),
        "slot": slot,
    }
    return sorted_df.withColumns(new_columns).drop(index_col, row_number_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_hilbert_shards`` to a new directory, partitioned by shard and in curve order.

    The rows are already stored in that order, so no shuffle is needed and a large shard is written by many tasks.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def compute_shard_stats(
    sharded_df: DataFrame, dimensions: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return per-shard statistics for data skipping: ``n_rows`` and each dimension's ``min_`` and ``max_``."""
    aggregations = (("min", F.min), ("max", F.max))
    bounds = [
        agg_fn(value).alias(f"{prefix}_{name}")
        for name, value in dimensions.items()
        for prefix, agg_fn in aggregations
    ]
    return sharded_df.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot on a Hilbert curve over language, source and size."""
    text_stats = (length(utf8_bytes("text")).cast("long") + 1).alias("size"), crc32(
        utf8_bytes("text")
    ).alias("text_crc32")
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", *text_stats
    )
    return assign_hilbert_shards(
        materialize(docs), ["lang", "source", "size"], ["text_crc32", "doc_id"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )
