"""Distributed Gram matrix computation (sums of pairwise products)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    size,
    struct,
    when,
)

from tickmood.functions.columns import ColumnOrName, column

MAX_CELLS_IN_MEMORY = 4_000_000


def collect_sparse_vector(name_col: ColumnOrName, value_col: ColumnOrName) -> Column:
    """Aggregate a group into the ``vector`` column for ``compute_gram_matrix``. Names must be unique per group."""
    return collect_list(
        struct(column(name_col).alias("name"), column(value_col).alias("value"))
    ).alias("vector")


def compute_gram_matrix(
    vectors_df: DataFrame,
    weight: Column | float = 1.0,
    cells: int = MAX_CELLS_IN_MEMORY,
) -> DataFrame:
    """Compute ``product``, the weighted sum of value products over all vectors, for each pair ``name_a <= name_b``.

    A self-join would emit every pair of every vector. Instead, each task multiplies dense blocks of at
    most ``cells`` values, thousands of vectors at a time, and emits one partial sum per pair and block.
    Pairs whose sum is zero may be omitted.
    """

    def multiply_block(
        names: pa.Array, row_idx, col_idx, values, weights
    ) -> Iterator[pa.RecordBatch]:
        name_idx, col_idx = np.unique(col_idx, return_inverse=True)
        block = np.zeros((len(weights), len(name_idx)))
        block[row_idx, col_idx] = values
        cols_per_chunk = max(1, cells // len(name_idx))
        for col_start in range(0, len(name_idx), cols_per_chunk):
            products = np.triu(
                (block[:, col_start : col_start + cols_per_chunk] * weights[:, None]).T
                @ block[:, col_start:]
            )
            a, b = np.nonzero(products)
            pairs = [
                names.take(name_idx[col_start + a]),
                names.take(name_idx[col_start + b]),
                products[a, b],
            ]
            yield pa.record_batch(pairs, names=["name_a", "name_b", "product"])

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_names = batch["names"].flatten()
            names = pc.unique(flat_names).sort()
            col_idx = pc.index_in(flat_names, names).to_numpy()
            row_idx = pc.list_parent_indices(batch["names"]).to_numpy()
            values = batch["values"].flatten().to_numpy()
            weights = batch["weight"].to_numpy()
            rows_per_block = max(1, cells // len(names))
            for row_start in range(0, batch.num_rows, rows_per_block):
                block_slice = slice(
                    *np.searchsorted(row_idx, [row_start, row_start + rows_per_block])
                )
                yield from multiply_block(
                    names,
                    row_idx[block_slice] - row_start,
                    col_idx[block_slice],
                    values[block_slice],
                    weights[row_start : row_start + rows_per_block],
                )

    arrays_df = vectors_df.filter(size("vector") > 0).select(
        col("vector.name").alias("names"),
        col("vector.value").cast("array<double>").alias("values"),
        lit(weight).cast("double").alias("weight"),
    )
    partial_sums_df = arrays_df.mapInArrow(
        multiply_partition, "name_a string, name_b string, product double"
    )
    return partial_sums_df.groupBy("name_a", "name_b").agg(
        F.sum("product").alias("product")
    )


def symmetrize_pairs(pairs_df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Return each pair in both directions, emitting self-pairs only once."""
    forward = struct(col_a, col_b)
    reverse = struct(col(col_b).alias(col_a), col(col_a).alias(col_b))
    directions = when(col(col_a) == col(col_b), array(forward)).otherwise(
        array(forward, reverse)
    )
    return pairs_df.select(
        inline(directions),
        *(name for name in pairs_df.columns if name not in (col_a, col_b)),
    )
