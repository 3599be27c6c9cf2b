"""Principal component analysis (PCA) of sentiment across tickers.

The covariance matrix is never materialized. Each iteration multiplies it by a small, fixed-size block of vectors
in one pass over the minute data, then refines the block (LOBPCG; Knyazev, SIAM J. Sci. Comput. 2001).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from tickmood.operators.gram import collect_sparse_vector
from tickmood.operators.joins import join_lookup
from tickmood.plans.comovement import summarize_tickers
from tickmood.schemas import DOUBLE, INT, STRING, build_schema
from tickmood.sources.datasets import read_minutes
from tickmood.sources.scratch import ScratchDirectory, create_small_df

LOADINGS_SCHEMA = build_schema(
    factor=INT,
    ticker=STRING,
    loading=DOUBLE,
    factor_variance=DOUBLE,
    variance_share=DOUBLE,
)

# Limits the block of vectors serialized with each task to about 200 MB.
MAX_TICKERS = 500_000

_OVERSAMPLING_VECTORS = 13
_RESIDUAL_TOLERANCE = 1e-7


def compute_factor_loadings(
    minutes_df: DataFrame,
    num_factors: int = 3,
    oversampling: int = _OVERSAMPLING_VECTORS,
) -> DataFrame:
    """Compute each ticker's loadings on the top eigenvectors of the covariance of zero-filled combined sentiment.

    Each iteration sends ``3 * (num_factors + oversampling)`` values per ticker to the executors and back.
    """
    spark, (num_minutes, num_tickers, tickers_df) = (
        minutes_df.sparkSession,
        summarize_tickers(minutes_df),
    )
    if num_tickers > MAX_TICKERS:
        raise ValueError(
            f"{num_tickers} tickers are more than the {MAX_TICKERS} whose factors can be held in memory"
        )
    if num_minutes < 2:
        return create_small_df(spark, [], LOADINGS_SCHEMA)
    num_factors = min(num_factors, num_tickers)
    vector_agg = collect_sparse_vector(
        col("place") - 1, col("combined_sentiment") - col("centre")
    )
    minute_vectors_df = (
        join_lookup(minutes_df, tickers_df, ["ticker"])
        .groupBy("window_start")
        .agg(vector_agg)
    )
    ticker_stats = (
        tickers_df.select("place", "total", "spread").toArrow().sort_by("place")
    )
    totals = ticker_stats["total"].to_numpy()
    total_scatter = pc.sum(ticker_stats["spread"]).as_py()
    with ScratchDirectory(spark) as scratch:
        sparse_rows_df = scratch.keep(
            minute_vectors_df.select("vector.name", "vector.value")
        )

        def multiply_scatter_matrix(block: np.ndarray) -> np.ndarray:
            return (
                _multiply_gram(sparse_rows_df, block)
                - np.outer(totals, totals @ block) / num_minutes
            )

        eigenvalues, eigenvectors = _compute_top_eigenpairs(
            multiply_scatter_matrix,
            num_tickers,
            num_factors,
            min(num_tickers, num_factors + oversampling),
        )

    eigenvectors *= np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(num_factors)]
    )
    ticker_idx, factor_idx = np.indices(eigenvectors.shape, np.int32).reshape(2, -1)
    columns = {
        "factor": factor_idx + 1,
        "place": ticker_idx + 1,
        "loading": eigenvectors.ravel(),
        "value": eigenvalues.clip(0)[factor_idx],
    }
    loadings_df = (
        spark.createDataFrame(pa.table(columns))
        .join(tickers_df, "place")
        .withColumns(
            {
                "factor_variance": col("value") / (num_minutes - 1),
                "variance_share": try_divide("value", lit(total_scatter)),
            }
        )
    )
    return loadings_df.select(LOADINGS_SCHEMA.names)


def _multiply_gram(sparse_rows_df: DataFrame, block: np.ndarray) -> np.ndarray:
    """Compute ``X.T @ X @ block``, where ``X`` is a sparse matrix with one row per minute."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(block.T.shape)
        for batch in batches:
            minute_idx = pc.list_parent_indices(batch["name"]).to_numpy()
            ticker_idx, values = (
                batch[name].flatten().to_numpy() for name in ("name", "value")
            )
            for vector, acc in zip(block.T, partial_sums):
                acc += np.bincount(
                    ticker_idx,
                    values
                    * np.bincount(minute_idx, values * vector[ticker_idx])[minute_idx],
                    len(vector),
                )
        yield pa.record_batch(
            {"cell": np.arange(partial_sums.size), "product": partial_sums.T.ravel()}
        )

    product_df = (
        sparse_rows_df.mapInArrow(multiply_partition, "cell long, product double")
        .groupBy("cell")
        .sum("product")
    )
    return product_df.toArrow().sort_by("cell")[1].to_numpy().reshape(block.shape)


def _compute_top_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray],
    dimension: int,
    num_eigenpairs: int,
    block_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run LOBPCG, keeping the top Ritz vectors in the span of the current vectors, residuals and previous vectors."""
    basis, previous_vectors = np.random.default_rng(0).standard_normal(
        (dimension, 3 * block_size)
    ), np.empty((dimension, 0))
    while True:
        basis = np.linalg.qr(basis)[0]
        transformed_basis = matmul(basis)
        eigenvalues, coefficients = (
            array[..., : -block_size - 1 : -1]
            for array in np.linalg.eigh(basis.T @ transformed_basis)
        )
        eigenvectors = basis @ coefficients
        residuals = transformed_basis @ coefficients - eigenvectors * eigenvalues
        if basis.shape[1] == dimension or not np.linalg.norm(
            residuals[:, :num_eigenpairs]
        ) > _RESIDUAL_TOLERANCE * abs(eigenvalues[0]):
            return eigenvalues[:num_eigenpairs], eigenvectors[:, :num_eigenpairs]
        basis, previous_vectors = (
            np.hstack([eigenvectors, residuals, previous_vectors]),
            eigenvectors,
        )


def sentiment_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three common factors that explain the most sentiment variance across tickers."""
    return compute_factor_loadings(read_minutes(spark, data_dir))
