"""Sentiment correlation and clustering across tickers."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tickmood.functions.statistics import clamp, has_multiple_values
from tickmood.operators.gram import (
    symmetrize_pairs,
    compute_gram_matrix,
    collect_sparse_vector,
)
from tickmood.operators.graphs import connected_components
from tickmood.operators.numbering import write_with_row_numbers
from tickmood.sources.datasets import read_minutes
from tickmood.sources.scratch import materialize

_CELLS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class ScatterMatrix:
    """The centred sums of products of the tickers' sentiment series.

    ``tickers`` holds each ticker's 1-based index (``place``) and centred sum of squares (``spread``).
    ``cells`` holds the upper triangle: ``ticker``, ``place`` and ``spread`` for both tickers in a pair,
    and their ``comoment``.
    """

    minute_count: int
    ticker_count: int
    tickers: DataFrame
    cells: DataFrame


def summarize_tickers(minutes_df: DataFrame) -> tuple[int, int, DataFrame]:
    """Return the minute count, ticker count and per-ticker ``place``, ``centre``, centred ``total`` and ``spread``."""
    sentiment = col("combined_sentiment")
    minute_count = minutes_df.select("window_start").distinct().count()
    row_count, mean = count("*"), avg(sentiment)
    observed_sum_squares = when(
        has_multiple_values(sentiment), var_pop(sentiment) * row_count
    ).otherwise(0.0)
    # A series with no missing minutes may be nearly constant; centring it first avoids catastrophic cancellation.
    is_complete = row_count == minute_count
    stats_df = minutes_df.groupBy("ticker").agg(
        when(is_complete, mean).otherwise(0.0).alias("centre"),
        when(is_complete, 0.0).otherwise(F.sum(sentiment)).alias("total"),
        (
            observed_sum_squares
            + mean * mean * row_count * (minute_count - row_count) / minute_count
        ).alias("spread"),
    )
    tickers_df, ticker_count = write_with_row_numbers(stats_df, ["ticker"], "place")
    return minute_count, ticker_count, tickers_df


def compute_sentiment_scatter(minutes_df: DataFrame) -> ScatterMatrix:
    """Compute the scatter matrix of combined sentiment, treating a ticker's missing minutes as 0.

    Zeros don't affect a sum of products, so they are never materialized. The history is shuffled once
    into one sparse vector per minute and multiplied in blocks; only the result has a row per ticker pair.
    """
    minute_count, ticker_count, tickers_df = summarize_tickers(minutes_df)
    joined_df = minutes_df.join(tickers_df.select("ticker", "centre"), "ticker")
    deviation = col("combined_sentiment") - col("centre")
    vectors_df = joined_df.groupBy("window_start").agg(
        collect_sparse_vector("ticker", deviation)
    )
    products_df = compute_gram_matrix(vectors_df).toDF(
        "ticker_a", "ticker_b", "product"
    )

    comoment = (
        coalesce("product", lit(0.0)) - col("total_a") * col("total_b") / minute_count
    )
    cells_df = _build_upper_triangle(tickers_df, ticker_count).join(
        products_df, ["ticker_a", "ticker_b"], "left"
    )
    return ScatterMatrix(
        minute_count,
        ticker_count,
        tickers_df,
        cells_df.withColumn("comoment", comoment),
    )


def _build_upper_triangle(tickers_df: DataFrame, ticker_count: int) -> DataFrame:
    """Generate the upper triangle's ticker pairs, scaling the partition count with the matrix size."""

    def select_with_suffix(suffix: str) -> DataFrame:
        return tickers_df.select(
            *(
                col(name).alias(name + suffix)
                for name in ("place", "ticker", "total", "spread")
            )
        )

    left_df = select_with_suffix("_a").repartition(
        math.ceil((ticker_count**2 + 1) / _CELLS_PER_TASK), "place_a"
    )
    return left_df.withColumn(
        "place_b", explode(sequence("place_a", lit(ticker_count)))
    ).join(select_with_suffix("_b"), "place_b")


def compute_correlation_triangle(scatter: ScatterMatrix) -> DataFrame:
    """Compute the Pearson ``correlation`` for all ``ticker_a <= ticker_b``; null if either series is constant."""
    denominator = sqrt(col("spread_a") * col("spread_b"))
    is_diagonal = col("place_a") == col("place_b")
    correlation = when(is_diagonal, 1.0).otherwise(
        clamp(try_divide("comoment", denominator), -1.0, 1.0)
    )
    return scatter.cells.select(
        "ticker_a", "ticker_b", when(denominator > 0, correlation).alias("correlation")
    )


def compute_correlation_matrix(minutes_df: DataFrame) -> DataFrame:
    return symmetrize_pairs(
        compute_correlation_triangle(compute_sentiment_scatter(minutes_df)),
        "ticker_a",
        "ticker_b",
    )


def cluster_tickers(scatter: ScatterMatrix, min_correlation: float = 0.5) -> DataFrame:
    """Cluster tickers into connected components, linking pairs with a correlation of at least ``min_correlation``."""
    is_edge = (col("correlation") >= min_correlation) & (
        col("ticker_a") != col("ticker_b")
    )
    edges_df = materialize(
        compute_correlation_triangle(scatter)
        .filter(is_edge)
        .select("ticker_a", "ticker_b")
        .toDF("a", "b")
    )
    degrees_df = (
        symmetrize_pairs(edges_df, "a", "b")
        .groupBy(col("a").alias("ticker"))
        .agg(count("*").alias("link_count"))
    )
    clusters_df = connected_components(edges_df).toDF(
        "ticker", "cluster_id", "cluster_size"
    )
    joined_df = (
        scatter.tickers.select("ticker")
        .join(clusters_df, "ticker", "left")
        .join(degrees_df, "ticker", "left")
    )
    singleton_defaults = {"cluster_size": 1, "link_count": 0}
    return joined_df.withColumn("cluster_id", coalesce("cluster_id", "ticker")).fillna(
        singleton_defaults
    )


def sentiment_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of combined sentiment for every ordered pair of tickers, over all stored minutes."""
    return compute_correlation_matrix(read_minutes(spark, data_dir))


def sentiment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of tickers linked by correlated sentiment, directly or transitively."""
    return cluster_tickers(compute_sentiment_scatter(read_minutes(spark, data_dir)))
