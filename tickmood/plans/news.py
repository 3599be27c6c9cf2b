"""News analytics: price impact, source bias and ticker co-mentions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
    when,
)

from tickmood.concurrency import run_concurrently
from tickmood.functions.clock import add_minutes, window_start
from tickmood.functions.columns import all_not_null
from tickmood.functions.market import is_positive, relative_change
from tickmood.operators.joins import join_lookup, union_by_name
from tickmood.operators.timejoins import with_latest_tick
from tickmood.plans.silver import SilverViews, standardize
from tickmood.schemas import NEWS_FEED, SOCIAL_FEED
from tickmood.sources.datasets import read_table
from tickmood.sources.scratch import materialize


def with_surrounding_prices(
    articles: DataFrame, ticks: DataFrame, horizon: int = 5
) -> DataFrame:
    """Add the last prices in the ``horizon`` minutes before and after each article, and their relative change."""
    join_keys = ["ticker", "timestamp"]
    # Materialize both inputs because each is read several times below.
    articles, ticks = run_concurrently(
        articles.sparkSession,
        [
            partial(materialize, articles.select(*join_keys, "url", "sentiment_score")),
            partial(
                materialize,
                ticks.filter(is_positive("price")).select(*join_keys, "price"),
            ),
        ],
    )
    lookup_times = (
        articles.select(join_keys)
        .distinct()
        .select(
            "ticker",
            col("timestamp").alias("published"),
            explode(lit([0, horizon])).alias("ahead"),
        )
    )
    lookup_times = lookup_times.withColumn(
        "timestamp", add_minutes("published", col("ahead"))
    )
    asof_prices = with_latest_tick(lookup_times, ticks, "price", within_minutes=horizon)
    prices = asof_prices.groupBy("ticker", col("published").alias("timestamp")).agg(
        F.max(when(col("ahead") == 0, col("price"))).alias("price_before"),
        F.max(when(col("tick_time") > col("published"), col("price"))).alias(
            "price_after"
        ),
    )
    articles_with_prices = join_lookup(articles, prices, join_keys, "left")
    return articles_with_prices.withColumn(
        "price_change", relative_change("price_before", "price_after")
    )


def compute_source_bias(articles: DataFrame) -> DataFrame:
    """Compute each source's sentiment bias relative to other sources for the same ticker and hour.

    The peer mean is derived by subtracting the source's totals from the hourly totals, which avoids
    a row-level self-join.
    """
    group_keys = ["ticker", "hour"]
    valid_articles = articles.filter(all_not_null("source")).withColumn(
        "hour", window_start("timestamp", 60)
    )
    source_totals = materialize(
        valid_articles.groupBy(*group_keys, "source").agg(
            count("*").alias("rows"), F.sum("sentiment_score").alias("score")
        )
    )
    hourly_totals = source_totals.groupBy(*group_keys).agg(
        F.sum("rows").alias("all_rows"), F.sum("score").alias("all_score")
    )
    peer_mean = try_divide(
        col("all_score") - col("score"), col("all_rows") - col("rows")
    )
    compared_count = F.sum(when(peer_mean.isNotNull(), col("rows")).otherwise(0))
    return (
        join_lookup(source_totals, hourly_totals, group_keys)
        .groupBy("source")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("score") / F.sum("rows")).alias("mean_sentiment"),
            compared_count.alias("compared_count"),
            try_divide(
                F.sum(col("score") - col("rows") * peer_mean), compared_count
            ).alias("bias"),
        )
    )


def count_co_mentions(articles: DataFrame, posts: DataFrame) -> DataFrame:
    """Count the articles and posts that mention each ticker pair, and compute the pair's Jaccard overlap.

    Documents with the same ticker set are collapsed into one weighted row. Pairs are partially aggregated
    in the task that generates them, and self-pairs provide each ticker's own document count.
    """
    pair_keys = ["ticker_a", "ticker_b"]

    def count_pairs(df: DataFrame, id_col: str, count_col: str) -> DataFrame:
        by_document = df.filter(all_not_null("ticker", id_col)).groupBy(
            "timestamp", id_col
        )
        ticker_sets = (
            by_document.agg(sort_array(collect_set("ticker")).alias("tickers"))
            .groupBy("tickers")
            .count()
        )
        exploded = ticker_sets.select(
            "*", posexplode("tickers").alias("place", "ticker_a")
        )
        remaining_tickers = F.slice("tickers", col("place") + 1, size("tickers"))
        return (
            exploded.withColumn("ticker_b", explode(remaining_tickers))
            .groupBy(*pair_keys)
            .agg(F.sum("count").alias(count_col))
        )

    feed_counts = union_by_name(
        [
            count_pairs(articles, "url", "article_count"),
            count_pairs(posts, "author", "post_count"),
        ]
    ).fillna(0)
    sum_exprs = (F.sum(name).alias(name) for name in ("article_count", "post_count"))
    counts = materialize(feed_counts.groupBy(*pair_keys).agg(*sum_exprs))
    doc_count = col("article_count") + col("post_count")
    ticker_totals = counts.filter(col("ticker_a") == col("ticker_b")).select(
        "ticker_a", doc_count
    )
    pairs = counts.filter(col("ticker_a") != col("ticker_b"))
    for side in "ab":
        pairs = pairs.join(
            ticker_totals.toDF(f"ticker_{side}", f"texts_{side}"), f"ticker_{side}"
        )
    return pairs.select(
        *counts.columns,
        (doc_count / (col("texts_a") + col("texts_b") - doc_count)).alias("overlap"),
    )


def news_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an event study of each tagged ticker's price at article publication and five minutes later."""
    silver = SilverViews(spark, data_dir)
    return with_surrounding_prices(silver.articles(keyless=False), silver.ticks())


def news_source_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each news source's sentiment with that of other sources for the same ticker and hour."""
    return compute_source_bias(SilverViews(spark, data_dir).articles())


def ticker_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often two tickers are mentioned in the same article or post."""
    articles, posts = (
        standardize(read_table(spark, data_dir, feed.bronze_name), feed)
        for feed in (NEWS_FEED, SOCIAL_FEED)
    )
    return count_co_mentions(articles, posts)
