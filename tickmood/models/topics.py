"""Topic modeling of news by non-negative matrix factorization (NMF) of the document-term matrix.

The full vocabulary is hashed into a fixed number of features. Boilerplate and ticker-specific names are
down-weighted so that topics reflect subject matter. The factors are fitted by alternating least squares, with
negative values clipped to zero (Berry et al., 2007). Each iteration is one pass over the articles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    arrow_udf,
    avg,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    posexplode_outer,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from tickmood.functions.market import standard_ticker
from tickmood.functions.statistics import weighted_mean
from tickmood.functions.text import clean_text, concat_texts
from tickmood.operators.keyed import latest_per_key
from tickmood.operators.lexicon import Lexicon
from tickmood.plans.silver import read_lexicon, with_parsed_timestamp
from tickmood.schemas import DOUBLE, INT, NEWS_FEED, STRING, STRING_ARRAY, build_schema
from tickmood.sources.datasets import read_table
from tickmood.sources.scratch import materialize, create_small_df

TICKER_TOPICS_SCHEMA = build_schema(
    ticker=STRING,
    topic_id=INT,
    top_words=STRING_ARRAY,
    topic_share=DOUBLE,
    mean_sentiment=DOUBLE,
)

HASH_BUCKETS = 1 << 16
NUM_ITERATIONS = 12

_MIN_WEIGHT_FACTOR = 0.05
_NUM_TOP_WORDS = 8

# Maps a batch of article features to its sparse matrix in COO format (row, column, value) and per-article topic weights.
TopicMixtureFunction = Callable[
    [pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
]


def tokenize_articles(bronze_news_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return distinct ``tickers``, ``words`` and ``features`` and the headline score for each article's latest version.

    Stop words and lexicon words are removed so that topics reflect subject matter rather than sentiment.
    """
    article_key = coalesce("url", col("arrival_id").cast("string"))
    latest_df = latest_per_key(
        with_parsed_timestamp(bronze_news_df).withColumn("url", article_key),
        ["timestamp", "url"],
        "arrival_id",
    )
    scored_df = lexicon.with_score(
        latest_df.withColumn("headline", clean_text("title")), "headline"
    )
    tokenized_df = lexicon.with_entries(
        scored_df.withColumn(
            "text", concat_texts("headline", clean_text("description"))
        ),
        "text",
    )
    stop_words = sorted(
        {
            word.replace("'", "")
            for word in StopWordsRemover.loadDefaultStopWords("english")
        }
    )
    articles_df = tokenized_df.select(
        array_distinct(
            array_compact(transform("related_tickers", standard_ticker))
        ).alias("tickers"),
        F.filter(
            array_except("words", "entries.token"), lambda word: ~word.isin(stop_words)
        ).alias("words"),
        "sentiment_score",
    )
    return articles_df.withColumn(
        "features", array_distinct(transform("words", _hash_word))
    )


def _hash_word(word: Column) -> Column:
    return pmod(xxhash64(word), lit(HASH_BUCKETS))


def compute_feature_weights(articles_df: DataFrame) -> np.ndarray:
    """Compute a positive weight for each feature that occurs in the articles.

    Common features and those concentrated on one ticker, such as company names, get lower weights. A feature gets
    a higher weight if its occurrences share a ticker more often than expected by chance, which boilerplate does not.
    """
    occurrences_df = articles_df.select("tickers", explode("features").alias("feature"))
    count = col("count").cast("double")
    mentions_df = materialize(
        occurrences_df.withColumn("ticker", explode("tickers"))
        .groupBy("feature", "ticker")
        .count()
    )
    coverage_df = mentions_df.groupBy("ticker").agg(F.sum(count).alias("coverage"))
    ticker_shares_df = coverage_df.withColumn(
        "share", col("coverage") / mentions_df.agg(F.sum(count)).scalar()
    )
    lift = try_divide(
        F.sum(count * (count - 1) / col("share")), F.sum(count) * (F.sum(count) - 1)
    )
    concentration_df = (
        mentions_df.join(ticker_shares_df, "ticker")
        .groupBy("feature")
        .agg(F.max(count).alias("top"), lift.alias("lift"))
    )
    feature_stats = (
        occurrences_df.groupBy("feature")
        .count()
        .join(concentration_df, "feature", "left")
        .fillna(0)
        .toArrow()
    )
    feature_idx, doc_freq, max_ticker_freq, lift = (
        column.to_numpy() for column in feature_stats.columns
    )
    weights = np.zeros(HASH_BUCKETS)
    if len(feature_idx):
        scaled_idf = np.log((articles_df.count() + 1) / doc_freq) / np.sqrt(
            doc_freq + doc_freq.mean()
        )
        weights[feature_idx] = (
            scaled_idf
            * (_MIN_WEIGHT_FACTOR + 1 - max_ticker_freq / doc_freq)
            * (_MIN_WEIGHT_FACTOR + np.clip(lift - 1, 0, 1))
        )
    return weights


def _make_mixture_function(
    feature_weights: np.ndarray, topics: np.ndarray
) -> TopicMixtureFunction:
    projection = np.linalg.pinv(topics @ topics.T) @ topics

    def compute_mixture(features: pa.Array) -> tuple[np.ndarray, ...]:
        row_idx = pc.list_parent_indices(features).to_numpy()
        col_idx = features.flatten().to_numpy()
        values = (
            feature_weights[col_idx]
            / np.sqrt(np.bincount(row_idx, feature_weights[col_idx] ** 2))[row_idx]
        )
        topic_weights = np.stack(
            [
                np.bincount(row_idx, values * coefficients[col_idx], len(features))
                for coefficients in projection
            ]
        )
        return row_idx, col_idx, values, np.maximum(topic_weights, 0.0)

    return compute_mixture


def fit_topics(
    articles_df: DataFrame,
    feature_weights: np.ndarray,
    count: int,
    num_iterations: int = NUM_ITERATIONS,
) -> np.ndarray:
    """Fit a topic-by-feature matrix with unit-norm rows. Only aggregates of that size are collected to the driver."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, HASH_BUCKETS + count))
        for batch in batches:
            row_idx, col_idx, values, topic_weights = compute_mixture(batch["features"])
            topic_feature_sums = [
                np.bincount(col_idx, values * weights[row_idx], HASH_BUCKETS)
                for weights in topic_weights
            ]
            sums += np.hstack([topic_feature_sums, topic_weights @ topic_weights.T])
        yield pa.record_batch({"cell": np.flatnonzero(sums), "value": sums[sums != 0]})

    rng = np.random.default_rng(0)
    topics = np.zeros((count, HASH_BUCKETS))
    for _ in range(num_iterations):
        # Randomly reinitialize empty topics.
        topics = _normalize_rows(
            np.where(
                topics.any(axis=1, keepdims=True),
                topics,
                rng.random(topics.shape) * (feature_weights > 0),
            )
        )
        compute_mixture = _make_mixture_function(feature_weights, topics)
        sums_df = (
            articles_df.select("features")
            .mapInArrow(compute_partial_sums, "cell long, value double")
            .groupBy("cell")
            .sum("value")
        )
        sums = np.bincount(
            *(column.to_numpy() for column in sums_df.toArrow().columns),
            count * (HASH_BUCKETS + count),
        )
        topic_feature_sums, topic_gram = np.hsplit(
            sums.reshape(count, -1), [HASH_BUCKETS]
        )
        topics = np.maximum(np.linalg.pinv(topic_gram) @ topic_feature_sums, 0.0)
    return _normalize_rows(topics)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def compute_topic_shares(feature_weights: np.ndarray, topics: np.ndarray) -> Column:
    """Return each article's topic distribution. Articles that match no topic get a uniform distribution."""
    compute_mixture = _make_mixture_function(feature_weights, topics)

    def compute_shares(features: pa.Array) -> pa.Array:
        topic_weights = compute_mixture(features)[-1].T
        topic_weights[~topic_weights.any(axis=1)] = 1
        return pa.array(
            list(topic_weights / topic_weights.sum(axis=1, keepdims=True)),
            pa.list_(pa.float64()),
        )

    return arrow_udf(compute_shares, "array<double>")("features")


def top_words(articles_df: DataFrame, topics: np.ndarray) -> list[list[str]]:
    """Return each topic's top features, each represented by the most frequent word in its hash bucket."""
    top_features = [
        [
            int(feature)
            for feature in np.argsort(-topic)[:_NUM_TOP_WORDS]
            if topic[feature] > 0
        ]
        for topic in topics
    ]
    words_df = articles_df.select(explode("words").alias("word")).withColumn(
        "feature", _hash_word(col("word"))
    )
    counts_df = (
        words_df.filter(col("feature").isin(sum(top_features, [])))
        .groupBy("feature", "word")
        .count()
    )
    word_by_feature = dict(
        counts_df.groupBy("feature")
        .agg(F.max(struct("count", "word"))["word"])
        .collect()
    )
    return [
        [word_by_feature[feature] for feature in features] for features in top_features
    ]


def summarize_topics_by_ticker(articles_df: DataFrame, count: int = 12) -> DataFrame:
    """Compute the mean share and share-weighted sentiment of each topic for every ticker with news."""
    feature_weights = compute_feature_weights(articles_df)
    topics = fit_topics(articles_df, feature_weights, count)
    article_topics_df = articles_df.select(
        "tickers",
        "sentiment_score",
        posexplode_outer(compute_topic_shares(feature_weights, topics)),
    )
    shares_df = article_topics_df.toDF(
        "tickers", "tone", "topic_id", "share"
    ).withColumn("ticker", explode("tickers"))
    summary_df = shares_df.groupBy("ticker", "topic_id").agg(
        avg("share").alias("topic_share"),
        weighted_mean("tone", "share").alias("mean_sentiment"),
    )
    labels_df = create_small_df(
        articles_df.sparkSession,
        enumerate(top_words(articles_df, topics)),
        build_schema(topic_id=INT, top_words=STRING_ARRAY),
    )
    return summary_df.join(labels_df, "topic_id").select(TICKER_TOPICS_SCHEMA.names)


def news_topics(spark: SparkSession, data_dir: str, count: int = 12) -> DataFrame:
    """Extract topics from news coverage and report each topic's share and sentiment per ticker."""
    articles_df = tokenize_articles(
        read_table(spark, data_dir, NEWS_FEED.bronze_name),
        read_lexicon(spark, data_dir),
    )
    return summarize_topics_by_ticker(materialize(articles_df), count)
