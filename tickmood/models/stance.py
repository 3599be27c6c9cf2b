"""A stance classifier and a sentiment lexicon, both trained on posts labeled by their authors."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    ln,
    transform,
    when,
)

from tickmood.functions.columns import bind
from tickmood.functions.statistics import clamp
from tickmood.functions.text import clean_text, tokens
from tickmood.schemas import LEXICON_SCHEMA, SENTIMENT_LABELS
from tickmood.sources.datasets import read_table
from tickmood.sources.scratch import materialize, new_scratch_path, store

log = logging.getLogger(__name__)

# Common English negations, as they appear after text cleaning.
NEGATIONS = (
    "arent",
    "cannot",
    "cant",
    "didnt",
    "doesnt",
    "dont",
    "hardly",
    "isnt",
    "never",
    "no",
    "not",
    "nowhere",
    "wasnt",
    "without",
    "wont",
)

# Feature hashing keeps the number of features fixed regardless of vocabulary size.
HASH_BUCKETS = 1 << 16

# Most buckets are empty in a small archive, so stronger smoothing would let them outweigh the observed words.
_SMOOTHING = 0.1
_MAX_VALENCE = 4.0


def add_stance_features(posts_df: DataFrame) -> DataFrame:
    """Add ``words``, the distinct tokens of the title and body. Negated words are treated as separate tokens."""

    def mark_negations(words: Column) -> Column:
        def prefix_if_negated(word: Column, i: Column) -> Column:
            return when(
                get(words, i - 1).isin(*NEGATIONS), concat(lit("not "), word)
            ).otherwise(word)

        return transform(words, prefix_if_negated)

    token_arrays = (
        bind(tokens(clean_text(col_name)), mark_negations)
        for col_name in ("title", "selftext")
    )
    return posts_df.withColumn("words", array_distinct(concat(*token_arrays)))


def train_stance_model(train_df: DataFrame) -> PipelineModel:
    """Fit naive Bayes to predict ``stance`` from ``add_stance_features`` output. Training is count-based, not iterative."""
    return Pipeline(
        stages=[
            StringIndexer(
                inputCol="stance", outputCol="label", stringOrderType="alphabetAsc"
            ),
            HashingTF(inputCol="words", outputCol="features", numFeatures=HASH_BUCKETS),
            NaiveBayes(modelType="multinomial", smoothing=_SMOOTHING),
        ]
    ).fit(train_df)


def predict_stance(model: PipelineModel | None, features_df: DataFrame) -> DataFrame:
    """Add ``predicted_stance`` and ``confidence``. If ``model`` is None, predict neutral with confidence 0."""
    if model is None:
        return features_df.withColumns(
            {"predicted_stance": lit("neutral"), "confidence": lit(0.0)}
        )
    indexer, vectorizer, classifier = model.stages
    scored_df = classifier.transform(vectorizer.transform(features_df))
    return scored_df.select(
        *features_df.columns,
        lit(list(indexer.labels))[col("prediction").cast("int")].alias(
            "predicted_stance"
        ),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def score_posts(posts_df: DataFrame, model_dir: str) -> DataFrame:
    """Classify new posts with a saved model. Requires ``title`` and ``selftext`` columns."""
    return predict_stance(
        PipelineModel.load(f"{model_dir}/model"), add_stance_features(posts_df)
    ).drop("words")


def learn_valences(posts_df: DataFrame, min_posts: int = 5) -> DataFrame:
    """Compute each word's valence as the smoothed log ratio of its document frequency in bullish and bearish posts."""
    is_bullish, is_bearish = (
        col("stance") == stance for stance in SENTIMENT_LABELS[:2]
    )
    polar_posts_df = posts_df.filter(is_bullish | is_bearish)
    total_bullish, total_bearish = polar_posts_df.agg(
        count_if(is_bullish), count_if(is_bearish)
    ).first()
    words = array_union(tokens(clean_text("title")), tokens(clean_text("selftext")))
    counts_df = (
        polar_posts_df.select("stance", explode(words).alias("token"))
        .groupBy("token")
        .agg(
            count_if(is_bullish).alias("bullish_posts"),
            count_if(is_bearish).alias("bearish_posts"),
        )
    )
    bullish_count = col("bullish_posts")
    bearish_count = col("bearish_posts")
    valence = ln((bullish_count + 1) / (total_bullish + 2)) - ln(
        (bearish_count + 1) / (total_bearish + 2)
    )
    return counts_df.filter(bullish_count + bearish_count >= min_posts).withColumn(
        "learned_valence", valence
    )


def to_lexicon(learned_df: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Convert learned valences to the lexicon schema, preserving existing intensifier and negation attributes."""
    return (
        learned_df.join(lexicon_df.drop("valence"), "token", "left")
        .withColumns(
            {
                "valence": clamp(col("learned_valence"), -_MAX_VALENCE, _MAX_VALENCE),
                "negates": coalesce("negates", lit(False)),
            }
        )
        .select(LEXICON_SCHEMA.names)
    )


def post_stance_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a bullish/bearish/neutral classifier and score every post in the archive.

    Every fifth labeled record is held out for testing. The model and its test accuracy are written to ``model_dir``.
    """
    model_dir = model_dir or new_scratch_path(spark, "stance")
    labeled_split = when(col("record_id") % 5 == 0, "test").otherwise("train")
    split = when(col("stance").isin(*SENTIMENT_LABELS), labeled_split).otherwise(
        "unlabelled"
    )
    archive_df = add_stance_features(read_table(spark, data_dir, "post_archive"))
    posts_df = materialize(
        archive_df.select("record_id", split.alias("split"), "stance", "words")
    )

    train_df = posts_df.filter(col("split") == "train")
    model = None if train_df.isEmpty() else train_stance_model(train_df)
    if model:
        model.save(f"{model_dir}/model")
    predictions_df = predict_stance(model, posts_df)

    is_correct = (col("predicted_stance") == col("stance")).cast("double")
    metrics_df = predictions_df.filter(col("split") == "test").agg(
        count("*").alias("test_records"), avg(is_correct).alias("accuracy")
    )
    log.info(
        "stance classifier: %s",
        store(metrics_df, f"{model_dir}/accuracy").first().asDict(),
    )
    return predictions_df.select("record_id", "split", "predicted_stance", "confidence")


def learned_lexicon(
    spark: SparkSession, data_dir: str, lexicon_dir: str | None = None
) -> DataFrame:
    """Learn a market-specific lexicon from labeled posts, save it, and compare it with the current lexicon."""
    lexicon_df = read_table(spark, data_dir, "sentiment_lexicon")
    learned_df = materialize(
        learn_valences(read_table(spark, data_dir, "post_archive"))
    )
    store(
        to_lexicon(learned_df, lexicon_df),
        lexicon_dir or new_scratch_path(spark, "learned_lexicon"),
    )
    return learned_df.join(
        lexicon_df.select("token", col("valence").alias("known_valence")),
        "token",
        "left",
    )
