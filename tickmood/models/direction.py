"""Forecast whether a ticker's price rises in the next minute."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lit,
    log1p,
    nanvl,
    signum,
    tanh,
    when,
)

from tickmood.functions.clock import instant
from tickmood.functions.market import is_positive
from tickmood.operators.numbering import write_with_row_numbers
from tickmood.operators.series import MinuteBlocks
from tickmood.plans.signals import minute_log_return
from tickmood.sources.datasets import read_minutes
from tickmood.sources.scratch import materialize, new_scratch_path, store

log = logging.getLogger(__name__)

# Returns are squashed with tanh at this scale, so that one misquoted price cannot dominate the fit.
_LARGE_RETURN = 0.01


def build_direction_features(minutes: DataFrame) -> DataFrame:
    """Build each minute's feature array ``inputs``, without look-ahead, and its label ``went_up``.

    ``went_up`` is null unless the next minute has a different price and both prices are positive.
    """
    blocks = MinuteBlocks(minutes, before=1, after=1)
    price = col("avg_price")
    next_price = blocks.at("avg_price", 1)
    sentiment = col("combined_sentiment")
    feature_columns = (
        col("social_sentiment"),
        col("news_sentiment"),
        signum(sentiment),
        blocks.at(sentiment, -1),
        tanh(minute_log_return(blocks) / _LARGE_RETURN),
        sentiment * tanh(log1p("rvol")),
    )
    features_df = blocks.rows.withColumns(
        {
            "inputs": array(
                *(
                    coalesce(nanvl(feature, lit(0.0)), lit(0.0))
                    for feature in feature_columns
                )
            ),
            "went_up": when(
                is_positive(price) & is_positive(next_price) & (next_price != price),
                next_price > price,
            ),
        }
    )
    return blocks.without_margins(features_df).select(
        "window_start", "ticker", "combined_sentiment", "went_up", "inputs"
    )


def find_test_split_start(examples: DataFrame) -> datetime | None:
    """Return the first minute of the test set in a chronological 80/20 split of the distinct minutes."""
    minutes, count = write_with_row_numbers(
        examples.select("window_start").distinct(), ["window_start"], "place"
    )
    return (
        minutes.filter(col("place") > count * 4 // 5)
        .agg(F.min("window_start"))
        .first()[0]
    )


def train_direction_model(examples: DataFrame) -> LogisticRegressionModel:
    train_df = examples.select(
        array_to_vector(col("inputs")).alias("features"), col("went_up").cast("double")
    )
    return LogisticRegression(
        labelCol="went_up", family="binomial", regParam=0.01, maxIter=25, tol=1e-4
    ).fit(train_df)


def predict_direction(
    model: LogisticRegressionModel | None, features_df: DataFrame
) -> DataFrame:
    """Add ``up_probability``, which defaults to 0.5 if there is no model."""
    if model is None:
        return features_df.withColumn("up_probability", lit(0.5))
    scored_df = model.transform(
        features_df.withColumn("features", array_to_vector(col("inputs")))
    )
    return scored_df.select(
        *features_df.columns,
        vector_to_array(col("probability"))[1].alias("up_probability"),
    )


def forecast_direction(minutes: DataFrame, model_dir: str) -> DataFrame:
    """Load a saved model and predict the probability of a price rise after each of the given minutes."""
    model = LogisticRegressionModel.load(f"{model_dir}/model")
    return predict_direction(model, build_direction_features(minutes)).select(
        "window_start", "ticker", "up_probability"
    )


def price_direction_forecast(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a next-minute price direction classifier on earlier data and return predictions for the later test set.

    The model is saved to ``model_dir``, along with its test accuracy and that of a sentiment-sign baseline.
    """
    model_dir = model_dir or new_scratch_path(spark, "direction")
    examples = materialize(
        build_direction_features(read_minutes(spark, data_dir)).filter(
            col("went_up").isNotNull()
        )
    )
    is_test = col("window_start") >= instant(find_test_split_start(examples))

    train_df = examples.filter(~is_test)
    model = None if train_df.isEmpty() else train_direction_model(train_df)
    if model:
        model.save(f"{model_dir}/model")
    predictions = predict_direction(model, examples.filter(is_test))

    predicted_labels = {
        "model_accuracy": col("up_probability") > 0.5,
        "sentiment_accuracy": col("combined_sentiment") > 0,
    }
    accuracy = predictions.agg(
        F.count("*").alias("test_examples"),
        *(
            avg((predicted == col("went_up")).cast("double")).alias(name)
            for name, predicted in predicted_labels.items()
        ),
    )
    log.info(
        "direction forecast: %s",
        store(accuracy, f"{model_dir}/accuracy").first().asDict(),
    )
    return predictions.select("window_start", "ticker", "went_up", "up_probability")
