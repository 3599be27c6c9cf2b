"""K-means clustering of ticker minutes into market states by sentiment, relative volume and volatility."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tickmood.functions.columns import all_of
from tickmood.functions.statistics import has_multiple_values
from tickmood.sources.datasets import read_minutes
from tickmood.sources.files import HadoopPath
from tickmood.sources.scratch import new_scratch_path


def _feature_columns() -> list[Column]:
    return [
        col("combined_sentiment"),
        log1p("rvol"),
        try_divide("volatility", "avg_price"),
    ]


def filter_valid_features(minutes_df: DataFrame) -> DataFrame:
    """Keep rows with a positive price, a non-negative relative volume and finite features."""
    all_finite = all_of(F.abs(feature) < float("inf") for feature in _feature_columns())
    return minutes_df.filter((col("avg_price") > 0) & (col("rvol") >= 0) & all_finite)


@dataclass(frozen=True)
class StateModel:
    """Feature standardization parameters and each state's centroid in the standardized space."""

    means: list[float]
    factors: list[float]
    centres: list[list[float]]

    def point(self) -> list[Column]:
        return [
            (feature - mean) * scale
            for feature, mean, scale in zip(
                _feature_columns(), self.means, self.factors
            )
        ]

    def nearest(self) -> Column:
        """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's ``state_id``."""
        scaled_features = self.point()
        candidates = (
            struct(
                sum((x - c) * (x - c) for x, c in zip(scaled_features, centroid)).alias(
                    "distance"
                ),
                lit(state_id).alias("state_id"),
            )
            for state_id, centroid in enumerate(self.centres)
        )
        return array_min(array(*candidates))

    def assign(self, minutes_df: DataFrame) -> DataFrame:
        state_id = self.nearest()["state_id"].alias("state_id")
        return filter_valid_features(minutes_df).select(
            "window_start", "ticker", state_id
        )

    def save(self, spark: SparkSession, path: str) -> None:
        HadoopPath(spark, path).write_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StateModel:
        return cls(**json.loads(HadoopPath(spark, path).read_text()))


def fit_states(minutes_df: DataFrame, num_states: int = 4, seed: int = 1) -> StateModel:
    """Run k-means on the standardized features and number the states by ascending mean sentiment."""
    valid_df = filter_valid_features(minutes_df)
    features = _feature_columns()
    row_count, means, scales = valid_df.agg(
        count("*"),
        array(*(coalesce(avg(feature), lit(0.0)) for feature in features)),
        array(
            *(
                when(has_multiple_values(feature), 1 / stddev_pop(feature)).otherwise(
                    0.0
                )
                for feature in features
            )
        ),
    ).first()
    model = StateModel(means, scales, [[0.0] * len(features)])
    if not row_count:
        return model
    scaled_features = array(*model.point())
    kmeans_model = KMeans(k=num_states, seed=seed, tol=0.02).fit(
        valid_df.select(array_to_vector(scaled_features).alias("features"))
    )
    centroids = [centroid.tolist() for centroid in kmeans_model.clusterCenters()]

    # k-means can produce empty clusters. Reseed each one with the point farthest from its nearest centroid.
    while True:
        nearest = replace(model, centres=centroids).nearest()
        cluster_stats = (
            valid_df.select("*", nearest.alias("nearest"))
            .groupBy("nearest.state_id")
            .agg(
                avg("combined_sentiment").alias("sentiment"),
                F.max(struct("nearest.distance", scaled_features.alias("point"))).alias(
                    "furthest"
                ),
                has_multiple_values(scaled_features).alias("divisible"),
            )
            .collect()
        )
        cluster_stats.sort(key=lambda cluster: (cluster.sentiment, cluster.state_id))
        centroids = [centroids[cluster.state_id] for cluster in cluster_stats]
        outliers = [cluster.furthest for cluster in cluster_stats if cluster.divisible]
        if len(centroids) == num_states or not outliers:
            return replace(model, centres=centroids)
        centroids.append(max(outliers).point)


def market_state_clusters(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster ticker minutes into four market states and save the model for scoring new data."""
    minutes_df = read_minutes(spark, data_dir)
    model = fit_states(minutes_df)
    model.save(spark, model_path or new_scratch_path(spark, "states.json"))
    return model.assign(minutes_df)
