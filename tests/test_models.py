"""Tests for the models on held-out rows and on synthetic time series and text with known ground truth."""

from __future__ import annotations

import random
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from tests import odd_rows
from tests.support import (
    assert_same_rows,
    at,
    dataset,
    collect_rows,
    run_sql,
    write_dataset,
)
from tickmood.models import direction, factors, regimes, stance, states, topics
from tickmood.plans.serving import with_sector
from tickmood.plans.serving_sql import SENTIMENT_PIVOT
from tickmood.sources.datasets import read_minutes, read_table


def test_stance_classifier_beats_majority_baseline_on_held_out_posts(spark, tmp_path):
    archive_df = read_table(spark, dataset("sf0.1"), "post_archive")
    predictions_df = stance.post_stance_classifier(
        spark, dataset("sf0.1"), str(tmp_path)
    )
    test_rows = collect_rows(
        predictions_df.where("split = 'test'")
        .join(archive_df, "record_id")
        .select("stance", "predicted_stance")
    )
    accuracy = fmean(label == prediction for label, prediction in test_rows)
    assert (
        accuracy
        >= max(Counter(label for label, _ in test_rows).values()) / len(test_rows) + 0.2
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "accuracy")), [(len(test_rows), accuracy)]
    )

    columns = "record_id", "predicted_stance", "confidence"
    assert_same_rows(
        stance.score_posts(archive_df, str(tmp_path)).select(*columns),
        predictions_df.select(*columns),
    )


def test_held_out_labels_do_not_leak_into_stance_classifier(spark, odd_dir, tmp_path):
    opposite_stance = {"bullish": "bearish", "bearish": "bullish"}
    flipped_posts = [
        (
            post | {"stance": opposite_stance.get(post["stance"], post["stance"])}
            if post["record_id"] % 5 == 0
            else post
        )
        for post in odd_rows.TABLES["post_archive"]
    ]
    flipped_dir = write_dataset(tmp_path, post_archive=flipped_posts)
    assert_same_rows(
        stance.post_stance_classifier(spark, flipped_dir),
        stance.post_stance_classifier(spark, odd_dir),
    )


@pytest.mark.parametrize(
    "label, expected",
    [
        (None, ("unlabelled", "neutral", 0.0)),
        ("bearish", ("train", "bearish", 1.0)),
    ],
)
def test_stance_classifier_handles_single_empty_post(spark, tmp_path, label, expected):
    dataset_dir = write_dataset(
        tmp_path, post_archive=[{"record_id": 1, "stance": label}]
    )
    assert_same_rows(
        stance.post_stance_classifier(spark, dataset_dir), [(1, *expected)]
    )


def test_learned_lexicon_is_saved_with_input_lexicon_schema(spark, odd_dir, tmp_path):
    learned_df = stance.learned_lexicon(spark, odd_dir, str(tmp_path / "lexicon"))
    saved_df = spark.read.parquet(str(tmp_path / "lexicon"))
    assert saved_df.dtypes == read_table(spark, odd_dir, "sentiment_lexicon").dtypes
    assert_same_rows(
        saved_df.select("token", "valence"),
        learned_df.select("token", "learned_valence"),
    )
    assert ("not",) in collect_rows(saved_df.where("negates").select("token"))


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> tuple[str, dict]:
    """Write a synthetic history in which each sector's regime drives its tickers' sentiment, volume and price.

    Return the dataset directory and the true regime for each (minute, sector).
    """
    rng = random.Random(11)
    rows = []
    true_regimes = {}
    regime_effects = {"bear": (-1, 3.0), "neutral": (0, 1.0), "bull": (1, 1.5)}
    for sector in ("Coins", "Metals"):
        prices = {f"{sector.upper()}{i}": 100.0 for i in range(5)}
        for minute in range(-300, 300):
            if minute % 20 == 0:
                regime = rng.choice(list(regime_effects))
            true_regimes[at(minute), sector] = regime
            trend, base_rvol = regime_effects[regime]
            for ticker in prices:
                prices[ticker] *= 1 + rng.gauss(trend * 0.002, 0.001)
                sentiment = rng.gauss(trend * 0.4, 0.2)
                rows.append(
                    {
                        "window_start": at(minute),
                        "ticker": ticker,
                        "avg_price": prices[ticker],
                        "volatility": 0.1,
                        "rvol": base_rvol * rng.uniform(0.5, 1.5),
                        "social_sentiment": sentiment,
                        "news_sentiment": 0.0,
                        "combined_sentiment": sentiment / 2,
                    }
                )
    assets = [
        {"ticker": ticker, "sector": ticker[:-1].title()}
        for ticker in {row["ticker"] for row in rows}
    ]
    return (
        write_dataset(
            tmp_path_factory.mktemp("planted"), gold_history=rows, assets=assets
        ),
        true_regimes,
    )


def test_regime_model_recovers_synthetic_regimes(spark, planted, tmp_path):
    dataset_dir, true_regimes = planted
    predictions = (
        regimes.sector_regime_model(spark, dataset_dir, str(tmp_path / "model.json"))
        .toArrow()
        .to_pylist()
    )
    assert len(predictions) == len(true_regimes)
    assert (
        fmean(
            row["regime"] == true_regimes[row["window_start"], row["sector"]]
            for row in predictions
        )
        > 0.97
    )
    assert all(0.005 < row["switch_probability"] < 0.1 for row in predictions)
    assert all(
        sum(row[f"{name}_probability"] for name in regimes.REGIMES) == pytest.approx(1)
        for row in predictions
    )
    assert regimes.RegimeModel.load(
        spark, str(tmp_path / "model.json")
    ).switching.keys() == {"Coins", "Metals"}


def test_regime_probabilities_propagate_across_midnight_and_gaps(spark, tmp_path):
    sentiments = {-3: -0.5, -1: 0.5, 0: None, 3: None}
    rows = [
        {"window_start": at(minute), "ticker": "A", "combined_sentiment": sentiment}
        for minute, sentiment in sentiments.items()
    ]
    dataset_dir = write_dataset(tmp_path, gold_history=rows)
    transition_matrix = 0.7 * np.eye(3) + 0.1
    sequences = regimes.build_sector_sequences(
        read_minutes(spark, dataset_dir), read_table(spark, dataset_dir, "assets")
    )
    low_variance_model = regimes.RegimeModel(
        np.outer([-1, 0, 1], np.ones(3)),
        np.full((3, 3), 0.01),
        {"Unknown": transition_matrix},
    )
    bull_probabilities = dict(
        collect_rows(
            regimes.label_regimes(sequences, low_variance_model).select(
                "window_start", "bull_probability"
            )
        )
    )
    assert bull_probabilities == pytest.approx(
        {at(-3): 0, at(-1): 1, at(0): 0.8, at(3): 1 / 3 + 2 / 3 * 0.7**4}
    )


def test_regime_model_handles_gaps_and_missing_features(spark, odd_dir):
    regimes_pdf = regimes.sector_regime_model(spark, odd_dir).toPandas()
    assert set(regimes_pdf["sector"]) == {"Banks", "Machines", "Metals", "Unknown"}
    assert (
        not regimes_pdf.isna().any(axis=None)
        and not regimes_pdf.duplicated(["window_start", "sector"]).any()
    )


def test_forecast_learns_synthetic_signal(spark, planted, tmp_path):
    predictions_df = direction.price_direction_forecast(
        spark, planted[0], str(tmp_path)
    )
    accuracy = fmean(
        (up_probability > 0.5) == went_up
        for *_, went_up, up_probability in collect_rows(predictions_df)
    )
    report = spark.read.parquet(str(tmp_path / "accuracy")).first()
    assert report.model_accuracy == pytest.approx(accuracy)
    assert accuracy > 0.7 and accuracy >= report.sentiment_accuracy - 0.03

    minute_filter = "window_start = TIMESTAMP_NTZ '2025-03-11 04:00:00'"
    point_in_time_df = read_minutes(spark, planted[0]).where(
        minute_filter.replace("=", "<=")
    )
    recomputed_df = direction.forecast_direction(point_in_time_df, str(tmp_path)).where(
        minute_filter
    )
    assert_same_rows(recomputed_df, predictions_df.where(minute_filter).drop("went_up"))


def test_forecast_holds_out_last_fifth_of_minutes(spark, odd_dir):
    expected = run_sql(
        odd_dir,
        """
        SELECT now.window_start, now.ticker, later.avg_price > now.avg_price
        FROM gold_history now JOIN gold_history later
            ON later.ticker = now.ticker AND later.window_start = now.window_start + INTERVAL 1 MINUTE
        WHERE now.avg_price > 0 AND later.avg_price > 0 AND now.avg_price <> later.avg_price
        QUALIFY dense_rank() OVER (ORDER BY now.window_start) > 4 * count(DISTINCT now.window_start) OVER () // 5""",
    )
    assert_same_rows(
        direction.price_direction_forecast(spark, odd_dir).drop("up_probability"),
        expected,
    )


def test_state_clusters_are_compact_ordered_and_saved(spark, tmp_path):
    dataset_dir = dataset("sf0.01")
    model_path = str(tmp_path / "states.json")
    minutes_df = read_minutes(spark, dataset_dir)
    assignments_df = states.market_state_clusters(spark, dataset_dir, model_path)
    assert_same_rows(
        states.StateModel.load(spark, model_path).assign(minutes_df), assignments_df
    )

    pdf = assignments_df.join(minutes_df, ["window_start", "ticker"]).toPandas()
    assert len(pdf) == minutes_df.where("avg_price > 0 AND rvol >= 0").count()
    features = np.column_stack(
        [pdf.combined_sentiment, np.log1p(pdf.rvol), pdf.volatility / pdf.avg_price]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[pdf.state_id == state].mean(axis=0) for state in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (squared_distances.argmin(axis=1) == pdf.state_id).mean() >= 0.95
    assert ((features - centroids[pdf.state_id]) ** 2).sum() <= 0.55 * (
        features**2
    ).sum()


def test_four_distinct_points_form_four_clusters(spark, tmp_path):
    sentiments = [0.0] * 500 + [-0.5, 0.001, 0.002]
    common_fields = {"ticker": "A", "avg_price": 1.0, "rvol": 1.0, "volatility": 0.0}
    rows = [
        {"window_start": at(minute), "combined_sentiment": sentiment, **common_fields}
        for minute, sentiment in enumerate(sentiments)
    ]
    assignments = sorted(
        collect_rows(
            states.market_state_clusters(
                spark, write_dataset(tmp_path, gold_history=rows)
            )
        )
    )
    assert [state for *_, state in assignments] == [1] * 500 + [0, 2, 3]


@pytest.mark.parametrize("spare_vectors", [13, 2])
def test_factors_are_leading_eigenvectors(spark, data_dir, spare_vectors):
    covariance = np.cov(
        run_sql(data_dir, SENTIMENT_PIVOT)["sentiments"].to_pylist(), rowvar=False
    )
    eigenvalues = np.linalg.eigvalsh(covariance)[::-1]
    loadings_pdf = (
        factors.compute_factor_loadings(read_minutes(spark, data_dir), 3, spare_vectors)
        .toPandas()
        .sort_values("ticker")
    )
    assert set(loadings_pdf.factor) == {1, 2, 3}
    for factor_id, factor_pdf in loadings_pdf.groupby("factor"):
        eigenvalue = eigenvalues[factor_id - 1]
        eigenvector = factor_pdf.loading.to_numpy()
        assert factor_pdf.factor_variance.to_numpy() == pytest.approx(eigenvalue)
        assert factor_pdf.variance_share.to_numpy() == pytest.approx(
            eigenvalue / eigenvalues.sum()
        )
        assert covariance @ eigenvector == pytest.approx(
            eigenvalue * eigenvector, abs=1e-7
        )
        assert (
            eigenvector @ eigenvector == pytest.approx(1)
            and eigenvector.max() >= -eigenvector.min()
        )


def test_topic_model_separates_topics_from_boilerplate_and_ticker_names(
    spark, tmp_path
):
    rng = random.Random(4)
    topic_words = {
        "ORE": "copper smelter mine zinc shaft quarry",
        "CPU": "wafer silicon chip foundry circuit laser",
    }
    tickers = [prefix + suffix for prefix in topic_words for suffix in "ABC"]
    articles = [
        {
            "arrival_id": i,
            "timestamp": str(at(i)),
            "url": f"u{i}",
            "title": f"{ticker} quarter looks {'good' if ticker[:3] == 'ORE' else 'awful'}",
            "description": " ".join(rng.choices(topic_words[ticker[:3]].split(), k=2)),
            "related_tickers": [ticker, ticker.lower(), None],
        }
        for i, ticker in enumerate(tickers * 50)
    ]
    dataset_dir = write_dataset(
        tmp_path, bronze_news=articles * 2, sentiment_lexicon=odd_rows.LEXICON
    )
    topics_pdf = topics.news_topics(spark, dataset_dir, count=2).toPandas()
    assert set(topics_pdf.ticker) == set(tickers)
    for ticker, ticker_pdf in topics_pdf.groupby("ticker"):
        dominant_topic = ticker_pdf.loc[ticker_pdf.topic_share.idxmax()]
        assert (
            ticker_pdf.topic_share.sum() == pytest.approx(1)
            and dominant_topic.topic_share > 0.95
        )
        assert set(dominant_topic.top_words[:6]) == set(topic_words[ticker[:3]].split())
        assert dominant_topic.mean_sentiment == pytest.approx(
            0.4404 if ticker[:3] == "ORE" else -0.6564, abs=1e-4
        )


def test_topic_model_finds_shared_topics_and_covers_every_ticker(spark, tmp_path):
    rng = random.Random(5)
    topic_words = [
        {"merger", "takeover", "bid", "stake", "ai", "5g"},
        {"lawsuit", "court", "judge", "appeal", "jury", "eu"},
    ]
    articles = [
        {
            "arrival_id": i,
            "timestamp": str(at(i)),
            "title": " ".join(rng.sample(sorted(topic_words[i // 6 % 2]), 4)),
            "related_tickers": ["ABCDEF"[i % 6]],
        }
        for i in range(600)
    ]
    empty_article = {
        "arrival_id": 600,
        "timestamp": str(at()),
        "related_tickers": ["MUTE"],
    }
    topics_pdf = topics.news_topics(
        spark, write_dataset(tmp_path, bronze_news=[*articles, empty_article]), count=2
    ).toPandas()
    assert {frozenset(words[:6]) for words in topics_pdf.top_words} == set(
        map(frozenset, topic_words)
    )
    assert len(topics_pdf) == 14 and topics_pdf.topic_share.to_numpy() == pytest.approx(
        0.5, abs=0.05
    )


def test_topics_align_with_unseen_sector_labels(spark):
    with_sector_df = with_sector(
        topics.news_topics(spark, dataset("sf0.1")),
        read_table(spark, dataset("sf0.1"), "assets"),
    )
    topics_pdf = with_sector_df.where("sector <> 'Unknown'").toPandas()
    dominant_topics = topics_pdf.loc[topics_pdf.groupby("ticker").topic_share.idxmax()]
    majority_sector_count = (
        dominant_topics.groupby("topic_id")
        .sector.agg(lambda sectors: sectors.value_counts().max())
        .sum()
    )
    assert majority_sector_count / len(dominant_topics) > 0.6
