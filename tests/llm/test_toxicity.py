from __future__ import annotations

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_dataset_rows,
    write_corpus,
)
from tests.support import make_df, collect_rows
from tickmood.llm import toxicity
from tickmood.llm.ordinal import SparseMatrix, fit_ordinal, compute_gradients, sigmoid
from tickmood.schemas import INT, LONG, build_schema

# Synthetic toxic words for grades 1 to 3, indexed by grade.
TOXIC_WORDS = ["", "grumph", "blarght", "zxorrid"]


def make_grades_df(spark, pairs):
    return make_df(
        spark,
        ({"doc_id": doc_id, "grade": grade} for doc_id, grade in pairs),
        build_schema(doc_id=LONG, grade=INT),
    )


def test_gradients_match_finite_differences():
    levels = np.array([0, 1, 2, 3, 1])
    class_weights = np.array([1.0, 2.0, 0.5, 3.0])
    point = np.array([0.3, -1.0, 2.0, 0.5, 4.0, -1.0, 0.2, 1.5])

    def loss(values: np.ndarray) -> float:
        cutpoints = np.array([-np.inf, *values[5:], np.inf])
        return -class_weights[levels] @ np.log(
            sigmoid(cutpoints[levels + 1] - values[:5])
            - sigmoid(cutpoints[levels] - values[:5])
        )

    numerical_gradients = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in np.eye(8) * 1e-6
    ]
    assert np.concatenate(
        compute_gradients(point[:5], point[5:], levels, class_weights)
    ) == pytest.approx(numerical_gradients, abs=1e-6)


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([3.0, 1.0, 0.0, 2.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    features = rng.random((8000, 4)) < 0.3
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    fitted = fit_ordinal(
        SparseMatrix(*np.nonzero(features), np.ones(features.sum()), features.shape),
        levels,
        np.ones(4),
        0.2,
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.15)


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark, tmp_path):
    labels = read_dataset_rows("labels", "sf0.1")
    ground_truth = {row["doc_id"]: row["toxic"] for row in labels}
    docs = [
        row
        for row in read_dataset_rows("documents", "sf0.1")
        if row["doc_id"] in ground_truth
    ]
    data_dir = write_corpus(
        tmp_path, documents=docs, labels=[row for row in labels if row["doc_id"] % 3]
    )
    predictions = collect_rows(
        toxicity.toxicity_severity(spark, data_dir)
        .filter("doc_id % 3 = 0")
        .select("doc_id", "is_toxic")
    )
    false_positive_rate, recall = (
        np.mean([flag for doc_id, flag in predictions if ground_truth[doc_id] == label])
        for label in (0, 1)
    )
    assert recall >= 0.9 and false_positive_rate <= 0.01


def test_predicted_severity_matches_grades_including_edge_cases(spark):
    texts = [
        (doc_id, f"{random_text(doc_id, 30)} {TOXIC_WORDS[doc_id % 4]}")
        for doc_id in range(400)
    ]
    grades = [(doc_id, doc_id % 4) for doc_id in range(400)] + [
        (3, 0),
        (5, None),
        (None, 3),
        (999, 2),
    ]
    model = toxicity.fit_severity_model(
        documents(spark, [*texts, *texts[:9], (None, None)]),
        make_grades_df(spark, grades),
    )
    assert (np.diff(model.thresholds) > 0).all()

    expected = {
        f"{random_text(-1, 30)} {word.upper()}!": grade
        for grade, word in enumerate(TOXIC_WORDS)
    }
    expected |= dict.fromkeys(EDGE_CASE_TEXTS, 0) | {
        random_text(1, 50_000): 0,
        random_text(2, 50_000) + f" {TOXIC_WORDS[3]}" * 60: 3,
    }
    for text, prediction in collect_rows(
        documents(spark, list(expected)).select("text", toxicity.severity(model))
    ):
        assert prediction["grade"] == expected[text] == round(prediction["severity"])
        assert (prediction["toxic_probability"] > 0.5) == (expected[text] > 0)


@pytest.mark.parametrize(
    "grades, severity", [([], 0), ([(0, 0)], 0), ([(0, 2), (1, 2)], 2)]
)
def test_fewer_than_two_distinct_grades_give_constant_predictions(
    spark, grades, severity
):
    model = toxicity.fit_severity_model(
        documents(spark, ["a b", "c"]), make_grades_df(spark, grades)
    )
    expected = {
        "severity": severity,
        "grade": severity,
        "toxic_probability": severity / 2,
    }
    assert model.predict([b"a", b""]).to_pylist() == [expected] * 2
