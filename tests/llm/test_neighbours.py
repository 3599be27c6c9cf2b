from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.samples import TABLE_SCHEMAS, read_dataset_rows, with_conflicting_columns
from tests.support import assert_same_rows, dataset, make_df, collect_rows
from tickmood.llm import neighbours
from tickmood.llm.dimension_scan import TopK, DimensionScan, random_rotation


def brute_force_neighbours(vectors: dict[int, list[float]], k: int = 20) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    results = []
    for query_id, vector in zip(ids.tolist(), matrix):
        if query_id % 20 == 0:
            scores = (matrix * vector).sum(axis=1)
            top_k = [
                idx
                for idx in np.lexsort((ids, -scores))[: k + 1]
                if ids[idx] != query_id
            ][:k]
            results += [
                (query_id, rank, int(ids[idx]), float(scores[idx]))
                for rank, idx in enumerate(top_k, 1)
            ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Compute recall, counting a neighbour only if its score also matches to 10 decimal places."""
    assert len(actual) == len(expected)
    actual, expected = (
        {(query_id, vec_id, round(score, 10)) for query_id, _, vec_id, score in rows}
        for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def search(spark, vectors, **options) -> list[tuple]:
    df = with_conflicting_columns(
        make_df(
            spark,
            ({"vec_id": i, "embedding": v} for i, v in vectors),
            TABLE_SCHEMAS["embeddings"],
        )
    )
    return collect_rows(
        neighbours.nearest_neighbours(
            neighbours.build_index(df), df.filter("vec_id % 20 = 0"), **options
        )
    )


def test_recall_on_dataset(spark):
    expected = brute_force_neighbours(
        {
            row["vec_id"]: row["embedding"]
            for row in read_dataset_rows("embeddings", "sf0.1")
        }
    )
    assert (
        recall(
            collect_rows(neighbours.embedding_neighbours(spark, dataset("sf0.1"))),
            expected,
        )
        >= 0.95
    )


def test_recall_with_varying_norms_hot_vector_and_many_shards(spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(1500, 24))
        + 2 * rng.normal(size=(15, 24))[np.arange(1500) % 15]
    )
    matrix *= rng.lognormal(0, 0.7, (1500, 1))
    matrix[::3] = 4 * matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -700))
    assert (
        recall(
            search(spark, vectors.items(), shard_rows=200, block_queries=30),
            brute_force_neighbours(vectors),
        )
        >= 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid = [
        (0, [1, 2]),
        (0, [1, 2]),
        (5, [2, 0]),
        (3, [0, 1]),
        (4, [2]),
        (7, [-1, -1]),
    ]
    invalid = [
        (20, None),
        (40, [0, 0]),
        (60, []),
        (1, [1, None]),
        (2, [math.nan, 1]),
        (6, [math.inf, 1]),
        (None, [9, 9]),
    ]
    assert_same_rows(
        search(spark, valid + invalid),
        [(0, 1, 3, 2.0), (0, 2, 4, 2.0), (0, 3, 5, 2.0), (0, 4, 7, -3.0)],
    )


@pytest.mark.parametrize("significance, least_recall", [(3.0, 0.98), (1000.0, 1.0)])
def test_scan_prunes_most_candidates_with_high_recall(significance, least_recall):
    vectors = np.random.default_rng(1).normal(size=(6000, 64))
    top_k = TopK(np.arange(50), 10)
    scan = DimensionScan(vectors[:50], top_k, random_rotation(64), significance)
    scan.visit(np.arange(50), np.arange(6000), vectors)
    expected = np.argsort(-vectors[:50] @ vectors.T, axis=1)[:, 1:11]
    actual = top_k.columns()["vec_id"].reshape(50, 10)
    assert (
        np.mean([len(set(a) & set(b)) / 10 for a, b in zip(actual, expected)])
        >= least_recall
    )
    assert scan.pairs_finished < 0.1 * scan.pairs_met
