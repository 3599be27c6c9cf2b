from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.samples import documents, rows_with_edge_cases, random_text, write_corpus
from tests.support import assert_same_rows, dataset, collect_rows
from tickmood.llm import fluency
from tickmood.llm.attention import RECENCY_BIAS, AttentionNetwork, NetworkConfig
from tickmood.llm.subwords import Encoder, Tokens, Vocabulary
from tickmood.llm.texts import split_words
from tickmood.llm.token_classes import TokenClassModel
from tickmood.llm.unigrams import UnigramModel, compute_word_counts

SMALL_CONFIG = NetworkConfig(
    width=6, hidden=5, window=5, overlap=2, classes=4, inputs=8
)


@pytest.fixture
def model() -> fluency.FluencyModel:
    """Build a model with random weights over twelve subwords, the last of which is the EOS token."""
    rng = np.random.default_rng(0)
    class_model = TokenClassModel.of(
        rng.integers(0, 50, 12), SMALL_CONFIG, counted_tokens=6
    )
    weights = rng.normal(0, 0.5, len(SMALL_CONFIG.initial_weights()))
    return fluency.FluencyModel(
        SMALL_CONFIG,
        weights,
        class_model.having_seen(rng.integers(0, 9, 8 * len(class_model.slot_classes))),
    )


def next_token_probabilities(
    model: fluency.FluencyModel, context: list[int]
) -> np.ndarray:
    """Compute the next-token distribution with a reference forward pass that uses no batching or masking."""
    layers = model.shape.split(model.weights)
    table = model.table
    embeddings = (
        layers["token"][table.inputs[context]] + layers["position"][: len(context)]
    )
    attention = np.exp(
        embeddings @ (embeddings[-1] @ layers["match"])
        + RECENCY_BIAS * np.arange(len(context))
    )
    state = embeddings[-1] + attention / attention.sum() @ embeddings @ layers["value"]
    state = state + np.maximum(state @ layers["widen"], 0) @ layers["narrow"]
    class_scores = (
        np.exp(state @ layers["output"]) * table.prior[table.inputs[context[-1]]]
    )
    in_class_log_probs = (
        table.log_slot_shares[table.inputs[context[-1]], table.slots] + table.log_shares
    )
    return (class_scores / class_scores.sum())[table.classes] * np.exp(
        in_class_log_probs
    )


def test_batched_windows_score_each_token_once_from_preceding_context(model):
    rng = random.Random(0)
    sequences = [
        [*rng.choices(range(11), k=length), 11] for length in (0, 1, 4, 5, 7, 8, 900)
    ]
    expected = []
    for ids in sequences:
        starts = [0 if pos < 5 else (pos - 2) // 3 * 3 for pos in range(len(ids))]
        distributions = [
            next_token_probabilities(model, [11, *ids][start : pos + 1])
            for pos, start in enumerate(starts)
        ]
        assert all(probs.sum() == pytest.approx(1) for probs in distributions)
        expected.append(
            sum(math.log10(probs[token]) for probs, token in zip(distributions, ids))
        )
    tokens = Tokens(
        np.concatenate(sequences), np.array([len(ids) for ids in sequences])
    )
    assert model.log10_probabilities(tokens) == pytest.approx(expected, rel=1e-5)


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(1)
    batch = (
        rng.integers(0, 8, (6, 5)),
        rng.integers(0, 4, (6, 5)),
        rng.random((6, 5)) < 0.8,
    )

    def loss(weights: np.ndarray) -> float:
        return (
            -AttentionNetwork(SMALL_CONFIG, weights, model.table.prior)
            .log_probabilities(*batch)
            .sum()
            / batch[2].sum()
        )

    numerical_gradient = [
        (loss(model.weights + step) - loss(model.weights - step)) / 2e-3
        for step in np.eye(len(model.weights)) * 1e-3
    ]
    assert model.network().gradient(*batch) == pytest.approx(
        numerical_gradient, abs=5e-3
    )


def test_scores_stay_finite_with_large_weights(model):
    tokens = Tokens(np.array([3, 1, 4, 1, 5, 9, 2, 6, 11]), np.array([9]))
    assert (
        -math.inf
        < replace(model, weights=model.weights * 30).log10_probabilities(tokens)[0]
        < 0
    )


def test_pre_encoded_words_give_same_ids_as_direct_encoding():
    encoder = Encoder(Vocabulary.read())
    words = split_words([b"One  unheardof one", b"", "zwölf\tone".encode()])
    tokens = encoder.encode_words(
        words, encoder.spell([b"other", b"one"]), np.array([1, -1, -1])
    )
    expected = encoder.encode_texts([b" one unheardof one", b"", " zwölf one".encode()])
    assert (tokens.ids.tolist(), tokens.counts.tolist()) == (
        expected.ids.tolist(),
        expected.counts.tolist(),
    )


def reference_baseline_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), "end"]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    normalizer = total + 0.1 * (len(counts) + 1)
    freqs_per_text = [[counts[token] for token in tokenize(text)] for text in texts]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            total,
            sum(math.log10((c + 0.1) / normalizer) for c in freqs),
        )
        for freqs in freqs_per_text
    ]


def test_baseline_scores_match_brute_force(spark, tmp_path):
    rows = [
        *rows_with_edge_cases(),
        {"doc_id": -3, "text": random_text(1, 60_000)},
        {"doc_id": -4, "text": "x" * 5000},
    ]
    held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0 for row in rows]
    texts = [row["text"] for row in rows]
    scores = reference_baseline_scores(
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out], texts
    )
    result = fluency.language_model_scores(
        spark, write_corpus(tmp_path, documents=rows)
    )
    expected = [
        (row["doc_id"], is_held_out, *score)
        for row, is_held_out, score in zip(rows, held_out, scores)
    ]
    assert_same_rows(result.drop("score", "n_subwords"), expected)
    assert all(
        -math.inf < score < 0 for (score,) in collect_rows(result.select("score"))
    )


def test_model_learns_dependency_that_requires_attention(spark):
    rng = random.Random(0)
    colours = ["red", "green", "blue", "black"]

    def make_text(repeat_colour: bool = True) -> str:
        """Generate text in which every fourth word repeats the colour three words earlier, if ``repeat_colour``."""
        first_colours = rng.choices(colours, k=60)
        return " ".join(
            f"{colour} and then {colour if repeat_colour else rng.choice(colours)}"
            for colour in first_colours
        )

    train_texts = [make_text() for _ in range(900)]
    test_rows = [
        (1, make_text()),
        (2, make_text(False)),
        (None, None),
        (3, "new"),
        (3, "new"),
    ]
    docs = documents(spark, train_texts)
    unigrams = UnigramModel.of(compute_word_counts(docs), shipped_bytes=40)
    vocabulary = Vocabulary.read()
    model = fluency.fit_fluency(
        fluency.encode(docs, unigrams, vocabulary), vocabulary, part_tokens=40_000
    )
    scores_df = fluency.score_texts(
        fluency.encode(documents(spark, test_rows), unigrams, vocabulary),
        model,
        unigrams,
    )
    expected = reference_baseline_scores(train_texts, [text for _, text in test_rows])
    assert_same_rows(
        scores_df.drop("score", "n_subwords"),
        [(i, *row) for (i, _), row in zip(test_rows, expected)],
    )
    score_by_id = dict(collect_rows(scores_df.select("doc_id", "score")))
    # Without attention to earlier tokens, each of the 120 colours has probability 1/4.
    assert (
        score_by_id[2]
        < 120 * math.log10(1 / 4)
        < 0.8 * 120 * math.log10(1 / 4)
        < score_by_id[1]
    )


def test_training_is_independent_of_partitioning(spark):
    texts = [(doc_id, random_text(doc_id, 80)) for doc_id in range(40)]
    unigrams = UnigramModel.of(compute_word_counts(documents(spark, texts[:2])))
    vocabulary = Vocabulary.read()
    encoded_dfs = (
        fluency.encode(documents(spark, rows), unigrams, vocabulary)
        for rows in (texts, texts[::-1])
    )
    first, second = (
        fluency.fit_fluency(df, vocabulary, rates=(0.01,)) for df in encoded_dfs
    )
    assert np.array_equal(first.weights, second.weights)


def test_attention_model_beats_unigram_baseline_on_held_out_texts(spark):
    held_out_df = fluency.language_model_scores(spark, dataset("sf0.1")).filter(
        "held_out"
    )
    attention_score, baseline_score, num_tokens = (
        held_out_df.groupBy().sum("score", "base_score", "n_tokens").first()
    )
    assert attention_score / num_tokens > baseline_score / num_tokens + 0.05
