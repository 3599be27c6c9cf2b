from __future__ import annotations

import zlib

import numpy as np
import pytest

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_dataset_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_rows
from tickmood.llm import language
from tickmood.llm.lattice import Lattice, PieceTrie

PIECES = [b" ", b"a", b"b", b"c", b" a", b"ab", b"ba", b"aa", b" aba", b"bab", b"a b"]
SYLLABLES = {"north": "sk jø rn vik hol", "south": "ña ci ón lle ro"}


def segmentations(text: bytes) -> list[list[int]]:
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if text.startswith(piece)
    ]
    return (
        [
            [piece_id, *rest]
            for piece_id in prefix_ids
            for rest in segmentations(text[len(PIECES[piece_id]) :])
        ]
        if text
        else [[]]
    )


def test_lattice_sums_over_all_segmentations():
    words = [b"a", b"abab", b"aaaaaacbaba", b"c", b"babcab"]
    weights = np.array([1, 2, 3, 4, 5])
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(
        PieceTrie({piece: piece_id for piece_id, piece in enumerate(PIECES)}), words
    )
    likelihoods, counts = [], np.zeros(len(PIECES))
    for word, weight in zip(words, weights):
        paths = segmentations(b" " + word)
        likelihoods.append(sum(probs[path].prod(axis=0) for path in paths))
        for path in paths:
            np.add.at(counts, path, weight * probs[path, 0].prod() / likelihoods[-1][0])
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.log(probs[:, 0]), weights) == pytest.approx(
        counts
    )


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    rows = read_dataset_rows("documents", "sf0.01")
    held_out_labels = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "leaked"} if row["doc_id"] in held_out_labels else row
        for row in rows
    ]
    result = collect_rows(
        language.language_identification(
            spark, write_corpus(tmp_path, documents=masked_rows)
        )
    )
    assert {
        doc_id for doc_id, is_held_out, _, _ in result if is_held_out
    } == held_out_labels.keys() and len(result) == len(rows)
    assert all(
        0 < score <= 1 and predicted != "leaked" for _, _, predicted, score in result
    )
    assert (
        np.mean(
            [
                predicted == held_out_labels[doc_id]
                for doc_id, is_held_out, predicted, _ in result
                if is_held_out
            ]
        )
        >= 0.98
    )


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = [
        {"lang": lang, "text": random_text(seed, 50, syllables)}
        for lang, syllables in SYLLABLES.items()
        for seed in range(9)
    ]
    rows += [
        *rows,
        {"lang": None, "text": "unlabelled"},
        {"lang": "silent", "text": None},
    ]
    return language.fit_languages(
        with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    )


def test_edge_case_texts_get_valid_predictions(spark, model):
    mixed_text = (
        random_text(1, 500, SYLLABLES["north"])
        + " "
        + random_text(2, 60_000, SYLLABLES["south"]).upper()
    )
    texts = [*EDGE_CASE_TEXTS, mixed_text, "a" * 1_000_000]
    predictions = dict(
        collect_rows(documents(spark, texts).select("text", language.identify(model)))
    )
    assert model.languages == ["north", "south"] and (
        predictions[mixed_text]["lang"],
        predictions[mixed_text]["score"],
    ) == ("south", 1)
    for text in texts:
        has_letters = any(char.isalpha() for char in text or "")
        assert (predictions[text]["lang"] != "und") == has_letters and 0 <= predictions[
            text
        ]["score"] <= has_letters


def test_filter_drops_only_rejected_rows(spark, model):
    text = random_text(3, 20, SYLLABLES["north"])
    docs = documents(
        spark,
        [
            (1, text),
            (1, text),
            (None, text),
            (2, None),
            (3, "1 + 1"),
            (4, "日本語のテキストです。" * 9),
        ],
    )
    for classifier, expected_foreign_rows in (model, []), (
        language.fit_languages(docs.limit(0)),
        [(4,)],
    ):
        filtered_df = language.filter_by_language(docs, classifier)
        assert filtered_df.columns == docs.columns
        assert_same_rows(
            filtered_df.select("doc_id"), [(1,), (1,), (None,), *expected_foreign_rows]
        )


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    tied_model = language.fit_languages(
        make_df(
            spark,
            [{"lang": lang, "text": "same words"} for lang in "ba"],
            DOCUMENTS_SCHEMA,
        ),
        iterations=1,
    )
    assert tied_model.predict([b"words"]).to_pylist() == [
        {"lang": "a", "score": pytest.approx(0.5), "has_letters": True}
    ]
    assert language.filter_by_language(
        documents(spark, ["words"]), tied_model
    ).isEmpty()
