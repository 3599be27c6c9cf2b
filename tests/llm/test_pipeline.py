from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    document_rows,
    documents,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_rows
from tickmood.llm import (
    credentials,
    decontamination,
    fluency,
    language,
    neighbours,
    packing,
    repeats,
    sharding,
    simhash,
    toxicity,
)
from tickmood.sources.scratch import materialize

QUERIES = [
    simhash.simhash_components,
    credentials.secret_scan,
    repeats.repeated_passage_removal,
    packing.length_bucket_batches,
    neighbours.embedding_neighbours,
    language.language_identification,
    fluency.language_model_scores,
    decontamination.benchmark_contamination,
    sharding.document_shards,
    toxicity.toxicity_severity,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [None, 3, 3, 4]),
        ("simhash_near_dedup", [1, 3, 4]),
        ("benchmark_decontamination", [None, None, 1, 2, 3, 3, 4]),
        ("secret_scan", [None, None, 1, 2, 3, 3, 4]),
        ("packing", [None, None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept):
    texts = [
        (None, random_text(5, 9)),
        (2, ""),
        *[(3, random_text(6, 9))] * 2,
        (4, random_text(7, 50_000)),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [{}, {"doc_id": 1}, *document_rows(texts)], DOCUMENTS_SCHEMA)
    )
    corpus_dir = write_corpus(
        tmp_path, benchmark=[{}, {"item_id": 1, "text": "no such passage"}]
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    if name == "packing":
        assert_same_rows(result.filter("token_start = 0").select("doc_id"), zip(kept))
    else:
        rows = collect_rows(result)
        assert_same_rows([row[:1] for row in rows], zip(kept))
        assert set(rows) <= set(collect_rows(docs))


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    # The secret is a dummy value, not a real credential.
    item = random_text(1, 25)
    secret = hashlib.sha1(b"made up").hexdigest()
    long_text = random_text(2, 40_000)
    before = random_text(3, 40)
    after = random_text(4, 40)
    texts = [
        (1, long_text),
        (1, long_text),
        (2, f"{long_text} ka"),
        (3, None),
        (4, ""),
        (5, "404"),
        (None, before),
        (6, item),
    ]
    texts += [(7, f"{before} {item} {after}"), (8, f"{after} token={secret}")]
    corpus_dir = write_corpus(
        tmp_path,
        documents=document_rows(texts),
        benchmark=[{"item_id": 1, "text": item}],
    )
    results = [documents(spark, texts)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))

    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    for result, expected_ids in zip(
        results[1:], [(1, 1, 2, None, 6, 7, 8), (1, 6, 7, 8), (1, 7, 8)]
    ):
        assert_same_rows(result.select("doc_id"), zip(expected_ids))
    expected_texts = {
        1: long_text,
        7: f"{before} \n {after}",
        8: f"{after} token=[REDACTED]",
    }
    assert_same_rows(
        results[4].select("doc_id", "text", "n_chars"),
        [(i, text, len(text)) for i, text in expected_texts.items()],
    )
    sequence_counts = dict(collect_rows(results[5].groupBy("doc_id").count()))
    assert sequence_counts.keys() == expected_texts.keys() and sequence_counts[1] > 1
