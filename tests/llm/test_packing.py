from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows
from tickmood.llm import packing
from tickmood.llm.subwords import SPLIT_PATTERN, Encoder, Vocabulary
from tickmood.schemas import LONG, build_schema


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Vocabulary.read())


@pytest.fixture(scope="module")
def plain_ids(encoder):
    reference_encoding = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=Vocabulary.read().ids(),
        special_tokens={},
    )
    return lambda text: [*reference_encoding.encode_ordinary(text or ""), encoder.end]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text(" \n\t a's1<|>é.", max_size=14), min_size=1, max_size=4))
def test_deduplicated_encoding_matches_tiktoken(encoder, plain_ids, texts):
    tokens = encoder.encode_texts([text.encode() for text in texts])
    assert [
        ids.tolist() for ids in np.split(tokens.ids, np.cumsum(tokens.counts)[:-1])
    ] == list(map(plain_ids, texts))


@pytest.mark.parametrize("sign", " \n\xa0a")
def test_million_character_run_is_encoded_losslessly(encoder, sign):
    text = (sign * 1_200_000).encode()
    pieces_by_id = {
        token_id: piece for piece, token_id in Vocabulary.read().ids().items()
    }
    assert (
        b"".join(map(pieces_by_id.get, encoder.encode_texts([text]).ids[:-1].tolist()))
        == text
    )


@pytest.mark.parametrize("seed", range(12))
def test_bucket_widths_minimize_padding(seed):
    rng = np.random.default_rng(seed)
    lengths = np.sort(rng.choice(np.arange(1, 60), seed + 1, replace=False))
    counts = rng.integers(1, 30, len(lengths))

    def padded_size(widths) -> int:
        return counts @ np.array(widths)[np.searchsorted(widths, lengths)]

    for num_buckets in range(1, 6):
        widths = packing.optimal_bucket_widths(lengths, counts, num_buckets)
        candidates = combinations(lengths[:-1], min(num_buckets, len(lengths)) - 1)
        assert len(widths) <= num_buckets and padded_size(widths) == min(
            padded_size([*candidate, lengths[-1]]) for candidate in candidates
        )


def test_batches_are_full_and_preserve_all_tokens(spark, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 8000),
        *(random_text(seed, seed) for seed in range(1, 80)),
    ]
    docs = documents(spark, texts)
    plan = packing.pack_documents(docs, max_length=128, token_budget=512, buckets=4)
    batches = {
        row[0]: row[1:]
        for row in collect_rows(packing.build_padded_batches(docs, plan))
    }
    assert sorted(batches) == list(range(len(batches)))

    restored_tokens = defaultdict(list)
    partial_batches = defaultdict(set)
    for entry in plan.orderBy("token_start").collect():
        doc_ids, rows = batches[entry.batch_id]
        row = rows[entry.slot]
        assert (
            doc_ids[entry.slot] == entry.doc_id
            and len(row) == entry.width
            and len(rows) * entry.width <= 512
        )
        assert row[entry.n_tokens :] == [packing.PADDING_ID] * entry.n_padding
        restored_tokens[entry.doc_id] += row[: entry.n_tokens]
        partial_batches[entry.bucket] |= (
            {entry.batch_id} if len(rows) < 512 // entry.width else set()
        )
    assert restored_tokens == dict(enumerate(map(plain_ids, texts)))
    assert len(partial_batches) == 4 and all(
        len(batch_ids) <= 1 for batch_ids in partial_batches.values()
    )


def test_null_ids_and_duplicate_rows_get_distinct_slots(spark):
    token_counts = [(1, 4), (1, 4), (None, 4), (2, None), (3, 0)]
    df = make_df(
        spark,
        ({"doc_id": i, "n_tokens": n} for i, n in token_counts),
        build_schema(doc_id=LONG, n_tokens=LONG),
    )
    plan = packing.plan_batches(
        with_conflicting_columns(df), max_length=8, token_budget=8
    )
    assert_same_rows(plan.select("doc_id", "n_tokens"), token_counts[:3])
    assert_same_rows(plan.select("batch_id", "slot"), [(0, 0), (0, 1), (1, 0)])
