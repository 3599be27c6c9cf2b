from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.samples import documents, rows_with_edge_cases, random_text, write_corpus
from tests.support import assert_same_rows, make_df, collect_rows
from tickmood.llm import simhash
from tickmood.llm.bitslices import find_pairs_within_radius
from tickmood.schemas import LONG, build_schema


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    labels = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += [
                    other
                    for other in fingerprints
                    if ((fingerprints[node] ^ fingerprints[other]) % 2**64).bit_count()
                    <= radius
                ]
    return labels


def make_similar_fingerprints(count: int, seed: int) -> list[int]:
    """Generate fingerprints that are each within a small Hamming distance of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_pairs_within_radius_match_brute_force_per_cell(radius):
    fingerprints = make_similar_fingerprints(400, radius)
    cells = np.repeat([0, 1, 2, 3, 4], [1, 63, 64, 130, 142])
    actual = [
        pair
        for a, b in find_pairs_within_radius(
            np.array(fingerprints, np.uint64), cells, radius
        )
        for pair in zip(a, b)
    ]
    candidates = [
        (a, b) for a in range(400) for b in range(a + 1, 400) if cells[a] == cells[b]
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in candidates
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "count, tables", [(10, 5), (10**8, 15), (10**10, 35), (10**14, 70)]
)
def test_fingerprints_four_bits_apart_share_an_lsh_key(count, tables):
    masks = simhash.build_lsh_masks(4, count)
    rng = random.Random(0)
    assert len(masks) == tables
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_components_match_brute_force(spark, tmp_path):
    rows = [*rows_with_edge_cases(), {"doc_id": -5, "text": random_text(1, 70_000)}]
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    labels = reference_components(fingerprints, 4)
    assert (
        len(set(labels.values())) < len(set(fingerprints.values())) < len(fingerprints)
    )
    result = simhash.simhash_components(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(
        result,
        [
            (doc_id, f"{value:016x}", labels[doc_id])
            for doc_id, value in fingerprints.items()
        ],
    )


def test_splitting_large_buckets_preserves_components(spark):
    fingerprints = dict(
        enumerate(
            np.array(make_similar_fingerprints(300, 9), np.uint64)
            .view(np.int64)
            .tolist()
        )
    )
    df = make_df(
        spark,
        ({"doc_id": k, "fingerprint": v} for k, v in fingerprints.items()),
        build_schema(doc_id=LONG, fingerprint=LONG),
    )
    clustered_df = simhash.cluster_fingerprints(df, slice_size=5)
    assert dict(collect_rows(clustered_df.drop("fingerprint"))) == reference_components(
        fingerprints, 4
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_all_columns(spark):
    text = random_text(2, 2000)
    docs = documents(
        spark,
        [
            (7, text),
            (3, text + " more"),
            (3, text + " more"),
            (None, text),
            (5, None),
            (6, ""),
            (8, "x"),
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "fingerprint"),
        [(3, "mine"), (5, "mine"), (8, "mine")],
    )
