from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.samples import documents, rows_with_edge_cases, random_text, write_corpus
from tests.support import assert_same_rows
from tickmood.llm import repeats
from tickmood.llm.multikey import to_sort_keys, multikey_quicksort
from tickmood.llm.suffixes import WindowMatcher, concat_suffix_records


def reference_remove_repeats(
    texts: dict[int, str | None], length: int = 50
) -> dict[int, tuple[bytes, bytearray]]:
    """Return each document's retained bytes and a mask with a 1 for every removed byte."""
    seen_windows, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, removal_mask = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ], bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[start : start + length] = b"\1" * length
        seen_windows.update(windows)
        result[doc_id] = (
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
            removal_mask,
        )
    return result


def test_multikey_quicksort_sorts_each_run_and_returns_common_prefix_lengths():
    strings = (
        np.random.default_rng(0)
        .choice([0, 255], (600, 20), p=[0.93, 0.07])
        .astype(np.uint8)
    )
    keys = to_sort_keys(strings)
    sizes = np.array([1, 299, 300])
    order, prefix_lengths = multikey_quicksort(keys, sizes)
    assert sorted(order) == list(range(600))
    for run in np.split(np.arange(600), np.cumsum(sizes)[:-1]):
        assert list(map(bytes, strings[order[run]])) == sorted(map(bytes, strings[run]))
        is_equal = keys[order[run[1:]]] == keys[order[run[:-1]]]
        assert prefix_lengths[run].tolist() == [
            0,
            *np.cumprod(is_equal, axis=1).sum(axis=1),
        ]


def test_repeat_removal_matches_brute_force(spark, tmp_path):
    long_text = random_text(1, 30_000)
    extra_texts = {
        -9: long_text,
        2000: random_text(2, 9_000) + long_text[60_000:140_000] + "é",
        2001: "b" + "a" * 50,
        2002: "\x00" * 49,
    }
    rows = rows_with_edge_cases() + [
        {"doc_id": doc_id, "text": text} for doc_id, text in extra_texts.items()
    ]
    expected = [
        (
            doc_id,
            len(removal_mask),
            sum(removal_mask),
            len(re.findall(b"\1+", removal_mask)),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (retained, removal_mask) in reference_remove_repeats(
            {row["doc_id"]: row["text"] for row in rows}
        ).items()
    ]
    assert_same_rows(
        repeats.repeated_passage_removal(spark, write_corpus(tmp_path, documents=rows)),
        expected,
    )


@pytest.fixture(params=["modest", "huge"])
def corpus_size(request, monkeypatch) -> None:
    """For "huge", lower the limits to force the large-corpus code path: subdivided ranges and a two-stage shuffle."""
    if request.param == "huge":
        for name, limit in {
            "MOST_RANGES": 9,
            "MOST_DIRECT_BUCKETS": 4,
            "MOST_TASKS": 13,
        }.items():
            monkeypatch.setattr(repeats, name, limit)


def test_buckets_stay_small_when_half_of_documents_are_identical(spark, corpus_size):
    rng, matcher = random.Random(0), WindowMatcher(50)
    texts = [
        (doc_id, b"x" * 60 if doc_id % 2 else rng.randbytes(250))
        for doc_id in range(4000)
    ]
    buckets = repeats._plan_buckets(
        spark.createDataFrame(texts, "doc_id long, text binary"), matcher, 1000
    )
    sizes = np.bincount(
        buckets.of(matcher, concat_suffix_records(matcher.records(texts)))
    )
    assert (
        len(buckets.splitters) < repeats.MOST_RANGES
        and sizes.sum() > 40_000
        and sizes.max() < 2000
    )


@pytest.mark.parametrize("length", [16, 50])
def test_hot_passage_is_deduplicated_across_buckets(spark, corpus_size, length):
    rng = random.Random(length)
    passage = random_text(3, 14)
    texts = {
        doc_id: random_text(doc_id, 2)
        + passage[rng.randrange(20) : -rng.randrange(1, 20)]
        + "ü" * rng.randrange(40)
        for doc_id in rng.sample(range(-500, 500), 300)
    }
    result = repeats.remove_repeats(
        documents(spark, texts.items()), length, bucket_records=40
    )
    expected = [
        (doc_id, retained)
        for doc_id, (retained, _) in reference_remove_repeats(texts, length).items()
    ]
    assert_same_rows(result.select("doc_id", "kept"), expected)


def test_null_ids_and_duplicate_rows_do_not_trigger_removal(spark):
    text = random_text(4, 30)
    other_text = random_text(5, 30)
    docs = documents(
        spark,
        [
            (None, other_text),
            (1, text * 2),
            (1, text * 2),
            (2, text),
            (2, text),
            (3, other_text),
            (4, None),
        ],
    )
    expected = [
        (None, other_text),
        (1, text * 2),
        (1, text * 2),
        (2, ""),
        (2, ""),
        (3, other_text),
        (4, ""),
    ]
    assert_same_rows(
        repeats.remove_repeats(docs).select("doc_id", "kept"),
        [(i, text.encode()) for i, text in expected],
    )
