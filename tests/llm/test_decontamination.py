from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.samples import (
    TABLE_SCHEMAS,
    document_rows,
    documents,
    rows_with_edge_cases,
    random_text,
    read_dataset_rows,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_rows
from tickmood.llm import decontamination
from tickmood.llm.fm_index import FMIndex, WaveletTree, build_suffix_array


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_report(docs: list[dict], items: list[dict]) -> list[tuple]:
    item_ids_by_ngram, report = defaultdict(set), []
    for item in items:
        words = split_words(item["text"])
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item["item_id"])
    for doc in docs:
        words = split_words(doc["text"])
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]] - {
                        None
                    }
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        report.append(
            (
                doc["doc_id"],
                len(words),
                len(matched_positions),
                len(matched_ids),
                digest,
                bool(matched_positions),
            )
        )
    return report


def benchmark_rows(*pairs: tuple) -> list[dict]:
    return [{"item_id": item_id, "text": text} for item_id, text in pairs]


@pytest.mark.parametrize("alphabet", [1, 2, 5, 300])
def test_fm_index_finds_all_occurrences(alphabet):
    rng = np.random.default_rng(alphabet)
    symbols = np.tile(rng.integers(1, alphabet + 1, 200), 3)
    terminated = [*symbols.tolist(), 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(601), key=lambda start: terminated[start:]
    )
    decoded, ranks = WaveletTree(symbols).access(np.arange(600))
    assert decoded.tolist() == terminated[:-1] and ranks.tolist() == [
        terminated[:pos].count(terminated[pos]) for pos in range(600)
    ]

    phrases = np.vstack(
        [rng.integers(0, alphabet + 2, (40, 6)), symbols.reshape(-1, 6)[:20]]
    )
    lengths = rng.integers(1, 7, 60)
    patterns = [phrase[:length] for phrase, length in zip(phrases.tolist(), lengths)]
    expected = [
        (row, pos)
        for row, pattern in enumerate(patterns)
        for pos in range(600)
        if terminated[:-1][pos : pos + len(pattern)] == pattern
    ]
    assert sorted(zip(*FMIndex(symbols).occurrences(phrases, lengths))) == expected


def test_contamination_report_matches_brute_force(spark, tmp_path):
    passage = random_text(1, 30).split()
    items = read_dataset_rows("benchmark") + benchmark_rows(
        (100, " ".join(passage)),
        (9, " ".join(passage[5:15])),
        (100, "two, words"),
        (101, None),
        (102, "?!"),
        (None, "one"),
        (103, "ab ab ab"),
        (103, "ab ab ab"),
        (104, "äöü"),
        (105, "ÄÖÜ"),
    )
    texts = [
        " ".join(passage[:9]),
        " ".join(passage[9:18]),
        random_text(2, 60_000) + " " + "--".join(passage[3:20]).upper(),
    ]
    docs = rows_with_edge_cases() + document_rows(enumerate(texts, 2000))
    result = decontamination.benchmark_contamination(
        spark, write_corpus(tmp_path, documents=docs, benchmark=items)
    )
    assert_same_rows(result, reference_report(docs, items))


def test_matches_are_independent_of_shard_and_item_block_size(spark):
    words = random_text(3, 120).split()
    items = make_df(
        spark,
        benchmark_rows(
            *(
                (start, " ".join(words[start : start + 12]))
                for start in (0, 8, 20, 50, 61)
            )
        ),
        TABLE_SCHEMAS["benchmark"],
    )
    docs = documents(spark, [" ".join(words[start:]) for start in range(0, 120, 9)])
    default_df, sharded_df = (
        decontamination.with_contamination(docs, items, "seen", **options).select(
            "doc_id", "seen"
        )
        for options in ({}, {"shard_bytes": 900, "item_block_bytes": 150})
    )
    assert dict(collect_rows(default_df)) == dict(collect_rows(sharded_df))
    assert dict(collect_rows(sharded_df))[0]["word_spans"] == [
        {"start": 0, "end": 32},
        {"start": 50, "end": 73},
    ]


def test_removes_merged_spans_and_preserves_other_text(spark):
    items = make_df(
        spark,
        benchmark_rows((1, "red green"), (2, "green blue")),
        TABLE_SCHEMAS["benchmark"],
    )
    texts = [
        (1, "Né: Red, GREEN blue! End"),
        (2, "red green."),
        (3, "red or green"),
        (3, "red or green"),
        (None, None),
        (4, ""),
    ]
    docs = documents(spark, texts)
    cleaned_df = decontamination.remove_contamination(docs, items)
    assert cleaned_df.columns == docs.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), [(1, "Né: \n! End"), *texts[2:]]
    )
    assert_same_rows(
        decontamination.remove_contamination(docs, items.limit(0)).select(
            "doc_id", "text"
        ),
        texts,
    )
