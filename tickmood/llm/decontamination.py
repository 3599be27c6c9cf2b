"""Detect and remove benchmark n-gram overlap in training documents.

Each task builds an FM-index over every document shard it reads and searches it for all benchmark
n-grams. The documents are never shuffled. Benchmark items are shipped with the tasks in blocks of a
target size; each additional block requires another pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    col,
    concat,
    length,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    when,
    xxhash64,
)

from tickmood.llm.arrays import (
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    runs_from_mask,
)
from tickmood.llm.corpus import (
    read_corpus,
    read_documents,
    temp_column_name,
    utf8_bytes,
)
from tickmood.llm.fm_index import FMIndex
from tickmood.llm.spans import SPANS_TYPE, covered, replace_spans, merged
from tickmood.llm.texts import (
    ASCII_NON_ALNUM,
    to_list_array,
    map_text_blocks,
    split_words,
    to_struct_array,
    compute_text_offsets,
)
from tickmood.sources.scratch import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
ITEM_BLOCK_BYTES = 8 << 20

_HITS_SCHEMA = f"struct<n_words: long, word_spans: {SPANS_TYPE}, byte_spans: {SPANS_TYPE}, item_ids: array<string>>"
# Reserved symbols: 0 terminates the shard and 1 terminates a document, so matches never cross documents.
_END_OF_TEXT, _FIRST_WORD = 1, 2


class _NgramIndex(NamedTuple):
    """The distinct n-grams in a block of benchmark items."""

    spellings: pa.Array
    words: (
        np.ndarray
    )  # one row of indices into ``spellings`` per n-gram, padded with -1
    item_ids: pa.Array
    items: np.ndarray  # flattened indices into ``item_ids``, grouped by n-gram
    item_counts: np.ndarray


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    name: str,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    item_block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Add a struct column ``name`` with ``n_words``, matched ``word_spans`` and ``byte_spans``, and sorted ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``window_words`` consecutive words of a benchmark item ``(item_id, text)``, or the whole item if it is
    shorter. Every word of ``text`` within an n-gram match is flagged, and overlapping or adjacent matches
    are merged into one span.

    Each row is evaluated only on its full text, so ids may be null or duplicated. Null and empty texts have
    no words, in both documents and items. An item with a null id still matches but is omitted from ``item_ids``.
    """
    for block_idx, ngram_index in enumerate(
        _iter_block_indexes(benchmark, window_words, item_block_bytes)
    ):
        search = partial(_search_shard, ngram_index)
        hits = map_text_blocks(
            "text", lambda search=search: search, _HITS_SCHEMA, shard_bytes
        )
        if block_idx == 0:
            docs = docs.withColumn(name, hits)
        else:
            # Materialize the earlier hits so that a task never holds more than one block of items.
            new_hits_col = temp_column_name()
            docs = materialize(docs).withColumn(new_hits_col, hits)
            docs = docs.withColumn(
                name, _merge_hits(col(name), col(new_hits_col))
            ).drop(new_hits_col)
    return docs


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Replace each contaminated span in ``text`` with a newline and drop fully contaminated documents."""
    hits_col = temp_column_name()
    hits = col(hits_col)
    is_clean = size(hits["word_spans"]) == 0
    annotated_df = with_contamination(docs, benchmark, hits_col, **options)
    filtered_df = annotated_df.filter(
        is_clean | (covered(hits["word_spans"]) < hits["n_words"])
    )
    cleaned_text = replace_spans(utf8_bytes("text"), hits["byte_spans"], "\n").cast(
        "string"
    )
    return filtered_df.withColumn(
        "text", when(is_clean, col("text")).otherwise(cleaned_text)
    ).drop(hits_col)


def _merge_hits(hits: Column, new_hits: Column) -> Column:
    for field in ("word_spans", "byte_spans"):
        spans = concat(hits[field], new_hits[field])
        hits = hits.withField(field, merged(spans["start"], spans["end"]))
    return hits.withField(
        "item_ids", sort_array(array_union(hits["item_ids"], new_hits["item_ids"]))
    )


def _iter_block_indexes(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> Iterator[_NgramIndex]:
    items_df = benchmark.select(
        col("item_id").cast("string"), utf8_bytes("text").alias("text")
    )
    num_blocks = (
        items_df.agg(F.sum(length("text") + 1)).first()[0] or 0
    ) // block_bytes + 1
    for block_idx in range(num_blocks):
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        )
        yield _build_ngram_index(block_df.distinct().toArrow(), window_words)


def _build_ngram_index(items: pa.Table, window_words: int) -> _NgramIndex:
    words = split_words(items["text"].to_pylist(), ASCII_NON_ALNUM)
    ngram_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
    item_idx = sizes_to_run_ids(ngram_counts)
    word_offsets = np.arange(window_words)
    positions = (
        concat_ranges(sizes_to_offsets(words.counts)[:-1], ngram_counts)[:, None]
        + word_offsets
    )
    ngrams = np.where(
        word_offsets < words.counts[item_idx, None],
        words.codes.take(positions, mode="clip"),
        -1,
    )
    ngrams, ngram_idx = np.unique(ngrams, axis=0, return_inverse=True)

    item_ids = items["item_id"].drop_null().unique().sort()
    item_codes = (
        pc.index_in(items["item_id"], item_ids).fill_null(-1).to_numpy()[item_idx]
    )
    ngram_idx, item_codes = np.unique(
        np.stack([ngram_idx, item_codes])[:, item_codes >= 0], axis=1
    )
    return _NgramIndex(
        words.distinct,
        ngrams,
        item_ids,
        item_codes,
        np.bincount(ngram_idx, minlength=len(ngrams)),
    )


def _search_shard(phrases: _NgramIndex, texts: list[bytes]) -> pa.Array:
    words = split_words(texts, ASCII_NON_ALNUM)
    doc_word_offsets = sizes_to_offsets(words.counts)
    index = FMIndex(
        np.insert(words.codes + _FIRST_WORD, doc_word_offsets[1:], _END_OF_TEXT)
    )
    symbols = (
        pc.add(pc.index_in(phrases.spellings, words.distinct), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    lengths = np.count_nonzero(phrases.words >= 0, axis=1)
    ngram_idx, starts = index.occurrences(symbols[phrases.words], lengths)

    order = np.argsort(starts)
    ngram_idx = ngram_idx[order]
    starts = starts[order]
    doc_symbol_offsets = doc_word_offsets + np.arange(len(doc_word_offsets))
    doc_idx = np.searchsorted(doc_symbol_offsets, starts, "right") - 1
    ends = np.maximum.accumulate(starts + lengths[ngram_idx])
    run_starts, run_sizes = runs_from_mask(starts > np.append(-1, ends)[:-1])
    span_doc_idx = doc_idx[run_starts]
    # Subtract the document separators to convert index positions to word positions within the shard.
    span_starts = starts[run_starts] - span_doc_idx
    span_ends = ends[run_starts + run_sizes - 1] - span_doc_idx

    def build_spans(
        start: np.ndarray, end: np.ndarray, doc_offsets: np.ndarray
    ) -> pa.Array:
        start, end = (
            (bound - doc_offsets[span_doc_idx]).astype(np.int32)
            for bound in (start, end)
        )
        return to_list_array(
            to_struct_array(start=start, end=end),
            np.bincount(span_doc_idx, minlength=len(texts)),
        )

    return to_struct_array(
        n_words=words.counts,
        word_spans=build_spans(span_starts, span_ends, doc_word_offsets),
        byte_spans=build_spans(
            words.edges[span_starts, 0],
            words.edges[span_ends - 1, 1],
            compute_text_offsets(texts),
        ),
        item_ids=_collect_matched_item_ids(phrases, doc_idx, ngram_idx, len(texts)),
    )


def _collect_matched_item_ids(
    phrases: _NgramIndex, doc_idx: np.ndarray, ngram_idx: np.ndarray, num_docs: int
) -> pa.Array:
    def deduplicate_pairs(
        docs: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(np.unique(docs << 32 | values), 1 << 32)

    doc_idx, ngram_idx = deduplicate_pairs(doc_idx, ngram_idx)
    counts = phrases.item_counts[ngram_idx]
    doc_idx, item_codes = deduplicate_pairs(
        np.repeat(doc_idx, counts),
        phrases.items[
            concat_ranges(sizes_to_offsets(phrases.item_counts)[ngram_idx], counts)
        ],
    )
    return to_list_array(
        phrases.item_ids.take(item_codes), np.bincount(doc_idx, minlength=num_docs)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and summarize the benchmark items it matches."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    hits_df = with_contamination(
        docs, read_corpus(spark, data_dir, "benchmark"), "hits"
    ).select("doc_id", "hits.*")
    return hits_df.select(
        "doc_id",
        "n_words",
        covered(col("word_spans")).alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("word_spans") > 0).alias("contaminated"),
    )
