"""Near-duplicate detection with SimHash (Charikar, STOC 2002; Manku, Jain and Das Sarma, WWW 2007).

Fingerprints are deduplicated first, then partitioned into cells such that any two within the Hamming
radius share a cell, where they are compared using bit slicing. Each task emits only a spanning forest
of its edges, so a large cluster of near-duplicates never expands into all of its pairs.
"""

from __future__ import annotations

import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tickmood.functions.columns import ColumnOrName, all_not_null
from tickmood.llm.bitslices import unpack_bits, find_pairs_within_radius
from tickmood.llm.corpus import choose_num_partitions, read_documents, temp_column_name
from tickmood.llm.texts import map_text_blocks
from tickmood.operators.graphs import connected_components
from tickmood.operators.joins import join_salted
from tickmood.sources.scratch import ScratchDirectory

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
SLICE_SIZE = 2048

_TARGET_BUCKET_SIZE = 512
_MAX_HASH_TABLES = 100
_ENTRIES_PER_TASK = 200_000
_HASHES_PER_CHUNK = 60_000


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash: each bit is set if it is set in more than half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words``
    words is a single shingle. A null text, or one without words, has the fingerprint 0.
    """

    def fingerprint_block(texts: list[bytes]) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    _compute_fingerprint(doc_text, shingle_words) for doc_text in texts
                ),
                "<i8",
            )
        )

    return map_text_blocks(text, lambda: fingerprint_block, "long")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bit_counts += unpack_bits(hashes[start : start + _HASHES_PER_CHUNK]).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each ``(doc_id, text)`` row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and ``component_id`` is
    the smallest id in the connected component. Null and empty texts have the fingerprint 0 and are matched
    like any other. Rows with a null id are dropped, duplicate rows are preserved, and other columns are
    ignored. No pair within the radius is missed, regardless of corpus or cluster size.
    """
    fingerprints_df = docs.filter(all_not_null("doc_id")).select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(fingerprints_df, radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each ``find_near_duplicates`` component."""
    components_df = find_near_duplicates(docs, shingle_words, radius)
    canonical_df = docs.join(
        components_df.filter(col("doc_id") == col("component_id")).select("doc_id"),
        "doc_id",
        "left_semi",
    )
    row_number_col = temp_column_name()
    ranked_df = canonical_df.withColumn(
        row_number_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    return ranked_df.filter(col(row_number_col) == 1).drop(row_number_col)


def cluster_fingerprints(
    fingerprints_df: DataFrame, radius: int = RADIUS, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Add ``component_id`` to each ``(doc_id, fingerprint)`` row."""
    if not 0 <= radius < 32:
        raise ValueError("the radius must lie between 0 and 31 bits")
    scratch = ScratchDirectory(fingerprints_df.sparkSession)
    fingerprints_df = scratch.keep(fingerprints_df)
    nodes_df = scratch.keep(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    node_count = nodes_df.count()
    masks = build_lsh_masks(radius, node_count)
    task = pmod(
        "cell",
        lit(
            choose_num_partitions(
                fingerprints_df.sparkSession, node_count * len(masks), _ENTRIES_PER_TASK
            )
        ),
    )
    cells_df = _assign_cells(nodes_df, masks, slice_size, scratch).withColumn(
        "task", task
    )
    edges_df = cells_df.groupBy("task").applyInArrow(
        lambda entries: _find_spanning_edges(entries, radius), "a long, b long"
    )
    labelled_df = nodes_df.join(connected_components(edges_df), "node", "left")
    labels_df = labelled_df.select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    return join_salted(fingerprints_df, labels_df, ["fingerprint"], "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def build_lsh_masks(radius: int, fingerprint_count: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius are equal under at least one mask.

    With ``radius + bands_per_key`` bands of bits, at least ``bands_per_key`` must match exactly. More bands
    give more and longer keys, and therefore smaller buckets, without changing the result.
    """
    bands_per_key = 1
    while (
        fingerprint_count
        > _TARGET_BUCKET_SIZE << (64 * bands_per_key // (radius + bands_per_key))
        and math.comb(radius + bands_per_key + 1, radius) <= _MAX_HASH_TABLES
    ):
        bands_per_key += 1
    bands = [
        sum(1 << bit for bit in range(band, 64, radius + bands_per_key))
        for band in range(radius + bands_per_key)
    ]
    return (
        np.array(
            [sum(key_bands) for key_bands in combinations(bands, bands_per_key)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _assign_cells(
    nodes_df: DataFrame, masks: list[int], slice_size: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return one row per node and cell. A bucket is one cell; an oversized bucket is sliced, with a cell per slice pair."""
    buckets = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    entries_df = nodes_df.withColumn("bucket", explode(buckets))
    slice_counts_df = entries_df.groupBy("bucket").agg(
        ceil(count("*") / slice_size).alias("slices")
    )
    large_buckets_df = scratch.keep(slice_counts_df.filter(col("slices") > 1))
    if large_buckets_df.isEmpty():
        return entries_df.withColumnRenamed("bucket", "cell")
    entries_df = join_salted(
        entries_df, large_buckets_df, ["bucket"], "node", "left"
    ).fillna({"slices": 1})
    entries_df = entries_df.withColumn(
        "other", explode(sequence(lit(0), col("slices") - 1))
    )
    slice_id = pmod(xxhash64("fingerprint"), "slices")
    cell = xxhash64("bucket", least(slice_id, "other"), greatest(slice_id, "other"))
    return entries_df.select("fingerprint", "node", cell.alias("cell"))


def _find_spanning_edges(entries: pa.Table, radius: int) -> pa.Table:
    """Return at most one edge per node, to the smallest node it is connected to within this task's cells."""
    entries = entries.sort_by("cell")
    node_ids, node_indices = np.unique(
        entries["node"].to_numpy().astype(np.int64), return_inverse=True
    )
    roots = np.arange(len(node_ids))
    for src, dst in find_pairs_within_radius(
        entries["fingerprint"].to_numpy().view(np.uint64),
        entries["cell"].to_numpy(),
        radius,
    ):
        roots = _union_components(roots, node_indices[src], node_indices[dst])
    is_non_root = roots != np.arange(len(node_ids))
    return pa.table({"a": node_ids[roots[is_non_root]], "b": node_ids[is_non_root]})


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each node's union-find root after adding the edges ``(src, dst)``."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
    return roots


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest ``doc_id`` in its near-duplicate cluster."""
    components_df = find_near_duplicates(read_documents(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
