"""Approximate nearest neighbours by inner product, using an inverted file (IVF) index and an adaptive dimension scan.

The inverted lists are concatenated and split into equal-sized shards, so a large list does not cause
skew. Queries are hash-partitioned into blocks. Each task cogroups one shard with the queries of one block
that probe its lists, so neither side is ever broadcast or held in memory in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    from_json,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tickmood.functions.columns import floor_div, all_not_null
from tickmood.llm.arrays import (
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    find_runs,
)
from tickmood.llm.corpus import lot, read_corpus
from tickmood.llm.dimension_scan import TopK, DimensionScan, random_rotation
from tickmood.llm.texts import to_list_array
from tickmood.sources.scratch import materialize

NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
TARGET_RECALL = 0.97
SIGNIFICANCE = 3.0
SAMPLE_ROWS = 20_000
MAX_LISTS = 4096
CALIBRATION_QUERIES = 256
SHARD_ROWS = 16_384
QUERIES_PER_BLOCK = 4096

_KMEANS_ITERATIONS = 8
_ROWS_PER_CHUNK = 1024
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    rows: DataFrame  # vec_id, vector, list
    centroids: np.ndarray
    sizes: np.ndarray


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid ``(vec_id, embedding)`` rows as ``(vec_id, vector)`` in double precision.

    Drops null ids, null or all-zero vectors, and vectors with a null or non-finite component. Rows are
    deduplicated by id, keeping the vector that sorts last. Other columns are ignored.
    """
    typed_df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.filter(
        all_not_null("vec_id") & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def build_index(vectors: DataFrame, sample_rows: int = SAMPLE_ROWS) -> VectorIndex:
    """Assign each valid vector to an inverted list, fitting the centroids on about ``sample_rows`` vectors."""
    vectors_df = materialize(select_valid_vectors(vectors))
    count, dim = vectors_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = (
        vectors_df.filter(lot("vec_id") * count < sample_rows)
        .toArrow()
        .sort_by("vec_id")
    )
    centroids = _fit_centroids(
        _to_matrix(sample["vector"], dim or 1),
        min(MAX_LISTS, math.isqrt(count) // 2 + 1),
    )

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            list_ids = _assign_clusters(
                _to_matrix(batch["vector"], centroids.shape[1]), centroids
            )
            yield batch.append_column("list", pa.array(list_ids, pa.int32()))

    vectors_df = materialize(
        vectors_df.mapInArrow(
            assign_lists, "vec_id long, vector array<double>, list int"
        )
    )
    sizes = np.zeros(len(centroids), np.int64)
    for list_id, size in vectors_df.groupBy("list").count().collect():
        sizes[list_id] = size
    return VectorIndex(vectors_df, centroids, sizes)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    count: int = NUM_NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
    significance: float = SIGNIFICANCE,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the nearest neighbours of each valid query vector as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The neighbours are the ``count`` rows with the largest inner products found, or all rows if there are
    fewer, excluding the query's own id. Scores are exact, and ties go to the smaller id. Shorter vectors
    are zero-padded. ``calibrate_num_probes`` determines how many lists each query probes.
    A higher ``significance``, in standard deviations, prunes candidates more conservatively.
    """
    queries = materialize(select_valid_vectors(queries))
    probes = calibrate_num_probes(index, queries, count, target_recall)
    num_blocks = queries.count() // block_queries + 1
    offsets, sizes = (
        from_json(lit(str(x.tolist())), "array<long>")
        for x in (sizes_to_offsets(index.sizes), index.sizes)
    )
    position = offsets[col("list")] + pmod(xxhash64("vec_id"), sizes[col("list")])
    block = explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))
    sharded_df = index.rows.select(
        "*", floor_div(position, shard_rows).alias("shard"), block.alias("block")
    )

    route = partial(
        _route_queries, index.centroids, index.sizes, probes, count, shard_rows
    )
    routed_df = queries.mapInArrow(
        route, "query_id long, query array<double>, shard long, lists array<int>"
    )
    routed_df = routed_df.withColumn(
        "block", pmod(xxhash64("query_id"), lit(num_blocks))
    )
    cogrouped = routed_df.groupBy("shard", "block").cogroup(
        sharded_df.groupBy("shard", "block")
    )
    dim = index.centroids.shape[1]
    candidates_df = cogrouped.applyInArrow(
        lambda query_block, shard: _search_shard(
            query_block, shard, dim, count, significance
        ),
        _CANDIDATE_SCHEMA,
    )
    return _select_top_k(candidates_df, count)


def calibrate_num_probes(
    index: VectorIndex, queries: DataFrame, count: int, target_recall: float
) -> int:
    """Return the minimum number of lists to probe per query to reach ``target_recall``.

    The ground truth is a brute-force search for at most ``CALIBRATION_QUERIES`` of the ``(vec_id, vector)`` queries.
    Clustered vectors need only a few lists; unstructured vectors need most of them.
    """
    sample = (
        queries.orderBy(lot("vec_id"), "vec_id")
        .limit(CALIBRATION_QUERIES)
        .toArrow()
        .sort_by("vec_id")
    )
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = _to_matrix(sample["vector"], index.centroids.shape[1])

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = TopK(query_ids, count)
        for batch in _split_batches(batches):
            top_k.offer_all(
                batch["vec_id"].to_numpy(),
                query_vectors @ _to_matrix(batch["vector"], query_vectors.shape[1]).T,
            )
        yield pa.record_batch(top_k.columns())

    ground_truth = _select_top_k(
        index.rows.mapInArrow(brute_force_search, _CANDIDATE_SCHEMA), count
    )
    ground_truth = (
        ground_truth.join(index.rows, "vec_id").select("query_id", "list").toArrow()
    )
    probe_ranks = np.argsort(_probe_order(query_vectors, index.centroids), axis=1)
    required_probes = (
        probe_ranks[
            np.searchsorted(query_ids, ground_truth["query_id"].to_numpy()),
            ground_truth["list"].to_numpy(),
        ]
        + 1
    )
    return (
        int(np.quantile(required_probes, target_recall, method="higher"))
        if len(required_probes)
        else 1
    )


def _select_top_k(candidates_df: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= count)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, _ROWS_PER_CHUNK)
        for batch in batches
        for offset in range(0, len(batch), _ROWS_PER_CHUNK)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack the vectors into a matrix, truncating or zero-padding each to ``dim`` components."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dim]


def _assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def _fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Run k-means (Lloyd's algorithm) on the distinct vectors, so that duplicates occupy only one list."""
    points = (
        np.unique(sample, axis=0) if len(sample) else np.zeros((1, sample.shape[1]))
    )
    centroids = points[np.random.default_rng(0).permutation(len(points))[:count]]
    for _ in range(_KMEANS_ITERATIONS):
        chunks = np.array_split(points, len(points) // _ROWS_PER_CHUNK + 1)
        labels = np.concatenate(
            [_assign_clusters(chunk, centroids) for chunk in chunks]
        )
        order = np.argsort(labels, kind="stable")
        starts, sizes = find_runs(labels[order])
        centroids = np.add.reduceat(points[order], starts) / sizes[:, None]
    return centroids


def _probe_order(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(-(points @ centroids.T), axis=1, kind="stable")


def _route_queries(
    centroids: np.ndarray,
    sizes: np.ndarray,
    probes: int,
    count: int,
    shard_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed shard, with the ids of the lists to probe in that shard."""
    offsets = sizes_to_offsets(sizes)
    first_shards = offsets[:-1] // shard_rows
    shard_counts = np.where(
        sizes > 0, (offsets[1:] - 1) // shard_rows - first_shards + 1, 0
    )
    for batch in _split_batches(batches):
        order = _probe_order(_to_matrix(batch["vector"], centroids.shape[1]), centroids)
        # Probe additional lists until the query has enough candidates to fill its top-k result.
        probe_mask = (np.arange(len(sizes)) < probes) | (
            np.cumsum(sizes[order], axis=1) - sizes[order] <= count
        )
        query_indices, list_ids = np.nonzero(
            np.take_along_axis(probe_mask, np.argsort(order, axis=1), axis=1)
        )
        probe_indices = sizes_to_run_ids(shard_counts[list_ids])
        shard_ids = concat_ranges(first_shards[list_ids], shard_counts[list_ids])
        query_indices = query_indices[probe_indices]
        list_ids = list_ids[probe_indices].astype(np.int32)
        starts, list_counts = find_runs(shard_ids * len(batch) + query_indices)
        routed_queries = batch.take(query_indices[starts])
        columns = {
            "query_id": routed_queries["vec_id"],
            "query": routed_queries["vector"],
            "shard": shard_ids[starts],
        }
        yield pa.record_batch(
            {**columns, "lists": to_list_array(list_ids, list_counts)}
        )


def _search_shard(
    queries: pa.Table, shard: pa.Table, dim: int, count: int, significance: float
) -> pa.Table:
    shard = shard.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    vec_ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["vector"], dim)
    list_ids = shard["list"].to_numpy()
    top_k = TopK(queries["query_id"].to_numpy(), count)
    scan = DimensionScan(
        _to_matrix(queries["query"], dim), top_k, random_rotation(dim), significance
    )
    probed_lists = queries["lists"].combine_chunks()
    order = np.argsort(probed_lists.flatten().to_numpy(), kind="stable")
    probed_list_ids = probed_lists.flatten().to_numpy()[order]
    query_indices = sizes_to_run_ids(probed_lists.value_lengths().to_numpy())[order]
    for start, size in zip(*find_runs(list_ids)):
        query_start, query_stop = np.searchsorted(
            probed_list_ids, [list_ids[start], list_ids[start] + 1]
        )
        candidate_indices = start + _first_copy_indices(
            vectors[start : start + size], count + 1
        )
        scan.visit(
            query_indices[query_start:query_stop],
            vec_ids[candidate_indices],
            vectors[candidate_indices],
        )
    return pa.table(top_k.columns())


def _first_copy_indices(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the indices of the first ``max_copies`` copies of each vector. Later copies always lose the tie-break."""
    group_ids = np.unique(
        np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel(),
        return_inverse=True,
    )[1]
    order = np.argsort(group_ids, kind="stable")
    return np.sort(order[concat_ranges(0, np.bincount(group_ids)) < max_copies])


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 embeddings by inner product for every 20th id."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    )
