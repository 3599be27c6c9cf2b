"""Scan a list of vectors one block of dimensions at a time, pruning candidates early.

After a random rotation, the fraction of a squared distance contributed by any ``d`` of the ``D`` dimensions
follows Beta(d / 2, (D - d) / 2). A candidate is pruned when its partial distance is too large for it to reach
the top k (Gao and Long, "High-dimensional approximate nearest neighbor search", SIGMOD 2023).
"""

from __future__ import annotations

import math

import numpy as np

from tickmood.llm.arrays import concat_ranges, find_runs

COLUMN_BLOCKS = 8

_PAIRS_PER_CHUNK = 1 << 15
_ROWS_PER_CHUNK = 256
# Above this fraction of active pairs, a dense matrix product is cheaper than gathering them individually.
_DENSITY_THRESHOLD = 0.1
# Prevents rounding error from pruning a candidate that ties with the k-th best.
_TOLERANCE = 1e-9
_SENTINEL_ID = np.iinfo(np.int64).max


def random_rotation(dim: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(0).normal(size=(dim, dim)))[0]


class TopK:
    """Tracks the top ``count`` candidates per query by score, breaking ties by the smaller id."""

    def __init__(self, query_ids: np.ndarray, count: int) -> None:
        self._query_ids, self._count = query_ids, count
        self._scores = np.full((len(query_ids), count), -np.inf)
        self._ids = np.full((len(query_ids), count), _SENTINEL_ID)

    @property
    def to_beat(self) -> np.ndarray:
        return self._scores[:, -1]

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        kth_scores = self.to_beat[query_idx]
        is_better = (
            (scores > kth_scores)
            | ((scores == kth_scores) & (ids < self._ids[query_idx, -1]))
        ) & (ids != self._query_ids[query_idx])
        updated_queries = np.unique(query_idx[is_better])
        query_idx = np.append(
            query_idx[is_better], np.repeat(updated_queries, self._count)
        )
        ids = np.append(ids[is_better], self._ids[updated_queries])
        scores = np.append(scores[is_better], self._scores[updated_queries])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            concat_ranges(
                find_runs(query_idx[order])[0],
                np.full(len(updated_queries), self._count),
            )
        ].reshape(-1, self._count)
        self._ids[updated_queries], self._scores[updated_queries] = (
            ids[top_idx],
            scores[top_idx],
        )

    def offer_all(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the top k from a score matrix with one row per query and one column per candidate."""
        cutoff_idx = max(0, len(ids) - self._count - 1)
        min_scores = np.maximum(
            self.to_beat, np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx]
        )
        query_idx, candidate_idx = np.nonzero(scores >= min_scores[:, None])
        self.offer(query_idx, ids[candidate_idx], scores[query_idx, candidate_idx])

    def columns(self) -> dict[str, np.ndarray]:
        filled = np.nonzero(self._scores > -np.inf)
        return {
            "query_id": self._query_ids[filled[0]],
            "vec_id": self._ids[filled],
            "score": self._scores[filled],
        }


class DimensionScan:
    """Searches vector lists for a batch of queries and accumulates the results in ``top_k``.

    Scaling a query doesn't change its neighbours, so it is scaled to the list's typical norm. The inner
    product then exceeds ``t`` if and only if the squared distance is below ``|q|² + |x|² - 2t``.
    """

    def __init__(
        self,
        queries: np.ndarray,
        top_k: TopK,
        rotation: np.ndarray,
        significance: float,
    ) -> None:
        dim = len(rotation)
        self._queries = queries
        self._best = top_k
        self._rotation = rotation
        self._ends = np.unique(np.linspace(0, dim, COLUMN_BLOCKS + 1).astype(int))[1:]
        self._lengths = np.linalg.norm(queries, axis=1)
        self._blocks = self._column_blocks(queries / self._lengths[:, None])
        stddev = np.sqrt(2 * self._ends * (dim - self._ends) / (dim + 2)) / dim
        self._largest_shares = np.minimum(1, self._ends / dim + significance * stddev)
        self.pairs_met = self.pairs_finished = 0

    def _column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            np.ascontiguousarray(block)
            for block in np.hsplit(vectors @ self._rotation, self._ends[:-1])
        ]

    def visit(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Scan one vector list for the queries at ``query_indices``."""
        for start in range(0, len(ids) if len(query_indices) else 0, _ROWS_PER_CHUNK):
            chunk_ids = ids[start : start + _ROWS_PER_CHUNK]
            chunk = vectors[start : start + _ROWS_PER_CHUNK]
            squared_norms = (chunk * chunk).sum(axis=1)
            scale = math.sqrt(squared_norms.mean())
            blocks = self._column_blocks(chunk / scale)
            for query_batch in np.array_split(
                query_indices, len(query_indices) * len(chunk) // _PAIRS_PER_CHUNK + 1
            ):
                base_limits = (
                    1
                    + _TOLERANCE
                    - 2
                    * self._best.to_beat[query_batch]
                    / (self._lengths[query_batch] * scale)
                )
                query_idx, candidate_idx = self._survivors(
                    query_batch, blocks, base_limits[:, None] + squared_norms / scale**2
                )
                self._best.offer(
                    query_idx,
                    chunk_ids[candidate_idx],
                    (self._queries[query_idx] * chunk[candidate_idx]).sum(axis=1),
                )

    def _survivors(
        self, query_indices: np.ndarray, blocks: list[np.ndarray], limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the (query, candidate) pairs whose partial squared distance passes the pruning test at every block."""
        block_iter = zip(self._blocks, blocks, self._largest_shares)
        partial_dists = np.zeros(limits.shape)
        for query_block, candidate_block, max_fraction in block_iter:
            query_block = query_block[query_indices]
            # Append the squared norms and a ones column so one matrix product gives all the squared distances.
            augmented_queries = np.column_stack(
                [query_block, (query_block**2).sum(axis=1), np.ones(len(query_indices))]
            )
            partial_dists += augmented_queries @ np.vstack(
                [
                    -2 * candidate_block.T,
                    np.ones(len(candidate_block)),
                    (candidate_block**2).sum(axis=1),
                ]
            )
            limits[partial_dists > max_fraction * limits] = -np.inf
            if (
                np.count_nonzero(is_active := limits > -np.inf)
                < _DENSITY_THRESHOLD * limits.size
            ):
                break
        pairs = np.flatnonzero(is_active)
        query_idx = query_indices[pairs // limits.shape[1]]
        candidate_idx = pairs % limits.shape[1]
        self.pairs_met += limits.size
        partial_dists = partial_dists.take(pairs)
        limits = limits.take(pairs)
        for query_block, candidate_block, max_fraction in block_iter:
            diffs = query_block.take(query_idx, axis=0) - candidate_block.take(
                candidate_idx, axis=0
            )
            partial_dists += np.einsum("ij,ij->i", diffs, diffs)
            keep = np.flatnonzero(partial_dists <= max_fraction * limits)
            query_idx = query_idx[keep]
            candidate_idx = candidate_idx[keep]
            partial_dists = partial_dists[keep]
            limits = limits[keep]
        self.pairs_finished += len(query_idx)
        return query_idx, candidate_idx
