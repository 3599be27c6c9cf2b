"""Multikey quicksort (Bentley and Sedgewick, SODA 1997) for fixed-length strings, using eight-byte keys."""

from __future__ import annotations

import numpy as np

from tickmood.llm.arrays import sizes_to_offsets, concat_ranges


def to_sort_keys(strings: np.ndarray) -> np.ndarray:
    """Pack rows of bytes into rows of 64-bit keys, preserving lexicographic order."""
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, : strings.shape[1]] = strings
    return padded.view(">u8").astype(np.uint64)


def multikey_quicksort(
    keys: np.ndarray, sizes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and each sorted row's longest common prefix (LCP) with the previous row, in keys.

    If ``sizes`` is given, consecutive runs of those sizes are sorted independently. Each run is partitioned
    three ways around a pivot key at the run's depth, and only the equal partition advances to the next key,
    so a key is read only after all preceding keys have tied. All active runs are partitioned in the same step.
    """
    num_rows, num_keys = keys.shape
    order = np.arange(num_rows)
    lcp = np.full(num_rows, num_keys, np.int16)
    if not num_rows:
        return order, lcp
    flat_keys = keys.ravel()
    rng = np.random.default_rng(0)
    sizes = np.array([num_rows]) if sizes is None else sizes
    starts = sizes_to_offsets(sizes)[:-1]
    depths = np.zeros_like(sizes)
    boundary_lcps = np.zeros_like(sizes)
    # For each row in an active run, the index into ``flat_keys`` of its key at the run's depth.
    cursors = order * num_keys
    while len(sizes):
        run_offsets, values = sizes_to_offsets(sizes)[:-1], flat_keys.take(cursors)
        pivots = np.repeat(
            values[run_offsets + (rng.random(len(sizes)) * sizes).astype(np.int64)],
            sizes,
        )
        masks = values < pivots, values == pivots, values > pivots
        indices = [np.flatnonzero(mask) for mask in masks]
        num_less, num_equal = (
            np.add.reduceat(mask, run_offsets, dtype=np.int32) for mask in masks[:2]
        )
        cursors = np.concatenate(
            [
                cursors.take(indices[0]),
                cursors.take(indices[1]) + 1,
                cursors.take(indices[2]),
            ]
        )
        starts = np.concatenate(
            [starts, starts + num_less, starts + num_less + num_equal]
        )
        boundary_lcps = np.concatenate(
            [boundary_lcps, np.where(num_less > 0, depths, boundary_lcps), depths]
        )
        depths = np.concatenate([depths, depths + 1, depths])
        sizes = np.concatenate([num_less, num_equal, sizes - num_less - num_equal])

        is_active = (sizes > 1) & (depths < num_keys)
        finished = np.flatnonzero((sizes > 0) & ~is_active)
        active = np.flatnonzero(is_active)
        if len(finished):
            is_active_row = np.repeat(is_active, sizes)
            rows = (
                cursors[~is_active_row] - np.repeat(depths[finished], sizes[finished])
            ) // num_keys
            (
                order[concat_ranges(starts[finished], sizes[finished])],
                lcp[starts[finished]],
            ) = (rows, boundary_lcps[finished])
            cursors = cursors[is_active_row]
        starts = starts[active]
        boundary_lcps = boundary_lcps[active]
        depths = depths[active]
        sizes = sizes[active]
    return order, lcp
