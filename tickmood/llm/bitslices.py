"""Bit-sliced search for pairs of 64-bit fingerprints within a Hamming radius, comparing 64 at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tickmood.llm.arrays import sizes_to_run_ids, chunk_slices, concat_ranges, find_runs

LANES = 64

_ONE = np.uint64(1)
_ALL_LANES = ~np.uint64(0)
_PRUNE_INTERVAL_PLANES = 8
_COMPARISONS_PER_CHUNK = 1 << 14


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: ``planes[bit, block]`` holds that bit of the block's 64 fingerprints."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of index pairs ``i < j`` in the same bucket whose fingerprints differ in at most ``radius`` bits.

    ``bucket_ids`` must be sorted. Each fingerprint is compared with the blocks holding the later ones in its bucket.
    """
    planes = to_bit_planes(fingerprints)
    starts, sizes = find_runs(bucket_ids)
    last_in_bucket = np.repeat(starts + sizes - 1, sizes)
    query_indices = np.flatnonzero(np.arange(len(bucket_ids)) < last_in_bucket)
    first_blocks = (query_indices + 1) // LANES
    block_counts = last_in_bucket[query_indices] // LANES - first_blocks + 1
    for chunk in chunk_slices(block_counts, _COMPARISONS_PER_CHUNK):
        chunk_indices = query_indices[chunk][sizes_to_run_ids(block_counts[chunk])]
        blocks = concat_ranges(first_blocks[chunk], block_counts[chunk])
        skip_low = np.maximum(chunk_indices + 1 - blocks * LANES, 0).astype(np.uint64)
        skip_high = np.maximum(
            blocks * LANES + LANES - 1 - last_in_bucket[chunk_indices], 0
        ).astype(np.uint64)
        lane_masks = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
        matched, lane_masks = _find_lanes_within_radius(
            planes, fingerprints[chunk_indices], blocks, lane_masks, radius
        )
        rows, lanes = np.nonzero(unpack_bits(lane_masks))
        yield chunk_indices[matched[rows]], blocks[matched[rows]] * LANES + lanes


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the query-block comparisons with lanes within the radius, and the masks of those lanes.

    Each lane has a mismatch counter, bit-sliced across the rows of ``counters`` and initialized to overflow
    as soon as the distance exceeds the radius. A comparison is pruned once all its lanes have overflowed.
    """
    width = max(1, radius.bit_length())
    initial_count = (1 << width) - radius - 1
    counters = np.stack(
        [
            np.full(len(queries), _ALL_LANES * (initial_count >> shift & 1))
            for shift in range(width)
        ]
    )
    indices = np.arange(len(queries))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[b][blocks] ^ ((queries >> np.uint64(b) & _ONE) * _ALL_LANES)
            for b in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the lowest counter bit and propagates a single carry.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for counter_bit in counters[1:]:
            counter_bit ^= carry
            carry &= ~counter_bit
        lane_masks &= ~carry
        if (bit + 2) % _PRUNE_INTERVAL_PLANES == 0:
            keep = np.flatnonzero(lane_masks)
            indices, queries, blocks, lane_masks, counters = (
                indices[keep],
                queries[keep],
                blocks[keep],
                lane_masks[keep],
                counters[:, keep],
            )
            if not len(keep):
                break
    return indices, lane_masks
