"""Subword segmentation lattices and forward-backward marginalization over them (Kudo, ACL 2018)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from tickmood.llm.arrays import (
    sizes_to_offsets,
    sizes_to_run_ids,
    chunk_slices,
    runs_from_mask,
)
from tickmood.llm.texts import compute_text_offsets

# Force a piece boundary at every multiple of this many bytes in a word, to bound the steps for very long words.
MAX_SEGMENT_LENGTH = 256

_LATTICE_BYTES = 1 << 17


class PieceTrie:
    """A trie over the pieces of a byte-level vocabulary, in which every single byte is a piece."""

    def __init__(self, ids: Mapping[bytes, int]) -> None:
        nodes = {b"": 0}
        for piece in ids:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        self.piece_count = max(ids.values()) + 1
        self._pieces = np.array([ids.get(prefix, -1) for prefix in nodes], np.int32)
        self._steps = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] if prefix else -1 for prefix in nodes]
        )

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece in ``data`` that ends at or before ``limits[start]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches_by_length = []
        while len(starts):
            ends = starts + len(matches_by_length) + 1
            nodes = self._steps.get_indexer(nodes << 8 | data[ends - 1])
            pieces = self._pieces[nodes]
            matched = np.flatnonzero((nodes >= 0) & (pieces >= 0))
            matches_by_length.append((starts[matched], ends[matched], pieces[matched]))
            active = np.flatnonzero((nodes >= 0) & (ends < limits[starts]))
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*matches_by_length)))

    def lattices(self, words: Sequence[bytes]) -> Iterator[tuple[slice, Lattice]]:
        """Yield size-bounded lattices for consecutive slices of ``words``, prefixing each word with a space."""
        for word_slice in chunk_slices(
            np.diff(compute_text_offsets(words)), _LATTICE_BYTES
        ):
            yield word_slice, Lattice(self, words[word_slice])


class Lattice:
    """A segmentation lattice for a batch of words, with pieces as edges between byte positions.

    Every segmentation passes through the positions that no piece spans. These cut points split the words into
    independent segments, which are processed in parallel so that even a long word takes few steps.
    """

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]) -> None:
        data = np.frombuffer(b" ".join([b"", *words]), np.uint8)
        offsets = compute_text_offsets(words)
        self._size = len(data)
        self._word = sizes_to_run_ids(np.diff(offsets))
        positions = np.arange(self._size)
        forced_breaks = (
            positions
            + MAX_SEGMENT_LENGTH
            - (positions - offsets[self._word]) % MAX_SEGMENT_LENGTH
        )
        self._starts, self._ends, self._pieces = trie.matches(
            data, np.minimum(offsets[1:][self._word], forced_breaks)
        )
        start_counts, end_counts = (
            np.bincount(bounds, minlength=self._size + 1)
            for bounds in (self._starts + 1, self._ends)
        )
        self._cuts = np.flatnonzero(np.cumsum(start_counts - end_counts) == 0)
        self._stretch = sizes_to_run_ids(np.diff(self._cuts))[self._starts]
        self._first_stretches = np.searchsorted(self._cuts, offsets[:-1])

    def _sweep(
        self, log_probabilities: np.ndarray, backward: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the forward (or backward) log probability per position and model, within each segment.

        Also returns, for each edge, the row of the result that holds the sum over the paths leading to it.
        """
        sources, targets = (
            (self._ends, self._starts) if backward else (self._starts, self._ends)
        )
        origins = self._cuts[self._stretch + backward]
        # The last row stays 0 and represents the empty path at the origin of every segment.
        log_sums = np.zeros((self._size + 2, log_probabilities.shape[1]))
        sources = np.where(sources == origins, -1, sources)
        depths = np.abs(targets - origins)
        lengths = self._ends - self._starts
        # Edges are already sorted by length. Edges with the same depth and length have distinct targets,
        # and the length-1 edges cover every target.
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        sorted_sources = sources[order]
        sorted_targets = targets[order]
        pieces = self._pieces[order]
        lengths = lengths[order]
        depths = depths[order]
        is_group_start = np.append(
            True, (depths[1:] != depths[:-1]) | (lengths[1:] != lengths[:-1])
        )
        for start, stop in pairwise(
            sizes_to_offsets(runs_from_mask(is_group_start)[1]).tolist()
        ):
            path_scores = log_sums.take(
                sorted_sources[start:stop], axis=0
            ) + log_probabilities.take(pieces[start:stop], axis=0)
            group_targets = sorted_targets[start:stop]
            log_sums[group_targets] = (
                path_scores
                if lengths[start] == 1
                else _log_add_exp(log_sums.take(group_targets, axis=0), path_scores)
            )
        return log_sums, sources

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and model, summed over all segmentations by the forward algorithm.

        Each column of ``log_probabilities`` holds the piece scores of one model.
        """
        forward, _ = self._sweep(log_probabilities)
        return np.add.reduceat(forward[self._cuts[1:]], self._first_stretches)

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute one model's expected piece counts by forward-backward, given word frequencies ``weights``."""
        (forward, forward_idx), (backward, backward_idx) = (
            self._sweep(log_probabilities[:, None], is_backward)
            for is_backward in (False, True)
        )
        path_scores = (
            forward[forward_idx, 0]
            + log_probabilities[self._pieces]
            + backward[backward_idx, 0]
        )
        posteriors = np.exp(path_scores - forward[self._cuts[self._stretch + 1], 0])
        return np.bincount(
            self._pieces,
            posteriors * weights[self._word[self._starts]],
            len(log_probabilities),
        )


def _log_add_exp(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp`` using only functions that NumPy vectorises. Inputs must be finite."""
    return np.maximum(a, b) + np.log(1 + np.exp(-np.abs(a - b)))
