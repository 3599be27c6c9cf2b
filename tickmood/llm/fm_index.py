"""An FM-index (Ferragina and Manzini, FOCS 2000) over one shard of word ids, with batched phrase queries."""

from __future__ import annotations

import numpy as np

from tickmood.llm.arrays import sizes_to_run_ids, concat_ranges, find_runs

SAMPLE_RATE = 16

_ONE = np.uint64(1)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of a sequence that ends with a unique 0 sentinel.

    Uses prefix doubling (Larsson and Sadakane, 1999): each round sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_len = 63 // symbol_bits
    keys = np.zeros(size, np.int64)
    padded = np.pad(symbols, (0, prefix_len))
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]
    suffixes = np.arange(size, dtype=np.int32)
    tied = np.arange(size)
    ranks = np.empty(size, np.int32)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = reordered = suffixes[tied].take(order)
        run_starts, run_sizes = find_runs(keys.take(order))
        ranks[reordered] = np.repeat(tied[run_starts], run_sizes)
        still_tied = np.flatnonzero(np.repeat(run_sizes > 1, run_sizes))
        tied = tied[still_tied]
        reordered = reordered[still_tied]
        keys = ranks.take(reordered).astype(np.int64) * size + ranks.take(
            reordered + prefix_len
        )
        prefix_len *= 2
    return suffixes


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & _ONE
        ).astype(bool)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (_ONE << (positions & 63).astype(np.uint64)) - _ONE
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def child_places(self, positions: np.ndarray, is_right: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet tree level: the right child where ``is_right``, else the left."""
        ranks = self.ones_before(positions)
        return np.where(is_right, self.zeros + ranks, positions - ranks)


class WaveletTree:
    """Supports rank and access queries on a symbol sequence, in one step per symbol bit.

    The nodes of a level share one bit vector, with all left children before all right children, so even a
    large word alphabet needs no pointers (Claude, Navarro and Ordóñez, "The wavelet matrix", 2015).
    """

    def __init__(self, symbols: np.ndarray) -> None:
        alphabet = np.arange(symbols.max() + 1)
        self._levels = []
        for bit in reversed(range(int(alphabet[-1]).bit_length())):
            is_right = symbols & (1 << bit) != 0
            self._levels.append((bit, RankBitVector(is_right)))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        self._leaf_starts = self._descend(alphabet, np.zeros_like(alphabet))

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in self._levels:
            positions = level.child_places(positions, symbols >> bit & 1)
        return positions

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its ``rank`` at that position."""
        symbols = np.zeros_like(positions)
        for _, level in self._levels:
            is_right = level.at(positions)
            symbols = symbols * 2 + is_right
            positions = level.child_places(positions, is_right)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """A phrase index over a sequence of positive symbols, stored only as its Burrows-Wheeler transform."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(symbols)
        counts = np.bincount(symbols)
        self._smaller = np.cumsum(counts) - counts
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols.take(suffixes - 1))
        is_sampled = suffixes // sample_rate * sample_rate == suffixes
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, phrases: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range matching each phrase, using backward search.

        Phrase ``i`` is the first ``lengths[i]`` symbols of row ``i``. A phrase containing a symbol outside
        the alphabet gets an empty range.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._size)
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[:, column]
            in_phrase = column < lengths
            high[in_phrase & ((symbols <= 0) | (symbols >= len(self._smaller)))] = 0
            active = np.flatnonzero(in_phrase & (low < high))
            symbols = symbols[active]
            for bound in (low, high):
                bound[active] = self._smaller[symbols] + self._preceding.rank(
                    symbols, bound[active]
                )
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying LF-mapping until a sampled row is reached."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.ones_before(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.access(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return starts

    def occurrences(
        self, phrases: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match."""
        low, high = self.search(phrases, lengths)
        return sizes_to_run_ids(high - low), self.locate(concat_ranges(low, high - low))
