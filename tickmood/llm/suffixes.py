"""Compact suffix records for shuffling a corpus, and duplicate substring detection within one bucket.

To find repeated strings of ``length`` bytes, only that many bytes of each suffix matter: its *window*.
One record per window would still be fifty times the corpus size, so a window is keyed by its *anchor*,
the short substring with the smallest hash (a minimizer; Roberts et al., Bioinformatics 2004). Equal
windows have equal anchors, and adjacent windows usually share one. A single record, the suffix at that
anchor plus the bytes just before it, therefore represents a whole run of windows, and every window is covered.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tickmood.llm.arrays import runs_from_mask, find_runs
from tickmood.llm.multikey import to_sort_keys, multikey_quicksort
from tickmood.llm.texts import compute_text_offsets

# A record's windows start in byte columns ``first`` to ``last``; ``origin`` is the document offset of column 0.
LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("origin", "<i4"), ("first", "u1"), ("last", "u1")]
)

_ANCHOR_BYTES = 16
_SCAN_CHUNK_SIZE = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFF)
# Two odd multipliers with well-mixed bits, from SplitMix64.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class SuffixRecords(NamedTuple):
    """Each record is a row of bytes, centered on the anchor and zeroed outside its windows, plus a ``LOCATION_DTYPE``."""

    strings: np.ndarray
    places: np.ndarray

    def take(self, rows: np.ndarray) -> SuffixRecords:
        return SuffixRecords(self.strings.take(rows, axis=0), self.places.take(rows))


def concat_suffix_records(parts: Iterable[SuffixRecords]) -> SuffixRecords:
    return SuffixRecords(*map(np.concatenate, zip(*parts)))


def extract_anchors(sort_keys: np.ndarray) -> np.ndarray:
    return sort_keys.astype(f"S{_ANCHOR_BYTES}")


class DocumentSpans(NamedTuple):
    """Byte ranges in documents. If ``strings`` is set, they are single windows that may also occur in another bucket."""

    doc_ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    strings: np.ndarray | None = None


@dataclass(frozen=True)
class WindowMatcher:
    """Builds suffix records for windows of ``length`` bytes and searches them for duplicates."""

    length: int

    def __post_init__(self) -> None:
        if not _ANCHOR_BYTES <= self.length <= 256:
            raise ValueError(
                f"the length must lie between {_ANCHOR_BYTES} and 256 bytes"
            )

    @property
    def reach(self) -> int:
        """The maximum number of bytes a window can extend on either side of its anchor."""
        return self.length - _ANCHOR_BYTES

    @property
    def bytes_per_record(self) -> float:
        """The average number of windows per record on typical text."""
        return (self.reach + 2) / 2

    def sort_keys(self, records: SuffixRecords) -> np.ndarray:
        """Build range partitioning keys: the anchor followed by the location, which lets a hot anchor be split."""
        doc_ids, origins = (
            records.places[name].astype(dtype)
            for name, dtype in (("doc_id", ">i8"), ("origin", ">i4"))
        )
        keys = np.hstack(
            [
                self._anchors(records),
                doc_ids[:, None].view(np.uint8),
                origins[:, None].view(np.uint8),
            ]
        )
        return keys.view(f"S{keys.shape[1]}").ravel()

    def lots(self, records: SuffixRecords, scattered: np.ndarray) -> np.ndarray:
        """Hash each record's anchor, salted with its location where ``scattered`` is set."""
        low, high = self._anchors(records).copy().view("<u8").T
        salts = (records.places["doc_id"] * scattered).view(
            np.uint64
        ) * _HASH_MULTIPLIERS[0]
        salts += (records.places["origin"] * scattered).astype(np.uint64)
        return (
            ((high * _HASH_MULTIPLIERS[1] ^ low) + salts) * _HASH_MULTIPLIERS[0]
            >> np.uint64(32)
        ).view(np.int64)

    def _anchors(self, records: SuffixRecords) -> np.ndarray:
        return records.strings[:, self.reach : self.length]

    def records(
        self, documents: Iterable[tuple[int, bytes]]
    ) -> Iterator[SuffixRecords]:
        """Yield the records of whole documents in small batches. Long texts are scanned in overlapping chunks."""
        chunks, buffered_bytes = [], 0
        for doc_id, text in documents:
            for start in range(0, len(text) - self.length + 1, _SCAN_CHUNK_SIZE):
                chunks.append(
                    (
                        doc_id,
                        start,
                        text[start : start + _SCAN_CHUNK_SIZE + self.length - 1],
                    )
                )
                buffered_bytes += len(chunks[-1][2])
                if buffered_bytes >= _SCAN_CHUNK_SIZE:
                    yield self._scan(*zip(*chunks))
                    chunks, buffered_bytes = [], 0
        if chunks:
            yield self._scan(*zip(*chunks))

    def _scan(
        self, doc_ids: tuple[int], origins: tuple[int], texts: tuple[bytes]
    ) -> SuffixRecords:
        data = b"".join(texts)
        starts = compute_text_offsets(texts, gap=0)
        anchors = self._anchor_of_each_window(data)
        for start in starts[1:-1]:
            anchors[start - self.length + 1 : start] = -1
        windows, counts = find_runs(anchors)
        is_within_text = anchors[windows] >= 0
        windows = windows[is_within_text]
        counts = counts[is_within_text]
        anchors = anchors[windows]
        chunk_indices = np.searchsorted(starts, windows, "right") - 1

        locations = np.empty(len(anchors), LOCATION_DTYPE)
        locations["doc_id"] = np.array(doc_ids)[chunk_indices]
        locations["origin"] = (
            (np.array(origins) - starts[:-1])[chunk_indices] + anchors - self.reach
        )
        locations["first"] = first = windows - anchors + self.reach
        locations["last"] = first + counts - 1
        padded = np.pad(np.frombuffer(data, np.uint8), self.reach)
        return SuffixRecords(
            sliding_window_view(padded, self.reach + self.length)[anchors]
            * self._used(locations),
            locations,
        )

    def _used(self, locations: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes in each record that fall within one of its windows."""
        width = self.reach + self.length
        prefix_masks = np.tri(width + 1, width, -1, dtype=bool)
        return prefix_masks.take(locations["first"], axis=0) ^ prefix_masks[
            self.length :
        ].take(locations["last"], axis=0)

    def pack(self, records: SuffixRecords) -> tuple[bytes, bytes]:
        """Compress the strings and locations. Locations are transposed into byte planes, as most planes are constant."""
        planes = records.places.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize).T
        return zstandard.compress(
            records.strings[self._used(records.places)]
        ), zstandard.compress(planes.tobytes())

    def unpack(self, packed_strings: bytes, packed_locations: bytes) -> SuffixRecords:
        planes = np.frombuffer(
            zstandard.decompress(packed_locations), np.uint8
        ).reshape(LOCATION_DTYPE.itemsize, -1)
        locations = planes.T.copy().view(LOCATION_DTYPE).ravel()
        strings = np.zeros((len(locations), self.reach + self.length), np.uint8)
        strings[self._used(locations)] = np.frombuffer(
            zstandard.decompress(packed_strings), np.uint8
        )
        return SuffixRecords(strings, locations)

    def _anchor_of_each_window(self, data: bytes) -> np.ndarray:
        """Find anchors with a sliding minimum over hashes. The low bits hold the position, so ties go to the leftmost."""
        byte_8grams = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
        hashes = (
            byte_8grams[:-8] * _HASH_MULTIPLIERS[0] ^ byte_8grams[8:]
        ) * _HASH_MULTIPLIERS[1]
        hashes &= ~_POSITION_MASK
        hashes |= np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span <= self.reach:
            step = min(span, self.reach + 1 - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        return (hashes & _POSITION_MASK).view(np.int64)

    def repeats(self, records: SuffixRecords) -> Iterator[DocumentSpans]:
        """Sort a bucket and yield the windows that also occur in it for a document with a smaller id.

        The bucket's first and last anchors may continue in adjacent buckets. Their windows that are not
        duplicates here are yielded with their bytes, to be compared across bucket boundaries.
        """
        doc_ids = records.places["doc_id"].copy()
        order, starts, sizes = _group_equal_strings(self._anchors(records))
        group_ids = np.repeat(np.arange(len(sizes)), sizes)
        is_boundary = (group_ids == 0) | (group_ids == len(sizes) - 1)
        is_candidate = _spans_multiple_docs(doc_ids[order], starts, sizes) | is_boundary
        rows = order[is_candidate]
        group_ids = group_ids[is_candidate]
        is_boundary = is_boundary[is_candidate]

        # Identical records, as in any long repeat, are deduplicated without expanding them into windows.
        strings, locations = records.take(rows)
        record_keys = np.column_stack([locations["first"], locations["last"], strings])
        is_duplicate = _is_duplicate_in_group(record_keys, doc_ids[rows], group_ids)
        duplicates = locations[is_duplicate]
        origins = duplicates["origin"]
        yield DocumentSpans(
            duplicates["doc_id"],
            origins + duplicates["first"],
            origins + duplicates["last"] + self.length,
        )

        rows = rows[~is_duplicate]
        group_ids = group_ids[~is_duplicate]
        is_boundary = is_boundary[~is_duplicate]
        is_candidate = (
            _spans_multiple_docs(doc_ids[rows], *find_runs(group_ids)) | is_boundary
        )
        yield from self._repeated_windows(
            records.take(rows[is_candidate]),
            group_ids[is_candidate],
            is_boundary[is_candidate],
        )

    def _repeated_windows(
        self, records: SuffixRecords, group_ids: np.ndarray, is_boundary: np.ndarray
    ) -> Iterator[DocumentSpans]:
        """Find duplicate windows one start column at a time, since equal windows have their anchor at the same offset."""
        doc_ids, origins, first, last = (
            records.places[name].copy() for name in LOCATION_DTYPE.names
        )
        duplicate_mask = np.zeros((len(group_ids), self.reach + 3), bool)
        for column in range(self.reach + 1):
            rows = np.flatnonzero((first <= column) & (column <= last))
            strings = records.strings[rows, column : column + self.length]
            is_duplicate = _is_duplicate_in_group(
                strings, doc_ids[rows], group_ids[rows]
            )
            duplicate_mask[rows[is_duplicate], column + 1] = True
            is_unresolved = is_boundary[rows] & ~is_duplicate
            starts = origins[rows[is_unresolved]] + column
            yield DocumentSpans(
                doc_ids[rows[is_unresolved]],
                starts,
                starts + self.length,
                strings[is_unresolved],
            )
        rows, columns = np.nonzero(duplicate_mask[:, 1:] != duplicate_mask[:, :-1])
        rows = rows[::2]
        yield DocumentSpans(
            doc_ids[rows],
            origins[rows] + columns[::2],
            origins[rows] + columns[1::2] - 1 + self.length,
        )


def _group_equal_strings(
    strings: np.ndarray, sizes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order of the strings, and the starts and sizes of the runs of equal strings in that order."""
    keys = to_sort_keys(strings)
    order, common_prefix_lengths = multikey_quicksort(keys, sizes)
    return order, *runs_from_mask(common_prefix_lengths < keys.shape[1])


def _spans_multiple_docs(
    doc_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return a mask of the rows whose run contains more than one document."""
    return np.repeat(
        np.minimum.reduceat(doc_ids, starts) != np.maximum.reduceat(doc_ids, starts),
        sizes,
    )


def _is_duplicate_in_group(
    strings: np.ndarray, doc_ids: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the strings that also occur in the same group with a smaller document id."""
    order, starts, sizes = _group_equal_strings(strings, find_runs(group_ids)[1])
    doc_ids = doc_ids[order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, starts), sizes
    )
    return is_duplicate
