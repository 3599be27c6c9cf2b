"""Helpers for processing blocks of texts inside a task. Texts are non-null UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tickmood.functions.columns import ColumnOrName
from tickmood.llm.arrays import sizes_to_offsets, chunk_slices
from tickmood.llm.corpus import utf8_bytes

# A task's memory usage scales with this size, or with its longest text if that is larger.
BLOCK_BYTES = 6 << 20

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALNUM = bytes(byte for byte in range(128) if not chr(byte).isalnum())

BlockFunction = Callable[[list[bytes]], pa.Array]


def iter_text_blocks(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = BLOCK_BYTES
) -> Iterator[list[bytes]]:
    """Yield the texts in order, in blocks that never split a text."""
    for block_slice in chunk_slices(pc.binary_length(texts).to_numpy() + 1, max_bytes):
        yield texts[block_slice].to_pylist()
        # Arrow's pool would otherwise retain freed memory, unavailable to NumPy, for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def map_text_blocks(
    text: ColumnOrName,
    make_block_fn: Callable[[], BlockFunction],
    result_type: str,
    max_bytes: int = BLOCK_BYTES,
) -> Column:
    """Compute one value per text without a shuffle.

    Each task calls ``make_block_fn`` once and applies the returned function to every block.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = make_block_fn()
        for texts in batches:
            yield pa.concat_arrays(
                [block_fn(block) for block in iter_text_blocks(texts, max_bytes)]
            )

    # Marked as non-deterministic only to prevent a filter on the result from re-evaluating the UDF.
    return arrow_udf(process_batches, result_type).asNondeterministic()(
        utf8_bytes(text)
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


class TokenizedBlock(NamedTuple):
    """The dictionary-encoded words of a block. Context-independent work is done once per word, on ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray  # each word's index in ``distinct``
    counts: np.ndarray  # words per text
    edges: (
        np.ndarray
    )  # each word's start and end offsets, with the texts concatenated one byte apart


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITESPACE
) -> TokenizedBlock:
    """Split texts into words and lowercase A-Z. ``separators`` must include the line feed."""
    data = b"\n".join([b"", *texts, b""])
    is_word_byte = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    word_spans = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2)
    word_bytes = data.translate(bytes(range(256)).lower(), separators)
    distinct, codes = dictionary_encode(
        word_bytes, sizes_to_offsets(word_spans[:, 1] - word_spans[:, 0])
    )
    return TokenizedBlock(
        distinct,
        codes,
        np.diff(np.searchsorted(word_spans[:, 0], compute_text_offsets(texts))),
        word_spans,
    )


def compute_text_offsets(texts: Sequence[bytes], gap: int = 1) -> np.ndarray:
    """Return each text's start offset when concatenated ``gap`` bytes apart, plus the offset where a next text would start."""
    return sizes_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)) + gap)


def dictionary_encode(data: bytes, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split ``data`` at ``offsets`` and return the distinct values and each slice's index into them."""
    values = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
