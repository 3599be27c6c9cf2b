"""Subword tokenization with a fixed, public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken

from tickmood.llm.arrays import sizes_to_offsets, concat_ranges
from tickmood.llm.texts import TokenizedBlock, dictionary_encode, compute_text_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization regex that published byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A unit never contains a space between two printable characters, so it cannot contain this separator.
_UNIT_SEPARATOR = "<| |>"
# Units are split at this many characters, because a million consecutive spaces overflow the tokenizer's stack.
_LONGEST_UNIT, _BREAK = 1 << 18, "<| - |>"


class Vocabulary(NamedTuple):
    """The contents of a BPE rank file, with one Base64 token and its id per line. Small enough to send to executors."""

    listing: bytes

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Read a rank file on the driver, defaulting to the multilingual vocabulary in ``$TOKENIZER_DIR``."""
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"name a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_VOCABULARY_FILE}"
            )
        return cls(
            Path(
                path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY_FILE)
            ).read_bytes()
        )

    def ids(self) -> dict[bytes, int]:
        entries = map(bytes.split, self.listing.splitlines())
        return {base64.b64decode(token): int(token_id) for token, token_id in entries}


class Tokens(NamedTuple):
    ids: np.ndarray  # token ids of all texts, concatenated
    counts: np.ndarray  # number of tokens per text


class Encoder:
    """Encodes a block of texts, tokenizing each distinct word only once. Every text ends with the token id ``end``."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = vocabulary.ids()
        self.end = max(ids.values()) + 1
        special_tokens = {_UNIT_SEPARATOR: self.end, _BREAK: self.end + 1}
        self._merges = tiktoken.Encoding(
            "subwords",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ids,
            special_tokens=special_tokens,
        )

    def encode_texts(self, texts: Sequence[bytes]) -> Tokens:
        """Encode raw texts to the same ids as the underlying tokenizer.

        A space next to a printable ASCII character always starts a token, so it is safe to split there.
        """
        data = b"".join(texts)
        starts = compute_text_offsets(texts, gap=0)
        byte_values = np.frombuffer(data, np.uint8)
        is_printable = (byte_values > 0x20) & (byte_values < 0x7F)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (byte_values[1:-1] == 0x20) & (
            is_printable[:-2] | is_printable[2:]
        )
        is_boundary[starts] = True
        offsets = np.flatnonzero(is_boundary)
        distinct, codes = dictionary_encode(data, offsets)
        return self._assemble(
            self._encode(distinct.to_pylist()), codes, np.searchsorted(offsets, starts)
        )

    def encode_words(
        self, words: TokenizedBlock, cache: Tokens, cache_indices: np.ndarray
    ) -> Tokens:
        """Encode texts already split into words. ``cache_indices`` is each distinct word's index in ``cache``, or -1."""
        misses = np.flatnonzero(cache_indices < 0)
        hits = np.flatnonzero(cache_indices >= 0)
        new_tokens = self.spell(words.distinct.take(misses).to_pylist())
        cached_counts = cache.counts[cache_indices[hits]]
        cached_ids = cache.ids[
            concat_ranges(
                sizes_to_offsets(cache.counts)[cache_indices[hits]], cached_counts
            )
        ]
        codes = np.empty(len(cache_indices), np.int64)
        codes[np.append(hits, misses)] = np.arange(len(cache_indices))
        distinct = Tokens(
            np.append(cached_ids, new_tokens.ids),
            np.append(cached_counts, new_tokens.counts),
        )
        return self._assemble(
            distinct, codes.take(words.codes), sizes_to_offsets(words.counts)
        )

    def spell(self, words: Sequence[bytes]) -> Tokens:
        """Encode individual words, each with one leading space and without the ``end`` token."""
        return self._encode(words, b" ")

    def _encode(self, units: Sequence[bytes], prefix: bytes = b"") -> Tokens:
        if max(map(len, units), default=0) > _LONGEST_UNIT:
            units = list(map(_split_long_unit, units))
        joined = (
            (_UNIT_SEPARATOR.encode() + prefix)
            .join([b"", *units])
            .decode(errors="replace")
        )
        ids = self._merges.encode_to_numpy(
            joined, allowed_special="all", disallowed_special=()
        ).astype(np.int32)
        ids = ids[ids <= self.end]
        is_separator = ids == self.end
        return Tokens(
            ids[~is_separator],
            np.diff(np.flatnonzero(is_separator), append=len(ids)) - 1,
        )

    def _assemble(
        self, distinct: Tokens, codes: np.ndarray, text_offsets: np.ndarray
    ) -> Tokens:
        ids = np.append(distinct.ids, np.int32(self.end))
        counts = np.append(distinct.counts, 1)
        codes = np.insert(codes, text_offsets[1:], len(counts) - 1)
        ids = ids.take(
            concat_ranges(sizes_to_offsets(counts).take(codes), counts.take(codes))
        )
        return Tokens(ids, np.diff(np.flatnonzero(ids == self.end), prepend=-1))


def _split_long_unit(unit: bytes) -> bytes:
    text = unit.decode(errors="replace")
    return _BREAK.join(
        text[start : start + _LONGEST_UNIT]
        for start in range(0, len(text), _LONGEST_UNIT)
    ).encode()
