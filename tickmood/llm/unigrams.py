"""Corpus-wide word counts and unigram scoring, used as the baseline for a language model.

The vocabulary grows with the corpus, so it stays in a table. Only the most frequent words, up to a fixed
size, are broadcast to the tasks. All other words are looked up with a join; being rare, they create no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, length, lit, log10, when

from tickmood.llm.arrays import sizes_to_run_ids
from tickmood.llm.corpus import eager_shuffle_cleanup, utf8_bytes
from tickmood.llm.texts import (
    TokenizedBlock,
    to_list_array,
    split_words,
    iter_text_blocks,
)
from tickmood.sources.scratch import materialize

# The end-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = b""
SMOOTHING = 0.1
MAX_BROADCAST_BYTES = 6 << 20
TOKEN_STATS_FIELDS = (
    "n_tokens: long, n_known: long, log_counts: double, rare: array<binary>"
)

_MAX_BROADCAST_WORD_BYTES = 4096
_ENTRY_BYTES = 12


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Return a materialized ``(word, count)`` table for the ``text`` column, with A-Z lowercased and ``END_TOKEN`` included."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [pa.table({"word": [END_TOKEN], "count": [len(batch)]})]
            for words in map(split_words, iter_text_blocks(batch["text"])):
                tables.append(
                    pa.table(
                        {
                            "word": words.distinct.cast(pa.binary()),
                            "count": np.bincount(words.codes),
                        }
                    )
                )
            batch_counts = (
                pa.concat_tables(tables)
                .group_by("word", use_threads=False)
                .aggregate([("count", "sum")])
            )
            yield from batch_counts.select(["word", "count_sum"]).to_batches()

    partial_counts = docs.select(utf8_bytes("text").alias("text")).mapInArrow(
        count_words, "word binary, count_sum long"
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        return materialize(
            partial_counts.repartition("word")
            .groupBy("word")
            .agg(F.sum("count_sum").alias("count"))
        )


class FrequentWords(NamedTuple):
    spellings: pa.Array
    counts: np.ndarray
    end_count: int

    def places(self, words: TokenizedBlock) -> np.ndarray:
        """Return the index of each of the block's distinct words among the frequent words, or -1 if absent."""
        return pc.index_in(words.distinct, self.spellings).fill_null(-1).to_numpy()

    def tally(
        self, words: TokenizedBlock, indices: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Compute ``TOKEN_STATS_FIELDS`` per text: totals over its frequent words and end token, plus its rare words."""
        word_log_counts = np.zeros(len(indices))
        word_log_counts[indices >= 0] = np.log10(
            self.counts[indices[indices >= 0]] + SMOOTHING
        )
        doc_indices = sizes_to_run_ids(words.counts)
        rare_positions = np.flatnonzero((indices < 0).take(words.codes))
        rare_counts = np.bincount(
            doc_indices[rare_positions], minlength=len(words.counts)
        )
        log_counts = np.bincount(
            doc_indices, word_log_counts.take(words.codes), len(words.counts)
        )
        return {
            "n_tokens": words.counts + 1,
            "n_known": words.counts - rare_counts + (self.end_count > 0),
            "log_counts": log_counts + math.log10(self.end_count + SMOOTHING),
            "rare": to_list_array(
                words.distinct.take(words.codes[rare_positions]).cast(pa.binary()),
                rare_counts,
            ),
        }


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model with additive smoothing.

    A token with count c has probability ``(c + 0.1) / (N + 0.1 * (V + 1))``, given N tokens and vocabulary size V.
    """

    frequent: FrequentWords
    rare: DataFrame
    total: int
    kinds: int

    @classmethod
    def of(
        cls, counts: DataFrame, shipped_bytes: int = MAX_BROADCAST_BYTES
    ) -> UnigramModel:
        """Build a model from the output of ``compute_word_counts``.

        N tokens have fewer than sqrt(2N) distinct counts, so a single task can sort them.
        """
        end_token_count = when(col("word") == lit(END_TOKEN), col("count"))
        stats = counts.agg(F.sum("count"), count("*"), F.sum(end_token_count)).first()
        total, vocab_size, end_count = (value or 0 for value in stats)
        is_short = length("word") <= _MAX_BROADCAST_WORD_BYTES
        sizes = (
            counts.filter(is_short)
            .groupBy("count")
            .agg(F.sum(length("word") + _ENTRY_BYTES).alias("size"))
        )
        sizes = sizes.withColumn(
            "size", F.sum("size").over(Window.orderBy(desc("count")))
        )
        min_count = (
            sizes.filter(col("size") <= shipped_bytes).agg(F.min("count")).first()[0]
            or total + 1
        )
        is_broadcast = is_short & (col("count") >= min_count)
        table = counts.filter(is_broadcast).toArrow()
        words = table["word"].combine_chunks().cast(pa.large_binary())
        return cls(
            FrequentWords(words, table["count"].to_numpy(), end_count),
            counts.filter(~is_broadcast),
            total,
            vocab_size,
        )

    def complete(self, token_stats: DataFrame) -> DataFrame:
        """Convert ``TOKEN_STATS_FIELDS`` into ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` (log10).

        ``token_stats`` must be a materialized table with a unique ``row`` key.
        """
        matched_words = token_stats.select("row", explode("rare").alias("word")).join(
            self.rare, "word"
        )
        log_count_sum = F.sum(log10(col("count") + SMOOTHING))
        rare_stats = matched_words.groupBy("row").agg(
            count("*").alias("rare_known"), log_count_sum.alias("rare_logs")
        )
        joined = (
            token_stats.drop("rare")
            .join(rare_stats, "row", "left")
            .fillna(0, ["rare_known", "rare_logs"])
        )
        log_total = math.log10(self.total + SMOOTHING * (self.kinds + 1))
        n_known = col("n_known") + col("rare_known")
        oov_log_counts = (col("n_tokens") - n_known) * math.log10(SMOOTHING)
        output_columns = {
            "n_known": n_known,
            "train_tokens": lit(self.total).cast("long"),
            "base_score": col("log_counts")
            + col("rare_logs")
            + oov_log_counts
            - col("n_tokens") * log_total,
        }
        return joined.withColumns(output_columns).drop(
            "log_counts", "rare_known", "rare_logs"
        )
