"""Pack documents into padded training batches, using length buckets that minimise padding."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tickmood.llm.arrays import sizes_to_offsets
from tickmood.llm.corpus import read_documents
from tickmood.llm.subwords import Encoder, Tokens, Vocabulary
from tickmood.llm.texts import BlockFunction, to_list_array, map_text_blocks
from tickmood.operators.numbering import write_with_row_numbers
from tickmood.sources.scratch import materialize

MAX_LENGTH = 4096
TOKEN_BUDGET = 65_536
NUM_BUCKETS = 16
PADDING_ID = -1


def optimal_bucket_widths(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> np.ndarray:
    """Return at most ``buckets`` ascending widths that minimise padding, given a histogram sorted by length.

    Uses dynamic programming: ``cost[end]`` is the minimum padded size of the first ``end`` lengths with the
    buckets so far. The last bucket's optimal start is non-decreasing in ``end``, so each row of the table
    is filled by divide and conquer.
    """
    num_lengths = len(lengths)
    cumulative_counts = sizes_to_offsets(counts)
    cost = cumulative_counts * np.append(0, lengths)
    backpointers = []
    for _ in range(1, min(buckets, num_lengths)):
        next_cost = cost.copy()
        best_start = np.zeros(num_lengths + 1, np.int64)
        stack = [(1, num_lengths, 0, num_lengths - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            end = (low + high) // 2
            starts = slice(min_start, min(max_start, end - 1) + 1)
            candidate_costs = (
                cost[starts]
                + (cumulative_counts[end] - cumulative_counts[starts])
                * lengths[end - 1]
            )
            best_start[end], next_cost[end] = (
                min_start + candidate_costs.argmin(),
                candidate_costs.min(),
            )
            halves = (low, end - 1, min_start, best_start[end]), (
                end + 1,
                high,
                best_start[end],
                max_start,
            )
            stack += [half for half in halves if half[0] <= half[1]]
        cost = next_cost
        backpointers = [best_start, *backpointers]
    ends = [num_lengths]
    for best_start in backpointers:
        ends.append(best_start[ends[-1]])
    return lengths[[end - 1 for end in reversed(ends) if end]]


def plan_batches(
    token_counts_df: DataFrame,
    max_length: int = MAX_LENGTH,
    token_budget: int = TOKEN_BUDGET,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Split ``(doc_id, n_tokens)`` documents into training sequences and assign each to a batch and slot.

    A document longer than ``max_length`` becomes several sequences, so no token is lost. Columns:
    ``doc_id``, ``token_start``, ``n_tokens``, ``bucket``, its ``width``, ``n_padding``, ``batch_id`` (consecutive
    from 0) and ``slot``. A batch holds as many sequences of one bucket as fit ``token_budget`` when padded
    to its width; only a bucket's last batch may have fewer. Each bucket is shuffled deterministically.

    A document with a zero or null token count produces no sequence. Null ids and duplicate rows are packed
    like any other row. Other columns are ignored.
    """
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "there must be a bucket, and a batch must have room for the longest sequence"
        )
    total_tokens = col("n_tokens").cast("long")
    starts = explode(sequence(lit(0), total_tokens - 1, lit(max_length))).alias(
        "token_start"
    )
    sequences_df = token_counts_df.filter(total_tokens > 0).select(
        "doc_id", starts, "n_tokens"
    )
    sequences_df = materialize(
        sequences_df.withColumn(
            "n_tokens", least(total_tokens - col("token_start"), lit(max_length))
        )
    )

    # Safe to collect: the histogram has at most ``max_length`` rows regardless of corpus size.
    histogram = sorted(sequences_df.groupBy("n_tokens").count().collect()) or [
        (max_length, 0)
    ]
    lengths, counts = np.array(histogram, np.int64).T
    widths = optimal_bucket_widths(lengths, counts, buckets)
    row_offsets = sizes_to_offsets(counts)[
        np.searchsorted(lengths, np.append(0, widths), "right")
    ]
    batch_sizes = token_budget // widths
    batch_offsets = sizes_to_offsets(-(-np.diff(row_offsets) // batch_sizes))

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return lit(values.tolist())[col("bucket")]

    bucket = size(F.filter(lit(widths.tolist()), lambda width: width < col("n_tokens")))
    sort_keys = [
        "bucket",
        xxhash64("doc_id", "token_start"),
        "doc_id",
        "token_start",
        "n_tokens",
    ]
    rank_in_bucket = col("place") - 1 - lookup_by_bucket(row_offsets)
    return write_with_row_numbers(
        sequences_df.withColumn("bucket", bucket), sort_keys, "place"
    ).rows.select(
        *sequences_df.columns,
        "bucket",
        lookup_by_bucket(widths).alias("width"),
        (lookup_by_bucket(widths) - col("n_tokens")).alias("n_padding"),
        (
            lookup_by_bucket(batch_offsets)
            + call_function("div", rank_in_bucket, lookup_by_bucket(batch_sizes))
        ).alias("batch_id"),
        (rank_in_bucket % lookup_by_bucket(batch_sizes)).cast("int").alias("slot"),
    )


def pack_documents(
    docs: DataFrame, vocabulary_path: str | None = None, **options: int
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` documents into subwords and run ``plan_batches`` on the token counts.

    An end token is appended to every text, so a null or empty text is a sequence of length 1.
    """
    n_tokens = _tokenize_column(
        vocabulary_path, lambda tokens: pa.array(tokens.counts), "long"
    )
    return plan_batches(docs.select("doc_id", n_tokens.alias("n_tokens")), **options)


def build_padded_batches(
    docs: DataFrame, plan: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Return one training batch per ``batch_id`` in the plan, with ``doc_ids`` and padded ``input_ids`` in slot order.

    Texts are joined on ``doc_id``, so sequences with a null id are dropped.
    """
    token_ids = _tokenize_column(
        vocabulary_path, lambda tokens: to_list_array(*tokens), "array<int>"
    )
    assignments_df = plan.groupBy("doc_id").agg(
        collect_list(struct(*plan.columns)).alias("places")
    )

    def build_padded_sequence(assignment: Column) -> Column:
        sequence_tokens = F.slice(
            "ids",
            (assignment["token_start"] + 1).cast("int"),
            assignment["n_tokens"].cast("int"),
        )
        padded = concat(
            sequence_tokens,
            array_repeat(lit(PADDING_ID), assignment["n_padding"].cast("int")),
        )
        return struct(
            *(assignment[name].alias(name) for name in ("batch_id", "slot", "doc_id")),
            padded.alias("ids"),
        )

    encoded_df = (
        docs.select("doc_id", "text")
        .join(assignments_df, "doc_id")
        .dropDuplicates(["doc_id"])
        .withColumn("ids", token_ids)
    )
    sequences_df = encoded_df.select(inline(transform("places", build_padded_sequence)))
    sorted_by_slot = sort_array(collect_list(struct("slot", "doc_id", "ids")))
    batches_df = sequences_df.groupBy("batch_id").agg(sorted_by_slot.alias("rows"))
    return batches_df.select(
        "batch_id",
        col("rows.doc_id").alias("doc_ids"),
        col("rows.ids").alias("input_ids"),
    )


def _tokenize_column(
    vocabulary_path: str | None,
    to_arrow: Callable[[Tokens], pa.Array],
    result_type: str,
) -> Column:
    vocabulary = Vocabulary.read(vocabulary_path)

    def make_tokenizer() -> BlockFunction:
        encoder = Encoder(vocabulary)
        return lambda texts: to_arrow(encoder.encode_texts(texts))

    return map_text_blocks("text", make_tokenizer, result_type)


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every training sequence in the corpus with its length bucket, batch and padding."""
    return pack_documents(read_documents(spark, data_dir))
