"""Score texts with a self-attention language model trained on the corpus itself.

The model's input is the subword ids of a text's lowercased words. The network predicts the next token's
frequency class, and corpus counts give the distribution within each class, so the probabilities sum to
one over the whole vocabulary.

Training runs for a single epoch. Texts are hash-partitioned into rounds, and within each round into
partitions. Each task runs Adam on its partition, and the round ends by averaging the tasks' weights.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from tickmood.llm.arrays import sizes_to_offsets
from tickmood.llm.attention import ContextWindows, AttentionNetwork, NetworkConfig
from tickmood.llm.corpus import assign_fold, read_documents, eager_shuffle_cleanup
from tickmood.llm.subwords import Encoder, Tokens, Vocabulary
from tickmood.llm.texts import (
    BLOCK_BYTES,
    map_text_blocks,
    split_words,
    to_struct_array,
    iter_text_blocks,
)
from tickmood.llm.token_classes import TokenClassModel
from tickmood.llm.unigrams import TOKEN_STATS_FIELDS, UnigramModel, compute_word_counts
from tickmood.sources.scratch import materialize

FOLDS, HELD_OUT_FOLD = 10, 0
# One learning rate per training round.
LEARNING_RATES = (0.03, 0.015, 0.005)
TOKENS_PER_PARTITION = 3_000_000

_WINDOWS_PER_BATCH = 120
_SCORING_BLOCK_BYTES = 1 << 18
_MIN_STEPS = 200


@dataclass(frozen=True)
class FluencyModel:
    shape: NetworkConfig
    weights: np.ndarray
    table: TokenClassModel

    def network(self) -> AttentionNetwork:
        return AttentionNetwork(self.shape, self.weights, self.table.prior)

    def windows(self, tokens: Tokens, overlap: int) -> tuple[np.ndarray, ...]:
        """Return the text index, inputs, targets and scoring mask of each context window."""
        window_size = self.shape.window
        contexts = ContextWindows.over(tokens.counts, self.shape.window, overlap)
        inputs = self.table.previous(tokens.ids)
        targets = self.table.classes.take(tokens.ids)
        return (
            contexts.text,
            contexts.rows(inputs, window_size),
            contexts.rows(targets, window_size),
            contexts.scored(window_size),
        )

    def log10_probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return the log10 probability of each text."""
        network, (text_idx, *windows) = self.network(), self.windows(
            tokens, self.shape.overlap
        )
        batches = zip(
            *(
                np.array_split(array, len(text_idx) // _WINDOWS_PER_BATCH + 1)
                for array in windows
            )
        )
        window_log_probs = np.concatenate(
            [network.log_probabilities(*batch) for batch in batches]
        )
        within_class_log_probs = np.add.reduceat(
            self.table.log_within(tokens.ids), sizes_to_offsets(tokens.counts)[:-1]
        )
        return (
            np.bincount(text_idx, window_log_probs) + within_class_log_probs
        ) / math.log(10)


def encode(
    docs: DataFrame, unigrams: UnigramModel, vocabulary: Vocabulary
) -> DataFrame:
    """Tokenize each row's full ``text`` into subwords and materialize the result for both training and scoring.

    Output columns: ``doc_id``, a unique ``row`` id, the packed ``subwords``, and the word statistics that
    ``unigrams`` needs. A null or empty text encodes to just the end token. Ids may be null or duplicated,
    and other columns are ignored.
    """
    frequent_words = unigrams.frequent
    driver_encoder = Encoder(vocabulary)
    frequent_tokens = driver_encoder.spell(frequent_words.spellings.to_pylist())
    id_dtype = _token_id_dtype(driver_encoder.end + 1)

    def encode_block(encoder: Encoder, texts: list[bytes]) -> pa.Array:
        words = split_words(texts)
        frequent_idx = frequent_words.places(words)
        tokens = encoder.encode_words(words, frequent_tokens, frequent_idx)
        buffers = (sizes_to_offsets(tokens.counts) * id_dtype.itemsize).astype(
            np.int32
        ), tokens.ids.astype(id_dtype)
        subwords = pa.Array.from_buffers(
            pa.binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
        )
        return to_struct_array(
            subwords=subwords,
            n_subwords=tokens.counts,
            **frequent_words.tally(words, frequent_idx),
        )

    schema = f"struct<subwords: binary, n_subwords: long, {TOKEN_STATS_FIELDS}>"
    encoding = map_text_blocks(
        "text",
        lambda: partial(encode_block, Encoder(vocabulary)),
        schema,
        BLOCK_BYTES // 2,
    )
    encoded_df = docs.select("doc_id", encoding.alias("found"))
    # Materialize so that the generated row ids stay stable across retries.
    return materialize(
        encoded_df.select(
            "doc_id", monotonically_increasing_id().alias("row"), "found.*"
        )
    )


def fit_fluency(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    config: NetworkConfig = NetworkConfig(),
    rates: tuple[float, ...] = LEARNING_RATES,
    part_tokens: int = TOKENS_PER_PARTITION,
) -> FluencyModel:
    """Train on every token in ``encoded_df``. Empty input gives a uniform distribution over subwords.

    The result is independent of input partitioning and row order, and duplicate rows count once per copy.
    Only the fixed-size weights and count tables are collected to the driver.
    """
    vocab_size = max(vocabulary.ids().values()) + 2
    token_counts = _compute_token_histogram(
        encoded_df, vocab_size, lambda ids: ids, vocab_size
    )
    class_model = TokenClassModel.of(token_counts, config)
    class_model = class_model.having_seen(
        _compute_token_histogram(
            encoded_df,
            vocab_size,
            class_model.pairs,
            config.inputs * len(class_model.slot_classes),
        )
    )
    model = FluencyModel(config, config.initial_weights(), class_model)
    num_partitions = int(token_counts.sum()) // (part_tokens * len(rates)) + 1
    train_df = encoded_df.select(
        xxhash64("doc_id", "subwords").alias("lot"), "subwords"
    )
    train_df = train_df.withColumn(
        "part", pmod("lot", lit(num_partitions * len(rates)))
    )
    weighted_mean = F.sum(col("weight") * col("tokens")) / F.sum("tokens")
    for round_idx, learning_rate in enumerate(rates):
        grouped = (
            train_df.filter(col("part") % len(rates) == round_idx)
            .repartition(num_partitions, "part")
            .groupBy("part")
        )
        weights_df = grouped.applyInArrow(
            lambda partition: _train_partition(partition, model, learning_rate),
            "cell long, weight double, tokens long",
        )
        with eager_shuffle_cleanup(encoded_df.sparkSession):
            averaged = (
                weights_df.groupBy("cell")
                .agg(weighted_mean.alias("weight"))
                .toArrow()
                .sort_by("cell")
            )
        if averaged.num_rows:
            model = replace(
                model, weights=averaged["weight"].to_numpy().astype(np.float32)
            )
    return model


def _token_id_dtype(vocab_size: int) -> np.dtype:
    return np.min_scalar_type(vocab_size).newbyteorder("<")


def _unpack_tokens(packed: list[bytes], vocab_size: int) -> Tokens:
    ids = np.frombuffer(b"".join(packed), _token_id_dtype(vocab_size))
    return Tokens(
        ids.astype(np.int64), np.array(list(map(len, packed))) // ids.itemsize
    )


def _compute_token_histogram(
    encoded_df: DataFrame,
    vocab_size: int,
    bin_fn: Callable[[np.ndarray], np.ndarray],
    num_bins: int,
) -> np.ndarray:
    """Count the tokens that ``bin_fn`` assigns to each of ``num_bins`` bins."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_bins, np.int64)
        for block in (
            block
            for batch in batches
            for block in iter_text_blocks(batch["subwords"], _SCORING_BLOCK_BYTES)
        ):
            np.add.at(counts, bin_fn(_unpack_tokens(block, vocab_size).ids), 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = encoded_df.select("subwords").mapInArrow(
        count_partition, "cell long, count long"
    )
    totals = partial_counts_df.groupBy("cell").sum("count").toArrow()
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), num_bins)


def _train_partition(
    partition: pa.Table, model: FluencyModel, learning_rate: float
) -> pa.Table:
    network = model.network()
    rng = np.random.default_rng(0)
    token_count = 0
    for block in iter_text_blocks(
        partition.sort_by("lot")["subwords"], 2 * BLOCK_BYTES
    ):
        tokens = _unpack_tokens(block, len(model.table.classes))
        text_idx, *windows = model.windows(tokens, overlap=0)
        # Use smaller batches for small partitions so they still get enough optimizer steps.
        num_steps = max(
            -(-len(text_idx) // _WINDOWS_PER_BATCH), min(_MIN_STEPS, len(text_idx) // 8)
        )
        order = rng.permutation(len(text_idx))
        network.train(
            zip(
                *(
                    np.array_split(array.take(order, axis=0), num_steps)
                    for array in windows
                )
            ),
            learning_rate,
        )
        token_count += len(tokens.ids)
    weight_idx = np.arange(len(network.weights))
    weights = network.weights.astype(float)
    return pa.table(
        {
            "cell": weight_idx,
            "weight": weights,
            "tokens": np.full_like(weight_idx, token_count),
        }
    )


def score_texts(
    encoded_df: DataFrame, model: FluencyModel, unigrams: UnigramModel
) -> DataFrame:
    """Compute each row's log10 probability under both the attention model and the unigram model.

    ``encoded_df`` must have been encoded with the same ``unigrams``.

    Output columns: ``doc_id``; ``n_tokens`` (words plus one end token), ``n_known``, ``train_tokens`` and
    ``base_score`` from the unigram model; ``score`` and ``n_subwords`` from the attention model, whose
    overlapping windows score each subword exactly once.
    """

    def score_block(packed: list[bytes]) -> pa.Array:
        return pa.array(
            model.log10_probabilities(_unpack_tokens(packed, len(model.table.classes)))
        )

    scores_df = encoded_df.select(
        "row",
        map_text_blocks(
            "subwords", lambda: score_block, "double", _SCORING_BLOCK_BYTES
        ).alias("score"),
    )
    joined_df = unigrams.complete(encoded_df.drop("subwords")).join(scores_df, "row")
    return joined_df.select(
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Score every document with attention and unigram models, both trained on a 90% split of the corpus."""
    docs = read_documents(spark, data_dir)
    is_held_out = assign_fold("doc_id", FOLDS).eqNullSafe(HELD_OUT_FOLD)
    unigrams = UnigramModel.of(compute_word_counts(docs.filter(~is_held_out)))
    vocabulary = Vocabulary.read(vocabulary_path)
    encoded_df = encode(docs, unigrams, vocabulary)
    scores_df = score_texts(
        encoded_df, fit_fluency(encoded_df.filter(~is_held_out), vocabulary), unigrams
    )
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )
