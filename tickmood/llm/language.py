"""Language identification using unigram models over a shared, fixed subword vocabulary.

Each language has its own probability for every piece. A text's likelihood is marginalized over all
segmentations of its words, so no language is penalized by a segmentation that favours another. The
probabilities are fitted by expectation maximisation (EM), with the expected counts aggregated in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from tickmood.functions.columns import ColumnOrName, all_not_null
from tickmood.llm.arrays import sizes_to_run_ids
from tickmood.llm.corpus import (
    stratified_sample,
    count_by_class,
    assign_fold,
    read_documents,
    temp_column_name,
    utf8_bytes,
)
from tickmood.llm.lattice import PieceTrie
from tickmood.llm.subwords import Vocabulary
from tickmood.llm.texts import (
    TokenizedBlock,
    map_text_blocks,
    split_words,
    to_struct_array,
    iter_text_blocks,
)
from tickmood.sources.scratch import ScratchDirectory

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 2000
ITERATIONS = 3
SMOOTHING = 0.01
# The prior odds that a text is in none of the model's languages.
OTHER_PRIOR = 1e-6
MIN_SCORE = 0.6
FOLDS, HELD_OUT_FOLD = 4, 2


@dataclass(frozen=True)
class LanguageModel:
    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray  # shape (num_pieces, num_languages)

    def log_likelihoods(self, texts: list[bytes]) -> np.ndarray:
        """Return one row per text and one column per language, plus a last column for a uniform "other" model."""
        words = _words(texts)
        uniform_log_probs = np.full(
            self.trie.piece_count, -np.log(self.trie.piece_count)
        )
        model_log_probs = np.column_stack([self.log_probabilities, uniform_log_probs])
        word_scores = np.zeros((len(words.distinct), model_log_probs.shape[1]))
        for word_slice, lattice in self.trie.lattices(words.distinct.to_pylist()):
            word_scores[word_slice] = lattice.log_likelihoods(model_log_probs)
        doc_idx = sizes_to_run_ids(words.counts)
        codes = words.codes.astype(np.int64)
        return np.stack(
            [
                np.bincount(doc_idx, scores.copy().take(codes), len(texts))
                for scores in word_scores.T
            ],
            axis=1,
        )

    def predict(self, texts: list[bytes]) -> pa.Array:
        has_letters = np.array(
            [
                regex.search(r"\p{L}", text.decode(errors="replace")) is not None
                for text in texts
            ]
        )
        best_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            log_joint = (
                self.log_likelihoods(texts)
                + np.append(self.log_priors, np.log(OTHER_PRIOR))
            )[has_letters]
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            best_idx[has_letters] = log_joint[:, :-1].argmax(axis=1)
            scores[has_letters] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        return to_struct_array(
            lang=pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            score=scores,
            has_letters=has_letters,
        )


def _words(texts: list[bytes]) -> TokenizedBlock:
    return split_words(
        [
            text if text.isascii() else text.decode(errors="replace").lower().encode()
            for text in texts
        ]
    )


def fit_languages(
    labelled_df: DataFrame,
    vocabulary_path: str | None = None,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    iterations: int = ITERATIONS,
) -> LanguageModel:
    """Fit one unigram model per ``lang`` from ``(text, lang)`` rows, skipping rows where either is null.

    Piece probabilities are estimated from the full texts of about ``docs_per_language`` rows per language.
    The sample is keyed on the text and deduplicated. Priors are estimated from all rows.
    """
    trie = PieceTrie(Vocabulary.read(vocabulary_path).ids())
    labelled_df = labelled_df.select("text", col("lang").cast("string")).filter(
        all_not_null("text", "lang")
    )
    doc_counts = count_by_class(labelled_df, "lang")
    log_priors = np.log(
        np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values()))
    )
    log_probabilities = np.full(
        (trie.piece_count, len(doc_counts)), -np.log(trie.piece_count)
    )
    if not doc_counts:
        return LanguageModel(trie, [], log_priors, log_probabilities)

    language_idx = array_position(lit(list(doc_counts)), col("lang")) - 1
    sample_df = stratified_sample(
        labelled_df, "lang", doc_counts, docs_per_language, ["text"]
    ).distinct()
    sample_df = sample_df.select(
        language_idx.alias("language"), utf8_bytes("text").alias("text")
    )
    partial_counts_df = sample_df.mapInArrow(
        _count_words, "language long, word binary, count long"
    )
    with ScratchDirectory(labelled_df.sparkSession) as scratch:
        word_counts_df = scratch.keep(
            partial_counts_df.groupBy("language", "word").agg(
                F.sum("count").alias("count")
            )
        )
        for _ in range(iterations):
            e_step = partial(_expectation_step, trie, log_probabilities)
            totals = (
                word_counts_df.mapInArrow(e_step, "cell long, count double")
                .groupBy("cell")
                .sum("count")
                .toArrow()
            )
            counts = np.full(log_probabilities.shape, SMOOTHING)
            counts.flat[totals[0].to_numpy()] += totals[1].to_numpy()
            log_probabilities = np.log(counts / counts.sum(axis=0))
    return LanguageModel(trie, list(doc_counts), log_priors, log_probabilities)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language_idx in batch["language"].unique().to_pylist():
            yield language_idx, batch.filter(pc.equal(batch["language"], language_idx))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language_idx, batch in _split_by_language(batches):
        for words in map(_words, iter_text_blocks(batch["text"])):
            counts = np.bincount(words.codes)
            distinct_words = words.distinct.cast(pa.binary())
            yield pa.record_batch(
                {
                    "language": np.full(len(counts), language_idx),
                    "word": distinct_words,
                    "count": counts,
                }
            )


def _expectation_step(
    trie: PieceTrie, log_probabilities: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(log_probabilities.shape)
    for language_idx, batch in _split_by_language(batches):
        piece_log_probs = log_probabilities[:, language_idx].copy()
        weights = batch["count"].to_numpy()
        for word_slice, lattice in trie.lattices(batch["word"].to_pylist()):
            counts[:, language_idx] += lattice.expected_counts(
                piece_log_probs, weights[word_slice]
            )
    nonzero_idx = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_idx, "count": counts.flat[nonzero_idx]})


def identify(model: LanguageModel, text: ColumnOrName = "text") -> Column:
    """Return a struct of the full text's most likely ``lang``, its posterior ``score``, and ``has_letters``.

    A text that fits no language better than the uniform model, such as one in an unknown script, scores near 0.
    Prediction is case-insensitive, and ties go to the language that sorts first. A text that is null or has no
    letters gets ``und`` with a score of 0, as does every text if the model was fitted on empty input.
    """
    return map_text_blocks(
        text,
        lambda: model.predict,
        "struct<lang: string, score: double, has_letters: boolean>",
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose ``text`` scores at least ``min_score`` for one of the model's languages.

    All columns are preserved. A model with no languages drops only the texts without letters.
    """
    prediction_col = temp_column_name()
    is_confident = col(prediction_col)["score"] >= (min_score if model.languages else 0)
    return (
        docs.withColumn(prediction_col, identify(model))
        .filter(col(prediction_col)["has_letters"] & is_confident)
        .drop(prediction_col)
    )


def held_out() -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return assign_fold("doc_id", FOLDS).eqNullSafe(HELD_OUT_FOLD)


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    predictions_df = docs.select(
        "doc_id", identify(fit_languages(docs.filter(~held_out()))).alias("found")
    )
    return predictions_df.select(
        "doc_id",
        held_out().alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
    )
