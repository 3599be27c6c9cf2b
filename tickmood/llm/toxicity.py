"""Score toxicity as an expected severity, using ordinal regression on bag-of-words features.

A feature is a word or a word prefix, and its value is the number of occurrences per thousand words, capped at 1.
Weights are non-negative, so friendly words don't offset abuse.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, when, xxhash64

from tickmood.functions.columns import ColumnOrName, all_not_null
from tickmood.llm.arrays import sizes_to_offsets, sizes_to_run_ids
from tickmood.llm.corpus import (
    stratified_sample,
    count_by_class,
    read_corpus,
    read_documents,
    utf8_bytes,
)
from tickmood.llm.ordinal import SparseMatrix, fit_ordinal, sigmoid
from tickmood.llm.texts import (
    ASCII_NON_ALNUM,
    TokenizedBlock,
    to_list_array,
    map_text_blocks,
    split_words,
    to_struct_array,
    iter_text_blocks,
)
from tickmood.sources.scratch import ScratchDirectory, materialize

DOCS_PER_GRADE = 8000
STEM_BYTES = (4, 5, 6, 7)
PAGE_WORDS = 1000
REGULARIZATION = 0.02
MIN_LIFT = 3.0
MIN_G_STATISTIC = 8.0
# Flag documents at or above this probability: a false negative is assumed to cost four times as much as a false positive.
FLAG_PROBABILITY = 0.2
# Minimum abusive word counts for a toxic document to get grade 2 and grade 3.
GRADE_STEPS = (5, 15)

_TRAINING_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class SeverityModel:
    features: np.ndarray  # hashes of the features with a nonzero weight
    weights: np.ndarray
    thresholds: np.ndarray
    grades: (
        np.ndarray
    )  # grades seen in training, ascending; one more than the number of thresholds

    def predict(self, texts: list[bytes]) -> pa.Array:
        matrix = _build_feature_matrix(
            split_words(texts, ASCII_NON_ALNUM), self.features
        )
        exceedance_probs = sigmoid(
            matrix.times(self.weights)[:, None] - self.thresholds
        )
        grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1, append=0)
        return to_struct_array(
            severity=grade_probs @ self.grades,
            grade=self.grades[np.count_nonzero(exceedance_probs > 0.5, axis=1)].astype(
                np.int32
            ),
            toxic_probability=grade_probs[:, self.grades > 0].sum(axis=1).clip(0, 1),
        )

    def abusive_words(self, texts: list[bytes]) -> pa.Array:
        """Count the words in each text whose own weight is positive and exceeds half of the first threshold."""
        words = split_words(texts, ASCII_NON_ALNUM)
        feature_index = pd.Index(self.features)
        word_weights = sum(
            np.append(self.weights, 0)[feature_index.get_indexer(hashes)]
            for hashes in _hash_word_features(words)
        )
        is_abusive = word_weights > max([0, *self.thresholds[:1] / 2])
        return pa.array(
            np.bincount(
                sizes_to_run_ids(words.counts)[is_abusive[words.codes]],
                minlength=len(texts),
            )
        )


def _hash_word_features(words: TokenizedBlock) -> list[np.ndarray]:
    """Hash the distinct words, returning one array for the full words and one per prefix length."""

    def hash_strings(strings: pa.Array, seed: int) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh64_intdigest, strings.to_pylist(), repeat(seed)), np.uint64
        ).view(np.int64)

    stems = {
        size: pc.binary_slice(words.distinct, 0, size).dictionary_encode()
        for size in STEM_BYTES
    }
    stem_hashes = [
        hash_strings(encoded.dictionary, size)[encoded.indices.to_numpy()]
        for size, encoded in stems.items()
    ]
    return [hash_strings(words.distinct, 0), *stem_hashes]


def _build_feature_matrix(
    words: TokenizedBlock, features: np.ndarray, hashes: list[np.ndarray] | None = None
) -> SparseMatrix:
    """Build a sparse matrix with one row per text and one column per feature."""
    feature_index = pd.Index(features)
    offsets = sizes_to_offsets(words.counts)
    coords = []
    for word_columns in map(
        feature_index.get_indexer, hashes or _hash_word_features(words)
    ):
        matches = np.flatnonzero((word_columns >= 0).take(words.codes))
        coords.append(
            sizes_to_run_ids(np.diff(np.searchsorted(matches, offsets))) << 32
            | word_columns.take(words.codes.take(matches))
        )
    coords, counts = np.unique(np.concatenate(coords), return_counts=True)
    row, column = np.divmod(coords, 1 << 32)
    rates = np.minimum(1, counts * PAGE_WORDS / words.counts[row])
    return SparseMatrix(row, column, rates, (len(words.counts), len(feature_index)))


def fit_severity_model(
    docs: DataFrame, grades: DataFrame, docs_per_grade: int = DOCS_PER_GRADE
) -> SeverityModel:
    """Fit a model on the documents ``(doc_id, text)`` that have a label ``(doc_id, grade)``; grade 0 is harmless.

    Trains on the full texts of about ``docs_per_grade`` documents per grade, reweighted to the true grade
    distribution. Identical texts are deduplicated, conflicting grades resolve to the highest, and rows with a null
    id or grade are dropped. A feature is selected if it is at least ``MIN_LIFT`` times as common in harmful
    documents as in the others, with a log-likelihood ratio of at least ``MIN_G_STATISTIC``. With a single grade
    the model always predicts that grade, and with none it predicts 0.
    """
    labels = (
        grades.where(all_not_null("doc_id", "grade"))
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    class_counts = count_by_class(labels, "grade") or {0: 1}
    # Safe to broadcast: the sample size is bounded by the number of grades times ``docs_per_grade``.
    sampled_labels = broadcast(
        stratified_sample(labels, "grade", class_counts, docs_per_grade, ["doc_id"])
    )
    sampled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    with ScratchDirectory(docs.sparkSession) as scratch:
        sample = scratch.keep(
            sampled_docs.groupBy(utf8_bytes("text").alias("text")).agg(
                F.max("grade").alias("grade")
            )
        )
        features = _select_features(sample)
        entries = map_text_blocks(
            "text",
            lambda: partial(_encode_sparse_features, features),
            "array<struct<column: int, value: float>>",
        )
        table = (
            sample.select(
                xxhash64("text").alias("lot"), "grade", entries.alias("cells")
            )
            .toArrow()
            .sort_by("lot")
        )

    observed_grades, levels, sample_counts = np.unique(
        table["grade"].to_numpy(), return_inverse=True, return_counts=True
    )
    if len(observed_grades) < 2:
        return SeverityModel(
            features[:0],
            np.zeros(0),
            np.zeros(0),
            observed_grades if len(observed_grades) else np.zeros(1, int),
        )
    entries = table["cells"].combine_chunks()
    column, value = (field.to_numpy() for field in entries.flatten().flatten())
    row = sizes_to_run_ids(entries.value_lengths().to_numpy())
    matrix = SparseMatrix(
        row, column.astype(np.int64), value, (len(entries), len(features))
    )
    totals = np.array([class_counts[grade] for grade in observed_grades])
    weights, thresholds = fit_ordinal(
        matrix,
        levels,
        totals / totals.sum() * len(levels) / sample_counts,
        REGULARIZATION,
    )
    return SeverityModel(
        features[weights > 0], weights[weights > 0], thresholds, observed_grades
    )


def _encode_sparse_features(features: np.ndarray, texts: list[bytes]) -> pa.Array:
    matrix = _build_feature_matrix(split_words(texts, ASCII_NON_ALNUM), features)
    entries = to_struct_array(
        column=matrix.column.astype(np.int32), value=matrix.value.astype(np.float32)
    )
    return to_list_array(entries, np.bincount(matrix.row, minlength=len(texts)))


def _select_features(sample: DataFrame) -> np.ndarray:
    """Select the features that a G-test finds more common in the higher grades than in the lowest grade."""
    class_counts = count_by_class(sample, "grade")
    if len(class_counts) < 2:
        return np.zeros(0, np.int64)
    min_grade = min(class_counts)
    harmful_rate = 1 - class_counts[min_grade] / sum(class_counts.values())

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_harmful = batch["grade"].to_numpy() > min_grade
            for texts in iter_text_blocks(batch["text"], _TRAINING_BLOCK_BYTES):
                words = split_words(texts, ASCII_NON_ALNUM)
                hashes = _hash_word_features(words)
                features = pd.unique(np.concatenate(hashes))
                matrix = _build_feature_matrix(words, features, hashes)
                harmful_counts = np.bincount(
                    matrix.column, is_harmful[matrix.row]
                ).astype(float)
                yield pa.record_batch(
                    {
                        "feature": features,
                        "docs": np.bincount(matrix.column),
                        "harmful": harmful_counts,
                    }
                )
                is_harmful = is_harmful[len(texts) :]

    num_docs = F.sum("docs")
    num_harmful = F.sum("harmful")
    observed_expected = (num_harmful, num_docs * harmful_rate), (
        num_docs - num_harmful,
        num_docs * (1 - harmful_rate),
    )
    log_likelihood_ratio = sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in observed_expected
    )
    score = when(
        num_harmful / harmful_rate
        >= MIN_LIFT * (num_docs - num_harmful) / (1 - harmful_rate),
        log_likelihood_ratio,
    )
    counts_by_feature = sample.mapInArrow(
        count_features, "feature long, docs long, harmful double"
    ).groupBy("feature")
    selected_features = counts_by_feature.agg(score.alias("evidence")).where(
        col("evidence") >= MIN_G_STATISTIC
    )
    return np.sort(selected_features.toArrow()["feature"].to_numpy())


def severity(model: SeverityModel, text: ColumnOrName = "text") -> Column:
    """Return a struct of the full text's expected ``severity``, median ``grade`` and ``toxic_probability``.

    ``toxic_probability`` is the probability of a grade above 0. A null or empty text has no features, so it
    gets the lowest severity the model can predict.
    """
    return map_text_blocks(
        text,
        lambda: model.predict,
        "struct<severity: double, grade: int, toxic_probability: double>",
    )


def infer_grades_from_flags(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Derive ``(doc_id, grade)`` from binary labels ``(doc_id, toxic)``.

    Non-toxic documents get grade 0. A model trained on the flags alone identifies abusive words, and
    each toxic document gets grade 1, 2 or 3 by bucketing its abusive word count with ``GRADE_STEPS``.
    """
    flags = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("grade")
    )
    model = fit_severity_model(docs, flags)
    toxic_docs = docs.select("doc_id", "text").join(
        materialize(flags.where(col("grade") == 1)), "doc_id", "left_semi"
    )
    abusive_counts = toxic_docs.select(
        "doc_id",
        map_text_blocks("text", lambda: model.abusive_words, "long").alias("abusive"),
    )
    grade = 1 + sum(
        (col("abusive") >= threshold).cast("int") for threshold in GRADE_STEPS
    )
    return materialize(
        abusive_counts.select("doc_id", grade.alias("grade")).unionByName(
            flags.where(col("grade") == 0)
        )
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity from 0 to 3, its median grade, and whether it is flagged as toxic."""
    docs = read_documents(spark, data_dir)
    model = fit_severity_model(
        docs, infer_grades_from_flags(docs, read_corpus(spark, data_dir, "labels"))
    )
    scored_docs = docs.select("doc_id", severity(model).alias("found")).select(
        "doc_id", "found.*"
    )
    return scored_docs.withColumn(
        "is_toxic", col("toxic_probability") >= FLAG_PROBABILITY
    )
