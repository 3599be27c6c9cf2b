"""From raw documents to training batches: filter, deduplicate, decontaminate, redact and pack.

    spark-submit corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory. Its output is written as
Parquet to the shared checkpoint directory and read back by the next stage. Every stage except the last preserves
its input columns, including any extra ones, and all stages accept empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tickmood.llm import credentials, decontamination, language, packing, simhash
from tickmood.llm.corpus import read_corpus, read_documents
from tickmood.session import build_session
from tickmood.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or cannot be confidently assigned a corpus language.

    The model is trained on the documents' own ``lang`` labels. Documents with a null ``lang`` are still classified.
    """
    return language.filter_by_language(
        docs, language.fit_languages(docs.filter(~language.held_out()))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with a null id are dropped."""
    return simhash.drop_near_duplicates(docs, simhash.SHINGLE_WORDS, simhash.RADIUS)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items and drop fully contaminated documents. Null texts stay null."""
    return _update_char_count(
        decontamination.remove_contamination(
            docs, read_corpus(spark, sf_dir, "benchmark")
        )
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets except widely copied example values. No rows are dropped, and null texts stay null."""
    return _update_char_count(credentials.redact_secrets(docs))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its length bucket and batch. A null text becomes one EOS token."""
    return packing.pack_documents(docs)


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text``, leaving it unchanged where either column is null."""
    if "n_chars" not in docs.columns:
        return docs
    length = when(
        col("n_chars").isNotNull(),
        F.length("text").cast(docs.schema["n_chars"].dataType),
    )
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("secret_scan", redact_credentials),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a dataset directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "dataset", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the plan of the batches")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.dataset).write.parquet(
        arguments.output
    )
