"""Readers for the corpus tables in a dataset directory, and column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, create_map, lit, pmod, xxhash64

from tickmood.functions.columns import ColumnOrName, column
from tickmood.session import overridden
from tickmood.sources.datasets import get_table_path
from tickmood.sources.files import HadoopPath

# Capped because model size grows with the number of labels, and models are serialized with the tasks.
MAX_LABELS = 256

_SAMPLING_BUCKETS = 1 << 52
# Default Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``embeddings``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for expensive text processing, repartitioning if the scan would leave most cores idle."""
    docs = read_corpus(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    num_files, total_bytes = HadoopPath(
        spark, get_table_path(data_dir, "documents")
    ).usage()
    return (
        docs.repartition(num_cores, "doc_id")
        if 2 * (num_files + total_bytes // _ROW_GROUP_BYTES) < num_cores
        else docs
    )


def utf8_bytes(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes. Null becomes an empty byte string."""
    return coalesce(column(text).cast("binary"), lit(b""))


def assign_fold(doc_id: ColumnOrName, num_folds: int) -> Column:
    """Assign a fold for held-out evaluation: the CRC-32 of the document id as a string, modulo ``num_folds``."""
    return crc32(column(doc_id).cast("string")) % num_folds


def lot(*key_cols: ColumnOrName) -> Column:
    """Hash a key to a pseudo-random number in [0, 1) that is deterministic across runs and task retries."""
    return (
        pmod(xxhash64(lit("lot"), *key_cols), lit(_SAMPLING_BUCKETS))
        / _SAMPLING_BUCKETS
    )


def count_by_class(df: DataFrame, label_col: str) -> dict:
    """Return the row count for each label, sorted by label. Labels must not be null."""
    class_counts = df.groupBy(label_col).count().limit(MAX_LABELS + 1).collect()
    if len(class_counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} different values")
    return dict(sorted(class_counts))


def stratified_sample(
    df: DataFrame,
    label_col: str,
    class_counts: dict,
    rows_per_class: int,
    key_cols: Sequence[str],
) -> DataFrame:
    """Sample about ``rows_per_class`` rows per label, keeping all rows of smaller classes.

    ``class_counts`` is the result of ``count_by_class``.
    """
    fractions = create_map(
        *(
            lit(item)
            for label, count in class_counts.items()
            for item in (label, rows_per_class / count)
        )
    )
    return df.filter(lot(*key_cols) < fractions[col(label_col)])


def temp_column_name() -> str:
    """Generate a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files when an action ends, not at a later garbage collection."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def choose_num_partitions(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Return a partition count that respects ``max_partition_size`` and gives every core at least one partition."""
    return max(
        -(-total_size // max_partition_size), spark.sparkContext.defaultParallelism
    )
