"""Materialization of intermediate results in the cluster's shared checkpoint directory.

Writing a DataFrame to storage truncates its lineage and protects it from executor loss. It also gives
Spark accurate size statistics for deciding whether to broadcast it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tickmood.sources.files import HadoopPath, ManagedDirectory

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


class ScratchDirectory:
    """A shared temporary directory, deleted on application exit or at the end of its ``with`` block."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = ManagedDirectory(
            HadoopPath(spark, get_shared_dir(spark)), "tickmood"
        ).remove_on_exit()
        self.path = self._folder.path

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Eagerly write ``rows`` to this directory and return a DataFrame that reads them back."""
        return store(rows, f"{self.path}/{uuid4().hex}")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, for use when the caller specifies no output path."""
    return f"{ScratchDirectory(spark).path}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and keep the result in scratch storage until the application exits."""
    return ScratchDirectory(rows.sparkSession).keep(rows)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``path`` must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame of known size from a few driver-side rows, such as a report or model parameters."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
