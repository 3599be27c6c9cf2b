"""Readers for a dataset directory, where each input table is a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickmood import schemas
from tickmood.functions.columns import all_not_null
from tickmood.sources.files import HadoopPath

TABLE_SCHEMAS = {
    "topic_messages": schemas.MESSAGE_SCHEMA,
    **{feed.bronze_name: feed.bronze for feed in schemas.FEEDS},
    "polled_bars": schemas.POLLED_BAR_SCHEMA,
    "fetched_articles": schemas.FETCHED_ARTICLE_SCHEMA,
    "post_archive": schemas.POST_ARCHIVE_SCHEMA,
    "gold_history": schemas.GOLD_SCHEMA,
    "assets": schemas.ASSET_SCHEMA,
    "sentiment_lexicon": schemas.LEXICON_SCHEMA,
    "sentiment_phrases": schemas.PHRASE_SCHEMA,
    "chat_posts": schemas.CHAT_POST_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-minute gold history, dropping rows with a null ticker."""
    return read_table(spark, data_dir, "gold_history").filter(all_not_null("ticker"))


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(
        spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name]
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    **options,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with an explicit schema."""
    if HadoopPath(spark, path).is_file():
        # The file stream source requires a directory or a glob, so wrap a single file name in a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return spark.readStream.schema(schema).options(**options).parquet(path)
