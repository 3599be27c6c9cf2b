"""Directory layout and tables for the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, shiftright, spark_partition_id, when
from pyspark.sql.types import StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from tickmood.functions.clock import dates_around
from tickmood.schemas import (
    DOUBLE,
    GOLD_SCHEMA,
    TIMESTAMP_NTZ,
    LONG,
    STRING,
    Feed,
    build_schema,
)
from tickmood.sources.datasets import read_table, read_parquet_stream, read_table_stream
from tickmood.sources.files import HadoopPath
from tickmood.sources.scratch import ScratchDirectory
from tickmood.sources.tables import DatePartitionedTable, MergeOnReadTable

MINUTE_TOTALS_SCHEMA = build_schema(
    window_start=TIMESTAMP_NTZ,
    ticker=STRING,
    tick_count=LONG,
    article_count=LONG,
    post_count=LONG,
    avg_price=DOUBLE,
    price_deviation=DOUBLE,
    traded_value=DOUBLE,
    total_volume=DOUBLE,
    volume_count=LONG,
    last_tick=TIMESTAMP_NTZ,
    news_sentiment=DOUBLE,
    social_sentiment=DOUBLE,
)
CHANGE_NOTIFICATION_SCHEMA = build_schema(minute=TIMESTAMP_NTZ, ticker=STRING)

_PARTITION_SAFE_TICKER_PATTERN = r"^[A-Za-z0-9 .^=-]{1,32}\z"
_VERBATIM_TICKER_COLUMN = "ticker_verbatim"


@dataclass(frozen=True)
class BronzeTable:
    """A feed's ingested messages, written by Spark's exactly-once file sink.

    Tickers that are empty, very long or contain special characters don't round-trip as partition values.
    Those rows go to the null ticker partition, and the original value is kept in a separate column and
    restored on read.
    """

    spark: SparkSession
    path: str
    feed: Feed

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that limits the number of files per partition.

        When partitioning by ticker, each partition's rows are shuffled to one task per eight input splits.
        This bounds skew: no task receives more than eight splits' worth of a hot ticker.
        """
        partition_columns = self.feed.bronze_folders
        if "ticker" in partition_columns:
            is_partition_safe = col("ticker").rlike(_PARTITION_SAFE_TICKER_PATTERN)
            df = df.withColumn(
                _VERBATIM_TICKER_COLUMN, when(~is_partition_safe, col("ticker"))
            )
            df = df.withColumn("ticker", when(is_partition_safe, col("ticker")))
            # An explicit count prevents a small batch's many partitions from being coalesced into one task.
            shuffle_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            num_partitions = max(
                shuffle_partitions, self.spark.sparkContext.defaultParallelism
            )
            df = df.repartition(
                num_partitions, *partition_columns, shiftright(spark_partition_id(), 3)
            )
        return (
            df.writeStream.format("parquet")
            .partitionBy(*partition_columns)
            .option("path", self.path)
        )

    def read(self) -> DataFrame:
        return self._restore(
            self.spark.read.schema(self._stored_schema()).parquet(self.path)
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream, which can start before any data has been written."""
        table_dir = HadoopPath(self.spark, self.path).make()
        return self._restore(
            read_parquet_stream(
                self.spark, table_dir.path, self._stored_schema(), files_per_batch
            )
        )

    def _stored_schema(self) -> StructType:
        """Return the storage schema with partition columns last, matching Spark's order once a partition exists."""
        bronze_schema = self.feed.bronze
        partition_columns = self.feed.bronze_folders
        data_fields = [
            field for field in bronze_schema if field.name not in partition_columns
        ]
        if "ticker" in partition_columns:
            data_fields.append(StructField(_VERBATIM_TICKER_COLUMN, STRING))
        return StructType(
            data_fields + [bronze_schema[name] for name in partition_columns]
        )

    def _restore(self, df: DataFrame) -> DataFrame:
        if "ticker" in self.feed.bronze_folders:
            df = df.withColumn("ticker", coalesce("ticker", _VERBATIM_TICKER_COLUMN))
        return df.select(self.feed.bronze.names)


@dataclass(frozen=True)
class Lake:
    """Storage locations for each layer's tables and streaming checkpoints."""

    spark: SparkSession
    bronze_dir: str
    silver_dir: str
    gold_dir: str
    progress_dir: str
    # Optional dataset directory whose bronze tables are read instead of the lake's own.
    dataset: str | None = None

    @classmethod
    def under(cls, spark: SparkSession, root: str, dataset: str | None = None) -> Lake:
        root = root.rstrip("/")
        return cls(
            spark,
            f"{root}/bronze",
            f"{root}/silver",
            f"{root}/gold",
            f"{root}/progress",
            dataset,
        )

    @classmethod
    def scratch(cls, spark: SparkSession, dataset: str | None = None) -> Lake:
        """Create an empty temporary lake that is deleted when the application exits."""
        return cls.under(spark, ScratchDirectory(spark).path, dataset)

    def bronze(self, feed: Feed) -> BronzeTable:
        return BronzeTable(self.spark, f"{self.bronze_dir}/{feed.name}", feed)

    def landed(self, feed: Feed, days: Iterable[date] | None = None) -> DataFrame:
        """Read the bronze input for silver, pruning partitions that cannot contain rows for the given UTC ``days``."""
        if self.dataset:
            return read_table(self.spark, self.dataset, feed.bronze_name)
        bronze_df = self.bronze(feed).read()
        return (
            bronze_df
            if days is None
            else bronze_df.filter(
                col("ingestion_date").isin(sorted(dates_around(days, 1, 1)))
            )
        )

    def landing(self, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
        """Read the same bronze input as ``landed``, as a stream."""
        if self.dataset:
            return read_table_stream(self.spark, self.dataset, feed.bronze_name)
        return self.bronze(feed).stream(files_per_batch)

    def silver(self, feed: Feed) -> MergeOnReadTable:
        path = f"{self.silver_dir}/{feed.name}"
        schema = build_schema(feed.silver, arrival_id=LONG)
        return MergeOnReadTable(
            self.spark, path, schema, "timestamp", by_minute=True, key=feed.silver_key
        )

    def notices(self, feed: Feed) -> HadoopPath:
        """Return the append-only Parquet directory recording which minutes each batch changed in the feed's silver table."""
        return HadoopPath(self.spark, f"{self.silver_dir}/notices/{feed.name}")

    def gold(self) -> DatePartitionedTable:
        """Return the table of per-minute price, volume and sentiment metrics used by dashboards."""
        return self.result("sentiment_impact", GOLD_SCHEMA)

    def minute_totals(self) -> DatePartitionedTable:
        """Return the table of aggregates per minute and ticker from which the gold table is derived."""
        return self.result("minute_totals", MINUTE_TOTALS_SCHEMA)

    def result(
        self, name: str, schema: StructType, time_column: str = "window_start"
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.gold_dir}/{name}", schema, time_column
        )

    def progress(self, job_name: str) -> str:
        return f"{self.progress_dir}/{job_name}"
