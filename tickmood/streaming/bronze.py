"""The bronze job: ingest each topic's messages into a typed, date-partitioned table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tickmood.functions.columns import all_of, all_not_null
from tickmood.operators.joins import union_by_name
from tickmood.operators.mutations import compact
from tickmood.plans.bronze import bronze_rows, with_rejection_reason
from tickmood.schemas import (
    BINARY,
    FEEDS,
    TIMESTAMP_NTZ,
    LONG,
    MARKET_FEED,
    NEWS_FEED,
    SOCIAL_FEED,
    STRING,
    Feed,
    build_schema,
)
from tickmood.sources.broker import Broker, FileBroker, Topics
from tickmood.sources.datasets import read_table_stream, get_table_path
from tickmood.sources.lake import Lake
from tickmood.sources.tables import TARGET_FILE_BYTES, AppendOnlyTable
from tickmood.streaming.runner import MicroBatch, Pace, foreach_batch, run, start

QUARANTINE_SCHEMA = build_schema(
    arrival_id=LONG,
    topic=STRING,
    reason=STRING,
    value=BINARY,
    kafka_arrival_ts=TIMESTAMP_NTZ,
)


def start_bronze(
    broker: Broker,
    lake: Lake,
    topics: Topics = Topics(),
    pace: Pace = Pace(),
    feeds: Sequence[Feed] = FEEDS,
) -> Iterator[StreamingQuery]:
    """Start one stream per feed. Each subscribes to its own topic only, so no message is fetched twice."""
    for feed in feeds:
        bronze_df = bronze_rows(broker.stream([topics.of(feed)]), feed, topics)
        yield start(
            lake.bronze(feed).writer(bronze_df),
            lake.progress(f"bronze_{feed.name}"),
            pace,
        )


def landed(lake: Lake) -> DataFrame:
    """Return the row count, all-null payload count and arrival time range per bronze table and ingestion date."""
    bronze_df = union_by_name(
        lake.bronze(feed)
        .read()
        .select(
            lit(feed.name).alias("table_name"),
            "ingestion_date",
            "kafka_arrival_ts",
            all_of(col(name).isNull() for name in feed.payload.names).alias("blank"),
        )
        for feed in FEEDS
    )
    return bronze_df.groupBy("table_name", "ingestion_date").agg(
        count("*").alias("row_count"),
        count_if("blank").alias("blank_rows"),
        F.min("kafka_arrival_ts").alias("first_arrival"),
        F.max("kafka_arrival_ts").alias("last_arrival"),
    )


def get_archive_table(lake: Lake, feed: Feed) -> AppendOnlyTable:
    path = f"{lake.bronze_dir}/{feed.name}_archive"
    return AppendOnlyTable(
        lake.spark, path, feed.bronze, "ingestion_date", "ingestion_date"
    )


def archive_bronze(
    lake: Lake, feed: Feed, file_bytes: int = TARGET_FILE_BYTES
) -> AppendOnlyTable:
    """Update the feed's archive, an exact copy of its bronze rows compacted into a few large files per date.

    Safe to run during ingestion. The small files are kept because the sink log and silver's checkpoint reference them.
    """
    archive = get_archive_table(lake, feed)
    archive.finish_rewrites()
    sink = foreach_batch(
        lake.landing(feed), lambda batch: archive.append(batch.rows, batch.tag)
    )
    run(start(sink, lake.progress(f"archive_{feed.name}"), Pace()))
    compact(archive, file_bytes)
    return archive


def get_quarantine_table(lake: Lake) -> AppendOnlyTable:
    return AppendOnlyTable(
        lake.spark,
        f"{lake.bronze_dir}/quarantine",
        QUARANTINE_SCHEMA,
        "kafka_arrival_ts",
        "arrival_date",
    )


def start_quarantine(
    messages: DataFrame,
    lake: Lake,
    output_broker: Broker,
    topics: Topics = Topics(),
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Quarantine invalid messages with their raw bytes and rejection reason, and forward valid ones unchanged."""

    def route_messages(batch: MicroBatch) -> None:
        batch_df = batch.rows.persist()
        try:
            invalid_df = batch_df.filter(all_not_null("reason")).withColumnRenamed(
                "timestamp", "kafka_arrival_ts"
            )
            get_quarantine_table(lake).append(
                invalid_df.select(QUARANTINE_SCHEMA.names), batch.tag
            )
            output_broker.send(
                batch_df.filter(~all_not_null("reason")).drop("reason"), batch.tag
            )
        finally:
            batch_df.unpersist()

    return start(
        foreach_batch(with_rejection_reason(messages, topics), route_messages),
        lake.progress("quarantine"),
        pace,
    )


def get_dataset_broker(spark: SparkSession, data_dir: str) -> FileBroker:
    return FileBroker(spark, get_table_path(data_dir, "topic_messages"))


def _ingest(spark: SparkSession, data_dir: str, *feeds: Feed) -> Lake:
    lake = Lake.scratch(spark)
    run(start_bronze(get_dataset_broker(spark, data_dir), lake, feeds=feeds))
    return lake


def bronze_ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all three topics into typed, date-partitioned bronze tables and return an ingestion summary."""
    return landed(_ingest(spark, data_dir, *FEEDS))


def bronze_market_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the market topic into a typed tick table, partitioned by date and ticker."""
    return _ingest(spark, data_dir, MARKET_FEED).bronze(MARKET_FEED).read()


def bronze_news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the news topic into a typed article table, partitioned by date."""
    return _ingest(spark, data_dir, NEWS_FEED).bronze(NEWS_FEED).read()


def bronze_social_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the social topic into a typed post table, partitioned by date."""
    return _ingest(spark, data_dir, SOCIAL_FEED).bronze(SOCIAL_FEED).read()


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the messages that would be dropped or corrupted before reaching silver."""
    lake = Lake.scratch(spark)
    output_broker = FileBroker(spark, f"{lake.bronze_dir}/checked_messages")
    run(
        start_quarantine(
            read_table_stream(spark, data_dir, "topic_messages"), lake, output_broker
        )
    )
    return get_quarantine_table(lake).read()
