"""Message brokers backed by a Kafka cluster or a directory of Parquet files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get_json_object, lit, shiftleft, when

from tickmood.functions.clock import epoch_micros, from_zoned, parse_instant
from tickmood.functions.columns import ColumnOrName, column
from tickmood.functions.market import standard_ticker
from tickmood.functions.payloads import encode_payload, decode_payload
from tickmood.schemas import FEEDS, MESSAGE_SCHEMA, Feed
from tickmood.sources.datasets import read_parquet_stream
from tickmood.sources.tables import AppendOnlyTable

_PARTITION_BITS = 16


@dataclass(frozen=True)
class Topics:
    """The topic name for each feed."""

    market: str = "market"
    news: str = "news"
    social: str = "social"

    def of(self, feed: Feed) -> str:
        return getattr(self, feed.name)

    def names(self) -> list[str]:
        return [self.of(feed) for feed in FEEDS]


class Broker(Protocol):
    """Interface for consuming and publishing messages that conform to ``schemas.MESSAGE_SCHEMA``."""

    def stream(self, topics: Sequence[str]) -> DataFrame:
        """Return a stream of the messages in ``topics``. It may also include other topics."""

    def send(self, messages_df: DataFrame, batch_tag: str) -> None:
        """Publish one batch of messages. ``batch_tag`` identifies the batch across retries."""


@dataclass(frozen=True)
class FileBroker:
    """Parquet-backed broker. Sends are idempotent: a retried batch is stored only once."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def stream(self, topics: Sequence[str]) -> DataFrame:
        return read_parquet_stream(
            self.spark,
            self.path,
            MESSAGE_SCHEMA,
            self.files_per_batch,
            recursiveFileLookup=True,
        )

    def send(self, messages_df: DataFrame, batch_tag: str) -> None:
        self.table().append(messages_df, batch_tag)

    def table(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.path, MESSAGE_SCHEMA, "timestamp")


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka-backed broker. Requires Spark's Kafka connector on the classpath.

    Setting ``authority_file`` to the CA's PEM file enables TLS; adding a client certificate and key
    enables mutual TLS. Delivery is at-least-once, and the silver upsert removes the duplicates.
    """

    spark: SparkSession
    servers: str
    authority_file: str | None = None
    certificate_file: str | None = None
    key_file: str | None = None
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        """Return the connection options. PEM contents are inlined so executors don't need the files."""
        if bool(self.certificate_file) != bool(self.key_file):
            raise ValueError("a client certificate and its key must be given together")
        client_config = {"bootstrap.servers": self.servers}
        if self.authority_file or self.certificate_file:
            client_config["security.protocol"] = "SSL"
        pem_files = {
            "truststore.certificates": self.authority_file,
            "keystore.certificate.chain": self.certificate_file,
            "keystore.key": self.key_file,
        }
        for setting, path in pem_files.items():
            if path:
                client_config[f"ssl.{setting.partition('.')[0]}.type"] = "PEM"
                client_config[f"ssl.{setting}"] = Path(path).read_text()
        return {f"kafka.{name}": value for name, value in client_config.items()} | dict(
            self.extra_options
        )

    def stream(self, topics: Sequence[str]) -> DataFrame:
        options = {
            "startingOffsets": "earliest",
            **self.options(),
            "subscribe": ",".join(topics),
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def send(self, messages_df: DataFrame, batch_tag: str) -> None:
        to_kafka_records(messages_df).write.format("kafka").options(
            **self.options()
        ).save()


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records.

    Kafka only guarantees ordering per key and producer, so each key is written by a single task. Ticks are
    keyed by normalized ticker, so a correction follows the original tick even if the ticker is spelled
    differently. Messages with a null key are partitioned by event time.
    """
    ticker, event_time = (
        get_json_object(decode_payload("value"), f"$.{field}")
        for field in ("ticker", "timestamp")
    )
    keyed_df = messages_df.withColumn(
        "key", coalesce(standard_ticker(ticker).cast("binary"), "key")
    )
    fallback_key = when(
        col("key").isNull(),
        coalesce(epoch_micros(parse_instant(event_time)), "arrival_id"),
    )
    return (
        keyed_df.repartition("key", fallback_key)
        .sortWithinPartitions("arrival_id")
        .select("topic", "key", "value")
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    ``arrival_id`` is unique within a topic and increases monotonically per partition, and therefore per key.
    """
    arrival_id = shiftleft("offset", _PARTITION_BITS) + col("partition")
    return records_df.select(
        arrival_id.alias("arrival_id"),
        "topic",
        "key",
        "value",
        from_zoned("timestamp").alias("timestamp"),
    )


def to_messages(
    df: DataFrame,
    topic: str,
    *,
    number: ColumnOrName,
    key: ColumnOrName,
    sent_at: ColumnOrName,
    payload: Sequence[Column | str],
) -> DataFrame:
    """Convert each row to a message, serializing the ``payload`` columns as a JSON object in ``value``."""
    return df.select(
        column(number).alias("arrival_id"),
        lit(topic).alias("topic"),
        column(key).cast("binary").alias("key"),
        encode_payload(payload).cast("binary").alias("value"),
        column(sent_at).alias("timestamp"),
    )
