"""Parse broker messages into typed bronze rows. These transforms support both streaming and batch input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, coalesce, col, length, lit, when

from tickmood.functions.clock import parse_instant, parse_local_date
from tickmood.functions.columns import bind
from tickmood.functions.payloads import has_type_mismatch, parse_payload, decode_payload
from tickmood.schemas import FEEDS, MARKET_FEED, Feed
from tickmood.sources.broker import Topics


def bronze_rows(
    messages_df: DataFrame, feed: Feed, topics: Topics = Topics()
) -> DataFrame:
    """Return one row per message on the feed's topic, including malformed messages.

    Unknown fields are dropped, and missing or mistyped fields are null. ``ingestion_date`` is the
    local date in the payload's timestamp, not the arrival date.
    """
    parsed_df = messages_df.filter(col("topic") == topics.of(feed)).select(
        "arrival_id",
        parse_payload(decode_payload("value"), feed.payload).alias("payload"),
        col("timestamp").alias("kafka_arrival_ts"),
    )
    return parsed_df.select(
        "arrival_id",
        *(f"payload.{name}" for name in feed.payload.names),
        "kafka_arrival_ts",
        parse_local_date("payload.timestamp").alias("ingestion_date"),
    )


def with_rejection_reason(
    messages_df: DataFrame, topics: Topics = Topics()
) -> DataFrame:
    """Add ``reason``: the first validation error that would drop or corrupt a message before silver, or null."""
    payload_text = decode_payload("value")
    reason = when(~col("topic").isin(topics.names()), "unknown_topic")
    reason = reason.when(coalesce(length("value"), lit(0)) == 0, "empty")
    for feed in FEEDS:
        reason = reason.when(
            col("topic") == topics.of(feed), _validate_payload(payload_text, feed)
        )
    return messages_df.withColumn("reason", reason)


def _validate_payload(payload_text: Column, feed: Feed) -> Column:
    def get_rejection_reason(payload: Column) -> Column:
        ticker = (
            payload["ticker"]
            if feed is MARKET_FEED
            else array_max(payload["related_tickers"])
        )
        return (
            when(payload.isNull(), "malformed")
            .when(has_type_mismatch(payload_text, payload, feed.payload), "wrong_type")
            .when(parse_instant(payload["timestamp"]).isNull(), "bad_timestamp")
            .when(ticker.isNull(), "no_ticker")
        )

    return bind(parse_payload(payload_text, feed.payload), get_rejection_reason)
