"""Data quality checks for the feeds: schema drift, row count reconciliation, gaps, lag and unknown tickers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    inline,
    length,
    levenshtein,
    lit,
    max_by,
    overlay,
    percentile_approx,
    posexplode_outer,
    sequence,
    struct,
    transform,
    trim,
    when,
)

from tickmood.functions.clock import (
    MINUTES_PER_DAY,
    epoch_micros,
    epoch_minute,
    from_epoch_minute,
    parse_instant,
    window_start,
)
from tickmood.functions.columns import any_of, pushdown_barrier, all_not_null
from tickmood.functions.market import standard_ticker
from tickmood.functions.payloads import (
    infer_field_types,
    is_json_object,
    decode_payload,
)
from tickmood.operators.joins import union_by_name
from tickmood.operators.numbering import write_with_row_numbers
from tickmood.operators.series import with_previous_row
from tickmood.plans.silver import standardize, tick_versions, with_parsed_timestamp
from tickmood.schemas import FEEDS, MARKET_FEED, Feed
from tickmood.sources.broker import Topics
from tickmood.sources.datasets import read_table
from tickmood.sources.scratch import materialize

LAG_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def profile_payload_fields(messages: DataFrame, topics: Topics = Topics()) -> DataFrame:
    """Profile payload fields by topic, name and JSON type.

    Reports whether each field is declared in the schema, its message count, and when it was first and last seen.
    """
    payload = decode_payload("value")
    json_messages = messages.filter(
        col("topic").isin(topics.names()) & is_json_object(payload)
    )
    observed_fields = json_messages.select(
        "topic", "timestamp", inline(infer_field_types(payload))
    )
    is_declared = any_of(
        (col("topic") == topics.of(feed)) & col("field_name").isin(feed.payload.names)
        for feed in FEEDS
    )
    return observed_fields.groupBy("topic", "field_name", "json_type").agg(
        is_declared.alias("declared"),
        count("*").alias("message_count"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def reconcile_row_counts(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count the rows dropped, exploded, superseded, retained and excluded from gold, per feed and arrival date.

    Each bronze table is scanned once, using grouping sets to aggregate by both arrival date and silver key.
    """
    has_null_key = ~all_not_null("ticker", "identity")
    is_date_group = col("of_date")
    # Rows with a null key column are not deduplicated, so each counts toward its own arrival date.
    exploded = union_by_name(
        _entries(df, feed) for feed, df in bronze.items()
    ).withColumns(
        {"own_date": when(has_null_key, col("arrived")), "any_date": col("arrived")}
    )
    dedup_keys = ["ticker", "timestamp", "identity", "own_date"]
    input_metrics = {
        "bronze_rows": count_if(coalesce("entry", lit(0)) == 0),
        "unreadable_rows": count_if(~col("readable")),
        "untagged_rows": count_if(col("readable") & col("entry").isNull()),
        "expanded_rows": count("entry"),
    }
    group_counts = exploded.groupingSets(
        [["feed", "any_date"], ["feed", *dedup_keys]], "feed", "any_date", *dedup_keys
    ).agg(
        (grouping("any_date") == 0).alias("of_date"),
        max_by("arrived", "arrival_id").alias("arrival_date"),
        *(metric.alias(name) for name, metric in input_metrics.items()),
    )
    minute_counts = group_counts.groupBy(
        "feed", "arrival_date", "ticker", window_start("timestamp").alias("minute")
    ).agg(
        *(
            F.sum(when(is_date_group, col(name)).otherwise(0)).alias(name)
            for name in input_metrics
        ),
        F.sum(
            when(is_date_group, 0).when(has_null_key, col("expanded_rows")).otherwise(1)
        ).alias("kept"),
    )
    has_ticks = all_not_null("ticker") & F.max(col("feed") == MARKET_FEED.name).over(
        Window.partitionBy("ticker", "minute")
    )
    return (
        minute_counts.withColumn("traded", has_ticks)
        .groupBy("feed", "arrival_date")
        .agg(
            *(F.sum(name).alias(name) for name in input_metrics),
            F.sum(col("expanded_rows") - col("kept")).alias("superseded_rows"),
            F.sum("kept").alias("silver_rows"),
            F.sum(when(col("traded"), 0).otherwise(col("kept"))).alias(
                "outside_gold_rows"
            ),
        )
    )


def _entries(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Explode each bronze row into its silver keys, indexed from 0 in ``entry``.

    A row that produces no keys appears once, with a null ``entry``.
    """
    tickers = array("ticker") if feed is MARKET_FEED else col("related_tickers")
    exploded = bronze.withColumn(
        "timestamp", pushdown_barrier(parse_instant("timestamp"))
    ).select(
        lit(feed.name).alias("feed"),
        "arrival_id",
        col("kafka_arrival_ts").cast("date").alias("arrived"),
        "timestamp",
        all_not_null("timestamp").alias("readable"),
        (lit("") if feed is MARKET_FEED else col(feed.silver_key[-1])).alias(
            "identity"
        ),
        posexplode_outer(when(all_not_null("timestamp"), tickers)).alias(
            "entry", "spelling"
        ),
    )
    return exploded.withColumn("ticker", standard_ticker("spelling"))


def find_tick_gaps(ticks: DataFrame) -> DataFrame:
    """Find each ticker's gaps in tick data and count the minutes in each gap when other tickers had ticks.

    Minutes with any ticks are numbered sequentially, so that count is derived from two row numbers.
    """
    ticker_minutes = materialize(
        ticks.select("ticker", epoch_minute("timestamp").alias("minute")).distinct()
    )
    active_minutes = write_with_row_numbers(
        ticker_minutes.select("minute").distinct(), ["minute"], "live_no"
    ).rows
    lagged = with_previous_row(
        ticker_minutes.join(active_minutes, "minute"),
        ["ticker"],
        col("minute"),
        [MINUTES_PER_DAY],
        ["minute", "live_no"],
    )
    missing_minutes = col("minute") - col("previous.minute") - 1
    return lagged.filter(missing_minutes > 0).select(
        "ticker",
        from_epoch_minute(col("previous.minute") + 1).alias("gap_start"),
        from_epoch_minute("minute").alias("gap_end"),
        missing_minutes.alias("missing_minutes"),
        (col("live_no") - col("previous.live_no") - 1).alias("live_minutes"),
    )


def compute_arrival_lags(
    bronze: Mapping[Feed, DataFrame], accuracy: int = 1000
) -> DataFrame:
    """Estimate lag quantiles in microseconds per feed and arrival hour, with a rank error of at most ``1 / accuracy``."""
    lags = union_by_name(
        with_parsed_timestamp(df).select(
            lit(feed.name).alias("feed"),
            window_start("kafka_arrival_ts", 60).alias("arrival_hour"),
            (epoch_micros("kafka_arrival_ts") - epoch_micros("timestamp")).alias("lag"),
        )
        for feed, df in bronze.items()
    )
    quantiles = percentile_approx("lag", list(LAG_QUANTILES.values()), accuracy)
    return lags.groupBy("feed", "arrival_hour").agg(
        count("*").alias("row_count"),
        F.max("lag").alias("max_lag"),
        *(quantiles[i].alias(name) for i, name in enumerate(LAG_QUANTILES)),
    )


def find_unknown_tickers(
    bronze: Mapping[Feed, DataFrame], assets: DataFrame
) -> DataFrame:
    """Find standardized tickers missing from the asset catalog, with mention counts and a suggested match.

    The suggestion is the closest catalog ticker within edit distance 1, after stripping padding and the
    quote currency. Such strings share a variant with at most one character deleted, which is the join key.
    """
    known_tickers = assets.select(standard_ticker("ticker").alias("known")).distinct()
    mentions = union_by_name(
        standardize(df, feed).select("ticker", "timestamp")
        for feed, df in bronze.items()
    )
    mention_stats = (
        mentions.filter(all_not_null("ticker"))
        .groupBy("ticker")
        .agg(
            count("*").alias("mentions"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    unknown_tickers = materialize(
        mention_stats.join(known_tickers, col("ticker") == col("known"), "left_anti")
    )

    def explode_deletion_variants(text: Column) -> Column:
        positions = sequence(lit(1), length(text) + 1)
        return explode(
            array_distinct(
                transform(positions, lambda pos: overlay(text, lit(""), pos, 1))
            )
        )

    normalized_ticker = standard_ticker(trim("ticker"))
    candidates = unknown_tickers.filter(
        length(normalized_ticker)
        <= known_tickers.agg(F.max(length("known"))).scalar() + 1
    )
    candidate_pairs = candidates.withColumn(
        "stem", explode_deletion_variants(normalized_ticker)
    ).join(
        known_tickers.withColumn("stem", explode_deletion_variants(col("known"))),
        "stem",
    )
    fuzzy_matches = candidate_pairs.withColumn(
        "edits", levenshtein(normalized_ticker, "known")
    ).filter(col("edits") <= 1)
    best_matches = fuzzy_matches.groupBy("ticker").agg(
        F.min(struct("edits", "known"))["known"].alias("likely_ticker")
    )
    return unknown_tickers.join(best_matches, "ticker", "left")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields and types observed in each topic, including those that ingestion drops."""
    return profile_payload_fields(read_table(spark, data_dir, "topic_messages"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across the bronze, silver and gold layers."""
    return reconcile_row_counts(_read_bronze_tables(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each ticker's ticks, distinguishing ticker inactivity from feed outages."""
    return find_tick_gaps(
        tick_versions(read_table(spark, data_dir, MARKET_FEED.bronze_name))
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's hourly arrival lag, for monitoring freshness and choosing a watermark."""
    return compute_arrival_lags(_read_bronze_tables(spark, data_dir))


def uncatalogued_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed tickers missing from the asset catalog: new assets, or misspellings that split a ticker's data."""
    return find_unknown_tickers(
        _read_bronze_tables(spark, data_dir), read_table(spark, data_dir, "assets")
    )


def _read_bronze_tables(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_table(spark, data_dir, feed.bronze_name) for feed in FEEDS}
