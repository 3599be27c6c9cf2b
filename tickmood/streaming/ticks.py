"""Tick-level streaming jobs: deduplication, a change log, latest quotes and price alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from tickmood.functions.clock import MICROS_PER_HOUR, MICROS_PER_SECOND, epoch_micros
from tickmood.functions.columns import all_not_null
from tickmood.functions.market import is_positive, relative_change
from tickmood.operators.joins import union_by_name
from tickmood.operators.keyed import match_by_key, latest_per_key
from tickmood.operators.series import MIN, with_preceding_aggregates, with_previous_row
from tickmood.plans.silver import tick_versions
from tickmood.schemas import (
    DOUBLE,
    TIMESTAMP_NTZ,
    LONG,
    MARKET_FEED,
    STRING,
    build_schema,
)
from tickmood.sources.datasets import read_table_stream
from tickmood.sources.lake import Lake
from tickmood.sources.scratch import ScratchDirectory, create_small_df
from tickmood.sources.tables import AppendOnlyTable, DatePartitionedTable
from tickmood.streaming.following import AffectedMinutes
from tickmood.streaming.runner import MicroBatch, Pace, foreach_batch, run, start

DISTINCT_TICK_SCHEMA = build_schema(
    ticker=STRING, timestamp=TIMESTAMP_NTZ, price=DOUBLE, volume=LONG
)
TICK_CHANGE_SCHEMA = build_schema(
    arrival_id=LONG,
    ticker=STRING,
    timestamp=TIMESTAMP_NTZ,
    change_type=STRING,
    old_price=DOUBLE,
    old_volume=LONG,
    price=DOUBLE,
    volume=LONG,
)
QUOTE_SCHEMA = build_schema(DISTINCT_TICK_SCHEMA, day_high=DOUBLE, day_low=DOUBLE)
PRICED_TICK_SCHEMA = build_schema(
    arrival_id=LONG, ticker=STRING, timestamp=TIMESTAMP_NTZ, price=DOUBLE
)
PRICE_ALERT_SCHEMA = build_schema(
    arrival_id=LONG,
    ticker=STRING,
    timestamp=TIMESTAMP_NTZ,
    previous_price=DOUBLE,
    price=DOUBLE,
    price_change=DOUBLE,
)

PRICE_SHOCK_THRESHOLD = 0.01

_TICK_VERSION_COLUMNS = ["arrival_id", *DISTINCT_TICK_SCHEMA.names]
_ARRIVAL_BUCKETS = 4096
_TIME_BUCKET_MICROS = (MICROS_PER_SECOND, MICROS_PER_HOUR)
_MIN_ARRIVAL_ID = -(2**63)


def get_distinct_tick_table(lake: Lake) -> AppendOnlyTable:
    return AppendOnlyTable(
        lake.spark,
        f"{lake.silver_dir}/distinct_ticks",
        DISTINCT_TICK_SCHEMA,
        "timestamp",
        by_minute=True,
    )


def start_distinct_ticks(
    bronze: DataFrame, lake: Lake, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that appends each distinct tick once, however late its duplicates arrive.

    A watermark would evict old ticks, and a state store without one would hold a second copy of every tick.
    The output table serves as the state instead: each batch is anti-joined with the stored rows for its minutes.
    """
    table = get_distinct_tick_table(lake)

    def append_new_ticks(batch: MicroBatch) -> None:
        ticks = tick_versions(batch.rows).select(DISTINCT_TICK_SCHEMA.names).distinct()
        with ScratchDirectory(lake.spark) as scratch:
            if table.days():
                ticks = scratch.keep(ticks)
                existing_ticks = AffectedMinutes(ticks, "timestamp", scratch).read(
                    table, without_batch=batch.tag
                )
                ticks = match_by_key(
                    ticks,
                    existing_ticks,
                    ticks.columns,
                    null_safe=True,
                    how="left_anti",
                )
            table.append(ticks, batch.tag)

    return start(
        foreach_batch(bronze, append_new_ticks), lake.progress("distinct_ticks"), pace
    )


def tick_changes(versions: DataFrame, bucket_width: int) -> DataFrame:
    """Return the inserts and value-changing updates among the tick versions, with ``TICK_CHANGE_SCHEMA``.

    Arrival IDs are bucketed by ``bucket_width`` to avoid skew: even a tick that is resent indefinitely
    is compared with its previous versions across many tasks.
    """
    distinct_versions = versions.select(_TICK_VERSION_COLUMNS).distinct()
    lagged_df = with_previous_row(
        distinct_versions,
        MARKET_FEED.silver_key,
        col("arrival_id"),
        [bucket_width],
        ["price", "volume"],
    )
    changes = lagged_df.filter(
        ~col("previous").eqNullSafe(struct("price", "volume"))
    ).withColumns(
        {
            "change_type": when(col("previous").isNull(), "insert").otherwise("update"),
            "old_price": col("previous.price"),
            "old_volume": col("previous.volume"),
        }
    )
    return changes.select(TICK_CHANGE_SCHEMA.names)


def get_tick_change_table(lake: Lake) -> AppendOnlyTable:
    return AppendOnlyTable(
        lake.spark,
        f"{lake.silver_dir}/tick_changes",
        TICK_CHANGE_SCHEMA,
        "timestamp",
        by_minute=True,
    )


def start_tick_changes(
    bronze: DataFrame, lake: Lake, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that logs tick inserts and value-changing updates. ``bronze`` batches must contain whole commits."""
    table = get_tick_change_table(lake)

    def append_changes(batch: MicroBatch) -> None:
        min_id, max_id = batch.rows.agg(
            F.min("arrival_id"), F.max("arrival_id")
        ).first()
        if min_id is None:
            return
        versions = tick_versions(batch.rows).select(_TICK_VERSION_COLUMNS)
        bucket_width = (max_id - min_id) // _ARRIVAL_BUCKETS + 1
        if not table.days():
            table.append(tick_changes(versions, bucket_width), batch.tag)
            return
        with ScratchDirectory(lake.spark) as scratch:
            versions = scratch.keep(versions)
            existing_changes = AffectedMinutes(versions, "timestamp", scratch).read(
                table, without_batch=batch.tag
            )
            changes = tick_changes(
                union_by_name([existing_changes, versions]), bucket_width
            )
            table.append(
                match_by_key(
                    changes, existing_changes, ["arrival_id"], how="left_anti"
                ),
                batch.tag,
            )

    def process_batch(batch: MicroBatch) -> None:
        for sub_batch in batch.steps(pace.arrivals_per_step):
            append_changes(sub_batch)

    return start(
        foreach_batch(bronze, process_batch), lake.progress("tick_changes"), pace
    )


def get_latest_quote_table(lake: Lake) -> DatePartitionedTable:
    return lake.result(
        "quotes", build_schema(QUOTE_SCHEMA, arrival_id=LONG), "timestamp"
    )


def merge_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each ticker, with that day's high and low.

    The merge is order-independent and idempotent, so the stored quote table is the only state the job needs.
    """
    daily_quotes = quotes.groupBy(
        "ticker", col("timestamp").cast("date").alias("day")
    ).agg(
        F.max(struct("timestamp", "arrival_id", "price", "volume")).alias("newest"),
        F.max("day_high").alias("day_high"),
        F.min("day_low").alias("day_low"),
    )
    return latest_per_key(daily_quotes, ["ticker"], "day").select(
        "ticker", "newest.*", "day_high", "day_low"
    )


def start_quote_board(
    bronze: DataFrame, lake: Lake, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that merges each batch into the latest quote table."""
    table = get_latest_quote_table(lake)

    def update_quotes(batch: MicroBatch) -> None:
        ticks = tick_versions(batch.rows).filter(all_not_null("price"))
        quotes = ticks.withColumns(
            {"day_high": col("price"), "day_low": col("price")}
        ).select(table.schema.names)
        table.replace_days(
            merge_latest_quotes(quotes.unionByName(table.read())), table.days()
        )

    return start(foreach_batch(bronze, update_quotes), lake.progress("quotes"), pace)


def drop_out_of_order_ticks(ticks: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Keep only ticks whose timestamp is later than that of every earlier arrival for the same ticker.

    Equivalently, a tick is accepted if it has the lowest arrival ID of all ticks at or after its timestamp.
    That is a running minimum in descending time order, which avoids a single pass over a ticker's entire history.
    """
    first_arrivals = ticks.groupBy("timestamp", "ticker").agg(
        F.min("arrival_id").alias("arrival_id"),
        min_by("price", "arrival_id").alias("price"),
    )
    time_desc = -epoch_micros("timestamp")
    running_min_df = with_preceding_aggregates(
        scratch.keep(first_arrivals),
        ["ticker"],
        time_desc,
        _TIME_BUCKET_MICROS,
        {"rival": (MIN, "arrival_id")},
    )
    return running_min_df.filter(
        col("rival").isNull() | (col("arrival_id") < col("rival"))
    ).select(PRICED_TICK_SCHEMA.names)


def detect_price_jumps(
    accepted_ticks: DataFrame, threshold: float = PRICE_SHOCK_THRESHOLD
) -> DataFrame:
    """Return ticks whose relative price change from the ticker's previous tick is at least ``threshold`` in magnitude."""
    lagged_df = with_previous_row(
        accepted_ticks,
        ["ticker"],
        epoch_micros("timestamp"),
        _TIME_BUCKET_MICROS,
        ["price"],
    )
    changes = lagged_df.withColumns(
        {
            "previous_price": col("previous.price"),
            "price_change": relative_change("previous.price", "price"),
        }
    )
    return changes.filter(F.abs("price_change") >= threshold).select(
        PRICE_ALERT_SCHEMA.names
    )


def get_price_alert_table(lake: Lake) -> AppendOnlyTable:
    return AppendOnlyTable(
        lake.spark, f"{lake.gold_dir}/price_alerts", PRICE_ALERT_SCHEMA, "timestamp"
    )


def start_price_alerts(
    bronze: DataFrame,
    lake: Lake,
    threshold: float = PRICE_SHOCK_THRESHOLD,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a stream that alerts on price jumps between accepted ticks. ``bronze`` batches must contain whole commits.

    Each ticker's last accepted tick is carried into the next batch as state. Even and odd batches write that
    state to separate directories, so a replayed batch can still read its starting state.
    """

    def get_state_path(batch_id: int) -> str:
        return lake.progress(f"price_alerts_last_ticks/{batch_id % 2}")

    def append_alerts(batch: MicroBatch) -> None:
        is_valid = is_positive("price") & (col("timestamp") <= col("kafka_arrival_ts"))
        if batch.number:
            last_ticks = lake.spark.read.schema(PRICED_TICK_SCHEMA).parquet(
                get_state_path(batch.number - 1)
            )
        else:
            last_ticks = create_small_df(lake.spark, [], PRICED_TICK_SCHEMA)
        with ScratchDirectory(lake.spark) as scratch:
            for sub_batch in batch.steps(pace.arrivals_per_step):
                ticks = (
                    tick_versions(sub_batch.rows)
                    .filter(is_valid)
                    .select(PRICED_TICK_SCHEMA.names)
                )
                ticks = ticks.unionByName(
                    last_ticks.withColumn("arrival_id", lit(_MIN_ARRIVAL_ID))
                )
                accepted_ticks = scratch.keep(drop_out_of_order_ticks(ticks, scratch))
                get_price_alert_table(lake).append(
                    detect_price_jumps(accepted_ticks, threshold), sub_batch.tag
                )
                last_ticks = latest_per_key(accepted_ticks, ["ticker"], "timestamp")
            last_ticks.write.parquet(get_state_path(batch.number), mode="overwrite")

    return start(
        foreach_batch(bronze, append_alerts), lake.progress("price_alerts"), pace
    )


def stream_tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tick stream, dropping exact duplicates but keeping corrections."""
    lake = Lake.scratch(spark)
    run(
        start_distinct_ticks(
            read_table_stream(spark, data_dir, MARKET_FEED.bronze_name), lake
        )
    )
    return get_distinct_tick_table(lake).read()


def tick_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every tick insert and correction to an append-only table that downstream jobs can stream."""
    lake = Lake.scratch(spark)
    run(
        start_tick_changes(
            read_table_stream(spark, data_dir, MARKET_FEED.bronze_name), lake
        )
    )
    return get_tick_change_table(lake).read()


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks and return each ticker's latest price, with that day's high and low."""
    lake = Lake.scratch(spark)
    run(
        start_quote_board(
            read_table_stream(spark, data_dir, MARKET_FEED.bronze_name), lake
        )
    )
    return get_latest_quote_table(lake).read().select(QUOTE_SCHEMA.names)


def stream_price_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each price move of one percent or more from the ticker's last accepted tick."""
    lake = Lake.scratch(spark)
    run(
        start_price_alerts(
            read_table_stream(spark, data_dir, MARKET_FEED.bronze_name), lake
        )
    )
    return get_price_alert_table(lake).read()
