"""Price and volume metrics computed from silver ticks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    percentile_approx,
    try_divide,
)

from tickmood.functions.clock import (
    MICROS_PER_SECOND,
    MINUTES_PER_DAY,
    epoch_micros,
    window_start,
)
from tickmood.functions.columns import all_not_null
from tickmood.functions.market import is_number, vwap
from tickmood.operators.joins import join_lookup
from tickmood.operators.quantiles import exact_median
from tickmood.operators.series import SUM, MinuteBlocks, with_preceding_aggregates
from tickmood.plans.silver import SilverViews
from tickmood.sources.scratch import materialize

CANDLE_WIDTHS = (1, 5, 60, MINUTES_PER_DAY)
VOLUME_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_trailing_rvol(
    ticks: DataFrame, lookback_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Compute each minute's volume relative to the ticker's trailing mean per tick and per traded minute.

    A trailing sum is the difference of two exact running sums, so its cost is independent of the lookback.
    A sliding window frame would re-aggregate the whole lookback for every row.
    """
    minutes = (
        ticks.filter(all_not_null("volume"))
        .groupBy(col("event_window").alias("window_start"), "ticker")
        .agg(F.sum("volume").alias("minute_volume"), count("*").alias("ticks"))
    )
    blocks = MinuteBlocks(
        minutes, before=lookback_minutes - 1, width=2 * lookback_minutes
    )

    def trailing_total(aggregate: Column) -> Column:
        expired = aggregate.over(
            blocks.between(Window.unboundedPreceding, -lookback_minutes)
        )
        return (aggregate.over(blocks.window) - coalesce(expired, lit(0))).cast(
            "double"
        )

    trailing_volume = trailing_total(F.sum(col("minute_volume").cast("decimal(20,0)")))
    rvol_df = blocks.rows.withColumns(
        {
            "rvol": try_divide(
                "minute_volume", trailing_volume / trailing_total(F.sum("ticks"))
            ),
            "rvol_per_minute": try_divide(
                "minute_volume", trailing_volume / trailing_total(count("*"))
            ),
        }
    )
    return blocks.without_margins(rvol_df).drop("ticks")


def build_candles(ticks: DataFrame, widths: Sequence[int] = CANDLE_WIDTHS) -> DataFrame:
    """Build OHLCV candles for each width in minutes. Ticks are aggregated once per minute, then rolled up."""
    minute_candles = (
        _filter_priced_ticks(ticks)
        .groupBy("event_window", "ticker")
        .agg(
            min_by("price", "timestamp").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", "timestamp").alias("close_price"),
            count("*").alias("tick_count"),
            F.sum("volume").alias("volume"),
            F.sum(col("price") * col("volume")).alias("traded_value"),
            F.sum("price").alias("price_sum"),
        )
    )
    exploded = minute_candles.withColumn("width_minutes", explode(lit(list(widths))))
    candle_start = window_start("event_window", col("width_minutes")).alias(
        "window_start"
    )
    return exploded.groupBy("width_minutes", candle_start, "ticker").agg(
        min_by("open_price", "event_window").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "event_window").alias("close_price"),
        F.sum("tick_count").alias("tick_count"),
        F.sum("volume").alias("volume"),
        vwap(
            F.sum("traded_value"),
            F.sum("volume"),
            F.sum("price_sum") / F.sum("tick_count"),
        ).alias("vwap"),
    )


def compute_running_vwap(
    ticks: DataFrame, block_micros: int = MICROS_PER_SECOND
) -> DataFrame:
    """Compute the ticker's cumulative volume and VWAP from midnight up to and including each priced tick."""
    price, volume = col("price"), col("volume")
    terms = {
        "day_volume": volume,
        "day_value": price * volume,
        "day_prices": price,
        "day_ticks": lit(1),
    }
    priced = _filter_priced_ticks(ticks).select(
        "ticker",
        "timestamp",
        "price",
        "volume",
        col("timestamp").cast("date").alias("day"),
    )
    aggregations = {name: (SUM, term) for name, term in terms.items()}
    preceding_totals = with_preceding_aggregates(
        priced,
        ["ticker", "day"],
        epoch_micros("timestamp"),
        [block_micros],
        aggregations,
    )
    running_totals = preceding_totals.withColumns(
        {name: SUM.combine(col(name), term) for name, term in terms.items()}
    )
    day_vwap = vwap("day_value", "day_volume", col("day_prices") / col("day_ticks"))
    return running_totals.select(
        "ticker", "timestamp", "price", "day_volume", day_vwap.alias("day_vwap")
    )


def compute_volume_quantiles(ticks: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate tick volume quantiles per ticker, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx("volume", list(VOLUME_QUANTILES.values()), accuracy)
    return (
        ticks.filter(all_not_null("volume"))
        .groupBy("ticker")
        .agg(
            count("*").alias("tick_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(VOLUME_QUANTILES)),
        )
    )


def find_price_outliers(
    ticks: DataFrame, window_minutes: int = 15, factor: float = 3.0
) -> DataFrame:
    """Find ticks priced more than ``factor`` times above or below the median for their ticker and tumbling window.

    The median uses only positive prices, so a zero price is an outlier whenever its window has a positive one.
    """
    group_keys = ["window_start", "ticker"]
    priced = ticks.filter(is_number("price")).withColumn(
        "window_start", window_start("timestamp", window_minutes)
    )
    priced = materialize(priced.select(*group_keys, "timestamp", "price"))
    medians = exact_median(
        priced.filter(col("price") > 0), group_keys, "price", "median_price"
    )
    ratio = col("price") / col("median_price")
    outliers = join_lookup(priced, medians, group_keys).filter(
        (ratio > factor) | (ratio * factor < 1)
    )
    return outliers.select(
        "ticker", "timestamp", "price", "median_price", ratio.alias("price_ratio")
    )


def _filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.filter(all_not_null("price")).fillna({"volume": 0})


def trailing_rvol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute's relative volume against the trailing 24 hours, without look-ahead."""
    return compute_trailing_rvol(SilverViews(spark, data_dir).ticks())


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLCV candles with VWAP per ticker at one-minute, five-minute, hourly and daily intervals."""
    return build_candles(SilverViews(spark, data_dir).ticks())


def running_daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its ticker's cumulative intraday volume-weighted average price."""
    return compute_running_vwap(SilverViews(spark, data_dir).ticks())


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's median and upper tick volume quantiles, for use as unusual-volume thresholds."""
    return compute_volume_quantiles(SilverViews(spark, data_dir).ticks())


def misquoted_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks with outlier prices, which distort the mean price and volatility of their minute."""
    return find_price_outliers(SilverViews(spark, data_dir).ticks())
