"""Time-series analysis of sentiment, volume and price, computed from the minute table.

Every function expects gold rows with a non-null ticker. Lags and windows are based on event time
rather than row offsets, so a missing minute is treated as a gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    signum,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from tickmood.functions.clock import MINUTES_PER_DAY, epoch_minute, from_epoch_minute
from tickmood.functions.columns import all_not_null
from tickmood.functions.market import log_return
from tickmood.functions.statistics import clamp, correlation, has_multiple_values
from tickmood.operators.joins import join_lookup
from tickmood.operators.quantiles import exact_median
from tickmood.operators.series import MAX, MinuteBlocks, merge_spans
from tickmood.sources.datasets import read_minutes
from tickmood.sources.scratch import materialize

CHANNELS = ("social", "news")
BET_THRESHOLDS = (0.05, 0.25, 0.5)

# EWMA weights grow by a factor of 2 ** _HALF_LIVES_PER_BLOCK within a block, well below double overflow.
_HALF_LIVES_PER_BLOCK = 144
_CARRY_STATE_SCHEMA = "struct<block: long, before: double, since: long, difference: double, until: long, last: double>"


def minute_log_return(blocks: MinuteBlocks) -> Column:
    """Compute the log return from exactly one minute earlier. ``blocks`` needs a lookback of at least one minute."""
    return log_return(blocks.at("avg_price", -1), "avg_price")


def with_next_return(minutes: DataFrame) -> DataFrame:
    """Add ``next_return``, the one-minute forward log return, and drop rows where it is null."""
    blocks = MinuteBlocks(minutes, after=1)
    returns = blocks.rows.withColumn(
        "next_return", log_return("avg_price", blocks.at("avg_price", 1))
    )
    return blocks.without_margins(returns).filter(all_not_null("next_return"))


def compute_lead_lag(minutes: DataFrame, max_lag: int = 5) -> DataFrame:
    """Correlate sentiment with the return ``lag_minutes`` later, per ticker, channel and lag."""
    blocks = MinuteBlocks(minutes, before=max_lag + 1, after=max_lag)
    returns = blocks.rows.withColumn("return", minute_log_return(blocks))
    lagged = returns.withColumn(
        "around",
        array(*(blocks.at("return", lag) for lag in range(-max_lag, max_lag + 1))),
    )
    pairs = blocks.without_margins(lagged).select(
        "*", posexplode("around").alias("slot", "later")
    )
    channel_correlations = (
        struct(
            lit(channel).alias("channel"),
            correlation(f"{channel}_sentiment", "later", least_pairs=3).alias(
                "correlation"
            ),
        )
        for channel in CHANNELS
    )
    by_lag = pairs.groupBy("ticker", (col("slot") - max_lag).alias("lag_minutes")).agg(
        count("later").alias("pair_count"),
        array(*channel_correlations).alias("channels"),
    )
    flattened = by_lag.select("*", inline("channels"))
    return flattened.select(
        "ticker", "channel", "lag_minutes", "pair_count", "correlation"
    )


def compute_rolling_correlation(
    minutes: DataFrame, window_minutes: int = 30
) -> DataFrame:
    """Compute return volatility and the return-sentiment correlation over the trailing ``window_minutes``."""
    blocks = MinuteBlocks(minutes, before=window_minutes)
    rolling_window = blocks.between(1 - window_minutes, 0)
    metrics = {
        "pair_count": count("return").over(rolling_window),
        "return_volatility": stddev_samp("return").over(rolling_window),
        "correlation": correlation(
            "return", "combined_sentiment", least_pairs=5, over=rolling_window
        ),
    }
    metrics_df = blocks.rows.withColumn(
        "return", minute_log_return(blocks)
    ).withColumns(metrics)
    return blocks.without_margins(metrics_df).select("window_start", "ticker", *metrics)


def find_gap_episodes(
    minutes: DataFrame, threshold: float = 0.5, min_duration_minutes: int = 2
) -> DataFrame:
    """Find runs of consecutive minutes where the sentiment gap keeps its sign and a magnitude of at least ``threshold``."""
    gap = col("sentiment_gap")
    minute = epoch_minute("window_start")
    divergent = minutes.filter(F.abs(gap) >= threshold).withColumns(
        {"side": signum(gap), "first": minute, "last": minute}
    )
    runs = merge_spans(
        divergent,
        ["ticker", "side"],
        gap=1,
        width=MINUTES_PER_DAY,
        folds={"peak": (MAX, F.abs(gap))},
    )
    duration = col("last") - col("first") + 1
    return runs.filter(duration >= min_duration_minutes).select(
        "ticker",
        from_epoch_minute("first").alias("first_minute"),
        from_epoch_minute("last").alias("last_minute"),
        when(col("side") > 0, "social_higher")
        .otherwise("news_higher")
        .alias("direction"),
        duration.alias("minute_count"),
        (col("side") * col("peak")).alias("peak_gap"),
    )


def find_volume_spikes(
    minutes: DataFrame, factor: float = 5.0, lookback: int = 5
) -> DataFrame:
    """Find minutes where ``rvol`` is at least ``factor`` times the ticker's median, with the preceding sentiment."""
    medians = exact_median(minutes, ["ticker"], "rvol", "median_rvol").filter(
        col("median_rvol") > 0
    )
    blocks = MinuteBlocks(minutes, before=lookback)
    lookback_window = blocks.between(-lookback, -1)
    prior_metrics = {
        "prior_minutes": count("*").over(lookback_window),
        "prior_social": avg("social_sentiment").over(lookback_window),
        "prior_news": avg("news_sentiment").over(lookback_window),
    }
    joined = join_lookup(
        blocks.without_margins(blocks.rows.withColumns(prior_metrics)),
        medians,
        ["ticker"],
    )
    spikes = joined.filter(col("rvol") >= factor * col("median_rvol"))
    return spikes.select(
        "window_start", "ticker", "rvol", "median_rvol", *prior_metrics
    )


def compute_ewma(
    minutes: DataFrame, value_col: str = "combined_sentiment", half_life: int = 10
) -> DataFrame:
    """Compute the exponentially weighted moving average of ``value_col`` per ticker, with a half-life in minutes.

    The recurrence unrolls into a running sum of terms whose weights double every half-life, divided by the
    current growth factor. Each block is first smoothed independently. Earlier blocks contribute a single
    correction at the block's first row, which decays at the same rate; ``_compute_carry_state`` computes it.
    """
    block_width = _HALF_LIVES_PER_BLOCK * half_life
    minute = col("minute")
    value = col(value_col)
    blocks = MinuteBlocks(minutes, width=block_width)
    running_window = blocks.window
    decay = coalesce(
        F.pow(0.5, (minute - F.lag(minute).over(running_window)) / half_life), lit(0.0)
    )
    growth = F.pow(2.0, (minute - blocks.start) / half_life)
    local_ewma = blocks.rows.withColumn(
        "term", (1 - decay) * value * growth
    ).withColumns(
        {
            "local": F.sum("term").over(running_window) / growth,
            "low": F.min(value).over(running_window),
            "high": F.max(value).over(running_window),
        }
    )
    block_summaries = local_ewma.groupBy("ticker", "block").agg(
        min_by(value, minute).alias("first"),
        F.max(minute).alias("until"),
        max_by("local", minute).alias("last"),
    )
    joined = local_ewma.join(
        materialize(_compute_carry_state(block_summaries, half_life)),
        ["ticker", "block"],
    )
    smoothed = col("local") + _apply_decay(
        col("difference"), minute - col("since"), half_life
    )
    clamped = clamp(smoothed, least("low", "before"), greatest("high", "before"))
    return joined.select("window_start", "ticker", clamped.alias("smoothed"))


def _compute_carry_state(block_summaries: DataFrame, half_life: int) -> DataFrame:
    """Compute the EWMA state carried into each block, per ticker.

    ``before`` is the previous block's final EWMA, ``since`` is the minute of that value, and
    ``difference`` is ``before`` minus the current block's first value.
    """

    def append_state(acc: Column, block: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        correction = previous["last"] - block["first"]
        last_ewma = block["last"] + _apply_decay(
            correction, block["until"] - previous["until"], half_life
        )
        state = struct(
            block["block"],
            previous["last"],
            previous["until"],
            correction,
            block["until"],
            last_ewma,
        )
        return array_append(acc, state.cast(_CARRY_STATE_SCHEMA))

    sorted_blocks = sort_array(collect_list(struct("block", "first", "until", "last")))
    states = aggregate(
        sorted_blocks, array().cast(f"array<{_CARRY_STATE_SCHEMA}>"), append_state
    )
    return (
        block_summaries.groupBy("ticker")
        .agg(states.alias("states"))
        .select("ticker", inline("states"))
        .drop("until", "last")
    )


def _apply_decay(correction: Column, elapsed_minutes: Column, half_life: int) -> Column:
    return coalesce(correction * F.pow(0.5, elapsed_minutes / half_life), lit(0.0))


def fit_return_regression(
    minutes: DataFrame, min_samples: int = 10, max_collinearity: float = 0.999
) -> DataFrame:
    """Fit a least-squares regression of the next minute's return on social and news sentiment, per ticker.

    The fit is solved in closed form from variances and covariances, which support partial aggregation.
    """
    social = "social_sentiment"
    news = "news_sentiment"
    target = "next_return"
    var_s = var_pop(social)
    var_n = var_pop(news)
    cov_sn = covar_pop(social, news)
    cov_st = covar_pop(social, target)
    cov_nt = covar_pop(news, target)
    is_solvable = (
        has_multiple_values(social)
        & has_multiple_values(news)
        & (F.abs(cov_sn) <= max_collinearity * sqrt(var_s * var_n))
    )
    determinant = when(is_solvable, var_s * var_n - cov_sn * cov_sn)
    social_beta = try_divide(var_n * cov_st - cov_sn * cov_nt, determinant)
    news_beta = try_divide(var_s * cov_nt - cov_sn * cov_st, determinant)
    fits = (
        with_next_return(minutes)
        .groupBy("ticker")
        .agg(
            count("*").alias("example_count"),
            (avg(target) - social_beta * avg(social) - news_beta * avg(news)).alias(
                "intercept"
            ),
            social_beta.alias("social_beta"),
            news_beta.alias("news_beta"),
            when(
                has_multiple_values(target),
                try_divide(social_beta * cov_st + news_beta * cov_nt, var_pop(target)),
            ).alias("r_squared"),
        )
    )
    return fits.filter(col("example_count") >= min_samples)


def run_backtest(
    minutes: DataFrame, thresholds: Sequence[float] = BET_THRESHOLDS
) -> DataFrame:
    """Backtest one-minute positions in the direction of sentiment, per date, signal and threshold.

    A position is opened whenever the signal's absolute value is at least the threshold. It earns the next
    minute's log return, negated (short) if the signal is negative. Trading costs are ignored.
    """
    signal_cols = [f"{channel}_sentiment" for channel in (*CHANNELS, "combined")]
    returns = with_next_return(minutes).withColumn(
        "event_date", col("window_start").cast("date")
    )
    candidates = returns.unpivot(
        ["event_date", "next_return"], signal_cols, "signal", "sentiment"
    )
    candidates = candidates.withColumn("threshold", explode(lit(list(thresholds))))
    gain = signum("sentiment") * col("next_return")
    return (
        candidates.filter(F.abs("sentiment") >= col("threshold"))
        .groupBy("event_date", "signal", "threshold")
        .agg(
            count("*").alias("bet_count"),
            (count_if(gain > 0) / count("*")).alias("hit_rate"),
            avg(gain).alias("mean_gain"),
            stddev_samp(gain).alias("gain_deviation"),
        )
    )


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether social or news sentiment leads (positive lags) or follows price moves, per ticker."""
    return compute_lead_lag(read_minutes(spark, data_dir))


def rolling_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling return volatility and return-sentiment correlation per ticker and minute."""
    return compute_rolling_correlation(read_minutes(spark, data_dir))


def sentiment_gap_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of sustained divergence between a ticker's social and news sentiment."""
    return find_gap_episodes(read_minutes(spark, data_dir))


def volume_spike_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes with unusually high relative volume, along with the preceding sentiment."""
    return find_volume_spikes(read_minutes(spark, data_dir))


def smoothed_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EWMA of each ticker's combined sentiment with a ten-minute half-life."""
    return compute_ewma(read_minutes(spark, data_dir))


def sentiment_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the next minute's return on social and news sentiment, per ticker."""
    return fit_return_regression(read_minutes(spark, data_dir))


def sentiment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily backtest results for one-minute trades that follow social, news or combined sentiment."""
    return run_backtest(read_minutes(spark, data_dir))
