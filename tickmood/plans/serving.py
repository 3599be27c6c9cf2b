"""Dashboard queries. Everything is computed in Spark, so only results leave the cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    grouping_id,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from tickmood.functions.clock import from_zoned, parse_instant
from tickmood.functions.columns import collect_dense_array
from tickmood.functions.market import UNKNOWN_SECTOR, standard_ticker
from tickmood.operators.joins import join_lookup
from tickmood.operators.keyed import latest_non_null_per_key
from tickmood.operators.numbering import NumberedTable, write_with_row_numbers
from tickmood.schemas import GOLD_METRICS
from tickmood.sources.datasets import read_minutes, read_table, get_table_path

VIEW_NAME = "sentiment_impact"
FEATURED_TICKER = "ZYVQ"


def cast_minute_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the minute table to its expected types, including string columns. Unparseable values become null."""
    to_timestamp = {"string": parse_instant, "timestamp": from_zoned}.get(
        dict(raw_df.dtypes)["window_start"], col
    )
    return raw_df.select(
        to_timestamp("window_start").alias("window_start"),
        "ticker",
        *(col(name).try_cast("double").alias(name) for name in GOLD_METRICS),
    )


def export_history(raw_df: DataFrame, path: str | None = None) -> DataFrame:
    """Register the minute table as a temp view, write it to ``path`` in time order, and return it with row numbers."""
    minutes = cast_minute_columns(raw_df)
    minutes.createOrReplaceTempView(VIEW_NAME)
    return write_with_row_numbers(
        minutes, ["window_start", asc_nulls_last("ticker")], "row_no", path
    ).rows


def get_latest_snapshot(minutes: DataFrame) -> DataFrame:
    """Return the latest non-null value of each metric per ticker. A row's values may come from different minutes."""
    return latest_non_null_per_key(minutes, ["ticker"], "window_start", GOLD_METRICS)


def get_most_positive_tickers(snapshot: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` tickers in a snapshot by combined sentiment."""
    top_tickers = snapshot.orderBy(desc("combined_sentiment"), "ticker").limit(count)
    entry = struct(
        (0 - col("combined_sentiment")).alias("order"),
        "ticker",
        "avg_price",
        "combined_sentiment",
    )
    ranked = top_tickers.agg(sort_array(collect_list(entry)).alias("entries")).select(
        posexplode("entries")
    )
    return ranked.select(
        (col("pos") + 1).alias("place"),
        "col.ticker",
        "col.avg_price",
        "col.combined_sentiment",
    )


def risk_points(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("ticker", "combined_sentiment", "volatility", "rvol")


def overview(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "ticker", "avg_price", "vwap", "combined_sentiment", "rvol", "volatility"
    )


def headline(minutes: DataFrame, ticker: str) -> DataFrame:
    snapshot = get_latest_snapshot(minutes.filter(col("ticker") == ticker))
    return snapshot.select("ticker", "avg_price", "vwap", "rvol", "combined_sentiment")


def get_ticker_series(minutes: DataFrame, ticker: str) -> DataFrame:
    ticker_df = minutes.filter(col("ticker") == ticker)
    return ticker_df.select(
        "window_start", "avg_price", "vwap", "social_sentiment", "news_sentiment"
    ).orderBy("window_start")


def build_ticker_index(minutes: DataFrame) -> NumberedTable:
    """Return the distinct tickers with their 1-based position in ascending order, as ``place``."""
    indexed_df, ticker_count = write_with_row_numbers(
        minutes.select("ticker").distinct(), ["ticker"], "place"
    )
    return NumberedTable(
        indexed_df.select("ticker", col("place").cast("int")), ticker_count
    )


def sentiment_grid(minutes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return combined sentiment as one array per minute, plus the ticker index from ``build_ticker_index``.

    Missing values are 0. Each minute's values are sorted by ``place`` and the gaps are zero-filled,
    which avoids a cross join of all minutes with all tickers.
    """
    ticker_index, ticker_count = build_ticker_index(minutes)
    sentiments = collect_dense_array("place", "combined_sentiment", ticker_count).alias(
        "sentiments"
    )
    return (
        minutes.join(ticker_index, "ticker").groupBy("window_start").agg(sentiments),
        ticker_index,
    )


def pivot_sentiment(minutes: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Pivot combined sentiment into one column per requested ticker, filling missing values with 0."""
    avg_sentiment = coalesce(avg("combined_sentiment"), lit(0.0))
    pivoted = (
        minutes.groupBy("window_start")
        .pivot("ticker", list(tickers))
        .agg(avg_sentiment)
    )
    positional_names = [str(position) for position in range(len(tickers))]
    return (
        pivoted.toDF("window_start", *positional_names)
        .fillna(0.0)
        .toDF("window_start", *tickers)
    )


def with_sector(minutes: DataFrame, assets: DataFrame) -> DataFrame:
    """Add each ticker's ``sector``, taking the minimum if several assets share a standardized ticker."""
    sectors = assets.groupBy(standard_ticker("ticker").alias("ticker")).agg(
        F.min("sector").alias("sector")
    )
    return join_lookup(minutes, sectors, ["ticker"], "left").fillna(
        {"sector": UNKNOWN_SECTOR}
    )


def rollup_by_sector(minutes: DataFrame, assets: DataFrame) -> DataFrame:
    """Aggregate sentiment and relative volume by day and sector, by day, by sector and overall.

    Minutes are pre-aggregated per ticker and day, so the cube expands far fewer rows.
    """
    mean_metrics = {
        "mean_sentiment": "combined_sentiment",
        "mean_gap": "sentiment_gap",
        "mean_rvol": "rvol",
    }
    daily_totals = minutes.groupBy(
        col("window_start").cast("date").alias("event_date"), "ticker"
    ).agg(
        F.count("*").alias("minute_rows"),
        *(F.sum(metric).alias(f"sum_{metric}") for metric in mean_metrics.values()),
        *(F.count(metric).alias(f"count_{metric}") for metric in mean_metrics.values()),
    )
    cube_df = (
        with_sector(daily_totals, assets)
        .cube("event_date", "sector")
        .agg(
            lit(["day_sector", "day", "sector", "all"])[grouping_id()].alias(
                "rollup_level"
            ),
            F.sum("minute_rows").alias("minute_rows"),
            count_distinct("ticker").alias("ticker_count"),
            *(
                try_divide(F.sum(f"sum_{metric}"), F.sum(f"count_{metric}")).alias(name)
                for name, metric in mean_metrics.items()
            ),
        )
    )
    return cube_df.select(
        "rollup_level",
        "event_date",
        "sector",
        "minute_rows",
        "ticker_count",
        *mean_metrics,
    )


def dashboard_history_load(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the full minute table for the dashboard, typed, sorted by time and with row numbers."""
    return export_history(
        spark.read.parquet(get_table_path(data_dir, "gold_history")), export_dir
    )


def latest_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard snapshot: the latest non-null value of each metric per ticker."""
    return get_latest_snapshot(read_minutes(spark, data_dir))


def top_sentiment_tickers(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top tickers (five by default) by latest combined sentiment, with their latest price."""
    return get_most_positive_tickers(latest_per_ticker(spark, data_dir), count)


def risk_sentiment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest sentiment, volatility and relative volume for the risk map."""
    return risk_points(latest_per_ticker(spark, data_dir))


def asset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest price, VWAP, sentiment, relative volume and volatility for the all-assets table."""
    return overview(latest_per_ticker(spark, data_dir))


def ticker_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted list of tickers available for drill-down in the dashboard."""
    return build_ticker_index(read_minutes(spark, data_dir)).rows


def ticker_headline(
    spark: SparkSession, data_dir: str, ticker: str = FEATURED_TICKER
) -> DataFrame:
    """Return the latest price, VWAP, relative volume and sentiment for one ticker."""
    return headline(read_minutes(spark, data_dir), ticker)


def ticker_series(
    spark: SparkSession, data_dir: str, ticker: str = FEATURED_TICKER
) -> DataFrame:
    """Return the full price and sentiment history for one ticker, sorted by time."""
    return get_ticker_series(read_minutes(spark, data_dir), ticker)


def sentiment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return combined sentiment as a minute-by-ticker matrix.

    The index that maps array positions to tickers is registered as the temp view ``sentiment_pivot_tickers``.
    """
    grid, ticker_index = sentiment_grid(read_minutes(spark, data_dir))
    ticker_index.createOrReplaceTempView("sentiment_pivot_tickers")
    return grid


def sector_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment and relative volume by day and sector, with subtotals and a grand total."""
    return rollup_by_sector(
        read_minutes(spark, data_dir), read_table(spark, data_dir, "assets")
    )
