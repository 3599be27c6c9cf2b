"""Batch job that publishes the dashboard tables from the data lake."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tickmood.concurrency import run_concurrently
from tickmood.functions.columns import all_not_null
from tickmood.plans.comovement import compute_correlation_matrix
from tickmood.plans.serving import (
    export_history,
    get_most_positive_tickers,
    overview,
    risk_points,
    sentiment_grid,
    get_latest_snapshot,
)
from tickmood.sources.scratch import store


def publish_dashboard(gold_df: DataFrame, output_dir: str) -> None:
    """Write one Parquet table per dashboard view to the new directory ``output_dir``.

    The views are computed from the exported history, so they stay consistent with each other even if
    the gold table is refreshed during the job.
    """
    minutes_df = export_history(gold_df, f"{output_dir}/history").filter(
        all_not_null("ticker")
    )
    latest_df = store(get_latest_snapshot(minutes_df), f"{output_dir}/latest")
    grid_df, tickers_df = sentiment_grid(minutes_df)
    views = {
        "top_tickers": get_most_positive_tickers(latest_df),
        "risk_points": risk_points(latest_df),
        "overview": overview(latest_df),
        "tickers": tickers_df,
        "sentiment_grid": grid_df,
        "correlations": compute_correlation_matrix(minutes_df),
    }
    run_concurrently(
        gold_df.sparkSession,
        [partial(store, df, f"{output_dir}/{name}") for name, df in views.items()],
    )
