"""Spark pipelines that build per-minute price and sentiment tables from market ticks, news and forum posts."""

__version__ = "0.1.0"
