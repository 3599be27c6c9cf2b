"""Publish stored tables as permanent views in the Spark catalog."""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tickmood.operators.mutations import delete_before, upsert
from tickmood.plans.gold import gold_backfill, store_history
from tickmood.plans.maintenance import GOLD_RETENTION
from tickmood.schemas import MINUTE_KEY
from tickmood.sources.datasets import read_table
from tickmood.sources.files import HadoopPath
from tickmood.sources.lake import Lake
from tickmood.sources.scratch import new_scratch_path

GOLD_VIEW_NAME = "sentiment_impact"

_TICKER_SUMMARY_SQL = """
SELECT :stage AS stage, ticker, count(*) AS row_count, min(window_start) AS first_minute,
       max(window_start) AS last_minute, avg(avg_price) AS mean_price, avg(combined_sentiment) AS mean_sentiment
FROM IDENTIFIER(:name) GROUP BY ticker"""


def publish_gold(
    lake: Lake, namespace: str = "default", name: str = GOLD_VIEW_NAME
) -> str:
    """Register the gold table in the session catalog and return its qualified name.

    The table is exposed as a permanent view over its directory. Spark lists the directory on every query, so
    all sessions see later changes without a refresh, and dropping the view deletes no data.
    """
    gold = lake.gold()
    gold.create()
    table_dir = HadoopPath(lake.spark, gold.path)
    # The Parquet summary file lets readers infer the schema even when the table is empty.
    if not (table_dir / "_common_metadata").exists():
        metadata_buffer = pa.BufferOutputStream()
        pq.write_table(to_arrow_schema(gold.schema).empty_table(), metadata_buffer)
        (table_dir / "_common_metadata").write_bytes(
            metadata_buffer.getvalue().to_pybytes()
        )
    qualified_name = f"{_quote_identifier(namespace)}.{_quote_identifier(name)}"
    columns = ", ".join(gold.schema.names)
    lake.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)}")
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {qualified_name} AS SELECT {columns} FROM parquet.{_quote_identifier(table_dir.url())}"
    )
    return qualified_name


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def gold_sql_publish(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish gold once and summarize it from a new session after each stage: publish, upsert and retention."""
    lake = Lake.scratch(spark)
    summary_path = new_scratch_path(spark, "stages")
    gold = store_history(lake, read_table(spark, data_dir, "gold_history"))
    view_name = publish_gold(lake, namespace or f"tickmood_{uuid4().hex}")

    def write_summary(stage: str) -> None:
        spark.newSession().sql(
            _TICKER_SUMMARY_SQL, {"stage": stage, "name": view_name}
        ).write.parquet(summary_path, mode="append")

    write_summary("published")
    upsert(gold, gold_backfill(spark, data_dir), MINUTE_KEY)
    write_summary("refreshed")
    if latest := gold.latest_time():
        delete_before(gold, latest - GOLD_RETENTION)
    write_summary("trimmed")
    return spark.read.parquet(summary_path)
