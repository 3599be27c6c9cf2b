"""Deduplicate, rank and upsert rows by key. Rows are reduced map-side first to limit the cost of hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by, rank, when

from tickmood.functions.columns import all_of, all_not_null


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_col: str, keep_null_keys: bool = False
) -> DataFrame:
    """Return the row with the greatest ``version_col`` for each key.

    Rows with a null in any key column are dropped, or all retained if ``keep_null_keys`` is set.
    Rows with the same key and version must be exact duplicates. This allows one ``max_by`` per column,
    so columns the caller doesn't use are pruned before the shuffle.
    """
    if keep_null_keys:
        return deduplicate_single_scan(df, key, version_col)
    value_cols = [name for name in df.columns if name not in key]
    latest_df = (
        df.filter(all_not_null(*key))
        .groupBy(*key)
        .agg(*(max_by(name, version_col).alias(name) for name in value_cols))
    )
    return latest_df.select(df.columns)


def deduplicate_keep_null_keys(
    df: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Return the latest row per key, plus all rows with a null key column, which never count as duplicates."""
    return latest_per_key(df, key, version_col).unionByName(
        df.filter(~all_not_null(*key))
    )


def deduplicate_single_scan(
    df: DataFrame, key: Sequence[str], version_col: str, hot_keys: bool = True
) -> DataFrame:
    """Deduplicate like ``deduplicate_keep_null_keys``, without a second scan for the null-key rows.

    This requires a sort, but so does aggregating whole rows with string columns.
    Set ``hot_keys=False`` when no key has many versions, to skip the sort and filter before the shuffle.
    """
    has_null_key = ~all_not_null(*key)
    # Partition null-key rows by version too, so they all rank first and are distributed across tasks.
    partition_cols = [*key, when(has_null_key, col(version_col))]
    version_desc = desc(version_col)
    window = Window.partitionBy(*partition_cols).orderBy(version_desc)
    should_keep = has_null_key | (col("version_place") == 1)
    if hot_keys:
        # Spark applies a rank limit map-side. Pre-sorting keeps the computed partition key out of the buffer.
        df = df.sortWithinPartitions(*partition_cols, version_desc)
        should_keep &= col("version_rank") == 1
    ranked_df = df.withColumns(
        {
            "version_rank": rank().over(window),
            "version_place": F.row_number().over(window),
        }
    )
    return ranked_df.filter(should_keep).select(df.columns)


def upsert_rows(
    target_df: DataFrame,
    updates_df: DataFrame,
    key: Sequence[str],
    null_safe: bool = False,
    insert: bool = True,
) -> DataFrame:
    """Replace the rows of ``target_df`` that match ``updates_df`` by key, and insert the unmatched updates.

    ``updates_df`` must have one row per key. Keys containing a null only match if ``null_safe`` is set.
    With ``insert=False``, only matched rows are updated, and only in the columns of ``updates_df``.
    """
    if insert:
        return match_by_key(
            target_df, updates_df, key, null_safe, how="left_anti"
        ).unionByName(updates_df)
    joined_df = match_by_key(
        target_df, updates_df.withColumn("found", lit(True)), key, null_safe, how="left"
    )
    update_cols = [name for name in updates_df.columns if name not in key]
    assignments = {
        name: when(col("other_found"), col(f"other_{name}")).otherwise(col(name))
        for name in update_cols
    }
    return joined_df.withColumns(assignments).select(target_df.columns)


def match_by_key(
    df: DataFrame,
    other_df: DataFrame,
    key: Sequence[str],
    null_safe: bool = False,
    how: str = "left_semi",
) -> DataFrame:
    """Return the rows whose key is in ``other_df`` or, with ``how="left_anti"``, those whose key is not.

    With ``how="left"``, all rows are retained and the matching row's columns are added as ``other_<name>``.
    """
    other_df = other_df.toDF(*(f"other_{name}" for name in other_df.columns))
    key_pairs = [(col(name), col(f"other_{name}")) for name in key]
    return df.join(
        other_df,
        all_of(a.eqNullSafe(b) if null_safe else a == b for a, b in key_pairs),
        how,
    )


def latest_non_null_per_key(
    df: DataFrame, key: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return each key's maximum ``time_col`` and the latest non-null value of each of ``columns``."""
    latest_values = (
        max_by(name, when(col(name).isNotNull(), col(time_col))).alias(name)
        for name in columns
    )
    return df.groupBy(*key).agg(F.max(time_col).alias(time_col), *latest_values)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``place``.

    Spark runs this as a window group limit on both sides of the shuffle, so a group's task receives at
    most ``limit`` rows from each map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
