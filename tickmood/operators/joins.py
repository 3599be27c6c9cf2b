"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tickmood.functions.columns import ColumnOrName

NUM_SALT_BUCKETS = 1024


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a lookup table with one row per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and otherwise splits
    skewed partitions across tasks. AQE skips the split when an aggregation before or after the join shares the
    join's partitioning. Adding the key's hash to the join keys gives the join its own partitioning.
    """
    df, lookup_df = (
        side.withColumn("key_hash", xxhash64(*join_keys)) for side in (df, lookup_df)
    )
    return df.join(lookup_df, ["key_hash", *join_keys], how).drop("key_hash")


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Like ``join_lookup``, but salt each key into up to ``NUM_SALT_BUCKETS`` buckets by hashing ``salt_by``.

    Each lookup row is replicated only to the buckets in which its key occurs, so rare keys add no
    overhead. ``df`` is read twice and should be materialized.
    """
    df = df.withColumn("key_salt", pmod(xxhash64(salt_by), lit(NUM_SALT_BUCKETS)))
    salted_lookup_df = join_lookup(
        df.select(*join_keys, "key_salt").distinct(), lookup_df, join_keys
    )
    return df.join(salted_lookup_df, [*join_keys, "key_salt"], how).drop("key_salt")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
