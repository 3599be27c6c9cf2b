"""Connected components and bipartite PageRank on edge tables."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tickmood.operators.gram import symmetrize_pairs
from tickmood.operators.joins import join_lookup, join_salted
from tickmood.sources.scratch import ScratchDirectory

RANK_TOLERANCE = 5e-4


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` and component ``size`` of each ``node`` in the undirected edges ``(a, b)``.

    A component is identified by its smallest node; self-loops are ignored. Each iteration maps every node to the
    minimum of itself and its neighbors, then contracts the graph by that mapping. Alternate iterations order the
    nodes by a new hash, giving O(log n) expected iterations even on a long path (Bögeholz, Brand and Todor,
    "In-database connected component analysis", ICDE 2020).
    """
    scratch = ScratchDirectory(edges_df.sparkSession)
    contracted_df = scratch.keep(_normalize_edges(edges_df))
    leader_mappings: list[DataFrame] = []
    while not (leader_mappings and contracted_df.isEmpty()):
        leaders_df = scratch.keep(
            _find_component_leaders(contracted_df, len(leader_mappings))
        )
        for endpoint, other_endpoint in ("ab", "ba"):
            relabeled_df = join_salted(
                contracted_df,
                leaders_df.toDF(endpoint, "leader"),
                [endpoint],
                other_endpoint,
            ).withColumn(endpoint, col("leader"))
            contracted_df = scratch.keep(
                _normalize_edges(relabeled_df)
                if endpoint == "b"
                else relabeled_df.select("a", "b").distinct()
            )
        leader_mappings.append(leaders_df)

    labels_df = leader_mappings.pop()
    for mapping_df in reversed(leader_mappings):
        composed_df = join_salted(
            mapping_df, labels_df.toDF("leader", "later"), ["leader"], "node", "left"
        )
        labels_df = composed_df.select(
            "node", coalesce("later", "leader").alias("leader")
        )
    if leader_mappings:
        labels_df = scratch.keep(labels_df)
    components_df = labels_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_salted(labels_df, components_df, ["leader"], "node").select(
        "node", "component", "size"
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    non_loop_df = edges_df.filter(col("a") != col("b"))
    return non_loop_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_component_leaders(edges_df: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        node_hash = xxhash64(lit(iteration), node_col) if iteration % 2 else lit(0)
        return struct(node_hash.alias("shuffled"), col(node_col).alias("node"))

    min_node = F.min(least(sort_key("a"), sort_key("b")))["node"]
    return (
        symmetrize_pairs(edges_df, "a", "b")
        .groupBy(col("a").alias("node"))
        .agg(min_node.alias("leader"))
    )


def bipartite_pagerank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = RANK_TOLERANCE
) -> tuple[DataFrame, DataFrame]:
    """Compute PageRank on a bipartite graph of distinct undirected edges ``(leaf, hub, weight)``; hubs may be skewed.

    Returns ``(leaf, rank)`` and ``(hub, rank)``, each with relative error within ``tolerance``. Leaf ranks are
    determined by hub ranks, so the hubs alone form a linear system. Its eigenvalues lie between 0 and
    ``damping**2``, so Chebyshev acceleration converges in ten iterations where power iteration takes thirty.
    """
    scratch = ScratchDirectory(edges_df.sparkSession)
    edges_df = scratch.keep(edges_df)
    leaves_df = edges_df.groupBy("leaf").agg(F.sum("weight").alias("leaf_weight"))
    edges_df = join_lookup(edges_df, leaves_df, ["leaf"]).withColumn(
        "to_hub", col("weight") / col("leaf_weight")
    )
    hubs_df = scratch.keep(
        edges_df.groupBy("hub").agg(
            F.sum("weight").alias("hub_weight"), F.sum("to_hub").alias("pull")
        )
    )
    # Each leaf's transition probabilities sum to one, so ``pull`` sums to the number of leaves.
    hub_count, leaf_count = hubs_df.agg(F.count("*"), F.sum("pull")).first()
    teleport_rank = (1 - damping) / max(1, hub_count + round(leaf_count or 0))
    edges_df = join_salted(edges_df, hubs_df, ["hub"], "leaf").withColumn(
        "to_leaf", col("weight") / col("hub_weight")
    )
    edges_df = scratch.keep(edges_df.select("leaf", "hub", "to_leaf", "to_hub"))

    def aggregate_contributions(
        contributions_df: DataFrame, target_col: str, output_col: str = "rank"
    ) -> DataFrame:
        return contributions_df.groupBy(target_col).agg(
            (
                teleport_rank + damping * F.sum(col("rank") * col(f"to_{target_col}"))
            ).alias(output_col)
        )

    # A hub receives ``min_rank`` even if all hub ranks are 0. Residuals below ``tolerance * min_rank``
    # keep all relative errors below ``tolerance``.
    min_rank = teleport_rank * (1 + damping * col("pull"))
    hub_ranks_df = hubs_df.select(
        "hub",
        min_rank.alias("least"),
        (min_rank / (1 - damping**2)).alias("rank"),
        lit(0.0).alias("older"),
    )
    spectral_radius = damping**2 / (2 - damping**2)
    omega = 1.0
    residual = col("next") - col("rank")
    for iteration in count():
        leaf_ranks_df = aggregate_contributions(
            join_salted(edges_df, hub_ranks_df.select("hub", "rank"), ["hub"], "leaf"),
            "leaf",
        )
        hub_ranks_df = scratch.keep(
            hub_ranks_df.join(
                aggregate_contributions(
                    edges_df.join(leaf_ranks_df, "leaf"), "hub", "next"
                ),
                "hub",
            )
        )
        if hub_ranks_df.filter(
            F.abs(residual).between(tolerance * col("least"), math.inf)
        ).isEmpty():
            return leaf_ranks_df, hub_ranks_df.select("hub", "rank")
        updated_rank = omega * (col("rank") + (1 + spectral_radius) * residual) + (
            1 - omega
        ) * col("older")
        hub_ranks_df = hub_ranks_df.select(
            "hub", "least", updated_rank.alias("rank"), col("rank").alias("older")
        )
        omega = 1 / (1 - spectral_radius**2 * omega / (4 if iteration else 2))
