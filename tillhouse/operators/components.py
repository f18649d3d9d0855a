"""Connected components for graphs with integer node IDs.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Paths shrink geometrically, the edge count
never grows, and a node's neighbours are only aggregated, never collected into a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import discard_materialized, materialize


def build_star_edges(
    df: DataFrame, node_col: str, match_cols: Sequence[str]
) -> DataFrame:
    """Connect nodes that match on all `match_cols` to their group's minimum node, avoiding all-pairs edges."""
    non_null_df = df.select(node_col, *match_cols).dropna()
    groups = non_null_df.groupBy(*match_cols).agg(
        F.min(node_col).alias("_least"), F.count("*").alias("_members")
    )
    return lookup_join(
        non_null_df, groups.filter(F.col("_members") > 1), list(match_cols)
    ).select(node_col, "_least")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`, the minimum node ID in that component.

    Nodes with no edge to another node are omitted.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        discard_materialized(previous_edges)
    roots = edges.select("low").distinct().selectExpr("low AS high", "low")
    return edges.union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_ids = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return (
        lookup_join(edges, min_ids, "low", "left")
        .select("high", F.coalesce("least", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_ids = edges.groupBy("high").agg(F.min("low").alias("least"))
    neighbour_edges = (
        lookup_join(edges, min_ids, "high").filter("low > least").select("low", "least")
    )
    return min_ids.union(neighbour_edges).toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with a single edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_leaf", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return nodes.filter("is_leaf = 1 AND degree > 1").isEmpty()
