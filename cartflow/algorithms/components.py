"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Both steps preserve connectivity, never increase the edge count, and move nodes closer to their component's
minimum node, so long chains collapse in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.algorithms.joins import skew_safe_join
from cartflow.session import get_shuffle_partitions
from cartflow.sources.scratch import materialize, materialize_with_metrics


def connect_group_members(
    memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Find the connected components of members linked by shared groups, directly or transitively.

    Returns ``member_col`` and ``root``, the smallest member of its component. Root members are omitted.
    """
    return connected_components(
        _with_group_min(memberships, group_col, member_col).select(
            member_col, "smallest"
        )
    ).toDF(member_col, "root")


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to ``root``, the smallest node in its component. Root nodes are omitted."""
    oriented_edges = node_pairs.select(
        F.greatest(*node_pairs.columns).alias("high"),
        F.least(*node_pairs.columns).alias("low"),
    )
    edges, metrics = materialize_with_metrics(
        _distinct_edges(oriented_edges, "high", "low"), edges=F.count("*")
    )
    if not metrics["edges"]:
        return edges.toDF("node", "root")
    # Most nodes are leaves (degree 1). They don't connect other nodes, so exclude them from the iterations.
    leaf_edges = materialize(_parent_edges(edges).filter("peers = 1").drop("peers"))
    core_edges = materialize(edges.join(leaf_edges, edges.columns, "anti"))
    while _parent_edges(core_edges).filter("peers > 1").count():
        core_edges = materialize(_small_star(_large_star(core_edges)))
    leaf_roots = skew_safe_join(
        leaf_edges, core_edges.toDF("low", "root"), ["low"]
    ).select("high", F.coalesce("root", "low"))
    return core_edges.union(leaf_roots).toDF("node", "root")


def _distinct_edges(df: DataFrame, high_col: str, low_col: str) -> DataFrame:
    return (
        df.select(F.col(high_col).alias("high"), F.col(low_col).alias("low"))
        .filter("high <> low")
        .distinct()
    )


def _with_group_min(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Add ``smallest``, the minimum value per key. The join is salted to spread hot keys across all tasks."""
    salted = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(value_col), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    min_per_salt = salted.groupBy(key_col, "_salt").agg(
        F.min(value_col).alias("smallest")
    )
    min_per_key = min_per_salt.withColumn(
        "smallest", F.min("smallest").over(Window.partitionBy(key_col))
    )
    return salted.join(min_per_key, [key_col, "_salt"]).drop("_salt")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [("high", "low"), ("low", "high")]
    return edges.select(
        F.inline(
            F.array(
                *(
                    F.struct(F.col(src).alias("node"), F.col(dst).alias("peer"))
                    for src, dst in directions
                )
            )
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_group_min(
        _symmetrize_edges(edges), "node", "peer"
    ).filter("peer > node")
    return larger_neighbours.select(
        F.col("peer").alias("high"), F.least("node", "smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    relinked_node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _distinct_edges(
        _with_group_min(edges, "high", "low").withColumn("moved", relinked_node),
        "moved",
        "smallest",
    )


def _parent_edges(edges: DataFrame) -> DataFrame:
    """Return each node's edge to its smallest lower neighbour, if any, and its degree (``peers``, 1 in a star)."""
    edges_by_node = _symmetrize_edges(edges).groupBy(F.col("node").alias("high"))
    return edges_by_node.agg(
        F.min("peer").alias("low"), F.count("*").alias("peers")
    ).filter("low < high")
