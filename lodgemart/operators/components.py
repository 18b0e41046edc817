"""Connected components of a graph.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). It converges in a roughly logarithmic number of iterations regardless of
path length, and no iteration increases the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.operators.joins import lookup_join
from lodgemart.sources.scratch import materialize, scratch_scope


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component."""
    directed_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    with scratch_scope(edges.sparkSession) as retain:
        current_edges = materialize(directed_edges.filter("node <> root").distinct())
        while not _has_converged(current_edges):
            current_edges = materialize(
                _small_star(materialize(_large_star(current_edges)))
            )
        return retain(current_edges)


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's own smallest root, if any. This halves the path lengths."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_roots, ["root"], spread_by=["node"])
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its other roots to the node's smallest root."""
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    with_min_root = lookup_join(edges, _min_root_per_node(edges), ["node"], "inner")
    return with_min_root.select(
        new_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    degrees = endpoints.groupBy("id").agg(
        F.bool_or("has_root").alias("has_root"), F.count("*").alias("degree")
    )
    return degrees.filter("has_root AND degree > 1").isEmpty()
