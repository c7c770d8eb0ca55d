"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a minimum by key, which is partially aggregated before the shuffle, and a join that
adaptive query execution can split. No single task has to hold all of a node's neighbours.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import join_aggregate, checkpoint_to_parquet


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = join_aggregate(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    joined = join_aggregate(edges, _min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a lower id has no other edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    is_inner = F.expr("bool_or(points) AND count(*) > 1").alias("is_inner")
    return endpoints.groupBy("node").agg(is_inner).where("is_inner").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest reachable id, given a two-column edge list.

    Roots have no row of their own. Self-loops, duplicates and edges with a null id are ignored.
    """
    pairs = edges.toDF("a", "b").where("a != b")
    directed_edges = checkpoint_to_parquet(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoint_to_parquet(_small_star(_large_star(directed_edges)))
    return directed_edges.selectExpr("high AS node", "low AS root")


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component root of the id in ``node_col``."""
    joined = df.join(roots.toDF(node_col, "_root"), node_col, "left")
    return joined.withColumn(output_col, F.coalesce("_root", node_col)).drop("_root")


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id reachable from each node, for an in-memory edge list."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
