"""Distributed union-find using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from gaugeline.runtime import ScratchTable

_EDGES_PER_TASK = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute connected components and return ``(id, root)`` for every non-root node.

    The root of a component is its smallest node; nodes may be of any orderable type. Duplicate
    edges, self-loops and edges with a null endpoint are ignored.

    Each iteration attaches every node to its smallest neighbour, applies path halving, and moves
    all other edges one step towards the roots. The edge count never grows, and a chain of n nodes
    converges in about log n iterations. Both sides of each join are materialized tables, so Spark
    can split the skewed partitions of high-degree nodes.
    """
    spark = input_edges.sparkSession
    edges = ScratchTable(
        spark, _canonical_edges(input_edges, *map(col, input_edges.columns)), "edges"
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, edges.rows.count() // _EDGES_PER_TASK
    )
    while True:
        parents = ScratchTable(
            spark, _find_parents(edges.rows).coalesce(n_partitions), "hooks"
        )
        if parents.rows.where("unfinished").isEmpty():
            parents.remove()
            return edges.rows.toDF("id", "root")
        next_edges = ScratchTable(
            spark,
            _contract_edges(edges.rows, parents.rows).coalesce(n_partitions),
            "edges",
        )
        parents.remove()
        edges.remove()
        edges = next_edges


def _canonical_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return df.where(src != dst).select(*endpoints).distinct()


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each node's smallest lower neighbour. Nodes with degree above 1 are ``unfinished``."""
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    nodes = adjacency.groupBy("node").agg(
        F.min("neighbour").alias("hook"), (count("*") > 1).alias("unfinished")
    )
    return nodes.where("hook < node")


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for side in ("high", "low"):
        edges = edges.join(
            parents.selectExpr(f"node AS {side}", f"hook AS {side}_hook"), side, "left"
        )
    new_src = when(col("low") == col("high_hook"), col("high")).otherwise(
        col("high_hook")
    )
    return _canonical_edges(edges, new_src, coalesce("low_hook", "low"))
