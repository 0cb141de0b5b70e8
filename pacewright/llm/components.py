"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.llm import frames


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each connected `node` with its `component`, the smallest node reachable from it.

    `input_edges` is undirected, with `source` and `target` columns of any orderable type. Self-loops and
    edges with a null endpoint are ignored. Long chains converge in a logarithmic number of steps, the
    edges of high-degree nodes are distributed across tasks, and each step is checkpointed.
    """
    endpoints = [
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("other"),
    ]
    edges = frames.checkpoint(
        input_edges.filter(F.col("source") != F.col("target"))
        .select(*endpoints)
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = frames.checkpoint(_small_star(frames.checkpoint(_large_star(edges))))
    roots = edges.select(F.col("other").alias("node"), "other").distinct()
    return edges.unionByName(roots).withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "other").union(edges.select("other", "node"))


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return frames.with_group_aggregates(
        edges, "node", [F.min("other").alias("smallest")], spread_by="other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("low"), F.max("other").alias("high"))
    )
    return (
        nodes.filter(
            (F.col("low") < F.col("node")) & (F.col("low") < F.col("high"))
        ).count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    larger_neighbours = _with_smallest_neighbour(_symmetrize_edges(edges)).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.least("node", "smallest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child_node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    endpoints = [child_node.alias("node"), F.col("smallest").alias("other")]
    return _with_smallest_neighbour(edges).select(*endpoints).distinct()
