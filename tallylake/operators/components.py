"""Connected components of a graph, in a number of iterations logarithmic in its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.joins import KeySource, join_lookup
from tallylake.sources.files import ScratchSpace, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node of its component.

    Root nodes have no output row. Large-star and small-star steps alternate until convergence
    (Kiveris et al., "Connected Components in MapReduce and Beyond"). Each step is a per-node
    minimum and a join, so a node's neighbours are never collected in one place and the number of
    edges never grows.
    """
    endpoints = edge_list.columns
    with ScratchSpace(edge_list.sparkSession) as scratch:
        edges = scratch.materialize(
            edge_list.select(
                F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
            )
            .filter("node != root")
            .withColumn("moved", F.lit(True))
        )
        while not edges.filter("moved").isEmpty():
            previous_edges, edges = edges, scratch.materialize(
                _small_star(_large_star(edges), edges)
            )
            scratch.release(previous_edges)
        return materialize(edges.select("node", "root"))


def _lowest_neighbours(edges: DataFrame, of: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(of)).agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    return join_lookup(edges, _lowest_neighbours(edges, of="root"), "root").selectExpr(
        "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, materialized_edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to the node's minimum neighbour."""
    return (
        join_lookup(
            edges,
            _lowest_neighbours(edges, of="node"),
            "node",
            KeySource(materialized_edges),
        )
        .selectExpr(
            "if(root = lowest, node, root) AS node",
            "lowest AS root",
            "moved OR root != lowest AS moved",
        )
        .groupBy("node", "root")
        .agg(F.bool_or("moved").alias("moved"))
    )
