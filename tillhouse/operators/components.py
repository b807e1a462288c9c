"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The iteration count grows with the logarithm of the longest path, and the edge count never grows.
Neighbourhoods are aggregated with `min` rather than collected, so giant components scale well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import IterationCheckpointer


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by the component's smallest node ID.

    `nodes` has one column of distinct node IDs, and `edges` has two columns of those IDs.
    """
    labelled = nodes.toDF("node").join(find_component_roots(edges), "node", "left")
    return labelled.select("node", coalesce("neighbour", "node").alias("component"))


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return a materialized edge from each non-root `node` to its root, as `neighbour`.

    The root is the smallest node in the component.
    """
    src, dst = (col(name) for name in edges.columns)
    oriented_edges = edges.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("neighbour")
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(oriented_edges.distinct())
    while not _has_converged(edges):
        edges = checkpointer.store(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("neighbour")).toDF("neighbour", "least")
    )
    joined = lookup_join(edges, min_neighbours, "neighbour", "left")
    return joined.select(
        "node", coalesce("least", "neighbour").alias("neighbour")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("least"))
    is_min_neighbour = col("neighbour") == col("least")
    return (
        lookup_join(edges, min_neighbours, "node")
        .select(
            when(is_min_neighbour, col("node")).otherwise(col("neighbour")), "least"
        )
        .toDF("node", "neighbour")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node that points to a smaller node has no other edge."""
    endpoints = edges.select(
        posexplode(array("node", "neighbour")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("end").alias("end")
    )
    return degrees.where((col("degree") > 1) & (col("end") == 0)).isEmpty()
