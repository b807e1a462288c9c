"""Embed nodes by their shared contexts using power iteration (after Lin and Cohen, 2010)."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    getbit,
    greatest,
    lit,
    sqrt,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import materialize

EMBEDDING_COLUMNS = [f"axis_{dim}" for dim in range(16)]


def compute_embeddings(
    edges: DataFrame, node_col: str, context_col: str, steps: int
) -> DataFrame:
    """Compute a unit-length `position` vector per node from a materialized table of distinct edges.

    Contexts are initialized to pseudo-random binary vectors. Node and context vectors are then
    alternately updated to the mean of their neighbours. Differences within a densely connected
    cluster decay after a few steps, while those between clusters persist. Each step costs one pass
    over the edges.
    """
    context_hash = xxhash64(context_col)
    initial_coords = {
        axis: getbit(context_hash, lit(bit))
        for bit, axis in enumerate(EMBEDDING_COLUMNS)
    }
    # Unlike `avg`, these aggregates share one count, which nearly halves the shuffle size.
    mean_exprs = [(F.sum(axis) / count("*")).alias(axis) for axis in EMBEDDING_COLUMNS]
    nodes = edges.withColumns(initial_coords).groupBy(node_col).agg(*mean_exprs)
    for _ in range(steps):
        contexts = (
            lookup_join(edges, nodes, node_col).groupBy(context_col).agg(*mean_exprs)
        )
        nodes = (
            lookup_join(edges, contexts, context_col).groupBy(node_col).agg(*mean_exprs)
        )
    nodes = materialize(nodes)
    centroid = nodes.agg(*mean_exprs).first()
    offsets = [col(axis) - (centroid[axis] or 0.0) for axis in EMBEDDING_COLUMNS]
    # Clamp the norm so that normalization does not amplify rounding noise for nodes at the centroid.
    norm = greatest(sqrt(sum(offset * offset for offset in offsets)), lit(1e-9))
    embedding = array_to_vector(array(*(offset / col("length") for offset in offsets)))
    return nodes.withColumn("length", norm).select(
        node_col, embedding.alias("position")
    )
