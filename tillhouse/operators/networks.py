"""Breadth-first search and PageRank on the graph of items connected by shared groups.

The input is a materialized table of distinct, non-null (`group`, `item`) memberships. Values
propagate from items to groups and back, so each iteration is linear in the size of that table,
whereas building item-to-item edges would be quadratic in the size of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.frames import union_all
from tillhouse.runtime.scratch import IterationCheckpointer, materialize

CHECKPOINT_INTERVAL = 5
LEVELS_PER_MERGE = 32


def compute_shortest_distances(members: DataFrame, start: DataFrame) -> DataFrame:
    """Return the `distance` in hops from the items in `start` to every reachable `item`."""
    frontier = previous_frontier = start.select("item", lit(0).alias("distance"))
    levels: list[DataFrame] = []
    distance = 0
    while not frontier.isEmpty():
        levels.append(frontier)
        if len(levels) == LEVELS_PER_MERGE:
            levels = [materialize(union_all(levels))]
        distance += 1
        groups = (
            lookup_join(members, frontier, "item", "left_semi")
            .select("group")
            .distinct()
        )
        neighbours = (
            lookup_join(members, groups, "group", "left_semi").select("item").distinct()
        )
        # A neighbour that was already visited must be in the current or previous frontier.
        unvisited = neighbours.join(
            frontier.unionByName(previous_frontier), "item", "left_anti"
        )
        previous_frontier = frontier
        frontier = materialize(unvisited.withColumn("distance", lit(distance)))
    return union_all([*levels, frontier])


def page_rank(
    members: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `item`, weighting edges by the number of shared groups.

    Isolated items distribute their score evenly over all items, so scores sum to 1.
    """
    neighbour_counts = members.groupBy("group").agg((count("*") - 1).alias("others"))
    items = materialize(
        lookup_join(members, neighbour_counts, "group")
        .groupBy("item")
        .agg(F.sum("others").alias("weight"), count("*").alias("groups"))
    )
    num_items, num_isolated = items.agg(
        count("*"), count_if(col("weight") == 0)
    ).first()
    connected_items = items.where(col("weight") > 0)
    transitions = materialize(_build_transition_weights(members, connected_items))

    uniform_score = 1 / max(num_items, 1)
    # All isolated items have the same score, so track it as a single scalar.
    isolated_score = uniform_score
    scores = connected_items.select("item", lit(uniform_score).alias("score"))
    checkpointer = IterationCheckpointer()
    for iteration in range(1, iterations + 1):
        isolated_score = (
            1 - damping + damping * num_isolated * isolated_score
        ) * uniform_score
        group_totals = (
            lookup_join(transitions, scores, "item")
            .groupBy("group", "own")
            .agg(F.sum(col("score") * col("gives")).alias("pool"))
        )
        incoming_score = F.sum(col("pool") * col("takes"))
        scores = (
            lookup_join(transitions, group_totals, ["group", "own"])
            .groupBy("item")
            .agg((isolated_score + damping * incoming_score).alias("score"))
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = checkpointer.store(scores)
    isolated_items = items.where(col("weight") == 0).select(
        "item", lit(isolated_score).alias("score")
    )
    return scores.unionByName(isolated_items)


def _build_transition_weights(
    members: DataFrame, connected_items: DataFrame
) -> DataFrame:
    """Build the item-to-group (`gives`) and group-to-item (`takes`) transition weights.

    An item would receive its own contribution back from each of its groups. A synthetic group
    per item, flagged `own` and given a negative `takes` weight, cancels these self-loops.
    """
    outgoing_weight = (1 / col("weight")).alias("gives")
    group_transitions = lookup_join(members, connected_items, "item").select(
        "item", "group", lit(False).alias("own"), outgoing_weight, lit(1).alias("takes")
    )
    self_loop_corrections = connected_items.select(
        "item",
        col("item").alias("group"),
        lit(True).alias("own"),
        outgoing_weight,
        (-col("groups")).alias("takes"),
    )
    return group_transitions.unionByName(self_loop_corrections)
