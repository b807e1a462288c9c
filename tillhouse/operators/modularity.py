"""Communities of items that share groups, by label propagation with merges (Liu and Murata, 2010).

The input is a stored table of distinct, non-null (`group`, `item`) memberships. Groups and items
take turns joining the community that raises bipartite modularity (Barber, 2007) the most, and
communities that are tied more closely than chance then merge. In a pass the memberships travel to
their groups once and come back as counts, and nothing limits the number of communities.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import greatest_per_key
from tillhouse.runtime.scratch import IterationCheckpointer, staged

# These only divide the work between exact methods, or among tasks; results do not depend on them.
GROUPS_PER_ROW = 4_096
HUGE_GROUP = 10_000
EDGES_PER_TASK = 2_000_000


def find_communities(members: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """A `community` for each `item` that shares a group with another.

    The search ends once a pass adds less than `min_gain` to the modularity.
    """
    with _build_adjacency_lists(members) as links:
        degrees = links.groupBy("item").agg(F.sum(size("groups")).alias("degree"))
        passes, reached = IterationCheckpointer(), 0.0
        items = passes.store(degrees.withColumn("community", col("item")))
        total = items.agg(F.sum("degree")).first()[0] or 0
        any_huge = not links.where(col("huge_degree").isNotNull()).isEmpty()
        while True:
            with (
                staged(_count_community_votes(links, items, total, any_huge)) as votes,
                staged(_compute_community_volumes(votes, "count")) as volumes,
            ):
                options = lookup_join(votes, volumes, "community")
                items = passes.store(_assign_best_community(options, "item", total))
                before, reached = reached, items.agg(F.sum("excess")).first()[0] or 0.0
                if reached - before <= min_gain * total:
                    return items.select("item", "community")
                items = _merge_communities(items, votes, volumes, total, passes)


def modularity(members: DataFrame, communities: DataFrame) -> float | None:
    """Newman's modularity, where an item spreads a weight of 1 over the rest of each group."""
    count = col("count")
    weight, inside, squares = (
        lookup_join(_drop_singleton_groups(members), communities, "item")
        .groupBy("group", "group_degree", "community")
        .count()
        .groupBy("community")
        .agg(F.sum(count), F.sum(count * (count - 1) / (col("group_degree") - 1)))
        .toDF("community", "weight", "inside")
        .agg(F.sum("weight"), F.sum("inside"), F.sum(F.pow("weight", 2)))
        .first()
    )
    return inside / weight - squares / weight**2 if weight else None


def _drop_singleton_groups(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("group").agg(F.count("*").alias("group_degree"))
    return lookup_join(members, sizes.where(col("group_degree") > 1), "group")


@contextmanager
def _build_adjacency_lists(members: DataFrame) -> Iterator[DataFrame]:
    """Each `item` with arrays of its shared `groups`, in several rows if it has very many.

    Huge groups are in rows of their own, which give their size as `huge_degree`.
    """
    needed = members.groupBy("item").agg(
        F.ceil(F.count("*") / GROUPS_PER_ROW).alias("rows")
    )
    row = pmod(xxhash64("group"), col("rows")).alias("row")
    huge = when(col("group_degree") > HUGE_GROUP, col("group_degree")).alias(
        "huge_degree"
    )
    with staged(needed.where(col("rows") > 1)) as common:
        rows = lookup_join(
            _drop_singleton_groups(members), common, "item", "left"
        ).groupBy("item", row, huge)
        with staged(
            rows.agg(sort_array(collect_list("group")).alias("groups"))
        ) as links:
            yield links.drop("row")


def _compute_community_volumes(placed: DataFrame, links: str) -> DataFrame:
    return placed.groupBy("community").agg(F.sum(links).alias("volume"))


def _modularity_gain(count: Column, degree: Column, total: int) -> Column:
    return (count - col("volume") / total * degree).alias("excess")


def _assign_best_community(options: DataFrame, side: str, total: int) -> DataFrame:
    """Put each group or item in the `community` where its `count` of links most exceeds chance."""
    excess = _modularity_gain(col("count"), col("degree"), total)
    rated = options.select(side, "degree", "community", excess)
    return greatest_per_key(rated, [side], ["excess", "community"])


def _count_community_votes(
    links: DataFrame, items: DataFrame, total: int, any_huge: bool
) -> DataFrame:
    """Let the groups choose, and `count` each item's groups in every `community`.

    An ordinary group chooses inside one task. A huge one is counted by many.
    """
    placed = lookup_join(
        items, _compute_community_volumes(items, "degree"), "community"
    )
    # Packed links look smaller than they are, and must not be taken for a side to broadcast.
    offers = lookup_join(links, placed.hint("merge"), "item").select(
        "item",
        "degree",
        "community",
        "volume",
        "huge_degree",
        explode("groups").alias("group"),
    )
    tasks = max(
        links.sparkSession.sparkContext.defaultParallelism, ceil(total / EDGES_PER_TASK)
    )
    in_group = Window.partitionBy("group").orderBy("community")
    alike = in_group.rangeBetween(Window.currentRow, Window.currentRow)
    whole = in_group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    best = F.max(struct("excess", "community")).over(whole)
    chosen = (
        offers.where(col("huge_degree").isNull())
        .repartition(tasks, "group")
        .select(
            "*",
            _modularity_gain(F.count("*").over(alike), F.count("*").over(whole), total),
        )
        .select("item", "degree", best["community"].alias("community"))
    )
    if any_huge:
        huge = offers.where(col("huge_degree").isNotNull())
        options = huge.groupBy(
            "group", col("huge_degree").alias("degree"), "community", "volume"
        )
        groups = _assign_best_community(options.count(), "group", total).select(
            "group", "community"
        )
        ends = lookup_join(
            huge.select("item", "degree", "group"), groups, "group", "left"
        )
        chosen = chosen.unionByName(ends.drop("group"))
    return (
        chosen.groupBy("item", "degree", "community")
        .count()
        .sortWithinPartitions("item")
    )


def _merge_communities(
    items: DataFrame,
    votes: DataFrame,
    of_groups: DataFrame,
    total: int,
    passes: IterationCheckpointer,
) -> DataFrame:
    """Move each community into its best partner, if that is larger and does not move itself."""
    sides = items.select(
        "community", col("degree").alias("items"), lit(0).alias("groups")
    )
    sides = sides.union(of_groups.select("community", lit(0), "volume"))
    volume = struct(F.sum("items").alias("items"), F.sum("groups").alias("groups"))
    with (
        staged(sides.groupBy("community").agg(volume.alias("own"))) as volumes,
        staged(
            _select_merge_targets(
                _count_intercommunity_edges(items, votes), volumes, total
            )
        ) as moves,
    ):
        moving = moves.select(col("community").alias("partner"))
        allowed = lookup_join(moves, moving, "partner", "left_anti")
        moved = lookup_join(items, allowed, "community", "left")
        community = coalesce("partner", "community").alias("community")
        return passes.store(moved.select("item", "degree", community))


def _count_intercommunity_edges(items: DataFrame, votes: DataFrame) -> DataFrame:
    """The links in either direction between a `community` and a greater `partner`."""
    ends = lookup_join(
        votes, items.select("item", col("community").alias("home")), "item"
    )
    pair = (
        least("home", "community").alias("community"),
        greatest("home", "community").alias("partner"),
    )
    across = ends.where(col("home") != col("community"))
    return across.groupBy(*pair).agg(F.sum("count").alias("ties"))


def _select_merge_targets(ties: DataFrame, volumes: DataFrame, total: int) -> DataFrame:
    """Each `community` whose best `partner` is larger, and tied more closely than by chance."""
    pairs = lookup_join(ties, volumes, "community")
    pairs = lookup_join(pairs, volumes.toDF("partner", "other"), "partner")
    own, other = col("own"), col("other")
    by_chance = (
        own["items"] / total * other["groups"] + other["items"] / total * own["groups"]
    )

    def move(start: str, end: str, up: Column) -> Column:
        ends = col(start).alias("community"), col(end).alias("partner")
        return struct(*ends, up.alias("up"))

    ways = move("community", "partner", own <= other), move(
        "partner", "community", other < own
    )
    gains = pairs.select((col("ties") - by_chance).alias("gain"), inline(array(*ways)))
    best = greatest_per_key(
        gains.where(col("gain") > 0), ["community"], ["gain", "partner"]
    )
    return best.where("up").select("community", "partner")
