"""Exact item co-occurrence statistics that avoid shuffling the pairs of large groups.

The input is always a table of distinct, non-null (`group`, `item`) memberships, such as products
in baskets or actors in casts. It is scanned several times, so it should be materialized.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_size,
    bit_count,
    bit_or,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    getbit,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_per_group
from tillhouse.runtime.frames import create_literal_df
from tillhouse.runtime.scratch import materialize

# Tuning only: these split work between exact methods or across tasks, and do not affect results.
SMALL_GROUP = 64
MAX_SET_ASIDE = 16
MASK_BITS = 63
PAIRS_PER_TILE = 4_000_000


def frequent_pairs(members: DataFrame, min_support: int) -> DataFrame:
    """Return pairs `item_a` < `item_b` that occur `together` in at least `min_support` groups.

    Each item defers its largest groups, fewer than `min_support` of them. A frequent pair must
    share a group that at least one of its items has not deferred, so only those co-occurrences
    are enumerated. The rest are counted by intersecting the two items' deferred groups. This is
    a form of prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).
    """
    large_groups = materialize(_find_large_groups(members))
    large_group_members = lookup_join(members, large_groups, "group")
    max_deferred = min(min_support - 1, MAX_SET_ASIDE)
    deferred_groups = (
        top_per_group(
            large_group_members, ["item"], [desc("size"), "group"], max_deferred
        )
        .groupBy("item")
        .agg(sort_array(collect_list("group")).alias("aside"))
    )
    frequent_items = members.groupBy("item").count().where(col("count") >= min_support)
    frequent_members = lookup_join(
        members,
        materialize(frequent_items.join(deferred_groups, "item", "left")),
        "item",
    )
    flagged_members = frequent_members.select(
        "group",
        struct("item", "aside").alias("member"),
        array_contains("aside", col("group")).eqNullSafe(True).alias("idle"),
    )
    deferred_overlap = zeroifnull(
        array_size(array_intersect("one.aside", "other.aside"))
    )
    return (
        _count_cooccurrences(flagged_members, large_groups, deferred_overlap)
        .select("a", "b", col("times") + col("overlap"))
        .toDF("item_a", "item_b", "together")
        .where(col("together") >= min_support)
    )


def partner_counts(members: DataFrame) -> DataFrame:
    """Count the distinct `partners` that share a group with each `item`.

    Membership in the largest groups is encoded as a bitmask per item. Items with equal masks
    have the same partner count in those groups, so it is computed once per mask. Partners from
    other groups are added only if the two masks are disjoint, to avoid double counting.
    """
    large_groups = materialize(_find_large_groups(members))
    largest_groups = large_groups.orderBy(desc("size"), "group").take(MASK_BITS)
    group_bits = create_literal_df(
        members.sparkSession,
        [(row.group, 1 << bit_index) for bit_index, row in enumerate(largest_groups)],
        f"group {members.schema['group'].dataType.simpleString()}, bit bigint",
    )
    members_with_bits = members.join(broadcast(group_bits), "group", "left")
    masks = materialize(
        members_with_bits.groupBy("item").agg(zeroifnull(bit_or("bit")).alias("mask"))
    )
    masked_counts = lookup_join(
        masks, _count_items_per_mask(masks), "mask", "left"
    ).select("item", zeroifnull(col("reach") - 1).alias("partners"))
    remaining_members = lookup_join(
        members_with_bits.where(col("bit").isNull()), masks, "item"
    ).select("group", struct("item", "mask").alias("member"), lit(False).alias("idle"))
    common_bits = bit_count(col("one.mask").bitwiseAND(col("other.mask")))
    remaining_counts = (
        _count_cooccurrences(
            remaining_members,
            large_groups.join(broadcast(group_bits), "group", "left_anti"),
            common_bits,
        )
        .where(col("overlap") == 0)
        .select(explode(array("a", "b")).alias("item"), lit(1).alias("partners"))
    )
    all_counts = masked_counts.unionByName(remaining_counts)
    return all_counts.groupBy("item").agg(F.sum("partners").alias("partners"))


def _find_large_groups(members: DataFrame) -> DataFrame:
    group_sizes = members.groupBy("group").agg(count("*").alias("size"))
    return group_sizes.where(col("size") > SMALL_GROUP)


def _count_cooccurrences(
    members: DataFrame, large_groups: DataFrame, overlap: Column
) -> DataFrame:
    """Count how many `times` items `a` < `b` co-occur in a `group` where at most one is `idle`.

    `overlap` is a numeric expression over the pair's `member` structs, aliased `one` and `other`.
    It is evaluated when a pair is generated, so only four scalars are shuffled per pair.

    Items are hashed into blocks, and each pair of blocks forms a tile. A tile's task receives each
    large group's members in those blocks as two arrays, plus the pre-aggregated small-group counts.
    All co-occurrences of a pair are then co-located, so it is counted without another shuffle.
    """
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sum_squared_sizes = large_groups.agg(F.sum(F.pow("size", 2))).first()[0]
    small_group_counts = (
        lookup_join(members, large_groups, "group", "left_anti")
        # These rows fan out heavily, so the partition count must not be based on their input size.
        .repartition(num_partitions, "group")
        .groupBy("group")
        .agg(sort_array(collect_list("member")).alias("members"))
        .select("members", posexplode("members").alias("position", "other"))
        .select(explode(F.slice("members", 1, col("position"))).alias("one"), "other")
        .select("one.item", "other.item", overlap)
        .toDF("a", "b", "overlap")
        .groupBy("a", "b", "overlap")
        .agg(count("*").alias("times"))
    )
    if not sum_squared_sizes:
        return small_group_counts

    num_blocks = lit(
        ceil(sqrt(max(8 * num_partitions, sum_squared_sizes / PAIRS_PER_TILE)))
    )
    chunks = (
        lookup_join(members, large_groups, "group", "left_semi").groupBy(
            "group", pmod(xxhash64("member.item"), num_blocks).alias("block"), "idle"
        )
        # Sort so that the first item, which identifies a chunk, matches on both sides of the join.
        .agg(sort_array(collect_list("member")).alias("others"))
    )
    active_chunks = (
        chunks.where(~col("idle")).drop("idle").toDF("group", "own_block", "ones")
    )
    chunk_pairs = (
        lookup_join(active_chunks, chunks, "group")
        .where(col("idle") | (col("own_block") <= col("block")))
        .select("ones", "others", lit(1).alias("times"))
        .withColumns({"a": col("ones")[0]["item"], "b": col("others")[0]["item"]})
    )
    block_ids = [pmod(xxhash64(item_col), num_blocks) for item_col in "ab"]
    # Pre-aggregated small-group counts have null arrays and pass through unchanged.
    pair_cols = (
        coalesce(least("one.item", "other.item"), "a").alias("a"),
        coalesce(greatest("one.item", "other.item"), "b").alias("b"),
        coalesce("overlap", overlap).alias("overlap"),
    )
    is_same_chunk = col("a") == col("b")
    return (
        chunk_pairs.unionByName(small_group_counts, allowMissingColumns=True)
        .withColumn("tile", least(*block_ids) * num_blocks + greatest(*block_ids))
        .repartition(num_partitions, "tile")
        .withColumn("one", explode_outer("ones"))
        .withColumn("other", explode_outer("others"))
        .where(~is_same_chunk | (col("one.item") < col("other.item")))
        .groupBy("tile", *pair_cols)
        .agg(F.sum("times").alias("times"))
        .drop("tile")
    )


def _count_items_per_mask(masks: DataFrame) -> DataFrame:
    """Count the distinct items (`reach`) in each non-zero mask's groups, using a bitmap union."""
    nonzero_masks = masks.where(col("mask") != 0).select("mask").hint("rebalance")
    # Surrogate IDs are consecutive within a partition, keeping bitmaps dense for any item IDs.
    indexed_masks = materialize(
        nonzero_masks.withColumn("number", monotonically_increasing_id() + 1)
    )
    bit_positions = sequence(lit(0), lit(MASK_BITS - 1))
    set_bit = explode(
        F.filter(bit_positions, lambda position: getbit("mask", position) == 1)
    )
    bitmaps = (
        indexed_masks.withColumn("bit", set_bit)
        .groupBy("bit", bitmap_bucket_number("number").alias("bucket"))
        .agg(bitmap_construct_agg(bitmap_bit_position("number")).alias("bitmap"))
    )
    return (
        lookup_join(
            indexed_masks.select("mask").distinct().withColumn("bit", set_bit),
            bitmaps,
            "bit",
        )
        .groupBy("mask", "bucket")
        .agg(bitmap_count(bitmap_or_agg("bitmap")).alias("reach"))
        .groupBy("mask")
        .agg(F.sum("reach").alias("reach"))
    )
