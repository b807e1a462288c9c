"""Frequent itemsets by breadth-first pattern growth.

MLlib's FP-growth builds one in-memory tree from all the groups that contain an item, so a very
frequent item overloads a single task. Here the projected groups remain DataFrame rows, duplicates
are merged into one weighted row, and each level is counted with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.runtime.frames import union_all
from tillhouse.runtime.scratch import IterationCheckpointer, materialize


def frequent_itemsets(members: DataFrame, min_support: int) -> DataFrame:
    """Return every sorted `itemset` found in at least `min_support` groups, with its `support`.

    `members` is a materialized table of distinct (`group`, `item`) rows. Arrays hold only frequent
    items, so their length is at most the row count / `min_support`. If the threshold is a fixed
    fraction of the groups, that bound does not grow with the data.
    """
    frequent_items = materialize(
        members.groupBy("item")
        .agg(count("*").alias("support"))
        .where(col("support") >= min_support)
    )
    levels = [frequent_items.select(array("item").alias("itemset"), "support")]
    extensions = materialize(
        frequent_pairs(members, min_support).select(
            array("item_a").alias("prefix"),
            col("item_b").alias("item"),
            col("together").alias("support"),
        )
    )
    paired_items = extensions.select(
        explode(array_append("prefix", col("item"))).alias("item")
    )
    transactions = (
        lookup_join(members, paired_items.distinct(), "item", "left_semi")
        .groupBy("group")
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    projected = _extend_prefixes(
        transactions.select(
            F.slice("items", 1, 0).alias("prefix"), "items", lit(1).alias("weight")
        )
    )
    checkpointer = IterationCheckpointer()
    while not extensions.isEmpty():
        itemset = array_append("prefix", col("item"))
        levels.append(extensions.select(itemset.alias("itemset"), "support"))
        projected = _extend_prefixes(
            checkpointer.store(_prune_infrequent_items(projected, extensions))
        )
        extensions = materialize(
            projected.select("prefix", explode("items").alias("item"), "weight")
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("support"))
            .where(col("support") >= min_support)
        )
    return union_all(levels)


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Emit a row per item but the last, appending it to the prefix and keeping its suffix."""
    all_but_last = F.slice("items", 1, size("items") - 1)
    return projected.select(
        "*", posexplode(all_but_last).alias("position", "item")
    ).select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("items", col("position") + 2, size("items")).alias("items"),
        "weight",
    )


def _prune_infrequent_items(projected: DataFrame, extensions: DataFrame) -> DataFrame:
    """Keep each prefix's frequent extensions, and merge duplicate rows by summing their weights."""
    extensions_by_prefix = extensions.groupBy("prefix").agg(
        collect_list("item").alias("allowed")
    )
    return (
        lookup_join(projected.where(size("items") > 1), extensions_by_prefix, "prefix")
        .withColumn("items", sort_array(array_intersect("allowed", "items")))
        .where(size("items") > 1)
        .groupBy("prefix", "items")
        .agg(F.sum("weight").alias("weight"))
    )
