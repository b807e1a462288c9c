"""Co-locate documents that share a sketch cell in tiles of bounded size for comparison.

A cell group's documents are hash-partitioned into `shards`. Those flagged `outsider`, which may
still be missing an edge, are also hashed into probe buckets (`crowds`). A tile pairs one shard with
one probe bucket. Each round (`turn`) assigns one bucket to every shard, so its cost is linear in
the group's size, and the group is fully compared after `crowds` rounds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.batches import Batches, map_chunks, group_sorted_batches
from tillhouse.llm.parity_sketch import BAND_LIMITS, Similarity
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import materialize

CELL_GROUP_KEY = ["band", "hub"]

# Maximum number of shingles per shard or probe bucket.
SIDE_SHINGLES = 1 << 19

# Avoid very small tiles: halving the tile size doubles document replication.
_MIN_SIDE_DOCUMENTS = 100


def unresolved_cells(cells: DataFrame) -> DataFrame:
    """Return the cells whose documents span multiple components, with their group key `hub`.

    `hub` is the `eldest` of a pseudo-random document in the cell, which is mostly the same across
    a group of near-duplicates. `outsider` flags documents outside the cell's largest component, so
    every missing edge has at least one as an endpoint.
    """
    hash_order = struct(xxhash64("doc_id"), "eldest")
    size_order = struct("size", "component")
    unresolved_keys = (
        cells.groupBy("key", "component")
        .agg(F.max(hash_order).alias("lot"), count("*").alias("size"))
        .groupBy("key")
        .agg(F.max("lot")["eldest"], F.max(size_order)["component"], count("*"))
        .toDF("key", "hub", "largest", "components")
        .where(col("components") > 1)
    )
    is_outside_largest = (col("component") != col("largest")).alias("outsider")
    return lookup_join(cells, unresolved_keys, "key").select(
        *cells.columns, "hub", is_outside_largest
    )


@dataclass(frozen=True)
class Tiling:
    """A tiled comparison plan: candidate `texts`, number of `tasks` and shard size per band."""

    texts: DataFrame
    similarity: Similarity
    tasks: int
    per_side: list[int]

    @classmethod
    def of(cls, texts: DataFrame, similarity: Similarity, side_shingles: int) -> Tiling:
        """Size tiles to fit in memory without exceeding one task's share of the documents."""
        n_tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        max_per_side = max(texts.count() // (2 * n_tasks), _MIN_SIDE_DOCUMENTS)
        return cls(
            texts,
            similarity,
            n_tasks,
            (side_shingles // BAND_LIMITS).clip(1, max_per_side).tolist(),
        )

    def members(self, cells: DataFrame) -> DataFrame:
        """Return each group's documents, with its `shards` and `crowds` counts and its `centre`."""
        members = cells.groupBy(*CELL_GROUP_KEY, "doc_id", "component").agg(
            bool_or("outsider").alias("outsider"),
            F.max("centrality").alias("centrality"),
        )
        docs_per_side = lit(self.per_side)[col("band")]
        groups = members.groupBy(CELL_GROUP_KEY).agg(
            ceil(count("*") / docs_per_side).alias("shards"),
            ceil(count_if("outsider") / docs_per_side).alias("crowds"),
            F.max(struct("centrality", "doc_id"))["doc_id"].alias("centre"),
        )
        return lookup_join(members, groups.where(col("crowds") > 0), CELL_GROUP_KEY)

    def links(self, members: DataFrame, turns: int) -> DataFrame:
        """Return the verified edges between components found in `turns` comparison rounds."""
        # Range partitioning balances large and small tiles, and lets the join split a skewed
        # document assigned to many tiles. Tiles are expensive relative to their size in bytes, so
        # the task count must not be derived from data size.
        partitioned = materialize(_seats(members, turns)).repartitionByRange(
            self.tasks, "tile"
        )
        assignments = partitioned.withColumn("task", spark_partition_id())
        with_texts = lookup_join(assignments, self.texts, "doc_id")
        tiles = with_texts.repartitionById(self.tasks, "task").sortWithinPartitions(
            "tile", "doc_id"
        )
        find_edges = partial(_link_tiles, self.similarity)
        return map_chunks(tiles, find_edges, "component bigint, least bigint")


def _seats(members: DataFrame, turns: int) -> DataFrame:
    """Assign documents to tiles, returning one row per `tile` and document.

    Among groups that need more than `turns` rounds, a document is assigned only to its largest in
    each band. The `centre` is replicated to every shard, since variants may be more similar to
    their original than to each other.
    """
    n_shards = col("shards")
    n_buckets = col("crowds")
    round_number = col("turn")
    shard, bucket = (
        pmod(xxhash64("doc_id", lit(name)), name) for name in ("shards", "crowds")
    )
    probed_shards = sequence(
        (bucket + round_number) % n_buckets, n_shards - 1, n_buckets
    )
    target_shards = (
        when(col("doc_id") == col("centre"), sequence(lit(0), n_shards - 1))
        .when(col("outsider"), array_union(array(shard), probed_shards))
        .otherwise(array(shard))
    )
    group_rank = row_number().over(
        Window.partitionBy("doc_id", "band").orderBy(n_buckets.desc(), "hub")
    )
    return (
        members.withColumn("place", group_rank)
        .where((n_buckets <= turns) | (col("place") == 1))
        .withColumn("turn", explode(sequence(lit(1), least(n_buckets, lit(turns)))))
        .withColumn("shard", explode(target_shards))
        .select(
            xxhash64(*CELL_GROUP_KEY, "shard", "turn").alias("tile"),
            "doc_id",
            "component",
        )
    )


def _link_tiles(similarity: Similarity, batches: Batches) -> Batches:
    for _, tile_batches in group_sorted_batches(
        _with_shingles(similarity, batches), "tile"
    ):
        tile = pa.concat_batches(list(tile_batches))
        old_components = tile["component"].to_numpy()
        new_components = similarity.connect(
            RaggedArray.of_lists(tile["shingles"]), old_components
        )
        changed = new_components != old_components
        yield pa.record_batch(
            {"component": old_components[changed], "least": new_components[changed]}
        )


def _with_shingles(similarity: Similarity, batches: Batches) -> Batches:
    for chunk in batches:
        shingle_sets = similarity.shingle_sets(chunk["text"])
        yield chunk.drop_columns("text").append_column(
            "shingles", shingle_sets.to_lists()
        )
