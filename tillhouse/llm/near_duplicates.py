"""Cluster near-duplicates with an exact Jaccard self-join on word shingles, using parity sketches.

1. Deduplicate documents with identical shingle sets.
2. Sketch the rest per size band and join on the sketch cells. By the pigeonhole principle, similar
   sets share one of their rarest cells, so lines and passages common to many documents generate
   no candidates.
3. Prune candidates with too many shingles that occur in no other candidate.
4. Assign documents that share a cell to a block, with related cells using the same block. Split
   each block into bounded tiles, where pairs are filtered by Hamming distance and then verified
   on the full sets.
5. For a block larger than one tile, process a few tiles first, which is enough to merge a very
   large cluster of near-duplicates. Only unmerged documents go through the remaining tiles.

No step enumerates all pairs in a cluster, and no edge that would merge two clusters is missed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, floor
from xxhash import xxh3_128_digest

from tillhouse.llm.arrays import segment_ids, make_struct_array
from tillhouse.llm.batches import select_id_and_text, map_texts
from tillhouse.llm.key_index import (
    SHORT_KEYS,
    IndexEntries,
    estimate_word_count,
    find_shared_keys,
)
from tillhouse.llm.parity_sketch import BANDS, Similarity
from tillhouse.llm.selection import filter_by_ids, exclude_by_ids
from tillhouse.llm.tiles import CELL_GROUP_KEY, SIDE_SHINGLES, Tiling, unresolved_cells
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import IterationCheckpointer, materialize, staged

_ROUND_GROWTH_FACTOR = 32


def similarity_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    side_shingles: int = SIDE_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the lowest connected id).

    A-Z is lowercased. A null or blank text has no shingles and matches nothing. Rows that share an
    id are treated as one document with the matches of all its texts. A row with a null id matches
    nothing and has a null component. Other columns are ignored, texts may be any length, and empty
    input returns no rows. `side_shingles` controls how work is split and does not affect results.
    """
    texts = select_id_and_text(docs)
    summaries = materialize(_summarize_shingle_sets(texts, similarity))
    eligible = summaries.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    canonical_docs = materialize(
        eligible.groupBy("fingerprint", "n_shingles").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    canonical_ids = canonical_docs.select(
        "fingerprint", col("doc_id").alias("component")
    )
    exact_matches = lookup_join(eligible, canonical_ids, "fingerprint").select(
        "doc_id", "component"
    )

    cells = _blocking_keys(texts, canonical_docs, similarity)
    candidate_ids = materialize(cells.select("doc_id").distinct())
    with staged(filter_by_ids(texts, candidate_ids).distinct()) as candidates:
        cells = lookup_join(
            cells,
            _filter_by_shared_shingles(candidates, similarity),
            "doc_id",
            "left_semi",
        )
        components = _merge_components(
            exact_matches, cells, Tiling.of(candidates, similarity, side_shingles)
        )
    return lookup_join(summaries, components, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Texts with no words never match another
    document, and all rows with a null id are kept.
    """
    components = similarity_groups(docs, similarity).where(col("doc_id").isNotNull())
    is_canonical = col("doc_id") == col("component_id")
    id_counts = components.groupBy("doc_id", "component_id").count()
    duplicate_ids = materialize(id_counts.where(~is_canonical | (col("count") > 1)))
    unique_docs = exclude_by_ids(docs, duplicate_ids)
    repeated_ids = duplicate_ids.where(is_canonical)
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(docs, repeated_ids).dropDuplicates(["doc_id", "text"])
    )


def _summarize_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def summarize(chunk: pa.Array) -> pa.Array:
        sets = similarity.shingle_sets(chunk)
        fingerprints = [xxh3_128_digest(sets.row(row)) for row in range(len(chunk))]
        return make_struct_array(
            n_shingles=sets.sizes, fingerprint=pa.array(fingerprints, pa.binary())
        )

    summary = map_texts("text", summarize, "n_shingles bigint, fingerprint binary")
    return texts.select("doc_id", summary.alias("set")).select("doc_id", "set.*")


def _blocking_keys(
    texts: DataFrame, canonical_docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each blocking `key` on which a `doc_id` may match another document in a `band`.

    `eldest` is the lowest document id with any of these keys, and `centrality` measures how widely
    they are shared.
    """
    expected_keys = (canonical_docs.agg(F.sum("n_shingles")).first()[0] or 0) * 3 // 4
    columns = ["key", "doc_id", "tag"]
    matches = find_shared_keys(
        filter_by_ids(texts, canonical_docs),
        similarity.cell_keys,
        columns,
        expected_keys,
        SHORT_KEYS,
    )
    sketch_window = Window.partitionBy("doc_id", "tag")
    cumulative_entries = F.sum("entries").over(
        sketch_window.orderBy(desc("count"), "key")
    )
    centrality = F.sum(col("entries") * col("count")).over(sketch_window)
    with staged(matches) as shared_keys:
        key_stats = shared_keys.groupBy("key").agg(count("*"), F.min("doc_id"))
        return materialize(
            lookup_join(shared_keys, key_stats.toDF("key", "count", "eldest"), "key")
            .withColumn("needed", cumulative_entries > floor(col("tag") / BANDS))
            .where("needed")
            .withColumns(
                {
                    "eldest": F.min("eldest").over(sketch_window),
                    "centrality": centrality,
                }
            )
            .withColumn("band", (col("tag") % BANDS).cast("int"))
            .select("key", "doc_id", "band", "eldest", "centrality")
        )


def _filter_by_shared_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep documents that share enough shingles with all others combined to possibly have a match."""

    def extract_shingles(chunk: pa.RecordBatch) -> IndexEntries:
        sets = similarity.shingle_sets(chunk["text"])
        rows = segment_ids(sets.sizes)
        return IndexEntries(
            sets.values, chunk["doc_id"].to_numpy()[rows], sets.sizes[rows]
        )

    overlap = find_shared_keys(
        texts,
        extract_shingles,
        ["doc_id", "tag"],
        estimate_word_count(texts),
        SHORT_KEYS,
    )
    return overlap.where(100 * col("entries") >= similarity.percent * col("tag"))


def _merge_components(
    components: DataFrame, cells: DataFrame, tiling: Tiling
) -> DataFrame:
    """Merge `components`, a `doc_id` to `component` mapping, until every cell is resolved."""
    cells = cells.withColumn("component", col("doc_id"))
    n_rounds = 1
    cell_checkpointer = IterationCheckpointer()
    member_checkpointer = IterationCheckpointer()
    while True:
        cells = cell_checkpointer.store(
            unresolved_cells(cell_checkpointer.store(cells))
        )
        members = member_checkpointer.store(tiling.members(cells))
        with staged(tiling.links(members, n_rounds)) as edges:
            components = find_component_roots(components.union(edges)).toDF(
                *components.columns
            )

        pending_blocks = members.where(col("crowds") > n_rounds).select(CELL_GROUP_KEY)
        if pending_blocks.isEmpty():
            return components
        cells = lookup_join(
            cells, pending_blocks.distinct(), CELL_GROUP_KEY, "left_semi"
        )
        cells = lookup_join(
            cells.drop("component", "hub", "outsider"), components, "doc_id", "left"
        )
        cells = cells.withColumn("component", coalesce("component", "doc_id"))
        n_rounds *= _ROUND_GROWTH_FACTOR
