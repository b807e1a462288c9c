"""Deduplicate passages across documents using relative Lempel-Ziv parsing.

Documents are split into blocks that overlap by the window size minus one word, so every window is
fully contained in one block.

1. Blocks are keyed by their minimizers (anchors), since two blocks with a common window must share
   one. This takes about one key per 16 words and prunes most of a corpus.
2. All windows of the remaining blocks are indexed. Each window that occurs in an earlier document
   maps to a single reference block, however many documents contain it.
3. Each block is greedily factorized against its references, comparing words rather than hashes.
   Factors at least one window long are the duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    size,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    changes,
    coverage_mask,
    segment_ids,
    concat_ranges,
    mix64,
    segment_sums,
)
from tillhouse.llm.batches import (
    Batches,
    byte_lengths,
    chunk_slices,
    select_id_and_text,
    map_chunks,
)
from tillhouse.llm.key_index import (
    SHORT_KEYS,
    IndexEntries,
    estimate_word_count,
    find_shared_keys,
)
from tillhouse.llm.selection import broadcast_if_small
from tillhouse.llm.spans import SPANS_TYPE, merge_spans
from tillhouse.llm.words import Words
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import materialize, staged

MIN_WORDS = 50
BLOCK_WINDOWS = 256

_BLOCKS_SCHEMA = (
    "doc_id bigint, version bigint, start bigint, n_words bigint, text string"
)
_FACTORS_SCHEMA = "doc_id bigint, version bigint, start bigint, end bigint"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Remove every run of `min_words` words that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_words`, `n_removed`, `spans` (the removed word ranges) and `text` (the
    remaining words, joined by single spaces) for each row. Words are split on ASCII whitespace
    and compared exactly; a null text has none. Repeats within a document are kept. Rows that share
    an id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Texts may have any length, other columns are ignored, and empty input produces empty
    output. `block_windows` controls how the work is split and does not affect the result.
    """
    # The version hash distinguishes different texts that share an id.
    texts = select_id_and_text(docs).withColumn("version", xxhash64("text"))
    texts_with_id = texts.where(col("doc_id").isNotNull())
    with staged(_candidate_blocks(texts_with_id, min_words, block_windows)) as blocks:
        with_references = blocks.join(
            _find_reference_blocks(blocks, min_words), ["doc_id", "start"]
        )
        factors = with_references.mapInArrow(
            partial(_factor_blocks, min_words), _FACTORS_SCHEMA
        )
        merged_spans = merge_spans(collect_set(struct("start", "end"))).alias("spans")
        duplicates = materialize(factors.groupBy("doc_id", "version").agg(merged_spans))

    duplicates = broadcast_if_small(duplicates, 2 + 2 * size("spans"))
    with_spans = texts.join(duplicates, ["doc_id", "version"], "left").select(
        "doc_id", "text", coalesce("spans", array()).cast(SPANS_TYPE).alias("spans")
    )
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text string"
    return map_chunks(with_spans, _remove_spans, schema)


def _candidate_blocks(texts: DataFrame, width: int, block_windows: int) -> DataFrame:
    """Return the blocks that share an anchor with another; `start` is the block's word offset."""

    def extract_anchors(chunk: pa.RecordBatch) -> IndexEntries:
        words = Words(chunk["text"])
        rows, positions = words.windows(width)
        starts = (positions - words.bounds[rows]) // block_windows * block_windows
        minimizers = _minimizers(words, width)[positions]
        entries = IndexEntries(minimizers, chunk["doc_id"].to_numpy()[rows], starts)
        key, doc_id, start = entries.take(changes(*entries))
        return IndexEntries(mix64(key), doc_id, start)

    def extract_blocks(batches: Batches) -> Batches:
        for chunk in batches:
            words = Words(chunk["text"])
            starts = RaggedArray.of_lists(chunk["starts"])
            rows = segment_ids(starts.sizes)
            counts = np.clip(
                words.counts[rows] - starts.values, 0, block_windows + width - 1
            )
            text = words.joined(
                concat_ranges(words.bounds[rows] + starts.values, counts), counts
            )
            doc_keys = {name: chunk[name].take(rows) for name in ("doc_id", "version")}
            yield pa.record_batch(
                {**doc_keys, "start": starts.values, "n_words": counts, "text": text}
            )

    expected_keys = 2 * estimate_word_count(texts) // _anchor_candidate_count(width)
    candidates = find_shared_keys(
        texts.drop("version"),
        extract_anchors,
        ["doc_id", "tag"],
        expected_keys,
        SHORT_KEYS,
    )
    block_starts = materialize(
        candidates.groupBy("doc_id").agg(collect_list("tag").alias("starts"))
    )
    with_starts = texts.join(
        broadcast_if_small(block_starts, 1 + size("starts")), "doc_id"
    )
    return map_chunks(with_starts, extract_blocks, _BLOCKS_SCHEMA)


def _anchor_candidate_count(width: int) -> int:
    """Return the number of candidate n-grams for a window's anchor, always a power of two."""
    return 1 << max(2 * width // 3, 1).bit_length() - 1


def _minimizers(words: Words, width: int) -> np.ndarray:
    """Return the minimum n-gram hash in the window starting at each position."""
    n_candidates = _anchor_candidate_count(width)
    ngram_size = width - n_candidates + 1
    min_hashes = words.hashes(np.arange(len(words.flat) - ngram_size + 1), ngram_size)
    for power in range(n_candidates.bit_length() - 1):
        min_hashes = np.minimum(min_hashes[: -(1 << power)], min_hashes[1 << power :])
    return min_hashes


def _find_reference_blocks(blocks: DataFrame, width: int) -> DataFrame:
    """Return each block's `references`: earlier blocks that together cover its repeated windows."""

    def hash_windows(chunk: pa.RecordBatch) -> IndexEntries:
        words = Words(chunk["text"])
        rows, positions = words.windows(width)
        ids, starts = (chunk[name].to_numpy()[rows] for name in ("doc_id", "start"))
        return IndexEntries(words.hashes(positions, width), ids, starts)

    columns = ["doc_id", "tag", "earlier_id", "earlier_tag"]
    expected_keys = blocks.agg(F.sum("n_words")).first()[0] or 0
    sources = blocks.select("doc_id", "start", "text")
    pairs = find_shared_keys(
        sources, hash_windows, columns, expected_keys
    ).withColumnRenamed("tag", "start")
    cross_doc_pairs = pairs.where(col("earlier_id") < col("doc_id"))
    # A block has at most one reference per window, which bounds the size of the collected set.
    return (
        lookup_join(cross_doc_pairs, sources.toDF(*columns[2:], "text"), columns[2:])
        .groupBy("doc_id", "start")
        .agg(collect_set("text").alias("references"))
    )


def _factor_blocks(width: int, batches: Batches) -> Batches:
    for batch in batches:
        ref_counts = batch["references"].value_lengths().to_numpy()
        ref_bytes = segment_sums(
            byte_lengths(batch["references"].flatten()), sizes_to_bounds(ref_counts)
        )
        for row_slice in chunk_slices(ref_bytes + byte_lengths(batch["text"])):
            blocks = batch[row_slice]
            factors = list(_long_factors(blocks["text"], blocks["references"], width))
            rows, starts, ends = np.array(factors, np.int64).reshape(-1, 3).T
            offsets = blocks["start"].to_numpy()[rows]
            doc_keys = {name: blocks[name].take(rows) for name in ("doc_id", "version")}
            yield pa.record_batch(
                {**doc_keys, "start": offsets + starts, "end": offsets + ends}
            )


def _long_factors(
    texts: pa.Array, references: pa.ListArray, width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (row, start, end) for each factor matching at least `width` words of a reference."""
    words = Words(pa.concat_arrays([texts, references.flatten()]))
    codes, bounds = words.codes, words.bounds
    target_rows = np.append(
        np.arange(len(texts)), segment_ids(references.value_lengths().to_numpy())
    )
    rows, positions = words.windows(width)
    keys = words.hashes(positions, width) ^ mix64(target_rows)[rows]

    # Text windows precede reference windows. A seed is a text window whose hash also occurs in one
    # of that text's references.
    n_text_windows = np.searchsorted(rows, len(texts))
    matches = (
        pc.index_in(keys[:n_text_windows], value_set=pa.array(keys[n_text_windows:]))
        .fill_null(-1)
        .to_numpy()
    )
    seeds = np.flatnonzero(matches >= 0)
    matches = n_text_windows + matches[seeds]
    seed_positions = positions[seeds]

    i = 0
    while i < len(seeds):
        row = rows[seeds[i]]
        pos = seed_positions[i]
        ref_pos = positions[matches[i]]
        max_length = min(bounds[row + 1] - pos, bounds[rows[matches[i]] + 1] - ref_pos)
        mismatches = (
            codes[pos : pos + max_length] != codes[ref_pos : ref_pos + max_length]
        )
        length = mismatches.argmax() if mismatches.any() else max_length
        if length >= width:
            yield row, pos - bounds[row], pos - bounds[row] + length
        # A window crossing the factor's end may match another source, so resume parsing there.
        i = max(i + 1, seed_positions.searchsorted(pos + length - width + 1))


def _remove_spans(batches: Batches) -> Batches:
    for chunk in batches:
        words, spans = Words(chunk["text"]), chunk["spans"]
        offsets = np.repeat(words.bounds[:-1], spans.value_lengths().to_numpy())
        starts, ends = (
            offsets + field.to_numpy() for field in spans.flatten().flatten()
        )
        is_removed = coverage_mask(len(words.flat), starts, ends)
        n_removed = segment_sums(is_removed, words.bounds)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "spans": spans,
                "text": words.joined(
                    np.flatnonzero(~is_removed), words.counts - n_removed
                ),
            }
        )
