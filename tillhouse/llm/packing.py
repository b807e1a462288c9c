"""Best-fit packing of documents into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit-decreasing needs only their counts. The
histogram has at most `capacity` rows and the plan a few times as many, regardless of corpus size.
Pieces are then assigned to the planned slots by their rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.arrays import RaggedArray, split_segments, segment_ids, concat_ranges
from tillhouse.llm.batches import Batches, select_id_and_text, map_chunks
from tillhouse.llm.selection import broadcast_if_small
from tillhouse.llm.tokens import DocumentEncoder
from tillhouse.operators.sequences import OrderedRows
from tillhouse.runtime.frames import create_literal_df
from tillhouse.runtime.scratch import materialize

CAPACITY = 2048


class Slots(NamedTuple):
    """Slots for `per_sequence` equal-length pieces in each of several consecutive sequences."""

    piece_length: int
    first_rank: int
    per_sequence: int
    first_sequence: int
    sequences: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


def split_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each row, splitting only those longer than `capacity` into pieces of that length.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids`. A null or empty text yields one piece containing only the end token. Duplicate rows and
    rows with a null id are split normally, other columns are ignored, and empty input returns no
    rows.
    """

    def tokenize_and_split(batches: Batches) -> Batches:
        for chunk in batches:
            token_ids = encoder.encode(chunk["text"])
            bounds, counts = split_segments(token_ids.bounds, capacity)
            piece_indices = concat_ranges(0, counts)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(segment_ids(counts)),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": RaggedArray(token_ids.values, bounds).to_bytes(),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_chunks(select_id_and_text(docs), tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    `pieces` requires `doc_id`, `piece` and `length`; the first two break ties in length. Other
    columns, such as `ids`, do not affect the ranking and are shuffled at most once. Existing
    `sequence_id` and `offset` columns are replaced. A null or out-of-range length raises
    `ValueError`.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    row_id = monotonically_increasing_id().alias("ticket")
    sort_keys = ["length", "doc_id", "piece"]
    indexed = materialize(
        unassigned.select(row_id, *sort_keys, struct("*").alias("row"))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(indexed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    schema = ", ".join(f"{name} bigint" for name in Slots._fields)
    plan = create_literal_df(
        pieces.sparkSession, plan_slots(histogram, capacity), schema
    )
    ordered = OrderedRows.of(
        indexed.drop("row"), sort_keys[:1], [*sort_keys[1:], "ticket"]
    )
    slot = col("number") - 1 - col("first_rank")
    in_range = slot.between(0, col("sequences") * col("per_sequence") - 1)
    sequence_id = col("first_sequence") + call_function(
        "div", slot, col("per_sequence")
    )
    offset = col("first_offset") + slot % col("per_sequence") * col("length")
    assignments = materialize(
        ordered.scan(sums={"number": lit(1)})
        .rows.join(broadcast(plan), (col("length") == col("piece_length")) & in_range)
        .select("ticket", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )
    packed = indexed.join(broadcast_if_small(assignments, 3), "ticket")
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `lengths`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit-decreasing bin packing on a length histogram.

    The best-fit sequence for a piece remains the best fit until it cannot hold another, so a whole
    group of equivalent sequences is filled in one step. Each length adds at most three groups, and
    each step at least halves a group's remaining capacity, giving O(capacity * log(capacity)) steps.
    """
    plan: list[Slots] = []
    groups: list[_SequenceGroup] = []
    next_id = 0
    for length, count in sorted(histogram.items(), reverse=True):
        n_assigned = 0
        while n_assigned < count:
            n_pending = count - n_assigned
            best_fit = bisect_left(groups, (length,))
            if best_fit < len(groups):
                free_space, first_id, n_sequences = groups.pop(best_fit)
            else:
                free_space = capacity
                first_id = next_id
                n_sequences = max(n_pending // (capacity // length), 1)
                next_id += n_sequences
            per_sequence = min(free_space // length, n_pending)
            n_filled = min(n_sequences, n_pending // per_sequence)
            plan.append(
                Slots(
                    length,
                    n_assigned,
                    per_sequence,
                    first_id,
                    n_filled,
                    capacity - free_space,
                )
            )
            n_assigned += per_sequence * n_filled
            insort(
                groups,
                _SequenceGroup(free_space - per_sequence * length, first_id, n_filled),
            )
            if n_filled < n_sequences:
                insort(
                    groups,
                    _SequenceGroup(
                        free_space, first_id + n_filled, n_sequences - n_filled
                    ),
                )
    return plan
