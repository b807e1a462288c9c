from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    read_stored_documents,
)
from tests.support import as_multiset
from tillhouse.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_slots,
)
from tillhouse.llm.queries import packed_pieces, packing_layout
from tillhouse.llm.tokens import TOKEN_TYPE, DocumentEncoder
from tillhouse.runtime.frames import create_literal_df


def validated_sequence_lengths(pieces) -> list[int]:
    """Assert that no sequence has gaps or overlaps, and return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    return sorted(sequence_lengths.values())


def assert_packed(layout_df, docs, tokenizer_file) -> None:
    encoded = brute_force.token_ids(
        tokenizer_file, (text for _, text in docs), end_id=0
    )
    expected = [
        (doc_id, start // 2048, start, len(piece), brute_force.checksum(piece))
        for (doc_id, _), ids in zip(docs, encoded)
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    ]
    pieces = layout_df.collect()
    assert layout_df.columns[:5] == ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert as_multiset(piece[:5] for piece in pieces) == as_multiset(expected)
    lengths = [piece.length for piece in pieces]
    assert validated_sequence_lengths(pieces) == sorted(
        brute_force.best_fit_decreasing(lengths, 2048)
    )


@given(st.lists(st.integers(1, 24), max_size=120))
def test_plan_matches_best_fit_decreasing(lengths):
    sequence_lengths = defaultdict(int)
    placed_counts = Counter()
    for slots in plan_slots(Counter(lengths), 24):
        assert slots.first_rank == placed_counts[slots.piece_length]
        placed_counts[slots.piece_length] += slots.sequences * slots.per_sequence
        for sequence_id in range(
            slots.first_sequence, slots.first_sequence + slots.sequences
        ):
            assert sequence_lengths[sequence_id] == slots.first_offset
            sequence_lengths[sequence_id] += slots.per_sequence * slots.piece_length
    assert placed_counts == Counter(lengths)
    assert sorted(sequence_lengths.values()) == sorted(
        brute_force.best_fit_decreasing(lengths, 24)
    )


def test_plan_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**11 // length for length in range(1, 2049)}
    assert len(plan_slots(histogram, 2048)) < 5 * 2048


def test_sample_packing_matches_brute_force(spark, samples, tokenizer_file):
    assert_packed(
        packed_pieces(spark, samples), read_stored_documents(samples), tokenizer_file
    )


def test_packs_edge_cases_and_skewed_lengths(spark, tokenizer_file, many_partitions):
    boundary_docs = [
        (1, "a " * 2046),
        (2, "a " * 2047),
        (3, "a " * 2048),
        (4, "a " * 4095),
    ]
    docs = [
        *edge_case_documents(),
        *boundary_docs,
        *((doc_id, "b " * 99) for doc_id in range(10, 300)),
    ]
    assert_packed(packing_layout(make_documents_df(spark, docs)), docs, tokenizer_file)
    assert packing_layout(make_documents_df(spark, [])).count() == 0


def test_sequences_concatenate_token_ids_in_piece_order(spark, tokenizer_file):
    texts = ["one two three four", "five", "six seven", None]
    encoder = DocumentEncoder.from_file(spark, tokenizer_file, end_id=7)
    packed_df = pack_pieces(
        split_into_pieces(make_documents_df(spark, enumerate(texts)), encoder, 8), 8
    )
    ids = brute_force.token_ids(tokenizer_file, texts, end_id=7)
    sequences = assemble_sequences(packed_df).orderBy("sequence_id").collect()
    assert [(row.doc_ids, row.lengths) for row in sequences] == [
        ([0, 2], [5, 3]),
        ([1, 3], [2, 1]),
    ]
    actual_ids = [np.frombuffer(row.ids, TOKEN_TYPE).tolist() for row in sequences]
    assert actual_ids == [ids[0] + ids[2], ids[1] + ids[3]]


def test_rejects_oversized_and_null_length_pieces(spark):
    rows = [(1, 0, 9), (2, 0, None), (3, 0, 8)]
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_literal_df(spark, rows, "doc_id bigint, piece int, length bigint"), 8
        )
