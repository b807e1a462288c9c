from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    random_text,
    read_stored_documents,
    random_words,
)
from tests.support import as_multiset
from tillhouse.llm import selection, tiles
from tillhouse.llm.near_duplicates import drop_near_duplicates, similarity_groups
from tillhouse.llm.parity_sketch import BANDS, Similarity
from tillhouse.llm.queries import near_duplicate_groups


def numbered_words(prefix: str, count: int) -> list[str]:
    return [f"{prefix}w{i}" for i in range(count)]


def make_near_duplicate_texts(
    seed: int, num_texts: int, num_words: int, max_edits: int
) -> list[str]:
    """Generate texts by mutating earlier ones, so distant variants match only transitively."""
    rng = random.Random(seed)
    variants = [random_words(seed, num_words)]
    while len(variants) < num_texts:
        mutated = list(rng.choice(variants))
        for _ in range(rng.randint(1, max_edits)):
            mutated[rng.randrange(num_words)] = f"new{rng.random()}"
        variants.append(mutated)
    return [" ".join(variant) for variant in variants]


def shuffled(texts: list[str]) -> list[tuple[int, str]]:
    return list(enumerate(random.Random(0).sample(texts, len(texts))))


def test_sample_groups_match_brute_force(spark, samples):
    result = near_duplicate_groups(spark, samples)
    assert result.columns == ["doc_id", "n_shingles", "component_id"]
    assert as_multiset(result) == as_multiset(
        brute_force.similarity_groups(read_stored_documents(samples))
    )


def test_pairs_at_threshold_match_across_band_boundaries(spark):
    texts = []
    for smaller_size in (3, 6, 48, 51, 63, 66, 192, 255, 258, 1023):
        for extra in (0, 1):
            words = numbered_words(
                f"s{smaller_size}e{extra}", smaller_size * 4 // 3 + extra + 4
            )
            texts += [" ".join(words), " ".join(words[: smaller_size + 4])]
    groups = (
        similarity_groups(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id - row.component_id for row in groups] == [0, 1, 0, 0] * 10


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(shingle_words=2, percent=90)]
)
def test_groups_spanning_many_tiles_match_brute_force(
    spark, monkeypatch, many_partitions, similarity
):
    monkeypatch.setattr(selection, "BROADCAST_VALUES", 0)
    templated = [
        f"{random_text(5, 90)} {random_text(seed, 6 + seed % 30)}"
        for seed in range(100, 160)
    ]
    docs = shuffled(
        [
            *make_near_duplicate_texts(1, 150, 80, 4),
            *make_near_duplicate_texts(2, 40, 262, 14),
            *templated,
        ]
    )
    expected = brute_force.similarity_groups(
        docs, similarity.shingle_words, similarity.percent
    )
    assert 10 < len({component for _, _, component in expected}) < 200
    assert as_multiset(
        similarity_groups(make_documents_df(spark, docs), similarity, 4000)
    ) == as_multiset(expected)


def test_tile_assignments_stay_bounded_for_large_groups_and_shared_passage(
    spark, monkeypatch
):
    original = random_words(1, 150)
    rng = random.Random(1)
    # Every variant is a near-duplicate of the original, but few are near-duplicates of each other.
    variants = [
        " ".join(
            f"v{i}" if position in edit_positions else word
            for position, word in enumerate(original)
        )
        for i in range(600)
        for edit_positions in [rng.sample(range(150), 4)]
    ]
    templated = [
        f"{random_text(2, 70)} {random_text(seed, 30)}" for seed in range(100, 700)
    ]
    docs = shuffled([" ".join(original), *variants, *templated])
    assignment_counts = []
    assign_tiles = tiles._seats

    def spy_assign_tiles(members, turns):
        assignment_counts.append(assign_tiles(members, turns).count())
        return assign_tiles(members, turns)

    monkeypatch.setattr(tiles, "_seats", spy_assign_tiles)
    groups = similarity_groups(make_documents_df(spark, docs), side_shingles=2048)
    assert as_multiset(groups) == as_multiset(brute_force.similarity_groups(docs))
    assert sum(assignment_counts) < 4 * len(docs)


def test_similar_sets_share_more_keys_than_can_be_dropped():
    similarity = Similarity(shingle_words=1)
    word_lists = [numbered_words(f"p{pair}", 4) for pair in range(20_000)]
    texts = [" ".join(words[:size]) for words in word_lists for size in (4, 3)]
    keys = similarity.cell_keys(
        pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
    )
    keys_by_doc = [set() for _ in texts]
    droppable_counts = {}
    for key, doc_id, tag in zip(*(column.tolist() for column in keys)):
        keys_by_doc[doc_id].add(key)
        droppable_counts[doc_id] = tag // BANDS
    for i in range(0, len(texts), 2):
        assert len(keys_by_doc[i] & keys_by_doc[i + 1]) > max(
            droppable_counts[i], droppable_counts[i + 1]
        )


def test_edge_case_groups_match_brute_force(spark):
    docs = edge_case_documents()
    expected = brute_force.similarity_groups(docs)
    assert as_multiset(
        similarity_groups(make_documents_df(spark, docs))
    ) == as_multiset(expected)
    assert similarity_groups(make_documents_df(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = random_text(1, 100)
    expected = [(2, text), (5, None), (6, None), (7, random_text(2, 100)), (None, text)]
    docs_df = make_documents_df(
        spark, [*expected, (2, text), (3, f"{text} more"), (4, text.replace("k", "K"))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert as_multiset(deduplicated_df.select("doc_id", "text")) == as_multiset(
        expected
    )
