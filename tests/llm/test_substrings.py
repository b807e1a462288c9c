from __future__ import annotations

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    random_text,
    read_stored_documents,
)
from tests.support import as_multiset
from tillhouse.llm import selection
from tillhouse.llm.queries import repeated_passages
from tillhouse.llm.substrings import remove_repeated_passages


def test_samples_match_brute_force(spark, samples):
    expected = brute_force.without_repeats(read_stored_documents(samples))
    result = repeated_passages(spark, samples)
    assert result.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert as_multiset(result) == as_multiset(
        (*fields, brute_force.sha256_hex(text)) for *fields, text in expected
    )


def test_edge_cases_and_shared_passage_match_brute_force(spark):
    passage = random_text(0, 60)
    docs = [
        (seed, f"{random_text(seed, seed)}\n{passage} {random_text(-seed, 9)}")
        for seed in range(1, 300)
    ]
    docs += edge_case_documents()
    result = remove_repeated_passages(make_documents_df(spark, docs)).drop("spans")
    assert as_multiset(result) == as_multiset(brute_force.without_repeats(docs))
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_detects_repeated_window_across_factor_boundary(spark):
    words = [f"w{i}" for i in range(200)]
    word_lists = [
        words[:60],
        words[20:70],
        words[100:149],
        [word.upper() for word in words],
        words,
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, enumerate(map(" ".join, word_lists)))
    )
    assert [row.spans for row in sorted(result.collect())] == [
        [],
        [],
        [],
        [],
        [(0, 70)],
    ]


@pytest.mark.parametrize(("width", "letters"), [(1, 2000), (4, 9), (13, 2)])
def test_frequent_random_repeats_match_brute_force(spark, monkeypatch, width, letters):
    monkeypatch.setattr(selection, "BROADCAST_VALUES", 0)
    rng = random.Random(width)
    docs = [
        (
            rng.randrange(10**6),
            " ".join(str(rng.randrange(letters)) for _ in range(length)),
        )
        for length in range(90)
    ]
    expected = brute_force.without_repeats(docs, width)
    assert sum(0 < n_removed < n_words for _, n_words, n_removed, _ in expected) > 30
    result = remove_repeated_passages(
        make_documents_df(spark, docs), width, block_windows=7
    )
    assert as_multiset(result.drop("spans")) == as_multiset(expected)
