from __future__ import annotations

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    random_text,
    read_stored_documents,
    read_stored_rows,
    random_words,
)
from tests.support import as_multiset, executed_plan
from tillhouse.llm.decontamination import (
    ContaminationRule,
    contamination,
    drop_contaminated,
)
from tillhouse.llm.queries import benchmark_contamination
from tillhouse.runtime.frames import create_literal_df

# Synthetic benchmark data.
LONG_ITEM_WORDS = random_words(1, 30)
BENCHMARK_ITEMS = [
    (2, " ".join(LONG_ITEM_WORDS)),
    (10, " ".join(LONG_ITEM_WORDS[10:25])),
    (3, "What is Zürich's lake?"),
    (3, "What is Zürich's lake?"),
    (4, "ECHO echo"),
    (5, "... !"),
    (6, None),
    (None, "nameless item"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_literal_df(spark, items, "item_id bigint, text string")


def test_samples_match_brute_force_without_a_shuffle(spark, larger_samples):
    items = read_stored_rows(larger_samples, "benchmark", "item_id", "text")
    expected = brute_force.contamination(read_stored_documents(larger_samples), items)
    result = benchmark_contamination(spark, larger_samples)
    assert any(row[-1] for row in expected)
    assert as_multiset(result) == as_multiset(
        (
            *counts,
            len(item_ids),
            brute_force.sha256_hex(",".join(item_ids)),
            is_contaminated,
        )
        for *counts, item_ids, is_contaminated in expected
    )
    assert "Exchange" not in executed_plan(result)


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(automaton_bytes=150)]
)
def test_edge_cases_match_brute_force_with_single_or_multiple_automata(spark, rule):
    ngram = " ".join(LONG_ITEM_WORDS[:13])
    docs = [
        *edge_case_documents(),
        (1, " -- ".join(LONG_ITEM_WORDS).replace("k", "K")),
        (2, " ".join(LONG_ITEM_WORDS[:12])),
        (3, f"{ngram} {random_text(2, 247)}"),
        (4, f"{ngram} {random_text(2, 248)}"),
        (5, f"x{ngram}"),
        (6, f"{ngram} {ngram} what is zürich s lake, a nameless item"),
    ]
    rows = (
        contamination(make_documents_df(spark, docs), make_benchmark_df(spark), rule)
        .drop("spans")
        .collect()
    )
    assert as_multiset(
        (*row[:3], tuple(row.item_ids), row.contaminated) for row in rows
    ) == as_multiset(brute_force.contamination(docs, BENCHMARK_ITEMS))
    assert {row.doc_id for row in rows if row.contaminated} == {1, 3, 6, 1010, 1011}


def test_dense_random_overlaps_at_every_offset_match_brute_force(spark):
    rng = random.Random(0)

    def make_coin_flip_text(count: int) -> str:
        return " ".join(rng.choices(["heads", "tails"], k=count))

    items = [(length, make_coin_flip_text(length)) for length in range(9, 45)]
    docs = [(length, make_coin_flip_text(length)) for length in range(150)]
    expected = brute_force.contamination(docs, items)
    assert sum(0 < n_matched < n_words for _, n_words, n_matched, *_ in expected) > 80
    rows = (
        contamination(make_documents_df(spark, docs), make_benchmark_df(spark, items))
        .drop("spans")
        .collect()
    )
    assert as_multiset(
        (*row[:3], tuple(row.item_ids), row.contaminated) for row in rows
    ) == as_multiset(expected)


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 Él dijo:  WHAT is\nZürich's...lake? Echo, echo, echo!"
    [row] = contamination(
        make_documents_df(spark, [(1, text)]), make_benchmark_df(spark)
    ).collect()
    passages = [text[start:end] for start, end in row.spans]
    assert passages == ["WHAT is\nZürich's...lake", "Echo, echo, echo"]


def test_questions_and_answers_are_both_searched(spark):
    schema = "item_id string, question string, answer string"
    benchmark_df = create_literal_df(
        spark, [("q1", "who rang the bell", "the old miller")], schema
    )
    docs_df = make_documents_df(
        spark, [(1, "The old miller."), (2, "the bell, the old"), (3, None)]
    )
    clean_df = drop_contaminated(
        docs_df, benchmark_df, ContaminationRule(fields=("question", "answer"))
    )
    assert clean_df.columns == docs_df.columns
    assert as_multiset(clean_df.select("doc_id")) == as_multiset([(2,), (3,)])


def test_empty_tables(spark):
    assert (
        contamination(make_documents_df(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
    [row] = contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    ).collect()
    assert tuple(row) == (1, 2, 0, [], [], False)
