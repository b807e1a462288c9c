from __future__ import annotations

from itertools import pairwise, product
from textwrap import fill

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    read_stored_documents,
    read_stored_rows,
    random_words,
)
from tests.support import as_multiset
from tillhouse.llm.crf import LinearChainCRF
from tillhouse.llm.quality import drop_low_quality, fit_line_model, evaluate_quality
from tillhouse.llm.queries import document_quality
from tillhouse.llm.tables import read_corpus_table
from tillhouse.runtime.frames import create_literal_df

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def model(spark, larger_samples) -> LinearChainCRF:
    """Fit the line model using only the labels of documents with even IDs."""
    labels_df = read_corpus_table(spark, larger_samples, "labels").where(
        "doc_id % 2 = 0"
    )
    return fit_line_model(
        read_corpus_table(spark, larger_samples, "documents"), labels_df
    )


def score(model: LinearChainCRF, features: np.ndarray, labels) -> float:
    transition_score = sum(model.transitions[pair] for pair in pairwise(labels))
    return np.dot(features @ model.weights, labels) + transition_score


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(0)
    for _ in range(20):
        model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
        features = rng.normal(size=(12, 3))
        bounds = np.array([0, 1, 1, 8, 12])
        expected = []
        for chain in np.split(features, bounds[1:-1]):
            label_sequences = product((0, 1), repeat=len(chain))
            expected += max(
                label_sequences, key=lambda labels: score(model, chain, labels)
            )
        assert model.decode(features, bounds).tolist() == expected


def test_fit_maximises_log_likelihood():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(30, 4, 2))
    labels = rng.integers(0, 2, size=(30, 4))

    def log_likelihood(model: LinearChainCRF) -> float:
        label_sequences = list(product((0, 1), repeat=4))
        return sum(
            score(model, chain, true_labels)
            - np.logaddexp.reduce(
                [score(model, chain, candidate) for candidate in label_sequences]
            )
            for chain, true_labels in zip(features, labels)
        )

    fitted = LinearChainCRF.fit(features, labels, ridge=0)
    for delta in 0.05 * rng.normal(size=(8, 6)):
        perturbed = LinearChainCRF(
            fitted.weights + delta[:2], fitted.transitions + delta[2:].reshape(2, 2)
        )
        assert log_likelihood(perturbed) < log_likelihood(fitted)


def test_sample_metrics_match_brute_force(spark, samples):
    rows = (
        document_quality(spark, samples)
        .select("doc_id", *METRIC_COLUMNS, "kept")
        .collect()
    )
    assert as_multiset(row[:-1] for row in rows) == as_multiset(
        (doc_id, *brute_force.quality_measures(text))
        for doc_id, text in read_stored_documents(samples)
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_edge_case_metrics_match_brute_force(spark, model):
    passage = " ".join(f"w{i}" for i in range(25))
    filler = " ".join(f"v{i}" for i in range(49))
    docs = [
        *edge_case_documents(),
        (1, "a b\nc\n \n \na b\na b \nc a\r\nb c"),
        (2, f"{passage} {filler} {passage}"),
        (3, f"{passage} {filler} <|> {passage}"),
    ]
    metrics_df = evaluate_quality(make_documents_df(spark, docs), model).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert as_multiset(metrics_df) == as_multiset(
        (doc_id, *brute_force.quality_measures(text)) for doc_id, text in docs
    )
    null_text_df = evaluate_quality(make_documents_df(spark, [(1, None)]), model)
    assert [tuple(row) for row in null_text_df.collect()] == [
        (1, 0, 0, 0, 0, 0, 0.0, [], True, False)
    ]
    assert evaluate_quality(make_documents_df(spark, []), model).collect() == []


def test_held_out_predictions_agree_with_labels(spark, larger_samples, model):
    labels = dict(read_stored_rows(larger_samples, "labels", "doc_id", "quality"))
    quality_df = evaluate_quality(
        read_corpus_table(spark, larger_samples, "documents"), model
    )
    held_out_rows = quality_df.where("doc_id % 2 = 1 AND NOT base_failed").collect()
    predictions_by_label = {0: [], 1: [], None: []}
    for row in held_out_rows:
        predictions_by_label[labels.get(row.doc_id)].append(row.kept)
    assert (
        np.mean(predictions_by_label[1]) > 0.98
        and np.mean(predictions_by_label[0]) < 0.1
    )


def test_filters_documents_by_content_line_ratio(spark, model):
    # Synthetic navigation menus and sentences.
    menus = [" | ".join(random_words(seed, 12)) for seed in range(9)]
    sentences = [
        " ".join(random_words(seed, 12)).capitalize() + "." for seed in range(10, 19)
    ]
    article = [menus[0], *sentences, menus[1]]
    index_page = [*menus, *sentences[:2]]
    docs_df = make_documents_df(
        spark, [(1, "\n".join(article)), (2, "\n".join(index_page))]
    )
    rows = evaluate_quality(docs_df, model).orderBy("doc_id").collect()
    assert rows[0].content_lines == [False, *[True] * 9, False]
    assert rows[1].content_lines == [*[False] * 9, True, True]
    assert as_multiset(drop_low_quality(docs_df, model)) == as_multiset(
        docs_df.where("doc_id = 1")
    )


def test_wrapped_and_truncated_prose_is_classified_as_content(spark, model):
    # Synthetic sentences.
    text = " ".join(
        " ".join(random_words(seed, 12)).capitalize() + "." for seed in range(9)
    )
    docs_df = make_documents_df(
        spark, enumerate([text[:-9], fill(text, 60), text.replace(".", "")])
    )
    assert [
        row.content_share for row in evaluate_quality(docs_df, model).collect()
    ] == [1, 1, 1]


def test_falls_back_to_base_rules_when_a_label_class_is_missing(spark):
    docs_df = make_documents_df(spark, edge_case_documents())
    labels_df = create_literal_df(
        spark, [(1007, 1), (1001, 0), (1008, None)], "doc_id bigint, quality int"
    )
    assert fit_line_model(docs_df, labels_df) is None
    assert fit_line_model(make_documents_df(spark, []), labels_df.limit(0)) is None
    assert all(
        row.kept != row.base_failed for row in evaluate_quality(docs_df, None).collect()
    )
