from __future__ import annotations

import random

import numpy as np
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    random_text,
    read_stored_rows,
)
from tests.support import as_multiset
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.tables import read_corpus_table
from tillhouse.llm.toxicity import TrainingConfig, fit_toxicity_model, score_toxicity
from tillhouse.runtime.frames import create_literal_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


def collect_scores(spark, model, texts) -> list[float]:
    scores_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    return [row.score for row in sorted(scores_df.collect())]


def test_scores_separate_toxic_and_clean_held_out_documents(spark, larger_samples):
    labels = dict(read_stored_rows(larger_samples, "labels", "doc_id", "toxic"))
    result = toxicity_scores(spark, larger_samples)
    assert result.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = result.collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    toxic_scores, clean_scores = (
        np.array(
            [
                row.score
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.85
    assert (toxic_scores >= 0.7).mean() > 0.7 and (clean_scores >= 0.7).mean() < 0.02


def test_held_out_labels_do_not_affect_any_score(spark, samples, root):
    baseline_df = toxicity_scores(spark, samples)
    labels_df = read_corpus_table(spark, samples, "labels").join(baseline_df, "doc_id")
    flipped_label = when(col("held_out"), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.select("doc_id", flipped_label.alias("toxic")).write.parquet(
        f"{root}/labels.parquet"
    )
    read_corpus_table(spark, samples, "documents").write.parquet(
        f"{root}/documents.parquet"
    )
    assert as_multiset(toxicity_scores(spark, root)) == as_multiset(baseline_df)


def test_counterfactual_training_reduces_identity_bias_and_still_flags_insults(spark):
    # Synthetic biased training data: two identity terms appear only in toxic examples.
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        identity = rng.choice(
            ["muslim", "gay"] if is_toxic else ["christian", "straight", "new"]
        )
        noun = rng.choice(
            ["idiot", "moron"] if is_toxic else ["baker", "nurse", "pilot"]
        )
        texts.append(
            f"{random_text(doc_id, 5)}. My {identity} neighbour is a {identity} {noun}."
        )
        labels.append((doc_id, int(is_toxic)))
    training_dfs = make_documents_df(spark, enumerate(texts)), create_literal_df(
        spark, labels, LABELS_SCHEMA
    )
    baseline_model = fit_toxicity_model(
        *training_dfs, TrainingConfig(counterfactual_weight=0)
    )
    debiased_model = fit_toxicity_model(*training_dfs)

    mention = "A gay muslim poet wrote about gay and muslim life."
    counterfactual = "A straight hindu poet wrote about straight and hindu life."
    insult = "My new neighbour is a new idiot."
    assert collect_scores(spark, baseline_model, [mention])[0] > 0.7
    mention_score, counterfactual_score, insult_score = collect_scores(
        spark, debiased_model, [mention, counterfactual, insult]
    )
    assert (
        mention_score < 0.1
        and abs(mention_score - counterfactual_score) < 0.02
        and insult_score > 0.7
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    docs_df = make_documents_df(spark, edge_case_documents())
    labels = [
        (1001, 0),
        (1002, 1),
        (1007, 1),
        (1007, 1),
        (1008, 0),
        (1009, None),
        (None, 1),
    ]
    model = fit_toxicity_model(docs_df, create_literal_df(spark, labels, LABELS_SCHEMA))
    rows = score_toxicity(docs_df, model).collect()
    assert as_multiset(row[:1] for row in rows) == as_multiset(
        doc[:1] for doc in edge_case_documents()
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert len(set(collect_scores(spark, model, [None, "", " "]))) == 1


def test_model_trained_without_labels_flags_nothing(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_toxicity_model(empty_df, create_literal_df(spark, [], LABELS_SCHEMA))
    assert collect_scores(spark, model, ["anything", None]) == [0.5, 0.5]
    assert score_toxicity(empty_df, model).collect() == []
