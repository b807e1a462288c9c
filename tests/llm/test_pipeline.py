from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, edge_case_documents, read_stored_rows
from tests.support import as_multiset
from tillhouse.llm.tables import read_corpus_table
from tillhouse.llm.tokens import TOKEN_TYPE
from tillhouse.runtime.scratch import materialize


def test_each_stage_consumes_previous_stage_output(
    spark, larger_samples, tokenizer_file, root, monkeypatch
):
    # The first run stops after two stages, and the second resumes from there.
    with monkeypatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:2])
        corpus_pipeline.run(spark, larger_samples, root)
    pieces_df = corpus_pipeline.run(spark, larger_samples, root)
    stage_dfs = [
        spark.read.parquet(f"{root}/{name}-*") for name, _ in corpus_pipeline.STAGES
    ]
    source_df = read_corpus_table(spark, larger_samples, "documents")
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs[:4])
    filtered, deduplicated, decontaminated, redacted = (
        sorted(as_multiset(df.select("doc_id", "text"))) for df in stage_dfs[:4]
    )
    assert (
        source_df.count()
        > len(filtered)
        > len(deduplicated)
        > len(decontaminated)
        > 0.7 * source_df.count()
    )

    assert not any(brute_force.quality_measures(text)[-1] for _, text in filtered)
    groups = brute_force.similarity_groups(filtered)
    assert deduplicated == [
        doc for doc, group in zip(filtered, groups) if doc[0] == group[-1]
    ]
    benchmark_items = read_stored_rows(larger_samples, "benchmark", "item_id", "text")
    verdicts = brute_force.contamination(deduplicated, benchmark_items)
    assert decontaminated == [
        doc for doc, verdict in zip(deduplicated, verdicts) if not verdict[-1]
    ]

    changed = [
        before
        for before, after in zip(decontaminated, redacted, strict=True)
        if before != after
    ]
    assert changed and changed == [
        doc for doc in decontaminated if brute_force.find_pattern_secrets(doc[1])
    ]
    assert not any(brute_force.find_pattern_secrets(text) for _, text in redacted)
    assert stage_dfs[3].where("n_chars != length(text)").isEmpty()

    token_ids_by_doc = defaultdict(list)
    for piece in sorted(pieces_df.collect()):
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, TOKEN_TYPE).tolist()
    encoded = brute_force.token_ids(
        tokenizer_file, (text for _, text in redacted), end_id=0
    )
    assert token_ids_by_doc == dict(zip(dict(redacted), encoded))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, samples, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = make_documents_df(spark, edge_case_documents())
    result = materialize(stage(spark, docs_df, samples))
    assert not result.isEmpty()
    if stage is not corpus_pipeline.pack:
        assert result.columns == docs_df.columns and as_multiset(result) <= as_multiset(
            docs_df
        )
    assert stage(spark, make_documents_df(spark, []), samples).collect() == []
