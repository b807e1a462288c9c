from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df
from tillhouse.llm import key_index
from tillhouse.llm.key_index import (
    FULL_KEYS,
    SHORT_KEYS,
    IndexEntries,
    KeyMatches,
    find_bucket_matches,
)
from tillhouse.llm.words import Words


def test_repeated_bucket_overflow_reports_each_matching_entry_once():
    rng = np.random.default_rng(0)
    # Key 0 is a hot key, accounting for about half of all entries.
    keys = (rng.integers(0, 2, 4000) * rng.integers(1, 1500, 4000)).astype(np.uint64)
    entries = IndexEntries(keys, rng.permutation(4000), np.arange(4000))
    entry_batches = [entries.take(indices) for indices in np.split(np.arange(4000), 40)]
    match_batches = list(find_bucket_matches(entry_batches, limit=250))
    matches = KeyMatches(*map(np.concatenate, zip(*match_batches)))

    assert (
        len(match_batches) > 10
        and max((keys[batch.tag] == 0).sum() for batch in match_batches) <= 300
    )
    shared_keys = [key for key, count in Counter(keys).items() if count > 1]
    assert sorted(matches.tag) == list(np.flatnonzero(np.isin(keys, shared_keys)))
    min_doc_ids = {entries.doc_id[keys == key].min() for key in shared_keys}
    assert set(matches.doc_id[matches.earlier_id >= matches.doc_id]) == min_doc_ids
    assert (keys[matches.tag] == keys[matches.earlier_tag]).all()
    assert (
        len(set(zip(matches.key, keys[matches.tag])))
        == len(set(matches.key))
        == len(shared_keys)
    )


@pytest.mark.parametrize(("fan_out", "key_type"), [(3, SHORT_KEYS), (5, FULL_KEYS)])
def test_shared_keys_are_matched_across_shuffles_and_grouped_by_document_set(
    spark, monkeypatch, fan_out, key_type
):
    monkeypatch.setattr(key_index, "FAN_OUT", fan_out)
    rng = random.Random(0)
    vocabularies = [
        {
            "hot",
            f"twin{n // 2}",
            f"twins{n // 2}",
            *(str(rng.randrange(900)) for _ in range(4)),
        }
        for n in range(400)
    ]

    def build_index_entries(chunk):
        words = Words(chunk["text"])
        row_indices, positions = words.windows(1)
        return IndexEntries(
            words.hashes(positions, 1),
            chunk["doc_id"].to_numpy()[row_indices],
            0 * row_indices,
        )

    docs_df = make_documents_df(spark, enumerate(map(" ".join, vocabularies))).select(
        "doc_id", "text"
    )
    expected_keys = 20 * key_index.BUCKET_KEYS
    result = key_index.find_shared_keys(
        docs_df, build_index_entries, ["key", "doc_id"], expected_keys, key_type
    )
    doc_ids_by_key = defaultdict(tuple)
    doc_ids_by_word = defaultdict(tuple)
    for key, doc_id, entry_count in sorted(result.collect()):
        doc_ids_by_key[key, entry_count] += (doc_id,)
    for doc_id, vocabulary in enumerate(vocabularies):
        for word in vocabulary:
            doc_ids_by_word[word] += (doc_id,)
    expected = Counter(ids for ids in doc_ids_by_word.values() if len(ids) > 1)
    assert sorted(
        (ids, entry_count) for (_, entry_count), ids in doc_ids_by_key.items()
    ) == sorted(expected.items())
