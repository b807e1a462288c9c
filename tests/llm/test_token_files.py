from __future__ import annotations

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import substring

from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    random_text,
    read_stored_documents,
)
from tests.support import as_multiset
from tillhouse.llm import simple8b
from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.queries import stored_tokens
from tillhouse.llm.token_files import (
    read_token_files,
    decode_token_range,
    write_token_files,
)
from tillhouse.llm.tokens import TOKEN_TYPE, CachingTokenizer, DocumentEncoder

RUNS = st.integers(0, 64).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=130)
)
BLOCKS = st.lists(
    st.lists(RUNS, max_size=4).map(lambda runs: sum(runs, [])), max_size=5
)


def make_ragged_array(blocks: list[list[int]]) -> RaggedArray:
    return RaggedArray.of_lists(pa.array(blocks, pa.list_(pa.uint64())))


@pytest.fixture
def encoder(spark, tokenizer_file) -> DocumentEncoder:
    return DocumentEncoder.from_file(spark, tokenizer_file, end_id=1)


@settings(deadline=None)
@given(BLOCKS)
def test_blocks_round_trip_together_and_individually(blocks):
    encoded = simple8b.encode(make_ragged_array(blocks))
    assert simple8b.decode(encoded).to_lists().to_pylist() == blocks
    for i, block in enumerate(blocks):
        assert simple8b.decode(encoded.take(np.array([i]))).values.tolist() == block


def test_every_selector_fills_one_word():
    for selector in range(1, 16):
        block = [2 ** simple8b.WIDTHS[selector] - 1] * simple8b.COUNTS[selector]
        encoded = simple8b.encode(make_ragged_array([block, block]))
        assert (encoded.values >> 60).tolist() == [selector, selector]
        assert simple8b.decode(encoded).values.tolist() == block * 2


def test_encoded_words_match_documented_bit_layout():
    encoded = simple8b.encode(make_ragged_array([[1, 2, 40_000, 3], [2**64 - 100]]))
    three_value_word = 3 << 60 | 40_000 << 40 | 2 << 20 | 1
    one_value_word = 1 << 60 | 3
    assert encoded.to_lists().to_pylist() == [
        [three_value_word, one_value_word],
        [1 << 60 | 2**60 - 100, 0b1111],
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_tokenizer_matches_library_when_cache_overflows(tokenizer_file, name):
    tokenizer_path = Path(tokenizer_file).with_name(name)
    tokenizer = CachingTokenizer(tokenizer_path.read_text("utf-8"), cache_bytes=20_000)
    texts = [text or "" for _, text in edge_case_documents()]
    for batch in (texts[:8], texts[4:12], texts, [""], ["x\x012 \x01 y"], texts[::-1]):
        expected = [
            ids[:-1]
            for ids in brute_force.token_ids(str(tokenizer_path), batch, end_id=0)
        ]
        assert tokenizer.encode(pa.array(batch)).to_lists().to_pylist() == expected


def test_samples_are_read_back_in_id_order(
    spark, samples, tokenizer_file, root, many_partitions
):
    docs = sorted(read_stored_documents(samples))
    encoded = brute_force.token_ids(
        tokenizer_file, (text for _, text in docs), end_id=1
    )
    start_offsets = accumulate(map(len, encoded), initial=0)
    result = stored_tokens(spark, samples, root)
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert as_multiset(result) == as_multiset(
        (doc_id, start, len(ids), brute_force.checksum(ids))
        for (doc_id, _), start, ids in zip(docs, start_offsets, encoded)
    )
    shard_paths = sorted(Path(root, "tokens", "shards").glob("*.parquet"))
    stored_doc_ids = [
        doc_id
        for path in shard_paths
        for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ]
    assert len(shard_paths) > 1 and stored_doc_ids == [doc_id for doc_id, _ in docs]


def test_edge_case_documents_round_trip(
    spark, encoder, tokenizer_file, root, many_partitions
):
    docs = edge_case_documents()
    write_token_files(make_documents_df(spark, docs), encoder, root)
    rows = read_token_files(spark, root).orderBy("start").collect()
    encoded = brute_force.token_ids(
        tokenizer_file, (text for _, text in docs), end_id=1
    )
    assert as_multiset(
        (row.doc_id, *np.frombuffer(row.ids, TOKEN_TYPE)) for row in rows
    ) == as_multiset((doc_id, *ids) for (doc_id, _), ids in zip(docs, encoded))
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(r.n_tokens for r in rows)
    )
    assert [row.doc_id for row in rows[:3]] == [None, None, -(2**63)]


def test_empty_input_writes_empty_dataset_that_is_not_overwritten(spark, encoder, root):
    write_token_files(make_documents_df(spark, []), encoder, root)
    assert read_token_files(spark, root).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_documents_df(spark, [(1, "late")]), encoder, root)


def test_block_offsets_allow_random_access_without_spark(
    spark, encoder, tokenizer_file, root
):
    text = random_text(1, 1000)
    write_token_files(make_documents_df(spark, [(1, text)]), encoder, root)
    [row] = pq.read_table(f"{root}/shards").to_pylist()
    [ids] = brute_force.token_ids(tokenizer_file, [text], end_id=1)
    for start, end in [
        (0, 1),
        (500, 530),
        (512, 1024),
        (7, 7),
        (2000, 10**6),
        (10**5, 10**6),
    ]:
        decoded = decode_token_range(row["words"], row["block_offsets"], start, end)
        assert decoded.tolist() == ids[start:end]


def test_reading_corrupted_shard_raises(spark, encoder, root):
    write_token_files(
        make_documents_df(spark, [(1, random_text(1, 50))]), encoder, f"{root}/good"
    )
    # Simulate corruption by dropping the document's first encoded word from the copy.
    shards_df = spark.read.parquet(f"{root}/good/shards")
    shards_df.withColumn("words", substring("words", 9, 10**6)).write.parquet(
        f"{root}/bad/shards"
    )
    spark.read.parquet(f"{root}/good/index").write.parquet(f"{root}/bad/index")
    with pytest.raises(PythonException, match="damaged token file"):
        read_token_files(spark, f"{root}/bad").collect()
