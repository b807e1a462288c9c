"""Store a tokenized corpus in ascending `doc_id` order, encoded with Simple-8b.

A token directory has two datasets. Both use Parquet as their container, so Spark commits them
safely on any file system and a range of ids can be read without a full scan.

`shards/` has one file per `doc_id` range, with one row per document:

    doc_id         the document id
    shard          the index of the range partition
    shard_start    the document's token offset within its shard
    n_tokens       its token count, including the end-of-document token
    words          its little-endian 64-bit Simple-8b words
    block_offsets  the word offset of each block of `BLOCK_TOKENS` tokens

`index/` has one row per shard with `first_token`, the total token count of all earlier shards. It
is written last, so a readable directory is always complete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, spark_partition_id, xxhash64

from tillhouse.llm import simple8b
from tillhouse.llm.arrays import RaggedArray, sizes_to_bounds, split_segments
from tillhouse.llm.batches import (
    Batches,
    byte_lengths,
    chunk_slices,
    select_id_and_text,
    map_chunks,
    prepare_workers,
)
from tillhouse.llm.selection import broadcast_if_small
from tillhouse.llm.tokens import TOKEN_TYPE, DocumentEncoder

BLOCK_TOKENS = 512
WORD_TYPE = np.dtype("<u8")

_ENCODED_SCHEMA = "doc_id bigint, shard_start bigint, n_tokens bigint, words binary, block_offsets array<int>"


def write_token_files(docs: DataFrame, encoder: DocumentEncoder, path: str) -> None:
    """Tokenize all rows and write them to a new token directory, one shard per shuffle partition.

    A null or empty text is stored as just the end-of-document token. Duplicate rows are kept, ties
    on `doc_id` are ordered by text hash, and null ids sort first. Texts are never truncated, and
    other columns are ignored. Empty input produces a directory that reads as empty; an existing
    directory raises an error.
    """

    def encode_shard(batches: Batches) -> Batches:
        tokens_written = 0
        for chunk in batches:
            token_ids = encoder.encode(chunk["text"])
            words, block_offsets = _encode_documents(token_ids)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard_start": tokens_written + token_ids.bounds[:-1],
                    "n_tokens": token_ids.sizes,
                    "words": words.to_bytes(),
                    "block_offsets": block_offsets.to_lists(),
                }
            )
            tokens_written += len(token_ids.values)

    sort_keys = ("doc_id", xxhash64("text"))
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoded_df = map_chunks(sorted_df, encode_shard, _ENCODED_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )
    writer = encoded_df.write.option("parquet.block.size", 32 << 20)
    writer.parquet(f"{path}/shards", compression="zstd")

    # The unpartitioned window is safe because it processes only one row per shard.
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    by_shard = _read_shards(docs.sparkSession, path).groupBy("shard")
    index_df = by_shard.agg(F.sum("n_tokens").alias("n_tokens"))
    index_df.withColumn("first_token", running_total - col("n_tokens")).write.parquet(
        f"{path}/index"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token directory into `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Raises if a document's decoded token count does not match the stored `n_tokens`.
    """

    @arrow_udf("binary")
    def decode_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for words, n_tokens in batches:
            for row_slice in chunk_slices(byte_lengths(words)):
                token_ids = simple8b.decode(
                    RaggedArray.of_bytes(words[row_slice], WORD_TYPE), TOKEN_TYPE
                )
                if not np.array_equal(token_ids.sizes, n_tokens[row_slice].to_numpy()):
                    raise ValueError(f"damaged token file in {path}")
                yield token_ids.to_bytes()

    prepare_workers(spark)
    index_df = spark.read.schema("shard int, first_token bigint").parquet(
        f"{path}/index"
    )
    return (
        _read_shards(spark, path)
        .join(broadcast_if_small(index_df, 2), "shard")
        .select(
            "doc_id",
            (col("first_token") + col("shard_start")).alias("start"),
            "n_tokens",
            decode_tokens("words", "n_tokens").alias("ids"),
        )
    )


def decode_token_range(
    words: bytes, block_offsets: Sequence[int], start: int, end: int
) -> np.ndarray:
    """Return a document's token ids at positions `[start, end)`, decoding only the blocks needed."""
    encoded = np.frombuffer(words, WORD_TYPE)
    bounds = np.append(block_offsets, len(encoded))
    start_block, end_block = np.minimum(
        [start // BLOCK_TOKENS, -(-end // BLOCK_TOKENS)], len(bounds) - 1
    )
    blocks = RaggedArray(encoded, bounds).take(np.arange(start_block, end_block))
    token_offset = start_block * BLOCK_TOKENS
    return simple8b.decode(blocks, TOKEN_TYPE).values[
        start - token_offset : end - token_offset
    ]


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").parquet(f"{path}/shards")


def _encode_documents(token_ids: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Return each document's Simple-8b words and the word offsets of its blocks."""
    block_bounds, block_counts = split_segments(token_ids.bounds, BLOCK_TOKENS)
    words, block_starts = simple8b.encode(RaggedArray(token_ids.values, block_bounds))
    first_blocks = sizes_to_bounds(block_counts)
    doc_starts = block_starts[first_blocks]
    offsets = block_starts[:-1] - np.repeat(doc_starts[:-1], block_counts)
    return RaggedArray(words.astype(WORD_TYPE), doc_starts), RaggedArray(
        offsets.astype(np.int32), first_blocks
    )
