"""Tokenize texts inside Spark tasks, using a Hugging Face `tokenizers` definition file."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import RaggedArray, split_segments
from tillhouse.llm.batches import byte_lengths, chunk_slices
from tillhouse.llm.words import Words

# Token id columns are binary arrays of this dtype: `np.frombuffer(row.ids, TOKEN_TYPE)`.
TOKEN_TYPE = np.dtype("<u4")

CACHE_BYTES = 32 << 20

_ID_LISTS = pa.list_(pa.uint32())
_ENCODE_BATCH_BYTES = 16 << 10
_WORDS_PER_TEXT = 64
_SEPARATOR = "\x01"
_SPACING_PROBE = " It's  2 words,\nthen\tanother \r\n\n one. "


@dataclass(frozen=True)
class DocumentEncoder:
    """A tokenizer that appends `end_id` to each document and adds no other special tokens."""

    definition: Broadcast[str]
    end_id: int

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str | Path, end_id: int
    ) -> DocumentEncoder:
        """Broadcast the tokenizer file (a fixed-size vocabulary), so executors need no local copy."""
        return cls(spark.sparkContext.broadcast(Path(path).read_text("utf-8")), end_id)

    def encode(self, texts: pa.Array) -> RaggedArray:
        token_ids, bounds = _get_tokenizer(self.definition.value).encode(texts)
        terminated_ids = np.insert(token_ids, bounds[1:], self.end_id).astype(
            TOKEN_TYPE, copy=False
        )
        return RaggedArray(terminated_ids, bounds + np.arange(len(bounds)))


class CachingTokenizer:
    """A `Tokenizer` wrapper that caches token ids per word and tokenizes only cache misses.

    This is valid for tokenizers that split on whitespace and discard it. If a probe string shows
    that the ids depend on whitespace, the cache is bypassed and whole texts are tokenized.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LISTS)
        self._uses = np.zeros(0, np.int32)
        probe_text = pa.array([_SPACING_PROBE])
        probe_words = pa.array(_SPACING_PROBE.split())
        self._by_word = self._ask(probe_text).values.equals(
            self._ask(probe_words).values
        )
        self._separator_ids = self._ask(pa.array([_SEPARATOR])).values.to_numpy()

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._by_word:
            return RaggedArray.of_lists(self._ask(texts))
        words = Words(texts)
        token_ids = self._look_up(words.vocabulary.cast(pa.string())).take(words.codes)
        return RaggedArray(token_ids.values, token_ids.bounds[words.bounds])

    def _look_up(self, vocabulary: pa.Array) -> RaggedArray:
        # Probing the batch's small vocabulary is cheaper than rebuilding a hash table of the cache.
        vocab_indices = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[cache_hits]] = cache_hits
        uncached_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )

        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._ask_together(uncached_words)])
        self._uses = np.append(self._uses, np.zeros(len(uncached_words), np.int32))
        self._uses[cache_indices] += 1
        token_ids = RaggedArray.of_lists(self._ids.take(cache_indices))
        if self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            self._forget_rare_words()
        return token_ids

    def _forget_rare_words(self) -> None:
        while self._words.nbytes + self._ids.nbytes > self._cache_bytes * 3 // 4:
            keep_mask = self._uses > 1
            self._words, self._ids = self._words.filter(keep_mask), self._ids.filter(
                keep_mask
            )
            self._uses = self._uses[keep_mask] // 2

    def _ask_together(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in separator-delimited batches to amortize the fixed cost per text."""
        delimited_words = pc.binary_join_element_wise(words, _SEPARATOR, " ")
        bounds, _ = split_segments(np.array([0, len(words)]), _WORDS_PER_TEXT)
        texts = pc.binary_join(
            pa.ListArray.from_arrays(bounds.astype(np.int32), delimited_words), " "
        )
        token_ids = RaggedArray.of_lists(self._ask(texts)).values
        ends = np.flatnonzero(np.isin(token_ids, self._separator_ids))
        if len(ends) != len(words):
            return self._ask(words)
        return RaggedArray(
            np.delete(token_ids, ends), np.append(0, ends - np.arange(len(ends)))
        ).to_lists()

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        id_batches = [pa.array([], _ID_LISTS)]
        for row_slice in chunk_slices(byte_lengths(texts), _ENCODE_BATCH_BYTES):
            text_batch = texts[row_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._library.encode_batch_fast(
                text_batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LISTS)
            )
        return pa.concat_arrays(id_batches)


@lru_cache(maxsize=1)
def _get_tokenizer(definition: str) -> CachingTokenizer:
    """Return the Python worker's shared tokenizer, so its cache is reused across tasks."""
    return CachingTokenizer(definition)
