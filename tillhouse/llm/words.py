"""Split a batch of texts into words, stored as flat arrays."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    segment_ids,
    concat_ranges,
    mix64,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A batch of texts split into words on ASCII whitespace.

    Text `i` has the words `flat[bounds[i]:bounds[i + 1]]`; a *position* is an index into `flat`.
    """

    def __init__(self, texts: pa.Array):
        split_texts = pc.ascii_split_whitespace(texts.fill_null(""))
        is_nonempty = pc.binary_length(split_texts.values).to_numpy() > 0
        self.flat = split_texts.values.filter(is_nonempty)
        self.bounds = sizes_to_bounds(is_nonempty)[split_texts.offsets.to_numpy()]
        self.counts = np.diff(self.bounds)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.flat.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """Each word's index in the vocabulary."""
        return self._encoded.indices.to_numpy()

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position of every `width`-word n-gram within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return segment_ids(counts), concat_ranges(self.bounds[:-1], counts)

    def hashes(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Compute 64-bit rolling hashes of word sequences. Hashes are stable across batches."""
        prefix_sums = np.zeros(len(self.flat) + 1, np.uint64)
        np.cumsum(
            _word_hashes(self.flat) * self._powers(_HASH_BASE), out=prefix_sums[1:]
        )
        inverse_powers = self._powers(_INVERSE_HASH_BASE)[starts]
        return mix64(
            (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers
        )

    def joined(self, positions: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at `positions` into space-separated texts of `counts` words each."""
        word_lists = pa.LargeListArray.from_arrays(
            sizes_to_bounds(counts), self.flat.take(positions)
        )
        return pc.binary_join(word_lists, pa.scalar(" ", self.flat.type))

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.flat), base, np.uint64))


def _word_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word by summing its 8-byte chunks, each mixed with its offset from the word's end."""
    word_bytes = RaggedArray.of_bytes(words)
    padded = np.append(word_bytes.values, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(word_bytes.values), "<u8", padded, strides=(1,))
    chunk_counts = (word_bytes.sizes + 7) >> 3
    remaining_bytes = np.repeat(word_bytes.sizes, chunk_counts) - 8 * concat_ranges(
        0, chunk_counts
    )
    chunks = uint64_windows[
        np.repeat(word_bytes.bounds[1:], chunk_counts) - remaining_bytes
    ]
    chunks &= _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
    chunks ^= remaining_bytes.view(np.uint64) * _HASH_BASE
    return np.add.reduceat(mix64(chunks), sizes_to_bounds(chunk_counts)[:-1])
