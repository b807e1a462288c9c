"""Line-level statistics for a batch of texts, used by the quality rules."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    coverage_mask,
    segment_ids,
    concat_ranges,
    duplicate_key_indices,
    mix64,
    segment_sums,
)
from tillhouse.llm.batches import byte_lengths
from tillhouse.llm.words import Words

REPEAT_WINDOW = 3

# ASCII character classes counted per line.
CHARACTER_KINDS = {
    "space": string.whitespace,
    "symbol": "#*$%&|<>",
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "stop": ".,;:",
    "shout": "!?",
}


def _build_kind_table() -> bytes:
    table = np.full(256, len(CHARACTER_KINDS), np.uint8)
    for kind, characters in enumerate(CHARACTER_KINDS.values()):
        table[list(characters.encode())] = kind
    return table.tobytes()


_KIND_OF_BYTE = _build_kind_table()


class Lines:
    """The non-blank lines of a batch of texts. Text `i` spans lines `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(texts, "\n")
        is_nonblank = byte_lengths(pc.ascii_trim_whitespace(lines.values)) > 0
        self.flat = lines.values.filter(is_nonblank)
        self.bounds = sizes_to_bounds(is_nonblank)[lines.offsets.to_numpy()]

        words = Words(self.flat)
        self.kinds = self._count_kinds()
        self.n_words = words.counts
        self.word_chars = pc.utf8_length(self.flat).to_numpy() - self.kinds["space"]
        self.n_repeat_words = self._count_repeat_words(words)
        self.is_duplicate = self._find_duplicates()

    def per_text(self, counts: np.ndarray) -> np.ndarray:
        return segment_sums(counts, self.bounds)

    def features(self) -> np.ndarray:
        """Return a language-independent feature vector for each line.

        End-of-line features are excluded because they would misclassify wrapped or truncated
        prose as boilerplate.
        """
        n_words, n_chars = self.n_words, self.word_chars
        columns = (
            np.ones(len(n_words)),
            np.log(np.minimum(n_words, 100)) / 4,
            np.minimum(n_chars / n_words, 20) / 10,
            self.kinds["upper"] / n_chars,
            self.kinds["digit"] / n_chars,
            *(np.minimum(self.kinds[kind] / n_words, 1) for kind in ("stop", "shout")),
            np.minimum(2 * self.kinds["symbol"] / n_words, 1),
            self.n_repeat_words / n_words,
            self.is_duplicate,
        )
        return np.column_stack(columns)

    def _count_kinds(self) -> dict[str, np.ndarray]:
        raw_bytes = RaggedArray.of_bytes(self.flat).values.tobytes()
        kinds = np.frombuffer(raw_bytes.translate(_KIND_OF_BYTE), np.uint8)
        starts = sizes_to_bounds(byte_lengths(self.flat))[:-1]
        return {
            name: np.add.reduceat(kinds == kind, starts, dtype=np.int32)
            for kind, name in enumerate(CHARACTER_KINDS)
        }

    def _count_repeat_words(self, words: Words) -> np.ndarray:
        """Count each line's words in n-grams that repeat within the text. N-grams can span lines."""
        text_bounds = words.bounds[self.bounds]
        ngram_counts = np.maximum(np.diff(text_bounds) - REPEAT_WINDOW + 1, 0)
        starts = concat_ranges(text_bounds[:-1], ngram_counts)
        keys = segment_ids(ngram_counts)
        codes = words.codes.astype(np.uint64)
        for offset in range(REPEAT_WINDOW):
            keys = mix64(~keys) + codes[offset:][starts]
        dup_starts = starts[duplicate_key_indices(keys)]
        return segment_sums(
            coverage_mask(len(codes), dup_starts, dup_starts + REPEAT_WINDOW),
            words.bounds,
        )

    def _find_duplicates(self) -> np.ndarray:
        """Return a mask of the lines that duplicate an earlier line in the same text."""
        codes = self.flat.dictionary_encode().indices.to_numpy()
        keys = segment_ids(np.diff(self.bounds)) * len(codes) + codes
        is_duplicate = np.ones(len(codes), bool)
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        return is_duplicate
