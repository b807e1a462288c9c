"""Build parity sketches of shingle sets and compare bounded batches of sets.

A sketch is an array of cells, and each shingle is XORed into the cell selected by its hash. Shared
shingles cancel out, so the Hamming distance between two sketches (the number of differing cells)
is a lower bound on the size of the sets' symmetric difference.

Join keys come from sketches with 64-bit cells, because cells of a few bits would collide in a
fixed fraction of all documents. Sketches with one-bit cells prefilter the candidates.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    changes,
    segment_ids,
    concat_ranges,
    mix64,
)
from tillhouse.llm.key_index import IndexEntries
from tillhouse.llm.words import Words

# Maximum set size of each band. A pair is compared in the band of its smaller set.
BAND_LIMITS = 64 * 4 ** np.arange(16)
BANDS = len(BAND_LIMITS)


@dataclass(frozen=True)
class Similarity:
    """Match sets of `shingle_words`-word shingles whose Jaccard similarity is at least `percent`."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes. A short text is one shingle."""
        words = Words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        hashes = words.hashes(
            concat_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
        )
        bounds = sizes_to_bounds(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        distinct_mask = changes(hashes, segment_ids(counts))
        return RaggedArray(
            hashes[distinct_mask], sizes_to_bounds(distinct_mask)[bounds]
        )

    def cell_keys(self, docs: pa.RecordBatch) -> IndexEntries:
        """Return a key per non-empty cell of each document, in every band where it may have a match.

        If similar sets differ in at most `d` shingles, they share one of any `d + 1` cells. The
        tag is `n_extra * BANDS + band`, where `n_extra` counts the keys beyond those `d + 1`.
        """
        sets = self.shingle_sets(docs["text"])
        doc_ids = docs["doc_id"].to_numpy()
        max_band = np.searchsorted(BAND_LIMITS, sets.sizes)
        min_band = np.searchsorted(BAND_LIMITS, -(-sets.sizes * self.percent // 100))
        parts = []
        for band in range(max_band.max() + 1):
            rows = np.flatnonzero(
                (min_band <= band) & (band <= max_band) & (sets.sizes > 0)
            )
            parts.append(self._band_keys(sets.take(rows), doc_ids[rows], band))
        return IndexEntries.joined(parts)

    def connect(self, sets: RaggedArray, labels: np.ndarray) -> np.ndarray:
        """Merge the components of similar sets, keeping the lowest of their `labels`.

        Sets already in the same component are skipped, so each near-duplicate costs one comparison.
        """
        sizes = sets.sizes
        sketches = _bit_sketches(sets)
        labels = labels.copy()
        for i in range(len(sizes) - 1):
            candidates = i + np.flatnonzero(labels[i:] != labels[i])
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                1, dtype=np.int64
            )
            may_match = self._close(distances, sizes[i] + sizes[candidates]) & (
                sizes[i] > 0
            )
            for j in candidates[may_match][np.argsort(distances[may_match])].tolist():
                min_label, max_label = sorted((labels[i], labels[j]))
                if min_label != max_label and self._similar(sets.row(i), sets.row(j)):
                    labels[labels == max_label] = min_label
        return labels

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        return self._close(
            len(np.setxor1d(left, right, assume_unique=True)), len(left) + len(right)
        )

    def _close(
        self, difference: np.ndarray | int, total_size: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold given the symmetric difference size and the sum of set sizes."""
        return 100 * (total_size - difference) >= self.percent * (
            total_size + difference
        )

    def _most_difference(self, smaller_size: np.ndarray | int) -> np.ndarray | int:
        return smaller_size * (100 - self.percent) // self.percent

    def _band_keys(
        self, sets: RaggedArray, doc_ids: np.ndarray, band: int
    ) -> IndexEntries:
        max_size = int(BAND_LIMITS[band])
        n_cells = max(64, 3 * self._most_difference(max_size) // 2 + 1)
        n_required = self._most_difference(np.minimum(sets.sizes, max_size)) + 1
        rows, cells, parities = _nonempty_cells(sets, n_cells, sets.values)
        n_extra = np.bincount(rows, minlength=len(doc_ids)) - n_required

        # In the rare case that a set has too few non-empty cells, pad it with its first empty cells.
        pad_rows = np.flatnonzero(n_extra < 0)
        nonempty = RaggedArray(cells, sizes_to_bounds(n_extra + n_required))
        padding = [
            np.setdiff1d(np.arange(n_cells), nonempty.row(row))[: -n_extra[row]]
            for row in pad_rows
        ]
        rows = np.concatenate([rows, np.repeat(pad_rows, -n_extra[pad_rows])])
        cells = np.concatenate([cells, *padding])
        parities = np.pad(parities, (0, len(rows) - len(parities)))

        keys = mix64(parities ^ mix64(cells * BANDS + band))
        return IndexEntries(
            keys, doc_ids[rows], (np.maximum(n_extra, 0) * BANDS + band)[rows]
        )


def _nonempty_cells(
    sets: RaggedArray, n_cells: int, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the set index, cell index and XOR of the per-shingle `values` for each non-empty cell."""
    rows = segment_ids(sets.sizes)
    # Cell indices follow the order of the sorted hashes, so a cell's shingles are contiguous.
    cells = ((sets.values >> 32) * n_cells >> 32).view(np.int64)
    starts = np.flatnonzero(changes(rows, cells))
    return rows[starts], cells[starts], np.bitwise_xor.reduceat(values, starts)


def _bit_sketches(sets: RaggedArray) -> np.ndarray:
    """Build a row of 64-bit words per set, at about six bits per shingle. Each shingle flips one bit."""
    n_words = 1 + int(6 * sets.sizes.mean()) // 64
    sketches = np.zeros((len(sets.sizes), n_words), np.uint64)
    rows, word_indices, bits = _nonempty_cells(
        sets, n_words, np.uint64(1) << (sets.values & 63)
    )
    sketches[rows, word_indices] = bits
    return sketches
