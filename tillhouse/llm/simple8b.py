"""Simple-8b word-aligned coding (Anh and Moffat, 2010), vectorized across blocks.

The top 4 bits of a 64-bit word select how many values its other 60 bits hold, with the first value
in the lowest bits. A value that needs more than 60 bits, such as a negative mask id, is stored as a
single-value word followed by an escape word with its top 4 bits. No word spans two blocks, so
decoding can start at any block.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import RaggedArray, sizes_to_bounds

# Values per word and bits per value, indexed by selector.
COUNTS = (0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 120)
WIDTHS = (4, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0)
ESCAPE = 0
PAYLOAD_BITS = 60

_PAYLOAD = np.uint64((1 << PAYLOAD_BITS) - 1)


def encode(blocks: RaggedArray) -> RaggedArray:
    """Encode each block of unsigned integers, greedily packing values into 64-bit words."""
    values = blocks.values
    best_selectors = _densest_selectors(blocks)
    starts = _word_starts(np.array(COUNTS, np.uint8)[best_selectors], blocks.bounds)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(COUNTS[selector]):
            payload |= (
                values[slot:][offsets].astype(np.uint64) << slot * WIDTHS[selector]
            )
        words[word_indices] |= payload & _PAYLOAD

    overflow = values[starts].astype(np.uint64) >> PAYLOAD_BITS
    overflow_indices = np.flatnonzero(overflow)
    bounds = np.searchsorted(starts, blocks.bounds)
    words = np.insert(words, overflow_indices + 1, overflow[overflow_indices])
    return RaggedArray(words, bounds + np.searchsorted(overflow_indices, bounds))


def decode(blocks: RaggedArray, value_type: np.dtype | type = np.uint64) -> RaggedArray:
    """Decode each block of 64-bit words back into its values."""
    words = blocks.values
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = sizes_to_bounds(np.array(COUNTS, np.uint8)[selectors])
    values = np.zeros(starts[-1], value_type)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        payload = words[word_indices]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector]):
            values[slot:][offsets] = payload >> slot * width & (1 << width) - 1

    escape_indices = np.flatnonzero(selectors == ESCAPE)
    values[starts[escape_indices] - 1] |= (
        words[escape_indices] << PAYLOAD_BITS
    ).astype(value_type)
    return RaggedArray(values, starts[blocks.bounds])


def _densest_selectors(blocks: RaggedArray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values starting there."""
    values, size = blocks.values, len(blocks.values)
    # Replace each block's first value with a max sentinel so that no word crosses a block boundary.
    with_sentinels = values.copy()
    with_sentinels[blocks.bounds[blocks.bounds < size]] = np.iinfo(values.dtype).max
    selectors = np.ones(size, np.uint8)
    window_max = values
    for selector in range(2, len(COUNTS)):
        for offset in range(COUNTS[selector - 1], COUNTS[selector]):
            window_max = np.maximum(window_max[:-1], with_sentinels[offset:])
        fits = window_max < 1 << WIDTHS[selector]
        if not fits.any():
            break
        selectors[: len(fits)] += fits
    return selectors


def _word_starts(strides: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, advancing all blocks one word per iteration."""
    is_word_start = np.zeros(len(strides), bool)
    positions, ends = bounds[:-1], bounds[1:]
    while (in_bounds := positions < ends).any():
        positions = positions[in_bounds]
        ends = ends[in_bounds]
        is_word_start[positions] = True
        positions = positions + strides[positions]
    return np.flatnonzero(is_word_start)
