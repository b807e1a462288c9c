"""NumPy helpers for ragged arrays: variable-length lists stored as flat values plus offsets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class RaggedArray(NamedTuple):
    """Variable-length lists, where list `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> RaggedArray:
        bounds = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), bounds - bounds[0])

    @classmethod
    def of_bytes(
        cls, array: pa.Array, dtype: np.dtype | type = np.uint8
    ) -> RaggedArray:
        """Return a zero-copy view of non-null binary or string values as lists of `dtype`."""
        array = array.cast(pa.large_binary())
        itemsize = np.dtype(dtype).itemsize
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        raw_bytes = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(raw_bytes.view(dtype), (bounds - bounds[0]) // itemsize)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.bounds[indices]
        sizes = self.bounds[indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, sizes)], sizes_to_bounds(sizes)
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_bytes(self) -> pa.BinaryArray:
        """Return the raw bytes of each list."""
        byte_offsets = pa.array(self.bounds * self.values.itemsize, pa.int32())
        buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading zero."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each value in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)`."""
    bounds = sizes_to_bounds(sizes)
    indices = np.repeat(starts - bounds[:-1], sizes)
    indices += np.arange(bounds[-1])
    return indices


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment."""
    return np.diff(sizes_to_bounds(values)[bounds])


def split_segments(bounds: np.ndarray, max_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into chunks of up to `max_size`; return their bounds and count per segment."""
    chunk_counts = -(-np.diff(bounds) // max_size)
    starts = (
        np.repeat(bounds[:-1], chunk_counts) + concat_ranges(0, chunk_counts) * max_size
    )
    return np.append(starts, bounds[-1]), chunk_counts


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def duplicate_key_indices(keys: np.ndarray, threshold: int = 1) -> np.ndarray:
    """Return the indices of all keys that occur more than `threshold` times."""
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[threshold:][
        sorted_keys[threshold:] == sorted_keys[:-threshold]
    ]
    return np.flatnonzero(pc.is_in(keys, pa.array(duplicate_keys)))


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking indices covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
