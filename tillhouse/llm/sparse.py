"""Sparse feature vectors, as NumPy arrays and as a Spark column."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import RaggedArray, segment_ids, make_struct_array

SPARSE_VECTOR_TYPE = "struct<features: array<bigint>, values: array<double>>"


class SparseMatrix(NamedTuple):
    """A COO matrix of `n_rows` texts by features, sorted by row. Duplicate entries are summed."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of_arrow(cls, vectors: pa.ChunkedArray) -> SparseMatrix:
        features, values = map(RaggedArray.of_lists, vectors.combine_chunks().flatten())
        return cls(
            len(vectors), segment_ids(features.sizes), features.values, values.values
        )

    def to_arrow(self) -> pa.StructArray:
        bounds = np.searchsorted(self.rows, np.arange(self.n_rows + 1))
        features = RaggedArray(self.features, bounds)
        values = RaggedArray(self.values, bounds)
        return make_struct_array(features=features.to_lists(), values=values.to_lists())

    def minus(self, other: SparseMatrix) -> SparseMatrix:
        rows = np.append(self.rows, other.rows)
        features = np.append(self.features, other.features)
        values = np.append(self.values, -other.values)
        order = np.argsort(rows)
        return SparseMatrix(self.n_rows, rows[order], features[order], values[order])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.features], self.n_rows)

    def totals(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(
            self.features, self.values * row_weights[self.rows], n_features
        )
