"""Sparse matrix multiplication and the Adam optimiser, shared by the text classifiers."""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentatlas.llm.batches import lengths_to_offsets, make_list_array


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix with ``height`` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, height: int
    ) -> "SparseRows":
        """Build a matrix of occurrence counts for each (row, column) pair, with entries sorted by row."""
        packed_keys, counts = np.unique(rows << 32 | columns, return_counts=True)
        return cls(packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts, height)

    @classmethod
    def from_lists(cls, columns: pa.Array, values: pa.Array) -> "SparseRows":
        rows = pc.list_parent_indices(columns).to_numpy()
        return cls(
            rows,
            pc.list_flatten(columns).to_numpy(),
            pc.list_flatten(values).to_numpy(),
            len(columns),
        )

    def per_row(self, entries: np.ndarray) -> pa.Array:
        """Group per-entry values into one list per row. Entries must be sorted by row."""
        return make_list_array(
            entries, lengths_to_offsets(np.bincount(self.rows, minlength=self.height))
        )

    def with_values(self, values: np.ndarray) -> "SparseRows":
        return replace(self, values=values)

    def transposed(self, width: int) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, width)

    def __matmul__(self, other: np.ndarray) -> np.ndarray:
        if other.ndim == 2:
            return np.column_stack([self @ column for column in other.T])
        return np.bincount(
            self.rows, self.values * other[self.columns], self.height
        ).astype(float, copy=False)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -700, 700)))


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    floor=-np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear learning rate decay, clipping parameters below at ``floor``."""
    params = initial_params
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params = np.maximum(params - rate * (1 - step / (steps + 1)) * direction, floor)
    return params
