"""Sparse feature matrices for a block of texts."""

from dataclasses import dataclass

import numpy as np

from martwright.llm.arrays import row_sums, find_run_offsets


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def count(
        cls, rows: np.ndarray, features: np.ndarray, num_rows: int, bits: int
    ) -> "SparseRows":
        """Count feature occurrences per row. Feature indices must be below ``2 ** bits``."""
        key_dtype = np.uint32 if num_rows << bits < 1 << 32 else np.uint64
        keys = rows.astype(key_dtype) << bits
        keys |= features.astype(key_dtype, copy=False)
        keys.sort()
        run_offsets = find_run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        row_offsets = np.searchsorted(
            keys, np.arange(num_rows + 1, dtype=key_dtype) << bits
        )
        features = (keys & ((1 << bits) - 1)).astype(np.int32)
        return cls(features, np.diff(run_offsets).astype(np.float32), row_offsets)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.bounds[index], self.bounds[index + 1])
        return self.features[row_slice], self.values[row_slice]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return row_sums(
            weights.take(self.features) * self.values, self.bounds, np.float64
        )
