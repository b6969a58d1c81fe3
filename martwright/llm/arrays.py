"""Ragged arrays inside a task.

A ragged array is a flat array of values with ``bounds``: row ``i`` is
``values[bounds[i]:bounds[i + 1]]``. That is Arrow's own layout, so crossing over copies little.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROW_OVERHEAD_BYTES = 256


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(
    bounds: np.ndarray, dtype: np.dtype = np.int64
) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=dtype), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given sizes, one after another."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which all the columns stay the same."""
    begins = np.zeros(len(columns[0]) + 1, bool)
    begins[[0, -1]] = True
    for column in columns:
        begins[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def row_sums(values: np.ndarray, bounds: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """The sum of each row's values, which is zero for an empty row."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices that weigh at most ``limit`` or hold a single row."""
    bounds, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Slices of whole texts, so that a task's memory follows the longest text and not the batch."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slice_by_weight(sizes + _ROW_OVERHEAD_BYTES, block_bytes)


def from_binary(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of text or binary values; null counts as empty."""
    rows = rows.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = rows.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(rows) + 1, rows.offset * 8)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each row's values as one binary value."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def from_lists(rows: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of lists; null counts as empty."""
    sizes = pc.list_value_length(rows).fill_null(0).to_numpy()
    return pc.list_flatten(rows).to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def to_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """One row per vector, the shorter ones padded with zeros."""
    values, bounds = from_lists(vectors)
    sizes = np.diff(bounds)
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices, padded with zeros to the width of the widest."""
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) for matrix in matrices
    ]
