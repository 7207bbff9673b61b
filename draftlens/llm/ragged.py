"""Helpers for task-local ragged arrays, stored as a flat array of values plus the size of each row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` for each start and size."""
    row_offsets = offsets(sizes)
    return np.repeat(starts - row_offsets[:-1], sizes) + np.arange(row_offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first position and each one where any column changes value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_lengths(is_start: np.ndarray) -> np.ndarray:
    """Return the length of each run in a ``run_starts`` mask."""
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield row slices with a total weight of at most ``max_weight``. An oversized row gets its own slice."""
    cumulative_weights, start = offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + max_weight, "right"
                )
            )
            - 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from flat bytes and row sizes."""
    offsets_buffer = pa.py_buffer(offsets(sizes).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets_buffer, pa.py_buffer(data)]
    )


def from_list_array(list_array: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row sizes of an Arrow list array. Null lists are treated as empty."""
    return np.asarray(pc.list_flatten(list_array)), np.asarray(
        pc.list_value_length(list_array).fill_null(0)
    )


def to_matrix(list_array: ArrowColumn) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix."""
    values, sizes = from_list_array(list_array)
    return values.reshape(len(sizes), sizes.max(initial=0))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
