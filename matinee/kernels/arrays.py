"""Conversion helpers for Arrow columns and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths(list_array: pa.Array) -> np.ndarray:
    """Return the length of each list, using 0 for nulls."""
    return pc.list_value_length(list_array).fill_null(0).to_numpy()


def is_not_null(column: pa.Array) -> np.ndarray:
    """Return a boolean mask of the non-null values."""
    return pc.is_valid(column).to_numpy(zero_copy_only=False)


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert a list array to a float64 matrix. Nulls and lists whose length is not ``width`` become zero rows."""
    matches_width = lengths(list_array) == width
    if matches_width.all():
        return (
            pc.list_flatten(list_array)
            .to_numpy()
            .astype(np.float64)
            .reshape(len(list_array), width)
        )
    matrix = np.zeros((len(list_array), width))
    matrix[matches_width] = to_matrix(list_array.filter(matches_width), width)
    return matrix


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def find_in_sorted(
    sorted_values: np.ndarray, search_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``search_values`` present in ``sorted_values``, and the index of each match."""
    indices = np.searchsorted(sorted_values, search_values)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == search_values[found]
    return found, indices[found]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that each has at least ``min_rows`` rows. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)
