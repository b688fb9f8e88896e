"""Helpers for ragged arrays stored as flat values and bounds: range i is ``flat[bounds[i]:bounds[i + 1]]``."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import lengths


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive ranges of the given sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def range_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the range index of each element in consecutive ranges of the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def expand_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each range, or 0 for an empty range."""
    non_empty = np.flatnonzero(np.diff(bounds))
    totals = np.zeros(len(bounds) - 1, np.result_type(values.dtype, np.int64))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=totals.dtype)
    return totals


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each with a total weight below ``limit`` excluding its last element."""
    bounds = run_bounds(sizes_to_bounds(weights)[:-1] // limit).tolist()
    return map(slice, bounds, bounds[1:])


def as_lists(flat: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and their bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into its values and their bounds."""
    return lists.flatten().to_numpy(), sizes_to_bounds(lengths(lists))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by a numeric key so that no group spans batches. Yield each batch with its group slices."""

    def concat_and_group(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, list[slice]]:
        rows = pa.concat_batches(parts)
        bounds = run_bounds(rows[key].to_numpy()).tolist()
        return rows, list(map(slice, bounds, bounds[1:]))

    pending = []
    for batch in filter(len, batches):
        last_group_start = run_bounds(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield concat_and_group([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield concat_and_group(pending)
