"""Exchange clustering (Kneser and Ney, 1993) over adjacency lists: one row per unit, with its neighbour counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from matinee.kernels.arrays import lengths
from matinee.llm.kernels.ranges import sizes_to_bounds, range_ids, run_bounds, sums
from matinee.llm.kernels.texts import byte_view, from_bytes

# Counts pass through Spark as packed binary arrays of these records, which is much cheaper than one row per count.
PAIR_DTYPE = np.dtype([("key", "<i8"), ("count", "<i8")])
NEIGHBOUR_DTYPE = np.dtype([("unit", "<i4"), ("count", "<i8")])

# Number of pairs to buffer before aggregating.
MAX_BUFFERED_PAIRS = 2_000_000

# Minimum log-likelihood gain per occurrence required to move a unit to another class.
MIN_GAIN = 1e-6


def count_by_key(keys: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Sum ``counts`` by key and return pair records sorted by key. Without ``counts``, each occurrence counts as 1."""
    order = None if counts is None else np.argsort(keys, kind="stable")
    keys = np.sort(keys) if counts is None else keys[order]
    bounds = run_bounds(keys)
    pairs = np.empty(len(bounds) - 1, PAIR_DTYPE)
    pairs["key"], pairs["count"] = keys[bounds[:-1]], (
        np.diff(bounds) if counts is None else sums(counts[order], bounds)
    )
    return pairs


def partition_by_grid_cell(
    pairs: np.ndarray, n_units: int, side: int
) -> pa.RecordBatch:
    """Partition pairs on a square grid by unit id modulo ``side``. Frequent units span a row, which reduces skew."""
    first, second = np.divmod(pairs["key"], n_units)
    cells = (first % side * side + second % side).astype(
        np.min_scalar_type(side * side)
    )
    order = np.argsort(cells, kind="stable")
    bounds = run_bounds(cells[order])
    nonempty_cells = cells[order[bounds[:-1]]].astype(np.int32)
    return pa.record_batch(
        {"cell": nonempty_cells, "pairs": from_bytes(pairs[order], bounds)}
    )


def neighbour_lists(
    batches: Iterator[pa.RecordBatch], n_units: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate a cell's pair counts and yield each unit's successors (``after``) and predecessors (``before``)."""

    def merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
        pairs = np.concatenate(partial_counts)
        return count_by_key(pairs["key"], pairs["count"])

    buffer = [np.empty(0, PAIR_DTYPE)]
    for batch in batches:
        buffer.append(byte_view(batch["pairs"])[0].view(PAIR_DTYPE))
        if sum(map(len, buffer[1:])) > max(MAX_BUFFERED_PAIRS, len(buffer[0])):
            buffer = [merge_counts(buffer)]
    pairs = merge_counts(buffer)
    first, second = np.divmod(pairs["key"], n_units)
    for side, units, neighbour_units in (
        ("after", first, second),
        ("before", second, first),
    ):
        order = np.argsort(units, kind="stable")
        bounds = run_bounds(units[order])
        neighbours = np.empty(len(order), NEIGHBOUR_DTYPE)
        neighbours["unit"], neighbours["count"] = (
            neighbour_units[order],
            pairs["count"][order],
        )
        nulls = pa.nulls(len(bounds) - 1, pa.binary())
        columns = {
            "unit": units[order][bounds[:-1]].astype(np.int32),
            "after": nulls,
            "before": nulls,
        }
        yield pa.record_batch(columns | {side: from_bytes(neighbours, bounds)})


def transition_counts(
    batches: Iterator[pa.RecordBatch], classes: Broadcast, size: int
) -> Iterator[pa.RecordBatch]:
    """Count class-to-class transitions. ``key`` is the flat index into the transition matrix."""
    totals = np.zeros((size, size))
    for batch in batches:
        np.add.at(
            totals,
            classes.value[batch["unit"].to_numpy()],
            _count_neighbours_by_class(batch, "after", classes.value, size)[0],
        )
    keys = np.flatnonzero(totals)
    yield pa.record_batch({"key": keys, "count": totals.ravel()[keys].astype(np.int64)})


def best_moves(
    batches: Iterator[pa.RecordBatch], classes: Broadcast, transitions: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the best ``target`` class for each ``unit`` whose reassignment alone would increase the likelihood."""
    for batch in batches:
        units = batch["unit"].to_numpy()
        after, self_loops = _count_neighbours_by_class(
            batch, "after", classes.value, len(transitions)
        )
        before, _ = _count_neighbours_by_class(
            batch, "before", classes.value, len(transitions)
        )
        sources = classes.value[units]
        targets = np.array(
            [
                best_class(transitions, *args)
                for args in zip(sources, after, before, self_loops)
            ],
            np.int32,
        )
        yield pa.record_batch(
            {"unit": units[targets != sources], "target": targets[targets != sources]}
        )


def best_class(
    transitions: np.ndarray,
    source: int,
    after: np.ndarray,
    before: np.ndarray,
    self_loops: float,
) -> int:
    """Return the class with the highest log-likelihood gain for a unit in class ``source``. No unit moves into class 0.

    ``after`` and ``before`` count its successors and predecessors by class; ``self_loops`` counts its self-transitions.
    """
    count = after.sum()
    after = after.copy()
    before = before.copy()
    after[source] -= self_loops
    before[source] -= self_loops
    remaining = transitions.copy()
    remaining[source] -= after
    remaining[:, source] -= before
    remaining[source, source] -= self_loops

    baseline = _x_log_x(remaining)
    diagonal = remaining.diagonal()
    class_totals = remaining.sum(axis=1) + before
    gains = (_x_log_x(remaining + after) - baseline).sum(axis=1)
    gains += (_x_log_x(remaining + before[:, None]) - baseline).sum(axis=0)
    gains += (
        _x_log_x(diagonal + after + before + self_loops)
        - _x_log_x(diagonal + after)
        - _x_log_x(diagonal + before)
    )
    gains += _x_log_x(diagonal) - 2 * (
        _x_log_x(class_totals + count) - _x_log_x(class_totals)
    )
    best = 1 + int(gains[1:].argmax())
    return best if gains[best] > gains[source] + MIN_GAIN * count else source


def mutual_information(transitions: np.ndarray) -> float:
    """Return the mutual information of adjacent classes in nats: per-token log-likelihood gain over a unigram model."""
    total = max(transitions.sum(), 1)
    return float(
        (_x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum())
        / total
        + np.log(total)
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _count_neighbours_by_class(
    batch: pa.RecordBatch, side: str, classes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's per-class neighbour counts on the given side, and its self-transition count."""
    data, bounds = byte_view(batch[side].flatten())
    neighbours = data.view(NEIGHBOUR_DTYPE)
    rows = range_ids(
        np.diff(bounds[sizes_to_bounds(lengths(batch[side]))])
        // NEIGHBOUR_DTYPE.itemsize
    )
    counts = np.bincount(
        rows * size + classes[neighbours["unit"]],
        neighbours["count"],
        len(batch) * size,
    )
    is_self_loop = neighbours["unit"] == batch["unit"].to_numpy()[rows]
    return counts.reshape(-1, size), np.bincount(
        rows[is_self_loop], neighbours["count"][is_self_loop], len(batch)
    )
