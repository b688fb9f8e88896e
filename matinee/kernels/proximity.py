"""Euclidean radius search within one tile of a grid cell.

``copied`` is a bitmask of the axes along which a vector was replicated from the adjacent lower cell. Two vectors that
share a set bit also co-occur in that lower cell, and are paired only there to avoid duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import lengths, to_matrix
from matinee.kernels.forest import build_star_edges
from matinee.kernels.similarity import dot, row_blocks


def close_pairs(
    queries: pa.Table, targets: pa.Table, radius: float
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs closer than ``radius`` and their distances, with the lower id as ``source``."""
    for source, target, distance in _close(queries, targets, radius, np.less):
        yield pa.record_batch(
            {"source": source, "target": target, "distance": distance}
        )


def close_links(
    queries: pa.Table, targets: pa.Table, radius: float
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per vector, linking it to the lowest id in its connected component.

    The edges form the same connected components as the full set of pairs closer than ``radius``.
    """
    ids = np.union1d(queries["query_id"].to_numpy(), targets["target_id"].to_numpy())
    yield build_star_edges(
        ids, (block[:2] for block in _close(queries, targets, radius, np.not_equal))
    )


def _close(
    queries: pa.Table, targets: pa.Table, radius: float, id_predicate: np.ufunc
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query ids, target ids, distances) blocks for pairs closer than ``radius`` that pass ``id_predicate``."""
    dimension = lengths(queries["emb"])[0]
    left = to_matrix(queries["emb"], dimension)
    right = to_matrix(targets["emb"], dimension)
    left_ids = queries["query_id"].to_numpy()
    right_ids = targets["target_id"].to_numpy()
    left_bitmask = queries["copied"].to_numpy()
    right_bitmask = targets["copied"].to_numpy()
    # Prefilter by rewriting |a - b|^2 < r^2 as a lower bound on the dot product a.b. The bound is relaxed so that
    # rounding error cannot drop a pair before the exact distance check.
    left_bound, right_bound = (
        (dot(side, side) * (1 - 1e-12) - radius**2 * (0.5 + 1e-12)) / 2
        for side in (left, right)
    )
    for block in row_blocks(len(left), len(right)):
        products = left[block] @ right.T
        products -= right_bound
        row, column = np.divmod(
            np.flatnonzero(products >= left_bound[block, None]), len(right)
        )
        row += block.start
        is_eligible = id_predicate(left_ids[row], right_ids[column]) & (
            left_bitmask[row] & right_bitmask[column] == 0
        )
        row = row[is_eligible]
        column = column[is_eligible]
        difference = left[row] - right[column]
        distance = np.sqrt(dot(difference, difference))
        within_radius = distance < radius
        yield left_ids[row[within_radius]], right_ids[column[within_radius]], distance[
            within_radius
        ]
