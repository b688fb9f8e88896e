"""Reduce local edges to a spanning forest of star graphs, preserving connected components with fewer edges."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import coalesce_batches

# Target number of edges per batch within a partition.
EDGES_PER_STEP = 500_000


def as_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``build_star_edges`` in batches to a partition with ``source`` and ``target`` columns."""
    for edges in coalesce_batches(batches, EDGES_PER_STEP):
        endpoints = edges["source"].to_numpy(), edges["target"].to_numpy()
        yield build_star_edges(np.union1d(*endpoints), [endpoints])


def build_star_edges(
    nodes: np.ndarray, edge_blocks: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Build an edge from the lowest node id in each connected component to every other node in that component.

    ``nodes`` must be sorted in ascending order.
    """
    roots = np.arange(len(nodes))
    for sources, targets in edge_blocks:
        source_idx = np.searchsorted(nodes, sources)
        target_idx = np.searchsorted(nodes, targets)
        while (needs_union := roots[source_idx] != roots[target_idx]).any():
            source_idx = roots[source_idx[needs_union]]
            target_idx = roots[target_idx[needs_union]]
            np.minimum.at(
                roots,
                np.maximum(source_idx, target_idx),
                np.minimum(source_idx, target_idx),
            )
            while not np.array_equal(roots, compressed_roots := roots[roots]):
                roots = compressed_roots
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"source": nodes[roots[is_leaf]], "target": nodes[is_leaf]})
