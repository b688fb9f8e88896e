"""Cosine similarity search between a batch of queries and a bounded set of targets.

Queries have ``query_id``, ``emb`` and ``hidden`` (the target ids to exclude). Targets have ``target_id`` and ``emb``
and must be sorted by id, so that a lower column index in the score matrix means a lower id.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import lengths, find_in_sorted, to_matrix

CellIndices = tuple[np.ndarray, np.ndarray]

# Scores per block, sized to fit in the CPU cache.
BLOCK_CELLS = 1 << 18

# Minimum ratio of targets to k at which prefiltering candidates is worthwhile.
SHORTLIST_RATIO = 8

# Above MANY_TARGETS, scan the targets in chunks for STREAMED_QUERIES queries at a time, tracking each query's
# maximum score per chunk.
MANY_TARGETS = 1 << 15
STREAMED_QUERIES = 256
TARGETS_PER_CHUNK = 128


def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products along the last axis, summing in a fixed order so that identical vectors tie exactly."""
    total = np.zeros(np.broadcast_shapes(left.shape[:-1], right.shape[:-1]))
    for dim in range(left.shape[-1]):
        total += left[..., dim] * right[..., dim]
    return total


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute cosine similarities along the last axis, returning -1 where either vector is zero."""
    norms = np.sqrt(dot(left, left)) * np.sqrt(dot(right, right))
    return np.divide(
        dot(left, right), norms, out=np.full(norms.shape, -1.0), where=norms > 0
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row and cast to float32. Zero rows remain zero."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)


def nearest_targets(queries: pa.Table, targets: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield the ``list_size`` nearest targets for each query."""
    query_ids = queries["query_id"].to_numpy()
    target_ids = targets["target_id"].to_numpy()
    list_sizes = queries["list_size"].to_numpy()
    for rows, columns, scores in top_k_matches(
        queries["emb"], targets["emb"], list_sizes, excluded_indices(queries, targets)
    ):
        row, rank = np.nonzero(np.isfinite(scores))
        yield pa.record_batch(
            {
                "query_id": query_ids[rows][row],
                "list_size": list_sizes[rows][row],
                "rank": (rank + 1).astype(np.int32),
                "target_id": target_ids[columns[row, rank]],
                "cosine": scores[row, rank],
            }
        )


def nearest_queries(
    queries: pa.Table, targets: pa.Table, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``size`` nearest queries in this batch for each target."""
    queries = queries.sort_by("query_id")
    query_ids = queries["query_id"].to_numpy()
    target_ids = targets["target_id"].to_numpy()
    excluded = excluded_indices(queries, targets)[::-1]
    for rows, columns, scores in top_k_matches(
        targets["emb"], queries["emb"], np.full(len(targets), size), excluded
    ):
        row, rank = np.nonzero(np.isfinite(scores))
        yield pa.record_batch(
            {
                "target_id": target_ids[rows][row],
                "query_id": query_ids[columns[row, rank]],
                "cosine": scores[row, rank],
            }
        )


def targets_ahead(queries: pa.Table, targets: pa.Table) -> Iterator[pa.RecordBatch]:
    """For each query, count the other targets that rank above its probe target (``probe_id``, ``probe_emb``)."""
    query_ids = queries["query_id"].to_numpy()
    probe_ids = queries["probe_id"].to_numpy()
    target_ids = targets["target_id"].to_numpy()
    for group_rows, left, right in _group_by_dimension(
        queries["emb"], targets["emb"], queries["probe_emb"]
    ):
        probe_scores = cosines(
            left, to_matrix(queries["probe_emb"].take(group_rows), left.shape[1])
        )
        for block in row_blocks(len(left), len(right)):
            scores = cosines(left[block, None], right)
            probe_score = probe_scores[block, None]
            probe_id = probe_ids[group_rows[block], None]
            ranks_higher = (scores > probe_score) | (
                (scores == probe_score) & (target_ids < probe_id)
            )
            counts = (ranks_higher & (target_ids != probe_id)).sum(axis=1)
            yield pa.record_batch(
                {"query_id": query_ids[group_rows[block]], "ahead": counts}
            )


def nearest_centroids(
    vectors: pa.Array, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each vector's ``count`` nearest centroids by cosine similarity, in no particular order.

    Centroids must have unit length.
    """
    matrix = to_matrix(vectors, centroids.shape[1])
    nearest_indices = np.empty((len(matrix), count), np.int32)
    for block in row_blocks(len(matrix), len(centroids)):
        nearest_indices[block] = np.argpartition(
            matrix[block] @ -centroids.T, count - 1, axis=1
        )[:, :count]
    return nearest_indices


def centroid_ranks(
    vectors: pa.Array, centroids: np.ndarray, centroid_indices: np.ndarray
) -> np.ndarray:
    """For each vector, count the centroids at least as similar to it as the one given by ``centroid_indices``."""
    matrix = to_matrix(vectors, centroids.shape[1])
    counts = np.empty(len(matrix), np.int64)
    for block in row_blocks(len(matrix), len(centroids)):
        scores = matrix[block] @ centroids.T
        counts[block] = (
            scores >= np.take_along_axis(scores, centroid_indices[block, None], axis=1)
        ).sum(axis=1)
    return counts


def excluded_indices(queries: pa.Table, targets: pa.Table) -> CellIndices:
    """Return the row and column indices of the query-target pairs to exclude from the results."""
    rows = np.repeat(np.arange(len(queries)), lengths(queries["hidden"]))
    found, columns = find_in_sorted(
        targets["target_id"].to_numpy(), pc.list_flatten(queries["hidden"]).to_numpy()
    )
    return rows[found], columns


def top_k_matches(
    left_vectors: pa.Array,
    right_vectors: pa.Array,
    k_per_row: np.ndarray,
    excluded: CellIndices,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left indices, right indices, cosine similarities) blocks with each left vector's top matches, best first.

    Row ``i`` gets up to ``k_per_row[i]`` matches, with ties broken by the lower right index. Unused positions have a
    score of ``-inf``.
    """
    row_order = np.argsort(excluded[0], kind="stable")
    for group_rows, left, right in _group_by_dimension(left_vectors, right_vectors):
        found, excluded_rows = find_in_sorted(group_rows, excluded[0][row_order])
        excluded_columns = excluded[1][row_order][found]
        # Append a bias term so that the dot product is -1 for zero-vector targets.
        approx_right = np.vstack(
            [normalize_rows(right).T, np.where(right.any(axis=1), 0, -1)],
            dtype=np.float32,
        )
        chunks = _chunk_targets(approx_right) if len(right) > MANY_TARGETS else None
        for block in row_blocks(
            len(left), len(right) if chunks is None else BLOCK_CELLS // STREAMED_QUERIES
        ):
            excluded_slice = slice(
                *np.searchsorted(excluded_rows, [block.start, block.stop])
            )
            block_excluded = (
                excluded_rows[excluded_slice] - block.start,
                excluded_columns[excluded_slice],
            )
            block_k = np.minimum(k_per_row[group_rows[block]], len(right))
            if chunks is not None:
                columns, scores = _top_k_from_chunks(
                    left[block], right, chunks, block_k, block_excluded
                )
            elif block_k.max() * SHORTLIST_RATIO <= len(right):
                columns, scores = _top_k_from_shortlist(
                    left[block], right, approx_right, block_k, block_excluded
                )
            else:
                columns, scores = _top_k_brute_force(
                    left[block], right, block_k.max(), block_excluded
                )
            scores[np.arange(scores.shape[1]) >= block_k[:, None]] = -np.inf
            yield group_rows[block], columns, scores


def row_blocks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Return row slices that split a matrix of the given shape into blocks of about ``BLOCK_CELLS`` elements."""
    rows_per_block = max(1, BLOCK_CELLS // max(1, num_columns))
    return (
        slice(start, start + rows_per_block)
        for start in range(0, num_rows, rows_per_block)
    )


def _group_by_dimension(
    left: pa.Array, right: pa.Array, *others: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Group left vectors by dimension and yield (left row indices, left matrix, right matrix) for each group.

    Right vectors of a different dimension are zeroed. Left vectors whose dimension does not occur in ``right`` or
    ``others`` cannot be compared with any vector and are treated as empty.
    """
    dimensions = lengths(left)
    dimensions = np.where(
        np.isin(
            dimensions,
            np.concatenate([lengths(vectors) for vectors in (right, *others)]),
        ),
        dimensions,
        0,
    )
    for dimension in np.unique(dimensions):
        group_rows = np.flatnonzero(dimensions == dimension)
        yield group_rows, to_matrix(
            left.take(group_rows), dimension
        ), np.asfortranarray(to_matrix(right, dimension))


def _top_k_brute_force(
    left: np.ndarray, right: np.ndarray, size: int, excluded: CellIndices
) -> CellIndices:
    scores = cosines(left[:, None], right)
    scores[excluded] = -np.inf
    columns = np.argsort(-scores, axis=1, kind="stable")[:, :size]
    return columns, np.take_along_axis(scores, columns, axis=1)


def _top_k_from_shortlist(
    left: np.ndarray,
    right: np.ndarray,
    approx_right: np.ndarray,
    k_per_row: np.ndarray,
    excluded: CellIndices,
) -> CellIndices:
    """Prefilter candidates by float32 score, then rescore them exactly. Equivalent to ``_top_k_brute_force``."""
    approx_scores = (
        np.column_stack([normalize_rows(left), np.ones(len(left), np.float32)])
        @ approx_right
    )
    approx_scores[~left.any(axis=1)] = -np.arange(len(right))
    approx_scores[excluded] = -np.inf

    # The k-th largest maximum over disjoint column groups is a lower bound on the k-th largest score.
    max_k = k_per_row.max()
    num_groups = max_k * SHORTLIST_RATIO
    maxima = (
        approx_scores[:, : len(right) // num_groups * num_groups]
        .reshape(len(left), -1, num_groups)
        .max(axis=1)
    )
    lower_bound = np.sort(maxima, axis=1)[np.arange(len(left)), -k_per_row]
    tolerance = 4 * (left.shape[1] + 2) * np.finfo(np.float32).eps
    row, column = np.divmod(
        np.flatnonzero(
            approx_scores > np.nextafter(lower_bound - tolerance, -np.inf)[:, None]
        ),
        len(right),
    )

    exact_scores = cosines(left[row], right[column])
    order = np.lexsort((-exact_scores, row))
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    in_top_k = rank < max_k
    columns = np.zeros((len(left), max_k), np.intp)
    scores = np.full((len(left), max_k), -np.inf)
    columns[row[in_top_k], rank[in_top_k]] = column[order[in_top_k]]
    scores[row[in_top_k], rank[in_top_k]] = exact_scores[order[in_top_k]]
    return columns, scores


def _chunk_targets(approx_right: np.ndarray) -> np.ndarray:
    """Transpose the targets into equal-size chunks, padding the last with rows that score below any real target."""
    padding = np.zeros(
        (-approx_right.shape[1] % TARGETS_PER_CHUNK, len(approx_right)), np.float32
    )
    padding[:, -1] = -2
    return np.ascontiguousarray(np.vstack([approx_right.T, padding])).reshape(
        -1, TARGETS_PER_CHUNK, len(approx_right)
    )


def _top_k_from_chunks(
    left: np.ndarray,
    right: np.ndarray,
    chunks: np.ndarray,
    k_per_row: np.ndarray,
    excluded: CellIndices,
) -> CellIndices:
    """Prune chunks by their maximum approximate score, then rescore the rest. Equivalent to ``_top_k_brute_force``."""
    approx_left = np.column_stack(
        [normalize_rows(left), np.ones(len(left), np.float32)]
    )
    maxima = np.empty((len(left), len(chunks)), np.float32)
    for block in row_blocks(len(chunks), TARGETS_PER_CHUNK * len(left)):
        approx_scores = chunks[block].reshape(-1, chunks.shape[2]) @ approx_left.T
        maxima[:, block] = (
            approx_scores.reshape(-1, TARGETS_PER_CHUNK, len(left)).max(axis=1).T
        )
    tolerance = 4 * (left.shape[1] + 2) * np.finfo(np.float32).eps

    def select_candidates(approx_scores: np.ndarray, count: int) -> np.ndarray:
        kth = max(len(approx_scores) - count, 0)
        return np.flatnonzero(
            approx_scores >= np.partition(approx_scores, kth)[kth] - tolerance
        )

    columns = np.zeros((len(left), k_per_row.max()), np.intp)
    scores = np.full((len(left), k_per_row.max()), -np.inf)
    for row, excluded_columns in enumerate(
        np.split(excluded[1], np.searchsorted(excluded[0], np.arange(1, len(left))))
    ):
        num_candidates = min(k_per_row[row] + len(excluded_columns), len(right))
        if left[row].any():
            top_chunks = select_candidates(maxima[row], num_candidates)
            chunk_idx, offset = np.divmod(
                select_candidates(
                    (chunks[top_chunks] @ approx_left[row]).ravel(), num_candidates
                ),
                TARGETS_PER_CHUNK,
            )
            candidates = top_chunks[chunk_idx] * TARGETS_PER_CHUNK + offset
        else:
            candidates = np.arange(num_candidates)
        candidates = np.delete(
            candidates, find_in_sorted(candidates, excluded_columns)[1]
        )
        exact_scores = cosines(left[row], right[candidates])
        order = np.argsort(-exact_scores, kind="stable")[: k_per_row[row]]
        columns[row, : len(order)], scores[row, : len(order)] = (
            candidates[order],
            exact_scores[order],
        )
    return columns, scores
