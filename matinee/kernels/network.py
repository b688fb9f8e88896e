"""Forward pass of the neural ranker, an MLP with ReLU hidden layers over concatenated (movie, user) factors."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import is_not_null, lengths, to_matrix
from matinee.kernels.similarity import top_k_matches, excluded_indices

# Each layer is a weight matrix of shape (inputs, outputs) and a bias.
Layers = Sequence[tuple[np.ndarray, np.ndarray]]

# Pairs per forward pass, sized so that the activations fit in the CPU cache.
BLOCK_PAIRS = 2_048

EXPOSURE_COUNTS = ("candidate_users", "fallback_users", "shown_users")


def pair_logits(
    layers: Layers, movie_factors: pa.Array, user_factors: pa.Array
) -> pa.Array:
    """Compute the logit for each movie-user pair, returning null where either factor vector is null."""
    movie_proj, user_proj = _first_layer(
        layers, movie_factors, user_factors, _rowwise_matmul
    )
    has_factors = is_not_null(movie_factors) & is_not_null(user_factors)
    return pa.array(
        _apply_remaining_layers(layers, movie_proj + user_proj, _rowwise_matmul),
        mask=~has_factors,
    )


def recommended_targets(
    queries: pa.Table, targets: pa.Table, layers: Layers, candidates: int
) -> Iterator[pa.RecordBatch]:
    """Retrieve ``candidates`` targets per query by cosine similarity, rerank by logit and keep the top ``list_size``.

    Null logits sort last. Ties, including those between nulls, preserve retrieval order.
    """
    query_ids = queries["query_id"].to_numpy()
    target_ids = targets["target_id"].to_numpy()
    list_sizes = queries["list_size"].to_numpy()
    movie_proj, user_proj = _first_layer(layers, targets["factors"], queries["factors"])
    has_movie_factors = is_not_null(targets["factors"])
    has_user_factors = is_not_null(queries["factors"])
    k_per_row = np.full(len(queries), candidates)
    for rows, columns, scores in top_k_matches(
        queries["emb"], targets["emb"], k_per_row, excluded_indices(queries, targets)
    ):
        logits = _candidate_logits(layers, movie_proj, user_proj[rows], columns)
        logits[
            ~(
                has_movie_factors[columns]
                & has_user_factors[rows, None]
                & np.isfinite(scores)
            )
        ] = -np.inf
        order = np.argsort(-logits, axis=1, kind="stable")[:, : list_sizes[rows].max()]
        result_counts = np.minimum(list_sizes[rows], np.isfinite(scores).sum(axis=1))
        row, rank = np.nonzero(np.arange(order.shape[1]) < result_counts[:, None])
        retrieval_rank = order[row, rank]
        yield pa.record_batch(
            {
                "user_id": query_ids[rows][row],
                "rank": (rank + 1).astype(np.int32),
                "movie_id": target_ids[columns[row, retrieval_rank]],
                "retrieval_rank": (retrieval_rank + 1).astype(np.int32),
                "cosine": scores[row, retrieval_rank],
                "logit": pa.array(
                    logits[row, retrieval_rank],
                    mask=np.isneginf(logits[row, retrieval_rank]),
                ),
            }
        )


def exposure_counts(
    queries: pa.Table, targets: pa.Table, layers: Layers, candidates: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Count the recommendation lists that contain each target.

    Returns three counts: at any rank, in the top ``size`` by retrieval rank, and in the top ``size`` after reranking.
    """
    target_ids = targets["target_id"].to_numpy()
    counts = np.zeros((3, len(targets)), np.int64)
    for batch in recommended_targets(queries, targets, layers, candidates):
        target_indices = np.searchsorted(target_ids, batch["movie_id"].to_numpy())
        top_indices = (
            target_indices[batch[rank_col].to_numpy() <= size]
            for rank_col in ("retrieval_rank", "rank")
        )
        counts += [
            np.bincount(indices, minlength=len(targets))
            for indices in (target_indices, *top_indices)
        ]
    yield pa.record_batch([target_ids, *counts], names=["movie_id", *EXPOSURE_COUNTS])


def _rowwise_matmul(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply matrices so that identical rows give identical results.

    With ``matmul``, floating-point rounding depends on the row's position in the batch.
    """
    return np.einsum("ij,kj->ik", values, np.ascontiguousarray(weights.T))


def _first_layer(
    layers: Layers,
    movie_factors: pa.Array,
    user_factors: pa.Array,
    matmul_fn: Callable = np.matmul,
) -> tuple[np.ndarray, np.ndarray]:
    """Project the movie and user factors through the first layer separately.

    The layer is linear, so each projection can be computed once per movie or user instead of once per pair.
    """
    weights, bias = layers[0]
    movie_dims, user_dims = (
        np.unique(lengths(factors)[is_not_null(factors)])
        for factors in (movie_factors, user_factors)
    )
    if not len(movie_dims) or not len(user_dims):
        return np.zeros((len(movie_factors), len(bias))), np.zeros(
            (len(user_factors), len(bias))
        )
    if np.any(movie_dims[:, None] + user_dims != len(weights)):
        raise ValueError(
            f"{movie_dims} movie and {user_dims} user factors don't fit {len(weights)} inputs"
        )
    movie_proj = (
        matmul_fn(to_matrix(movie_factors, movie_dims[0]), weights[: movie_dims[0]])
        + bias
    )
    return movie_proj, matmul_fn(
        to_matrix(user_factors, user_dims[0]), weights[movie_dims[0] :]
    )


def _apply_remaining_layers(
    layers: Layers, values: np.ndarray, matmul_fn: Callable = np.matmul
) -> np.ndarray:
    for weights, bias in layers[1:]:
        values = matmul_fn(np.maximum(values, 0, out=values), weights)
        values += bias
    return values[:, 0]


def _candidate_logits(
    layers: Layers, movie_proj: np.ndarray, user_proj: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    logits = np.empty(columns.shape)
    users_per_block = max(1, BLOCK_PAIRS // columns.shape[1])
    for start in range(0, len(columns), users_per_block):
        block = slice(start, start + users_per_block)
        values = movie_proj.take(columns[block], axis=0)
        values += user_proj[block, None]
        logits[block] = _apply_remaining_layers(
            layers, values.reshape(-1, values.shape[-1])
        ).reshape(values.shape[:2])
    return logits
