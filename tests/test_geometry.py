"""Tests for proximity search, grouping, bucketing, clustering and the underlying graph operators."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from matinee import settings
from matinee.learning.clusters import cluster_movies
from matinee.operators import proximity
from matinee.operators.graph import connected_components, compute_bfs_depths
from matinee.operators.proximity import find_near_groups, find_near_pairs
from matinee.queries.neighbours import cluster_movie_vectors
from tests.support import create_df, options, collect_sorted_rows

EDGES_SCHEMA = "source bigint, target bigint"
INVALID_VECTORS = [(-1, [0.0] * 10), (-2, [0.0] * 10), (-3, [0.01] * 8), (-4, [])]


def find_close_pairs(points):
    distances = np.sqrt(
        sum(
            (points[:, None, dim] - points[:, dim]) ** 2
            for dim in range(points.shape[1])
        )
    )
    return np.argwhere(np.triu(distances < 0.1, 1))


@pytest.fixture
def points():
    """Generate enough vectors to use a grid: pairs about one radius apart, a dense blob, duplicates and a long chain."""
    rng = np.random.default_rng(3)
    scattered = rng.normal(scale=0.3, size=(1_200, 10))
    neighbours = scattered + rng.normal(scale=0.031, size=scattered.shape)
    blob = rng.normal(scale=0.02, size=(200, 10))
    chain = np.linspace(-1, 1, 80)[:, None] * np.ones(10)
    all_points = np.vstack(
        [scattered, neighbours, blob, np.tile(scattered[0], (150, 1)), chain]
    )
    return rng.permutation(all_points).astype(np.float32).astype(float)


def test_every_near_pair_is_found_once(spark, points):
    with options(spark, {settings.TILE_ROWS.option: 300}):
        actual = collect_sorted_rows(
            find_near_pairs(
                create_df(
                    spark,
                    [*enumerate(points.tolist()), *INVALID_VECTORS],
                    "movie_vectors",
                )
            )
        )
    expected = find_close_pairs(points)
    assert [list(row[:2]) for row in actual] == expected.tolist()
    distances = np.linalg.norm(points[expected[:, 0]] - points[expected[:, 1]], axis=1)
    np.testing.assert_allclose([row[2] for row in actual], distances)


def test_skewed_grid_cells_are_split_adaptively(spark, monkeypatch):
    monkeypatch.setattr(proximity, "CELL_ROWS", 100)
    monkeypatch.setattr(proximity, "CROWDED_ROWS", 199)
    rng = np.random.default_rng(4)
    # Points on a plane that is not axis-aligned occupy only a few cells of any grid.
    points = (
        rng.uniform(-1, 1, (3_000, 2))
        .repeat(5, axis=1)
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = create_df(spark, list(enumerate(points.tolist())), "movie_vectors")
    with patch.object(
        proximity, "scan_tiles", wraps=proximity.scan_tiles
    ) as scan_tiles_spy:
        assert [
            list(row[:2]) for row in collect_sorted_rows(find_near_pairs(vectors_df))
        ] == find_close_pairs(points).tolist()
    assert scan_tiles_spy.call_args.args[0].toPandas().cell.value_counts().max() < 200


def test_near_groups_match_connected_components_of_near_pairs(spark, points):
    sources, targets = find_close_pairs(points).T
    groups = np.arange(len(points))
    while (groups[sources] != groups[targets]).any():
        np.minimum.at(groups, sources, groups[targets])
        np.minimum.at(groups, targets, groups[sources])
    with options(spark, {settings.TILE_ROWS.option: 300}):
        actual = collect_sorted_rows(
            find_near_groups(
                create_df(
                    spark,
                    [*enumerate(points.tolist()), *INVALID_VECTORS],
                    "movie_vectors",
                )
            )
        )
    assert actual == list(zip(range(len(points)), groups, np.bincount(groups)[groups]))


def test_long_chain_of_ascending_ids_forms_one_component(spark):
    edges = [*((node, node + 1) for node in range(300)), (-5, -6), (-6, -5), (400, 400)]
    # Disable partition coalescing so that no single task can resolve the whole chain locally.
    with options(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components = connected_components(
            create_df(spark, edges, EDGES_SCHEMA)
        ).toPandas()
    assert sorted(components.groupby("component").node.apply(sorted)) == [
        [-6, -5],
        list(range(301)),
    ]


def test_bfs_depth_is_shortest_directed_path_length(spark):
    edges_df = create_df(
        spark,
        [(1, 2), (2, 3), (3, 4), (1, 3), (4, 1), (4, 4), (9, 1), (7, 8)],
        EDGES_SCHEMA,
    )
    start_nodes_df = create_df(spark, [(1,), (1,), (5,)], "node bigint")
    assert collect_sorted_rows(compute_bfs_depths(edges_df, start_nodes_df)) == [
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 0),
    ]


def test_clustering_converges_with_low_inertia(spark, medium_dir):
    vectors = pd.read_parquet(f"{medium_dir}/movie_vectors.parquet")
    result = (
        cluster_movie_vectors(spark, medium_dir)
        .toPandas()
        .merge(vectors, validate="1:1")
    )
    assert len(result) == sum(len(emb) == 10 and emb.any() for emb in vectors.emb)

    matrix = np.stack(result.emb).astype(float)
    centroids = pd.DataFrame(matrix).groupby(result.cluster_no).mean()
    assert len(centroids) >= 15 and set(centroids.index) <= set(range(20))
    np.testing.assert_allclose(
        result.distance,
        np.linalg.norm(matrix - centroids.loc[result.cluster_no], axis=1),
    )
    min_distances = np.linalg.norm(matrix[:, None] - centroids.to_numpy(), axis=2).min(
        axis=1
    )
    assert np.isclose(result.distance, min_distances).mean() >= 0.97
    assert (result.distance**2).sum() <= 0.7 * (
        (matrix - matrix.mean(axis=0)) ** 2
    ).sum()


def test_clustering_fewer_vectors_than_clusters(spark):
    vectors_df = create_df(
        spark,
        [(1, [1.0] * 10), (2, [1.0] * 10), (3, [2.0] * 10), *INVALID_VECTORS],
        "movie_vectors",
    )
    first, duplicate, other = collect_sorted_rows(cluster_movies(vectors_df))
    assert first[1] == duplicate[1] != other[1]
    assert first[2] == duplicate[2] == other[2] == 0
    assert cluster_movies(create_df(spark, INVALID_VECTORS, "movie_vectors")).isEmpty()
