"""Tests for exact and approximate vector search against a brute-force baseline."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import array, col, cos, lit, sin

from matinee import settings
from matinee.kernels import similarity
from matinee.operators import approximate
from matinee.operators.search import MATCH_SCHEMA, TargetIndex, with_list_size
from matinee.queries import neighbours, sql
from tests.support import (
    create_arrow_table,
    create_df,
    options,
    collect_sorted_rows,
    run_sql,
)

QUERIES_SCHEMA = "query_id bigint, emb array<float>"
TARGETS_SCHEMA = "target_id bigint, emb array<float>"
EXCLUDED_SCHEMA = "query_id bigint, target_id bigint"
SHUFFLE_OPTIONS = {
    settings.BROADCAST_VECTORS.option: 600,
    settings.TILE_ROWS.option: 300,
    settings.SCAN_ROWS.option: 300,
}


def cosine(left, right):
    if (
        left is None
        or right is None
        or len(left) != len(right)
        or not any(left)
        or not any(right)
    ):
        return -1.0
    return float(
        np.dot(left, right)
        / (np.sqrt(np.dot(left, left)) * np.sqrt(np.dot(right, right)))
    )


def brute_force_search(queries, targets, size, excluded):
    matches = []
    for query_id, query_emb in queries:
        scored = sorted(
            (-cosine(query_emb, emb), target_id)
            for target_id, emb in targets
            if (query_id, target_id) not in excluded
        )
        matches += [
            (query_id, rank, target_id, -score)
            for rank, (score, target_id) in enumerate(scored[:size], 1)
        ]
    return sorted(matches)


def generate_vectors_with_ties(count, seed):
    """Generate small integer-valued vectors to force cosine ties, plus null, empty, zero and wrong-length vectors."""
    rng = np.random.default_rng(seed)
    vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, 2.0],
        [2.0, 1.0],
        *rng.integers(-2, 3, (count, 3)).astype(float).tolist(),
    ]
    return list(zip((rng.permutation(len(vectors)) * 10**10 - 5).tolist(), vectors))


@pytest.fixture(params=["broadcast", "shuffled"])
def search(request, spark):
    queries = generate_vectors_with_ties(40, seed=1)
    targets = generate_vectors_with_ties(700, seed=2)
    excluded = {
        (query_id, target_id)
        for query_id, _ in queries[::3]
        for target_id, _ in targets[::2]
    }
    excluded |= {(queries[7][0], target_id) for target_id, _ in targets[2:]}
    with options(spark, SHUFFLE_OPTIONS if request.param == "shuffled" else {}):
        index = TargetIndex(create_df(spark, targets, TARGETS_SCHEMA))
        assert index.is_broadcast == (request.param == "broadcast")
        yield index, queries, targets, excluded


@pytest.mark.parametrize("size", [5, 400])
def test_nearest_targets_match_brute_force(spark, search, size):
    index, queries, targets, excluded = search
    actual = index.nearest(
        create_df(spark, queries, QUERIES_SCHEMA),
        size,
        create_df(spark, 2 * list(excluded), EXCLUDED_SCHEMA),
    )
    assert collect_sorted_rows(actual) == brute_force_search(
        queries, targets, size, excluded
    )


def test_nearest_supports_per_query_list_size(spark, search):
    index, queries, targets, _ = search
    sizes = {query_id: i - 1 for i, (query_id, _) in enumerate(queries)}
    queries_df = create_df(
        spark,
        [(query_id, emb, sizes[query_id]) for query_id, emb in queries],
        f"{QUERIES_SCHEMA}, list_size int",
    )
    expected = [
        row
        for row in brute_force_search(queries, targets, 30, set())
        if row[1] <= sizes[row[0]]
    ]
    assert collect_sorted_rows(index.nearest(queries_df, 30)) == expected


def test_audiences_match_brute_force(spark, search):
    index, queries, targets, excluded = search
    actual = index.audiences(
        create_df(spark, queries, QUERIES_SCHEMA),
        4,
        create_df(spark, list(excluded), EXCLUDED_SCHEMA),
    )
    assert collect_sorted_rows(actual) == brute_force_search(
        targets, queries, 4, {pair[::-1] for pair in excluded}
    )


def test_scan_does_not_replicate_query_for_large_target_set(spark):
    vectors = spark.range(40_000).select(
        "id", array(cos(col("id") / 9_999), sin(col("id") / 9_999))
    )
    index = TargetIndex(vectors.toDF("target_id", "emb"))
    queries = create_df(spark, [(1, [1.0, 0.0])], QUERIES_SCHEMA)
    actual = index.scan(
        with_list_size(queries, 3), similarity.nearest_targets, MATCH_SCHEMA
    )
    assert not index.is_broadcast and [
        row[3] for row in collect_sorted_rows(actual)
    ] == [0, 1, 2]


@pytest.mark.parametrize("size", [2, 40, 900])
def test_streamed_target_search_matches_brute_force(monkeypatch, size):
    monkeypatch.setattr(similarity, "MANY_TARGETS", 100)
    queries = generate_vectors_with_ties(40, seed=1)
    targets = generate_vectors_with_ties(700, seed=2)
    excluded = {
        (query_id, target_id)
        for query_id, _ in queries[::3]
        for target_id, _ in targets[::2]
    }
    query_data = [
        (
            key,
            emb,
            size,
            [target_id for query_id, target_id in excluded if query_id == key],
        )
        for key, emb in queries
    ]
    query_data = create_arrow_table(
        query_data, f"{QUERIES_SCHEMA}, list_size int, hidden array<bigint>"
    )
    batches = similarity.nearest_targets(
        query_data, create_arrow_table(targets, TARGETS_SCHEMA).sort_by("target_id")
    )
    actual = [
        tuple(row.values())
        for batch in batches
        for row in batch.drop_columns("list_size").to_pylist()
    ]
    assert sorted(actual) == brute_force_search(queries, targets, size, excluded)


def test_shortlist_keeps_neighbours_tied_in_float32(spark):
    targets = [
        (target_id, [1.0, (500 - target_id) * 2.0**-20]) for target_id in range(400)
    ]
    actual = TargetIndex(create_df(spark, targets, TARGETS_SCHEMA)).nearest(
        create_df(spark, [(1, [1.0, 0.0])], QUERIES_SCHEMA), 3
    )
    assert [row[2] for row in collect_sorted_rows(actual)] == [399, 398, 397]


def test_index_with_oversized_vector_is_not_broadcast(spark):
    assert not TargetIndex(
        create_df(spark, [(1, [1.0]), (2, [1.0] * 600)], TARGETS_SCHEMA)
    ).is_broadcast


def assert_close_to_exact(actual, exact):
    """Assert that top-k results are full-length, unique and ordered, with correct cosines and recall of at least 0.9."""
    actual.columns = exact.columns = ["query", "rank", "target", "cosine"]
    k = actual["rank"].max()
    sort_cols = ["query", "rank"]
    actual = actual.sort_values(sort_cols)
    exact = exact.sort_values(sort_cols)
    np.testing.assert_array_equal(
        actual[sort_cols], exact.loc[exact["rank"] <= k, sort_cols]
    )
    assert not actual.duplicated(["query", "target"]).any()
    joined = actual.merge(
        exact, on=["query", "target"], how="left", suffixes=("", "_true")
    )
    np.testing.assert_allclose(joined.cosine, joined.cosine_true, atol=1e-12)
    assert (joined.groupby("query").rank_true.diff().dropna() > 0).all()
    assert (joined.rank_true <= k).mean() >= 0.9


def build_pairwise_cosine_sql(id_col, queries_sql, filter_clause):
    is_valid_vector = f"len(emb) = 10 AND {sql.dot('emb', 'emb')} > 0"
    return f"""
        SELECT query, row_number() OVER (PARTITION BY query ORDER BY cosine DESC, target), target, cosine FROM (
            SELECT q.{id_col} AS query, t.movie_id AS target, {sql.cosine("q.emb", "t.emb")} AS cosine
            FROM ({queries_sql} WHERE {is_valid_vector}) q, (FROM movie_vectors SEMI JOIN movies USING (movie_id) WHERE {is_valid_vector}) t)
        {filter_clause}"""


@pytest.mark.parametrize(
    "limits", [{}, SHUFFLE_OPTIONS], ids=["default", "small tiles"]
)
def test_approximate_similar_movies(spark, medium_dir, limits):
    exact_sql = build_pairwise_cosine_sql(
        "movie_id",
        "FROM movie_vectors SEMI JOIN movies USING (movie_id)",
        "WHERE query <> target",
    )
    with options(spark, limits):
        actual = neighbours.approx_similar_movies(spark, medium_dir).toPandas()
    assert actual["rank"].max() == 20
    assert_close_to_exact(actual, run_sql(exact_sql, medium_dir).to_pandas())


def test_approximate_recommendations_exclude_rated_movies(spark, medium_dir):
    unrated_clause = "ANTI JOIN ratings ON query = user_id AND target = movie_id"
    exact_sql = build_pairwise_cosine_sql(
        "user_id", "FROM user_vectors SEMI JOIN ratings USING (user_id)", unrated_clause
    )
    actual = neighbours.approx_user_recommendations(spark, medium_dir).toPandas()
    assert actual["rank"].max() == 18
    assert_close_to_exact(actual, run_sql(exact_sql, medium_dir).to_pandas())


def test_search_probes_more_cells_when_nearby_targets_are_excluded(spark):
    targets = list(
        enumerate(
            np.random.default_rng(1).normal(size=(1_500, 3)).astype(np.float32).tolist()
        )
    )
    queries = [
        (1, [1.0, 0.0, 0.0]),
        *((target_id + 2, vector) for target_id, vector in targets[:100]),
    ]
    excluded = {
        (1, target_id)
        for target_id, vector in targets
        if cosine(queries[0][1], vector) > -0.99
    }
    input_dfs = create_df(spark, queries, QUERIES_SCHEMA), create_df(
        spark, targets, TARGETS_SCHEMA
    )
    actual = approximate.approximate_nearest(
        *input_dfs, 12, create_df(spark, list(excluded), EXCLUDED_SCHEMA)
    ).where("query_id = 1")
    expected = brute_force_search(queries[:1], targets, 12, excluded)
    assert 0 < len(expected) < 12 and [
        row[:3] for row in collect_sorted_rows(actual)
    ] == [row[:3] for row in expected]


def test_search_returns_later_duplicate_vectors_when_earlier_ones_are_excluded(spark):
    num_duplicates = 1_200
    random_vectors = np.random.default_rng(0).normal(size=(800, 3)).tolist()
    targets = create_df(
        spark,
        list(enumerate([[1.0, 2.0, 3.0]] * num_duplicates + random_vectors)),
        TARGETS_SCHEMA,
    )
    queries = create_df(
        spark, [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.0])], QUERIES_SCHEMA
    )
    excluded = (
        spark.range(num_duplicates - 100)
        .select(lit(2).cast("bigint"), "id")
        .toDF("query_id", "target_id")
    )
    with options(spark, SHUFFLE_OPTIONS):
        actual = collect_sorted_rows(
            approximate.approximate_nearest(queries, targets, 2, excluded)
        )
    assert [row[:3] for row in actual] == [
        (1, 1, 0),
        (1, 2, 1),
        (2, 1, num_duplicates - 100),
        (2, 2, num_duplicates - 99),
    ]


def test_exclusions_are_not_counted_for_unique_vectors(spark):
    vectors = spark.range(30).select("id", array(cos("id"), sin("id")))
    excluded = create_df(
        spark, [(vector_id, vector_id) for vector_id in range(30)] * 2, EXCLUDED_SCHEMA
    )
    with patch.object(
        approximate, "materialize", wraps=approximate.materialize
    ) as materialize_spy:
        input_dfs = vectors.toDF("query_id", "emb"), vectors.toDF("target_id", "emb")
        actual = collect_sorted_rows(
            approximate.approximate_nearest(*input_dfs, 1, excluded)
        )
    assert len(actual) == 30 and all(
        query_id != target_id for query_id, _, target_id, _ in actual
    )
    assert [
        call.args[0].count()
        for call in materialize_spy.call_args_list
        if "barred" in call.args[0].columns
    ] == [0]
