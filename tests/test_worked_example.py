"""Tests against hand-computed results for a dataset of five movies and eight ratings."""

import pytest

from matinee import settings
from matinee.operators import catalog, charts, embeddings, features, histories, profiles
from matinee.operators.evaluation import hit_rate
from matinee.operators.ranking import Ranker
from matinee.operators.retrieval import USER_POOL_SIZE, CandidatePool
from tests.support import create_df, options, collect_sorted_rows


@pytest.fixture
def movies(spark):
    rows = [
        (1, "Alpha (1995)", "Action|Comedy|Drama|War"),
        (2, "Beta (2000)", "Action"),
        (3, "Gamma", "Comedy|Romance"),
        (4, "Delta, The (1984)", "Drama|Horror"),
        (5, "Room 12345", "Action"),
    ]
    return create_df(spark, rows, "movies")


@pytest.fixture
def ratings(spark):
    rows = [
        (1, 3, 5.0, 1_000_000_000),
        (1, 99, 2.0, 1_000_000_002),
        (1, 1, 4.0, 999_999_998),
        (1, 4, 4.5, 1_000_000_001),
        (1, 2, 3.5, 999_999_999),
        (2, 1, 3.0, 1_000_000_000),
        (2, 2, 1.0, 1_000_000_000),
        (3, 3, 4.0, 1_000_000_005),
    ]
    return create_df(spark, rows, "ratings")


@pytest.fixture
def vectors(spark):
    return create_df(
        spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (4, [1.0, 1.0])], "movie_vectors"
    )


def test_movie_summary(movies, ratings):
    assert collect_sorted_rows(
        catalog.movie_summary(movies, ratings).drop("genres")
    ) == [
        (1, "Alpha", 1995, 2, 3.5),
        (2, "Beta", 2000, 2, 2.25),
        (3, "Gamma", 0, 2, 4.5),
        (4, "Delta, The", 1984, 1, 4.5),
        (5, "Room 12345", 0, 0, 0.0),
    ]


def test_profiles_count_ratings_of_unknown_movies(ratings):
    expected = [(1, 5, 3.8, 5.0, 2.0), (2, 2, 2.0, 3.0, 1.0), (3, 1, 4.0, 4.0, 4.0)]
    assert collect_sorted_rows(profiles.compute_user_profiles(ratings)) == expected


def test_charts_rank_movies_by_sort_key(movies, ratings):
    summary = catalog.movie_summary(movies, ratings)
    assert [row.movie_id for row in charts.top_movies(summary, 10).collect()] == [
        3,
        4,
        1,
        2,
        5,
    ]
    for sort_by, expected in {
        "rating": [1, 2, 5],
        "releaseYear": [2, 1, 5],
        None: [1, 2, 5],
    }.items():
        action_chart = charts.genre_charts(summary, 10, [sort_by]).where(
            "genre = 'Action'"
        )
        assert collect_sorted_rows(action_chart.select("rank", "movie_id")) == list(
            enumerate(expected, 1)
        )
    with pytest.raises(ValueError, match="unknown sort key"):
        charts.top_movies(summary, 10, "title")


def test_training_samples_use_prior_ratings_in_numeric_timestamp_order(movies, ratings):
    samples = (
        features.build_training_samples(ratings, movies)
        .where("user_id = 1")
        .toPandas()
        .sort_values("ts")
        .round(2)
    )
    assert samples.label.tolist() == [1, 1, 1, 1, 0]
    assert samples.release_year.tolist() == [1995, 2000, 1990, 1984, 1990]
    assert samples.movie_rating_stddev.tolist() == [0.71, 1.77, 0.71, 0, 0]
    assert samples.user_rating_count.tolist() == [0, 1, 2, 3, 4]
    assert samples.user_avg_rating.tolist() == [0, 4, 3.75, 4.17, 4.25]
    assert samples.user_rating_stddev.tolist() == [0, 0, 0.35, 0.76, 0.65]
    assert samples.user_avg_release_year.tolist() == [0, 1995, 1997, 1995, 1992]
    assert samples.user_release_year_stddev.tolist() == [0, 0, 3.54, 5, 6.85]
    assert samples[list(features.USER_GENRES)].iloc[-1].tolist() == [
        "Action",
        "Comedy",
        "Drama",
        "Horror",
        "Romance",
    ]


def test_window_frame_is_limited_to_previous_100_ratings(spark, movies):
    ratings = create_df(
        spark, [(7, 2, 5.0, 0), *((7, 3, 1.0, ts) for ts in range(1, 102))], "ratings"
    )
    latest_samples = features.build_training_samples(ratings, movies).where("ts >= 100")
    columns = "ts", "user_rating_count", "user_avg_rating", "user_genre1"
    assert collect_sorted_rows(latest_samples.select(*columns)) == [
        (100, 100, 1.04, "Action"),
        (101, 100, 1.0, None),
    ]


def test_top_ratings_breaks_ties_by_earliest_timestamp(spark):
    ratings = create_df(
        spark,
        [
            (user_id, 1, 5.0 if user_id == 12 else 4.0, user_id)
            for user_id in range(1, 13)
        ],
        "ratings",
    )
    assert collect_sorted_rows(
        catalog.top_ratings(ratings).select("rank", "user_id")
    ) == list(enumerate([12, *range(1, 10)], 1))


def test_liked_sequences_and_user_vectors(ratings, vectors):
    likes_df = histories.likes(ratings)
    assert collect_sorted_rows(histories.build_liked_sequences(likes_df, length=3)) == [
        (1, 0, [1, 2, 3]),
        (1, 1, [4]),
        (3, 0, [3]),
    ]
    assert collect_sorted_rows(
        embeddings.user_vectors(likes_df, vectors, dimensions=2)
    ) == [(1, 4, [0.5, 0.5]), (3, 1, [0.0, 0.0])]


def test_retrieval_ranks_movies_without_vectors_last(movies, ratings, vectors):
    pool = CandidatePool(catalog.movie_summary(movies, ratings), vectors, size=10)
    _, _, similar_ids, cosines = zip(
        *collect_sorted_rows(pool.similar_movies(vectors.where("movie_id = 1")))
    )
    assert similar_ids == (1, 4, 2, 3, 5)
    assert cosines == pytest.approx((1, 0.707107, 0, -1, -1))

    user_vectors = embeddings.user_vectors(
        histories.likes(ratings), vectors, dimensions=2
    )
    assert [row[2] for row in collect_sorted_rows(pool.candidates(user_vectors))] == [
        4,
        1,
        2,
        3,
        5,
        1,
        2,
        3,
        4,
        5,
    ]
    assert [
        row[2]
        for row in collect_sorted_rows(
            pool.candidates(user_vectors, size=3, seen=ratings)
        )
    ] == [5, 1, 2, 4]


def build_candidate_pool(spark, num_movies, vectors, ranker=None):
    """Build a pool of 1,000 candidates from movies whose average rating decreases as movie_id increases."""
    summary = create_df(
        spark,
        [(movie_id, 5 - movie_id / 1_000) for movie_id in range(num_movies)],
        "movie_id bigint, avg_rating double",
    )
    return CandidatePool(
        summary, create_df(spark, vectors, "movie_vectors"), USER_POOL_SIZE, ranker
    )


def test_hit_rate_ranks_target_above_candidates_without_vectors(spark):
    pool = build_candidate_pool(
        spark, 1_002, [(1_000, [1.0] * 10), (1_001, [2.0] * 10)]
    )
    likes_df = create_df(
        spark,
        [(1, 1_000, 1), (1, 1_001, 2)],
        "user_id bigint, movie_id bigint, ts bigint",
    )
    assert collect_sorted_rows(hit_rate(likes_df, pool, cutoffs=[1])) == [
        (1, 1, 0, 1, 0)
    ]


@pytest.mark.parametrize("broadcast", [20_000, 10])
def test_ranker_reranks_nearest_500_of_1000_top_rated_movies(spark, broadcast):
    # Movies with higher IDs are more similar to the user vector but get lower ranker scores.
    vectors = [
        (movie_id, [1.0, (1_100 - movie_id) / 1_000]) for movie_id in range(1_100)
    ]
    ranker = Ranker.from_frames(
        create_df(
            spark,
            [(movie_id, [-float(movie_id)]) for movie_id in range(1_100)],
            "ranker_movies",
        ),
        create_df(spark, [(1, [0.0])], "ranker_users"),
        create_df(spark, [(0, 2, 1, [1.0, 1.0], [0.0])], "ranker_layers"),
    )
    with options(spark, {settings.BROADCAST_VECTORS.option: broadcast}):
        recommendations_df = build_candidate_pool(
            spark, 1_100, vectors, ranker
        ).recommend(create_df(spark, [(1, [1.0, 0.0])], "user_vectors"), 600)
        assert [
            movie_id
            for _, movie_id in collect_sorted_rows(
                recommendations_df.select("rank", "movie_id")
            )
        ] == list(range(500, 1_000))
