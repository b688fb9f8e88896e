"""Queries that build responses for the API request log."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import requests
from matinee.operators.catalog import with_links
from matinee.operators.ranking import Ranker
from matinee.operators.retrieval import SIMILAR_POOL_SIZE, USER_POOL_SIZE
from matinee.plans import serving
from matinee.plans.catalog import write_catalog, write_profiles
from matinee.plans.serving import (
    build_top_rated_pool,
    load_movie_vectors,
    load_user_profiles,
    load_movie_summary,
    load_user_vectors,
)
from matinee.queries import sql
from matinee.sources.tables import CATALOG, PROFILES, Tables
from matinee.sources.workspace import new_folder


def lookup_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog row for each movie lookup request."""
    tables = Tables(spark, data_dir)
    catalog = with_links(load_movie_summary(tables), tables["movie_links"])
    return requests.answer_lookups(tables["api_requests"], "movie", catalog).select(
        "request_id",
        "movie_id",
        "title",
        "release_year",
        "imdb_id",
        "tmdb_id",
        "rating_count",
        "avg_rating",
    )


MOVIE_LOOKUPS_SQL = sql.build_statement("""
    SELECT request_id, movie_id, title, release_year, imdb_id, tmdb_id, rating_count, avg_rating
    FROM requests JOIN movie_summary USING (movie_id) LEFT JOIN links USING (movie_id) WHERE route = 'movie'
""")


def lookup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile for each user lookup request."""
    tables = Tables(spark, data_dir)
    return requests.answer_lookups(
        tables["api_requests"], "user", load_user_profiles(tables)
    )


USER_LOOKUPS_SQL = sql.build_statement("""
    SELECT request_id, p.* FROM requests JOIN profiles p USING (user_id) WHERE route = 'user'
""")


def answer_genre_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked movies for each genre request, using its sort key and list size."""
    tables = Tables(spark, data_dir)
    return requests.answer_genre_requests(
        tables["api_requests"], load_movie_summary(tables)
    )


GENRE_ANSWERS_SQL = sql.build_statement("""
    SELECT request_id,
        row_number() OVER (PARTITION BY request_id ORDER BY
            CASE sort_by WHEN 'rating' THEN avg_rating WHEN 'releaseYear' THEN release_year END DESC, s.movie_id
        )::INT AS rank,
        s.movie_id
    FROM requests JOIN movie_genres g USING (genre) JOIN movie_summary s ON s.movie_id = g.movie_id
    WHERE route = 'genre' QUALIFY rank <= list_size
""")


def answer_similar_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ``list_size`` movies for each similar-movie request, excluding the query movie."""
    tables = Tables(spark, data_dir)
    pool = build_top_rated_pool(tables, SIMILAR_POOL_SIZE)
    return requests.answer_similar_requests(
        tables["api_requests"], pool, load_movie_vectors(tables)
    )


SIMILAR_ANSWERS_SQL = sql.build_statement("""
    SELECT request_id, rank, similar_id, cosine
    FROM requests JOIN related_others USING (movie_id) WHERE route = 'similar' AND rank <= list_size
""")


def answer_foryou_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ``list_size`` re-ranked movies for each personalized recommendation request."""
    tables = Tables(spark, data_dir)
    pool = build_top_rated_pool(tables, USER_POOL_SIZE, Ranker.from_tables(tables))
    foryou_requests = requests.get_route_requests(tables["api_requests"], "foryou")
    return requests.answer_foryou_requests(
        foryou_requests, pool, load_user_vectors(tables)
    )


FORYOU_ANSWERS_SQL = sql.build_statement("""
    SELECT request_id, rank, r.movie_id, logit
    FROM requests JOIN reranked r USING (user_id) WHERE route = 'foryou' AND rank <= list_size
""")


def request_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by date, route and outcome (served, or the reason for an empty response)."""
    tables = Tables(spark, data_dir)
    table_names = ("api_requests", "movies", "ratings", "movie_vectors", "user_vectors")
    return requests.build_outcome_report(*(tables[name] for name in table_names))


REQUEST_OUTCOMES_SQL = sql.build_statement("""
    SELECT request_date, route, outcome, count(*) AS request_count
    FROM (
        SELECT received_at::DATE AS request_date, route, CASE
            WHEN route NOT IN ('movie', 'user', 'genre', 'similar', 'foryou')
                OR route IN ('movie', 'similar') AND movie_id IS NULL
                OR route IN ('user', 'foryou') AND user_id IS NULL
                OR route = 'genre' AND genre IS NULL
                OR route IN ('genre', 'similar', 'foryou') AND coalesce(list_size, -1) < 0 THEN 'bad_request'
            WHEN route IN ('movie', 'similar') AND movie_id NOT IN (SELECT movie_id FROM movies)
                OR route IN ('user', 'foryou') AND user_id NOT IN (SELECT user_id FROM ratings)
                OR route = 'genre' AND genre NOT IN (SELECT genre FROM movie_genres) THEN 'unknown'
            WHEN route = 'similar' AND movie_id NOT IN (SELECT movie_id FROM movie_vectors)
                OR route = 'foryou' AND user_id NOT IN (SELECT user_id FROM user_vectors) THEN 'no_vector'
            ELSE 'served' END AS outcome
        FROM requests)
    GROUP BY ALL
""")


def serve_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the catalog and profiles once, then serve all requests on every route from those tables alone."""
    tables = Tables(spark, data_dir)
    serving_dir = new_folder(spark, "built")
    movies, links, movie_vectors, user_vectors = tables.paths(
        "movies", "movie_links", "movie_vectors", "user_vectors"
    )
    write_catalog(
        spark,
        movies,
        links,
        tables.log_paths,
        movie_vectors,
        f"{serving_dir}/{CATALOG}",
    )
    write_profiles(spark, tables.log_paths, user_vectors, f"{serving_dir}/{PROFILES}")
    output_dir = new_folder(spark, "responses")
    return serving.serve_requests(
        spark, serving_dir, data_dir, tables.path("api_requests"), output_dir
    ).drop("response")


RESPONSES_SQL = sql.build_statement("""
    WITH closest AS (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY cosine DESC, similar_id) AS rank
        FROM movie_cosines QUALIFY rank <= 500),
    listed AS (
        SELECT request_id, 1 AS rank, movie_id FROM requests WHERE route = 'movie'
        UNION ALL SELECT request_id, rank, similar_id
        FROM requests JOIN closest USING (movie_id) WHERE route = 'similar' AND rank <= list_size
        UNION ALL SELECT request_id, rank, r.movie_id
        FROM requests JOIN reranked r USING (user_id) WHERE route = 'foryou' AND rank <= list_size
        UNION ALL SELECT request_id,
            row_number() OVER (PARTITION BY request_id ORDER BY
                CASE sort_by WHEN 'rating' THEN avg_rating WHEN 'releaseYear' THEN release_year END DESC, s.movie_id
            ) AS rank,
            s.movie_id
        FROM requests JOIN movie_genres g USING (genre) JOIN movie_summary s ON s.movie_id = g.movie_id
        WHERE route = 'genre' QUALIFY rank <= list_size),
    answers AS (
        SELECT request_id, rank, movie_id AS id, rating_count FROM listed JOIN movie_summary USING (movie_id)
        UNION ALL SELECT request_id, 1, user_id, rating_count
        FROM requests JOIN profiles USING (user_id) WHERE route = 'user')
    SELECT request_id, route, coalesce(string_agg(id, ' ' ORDER BY rank), '') AS ids,
        coalesce(sum(rating_count), 0)::BIGINT AS rating_total
    FROM requests LEFT JOIN answers USING (request_id) GROUP BY ALL
""")
