"""Nearest-neighbour and clustering queries over all movie vectors, without a candidate pool."""

from pyspark.sql import DataFrame, SparkSession

from matinee.learning.clusters import cluster_movies
from matinee.operators.approximate import nearest_movies, nearest_unseen_movies
from matinee.operators.proximity import find_near_groups, find_near_pairs
from matinee.plans.serving import load_movie_vectors, load_user_vectors
from matinee.queries import sql
from matinee.sources.tables import Tables

_VALID_VECTORS_SQL = (
    f"(FROM movie_vectors WHERE len(emb) = 10 AND {sql.dot('emb', 'emb')} > 0)"
)


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 20 approximate nearest neighbours from the full catalog."""
    return nearest_movies(load_movie_vectors(Tables(spark, data_dir)))


def approx_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 18 nearest unrated movies, using approximate search over the full catalog."""
    tables = Tables(spark, data_dir)
    return nearest_unseen_movies(
        load_user_vectors(tables), load_movie_vectors(tables), tables["ratings"]
    )


def near_movie_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all movie pairs whose vectors are within one bucket length by Euclidean distance."""
    return find_near_pairs(Tables(spark, data_dir)["movie_vectors"])


NEAR_MOVIE_PAIRS_SQL = f"""
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, list_distance(a.emb::DOUBLE[], b.emb::DOUBLE[]) AS distance
    FROM {_VALID_VECTORS_SQL} a JOIN {_VALID_VECTORS_SQL} b ON a.movie_id < b.movie_id
    WHERE distance < 0.1
"""


def near_movie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of movies with near-duplicate vectors (e.g. a series), for diversifying results."""
    return find_near_groups(Tables(spark, data_dir)["movie_vectors"])


NEAR_MOVIE_GROUPS_SQL = f"""
    WITH RECURSIVE pairs AS MATERIALIZED ({NEAR_MOVIE_PAIRS_SQL}),
    edges AS (SELECT movie_a, movie_b FROM pairs UNION ALL SELECT movie_b, movie_a FROM pairs),
    reach AS (
        SELECT movie_id, movie_id AS member FROM {_VALID_VECTORS_SQL}
        UNION SELECT movie_id, movie_b FROM reach JOIN edges ON member = movie_a)
    SELECT movie_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY movie_id
"""


def cluster_movie_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group movie vectors into 20 clusters for browsing and coarse retrieval."""
    return cluster_movies(Tables(spark, data_dir)["movie_vectors"])
