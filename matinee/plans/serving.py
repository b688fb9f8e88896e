"""Jobs that precompute the results served by the site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.operators.catalog import movie_summary, filter_by_movies
from matinee.operators.profiles import compute_user_profiles
from matinee.operators.ranking import Ranker
from matinee.operators.requests import build_responses
from matinee.operators.retrieval import (
    SIMILAR_LIST_SIZE,
    SIMILAR_POOL_SIZE,
    USER_LIST_SIZE,
    USER_POOL_SIZE,
    CandidatePool,
)
from matinee.operators.scoring import parse_requests, request_pairs, responses
from matinee.sources.files import DOCUMENT_COMPRESSION, write_table
from matinee.sources.guard import guarded
from matinee.sources.tables import CATALOG, PROFILES, Tables, read_table


def load_movie_vectors(tables: Tables) -> DataFrame:
    """Load the vectors of movies that are in the catalog."""
    return filter_by_movies(tables["movie_vectors"], tables["movies"])


def load_movie_summary(tables: Tables) -> DataFrame:
    """Return the ``movie_summary`` output, using a release's prebuilt catalog to avoid scanning the rating log."""
    if tables.is_release:
        return tables.built(CATALOG).drop("imdb_id", "tmdb_id", "top_ratings", "emb")
    return movie_summary(tables["movies"], tables["ratings"])


def load_user_profiles(tables: Tables) -> DataFrame:
    """Load prebuilt user profiles from a release, or fall back to ``compute_user_profiles``."""
    return (
        tables.built(PROFILES).drop("emb")
        if tables.is_release
        else compute_user_profiles(tables["ratings"])
    )


def load_user_vectors(tables: Tables) -> DataFrame:
    """Load the vectors of users who appear in the rating log."""
    return tables["user_vectors"].join(
        load_user_profiles(tables), "user_id", "left_semi"
    )


def build_top_rated_pool(
    tables: Tables, size: int, ranker: Ranker | None = None
) -> CandidatePool:
    """Build a candidate pool of top-rated movies from the catalog, ratings and movie vectors."""
    return CandidatePool(
        load_movie_summary(tables), tables["movie_vectors"], size, ranker
    )


def load_ranker(spark: SparkSession, ranker_dir: str) -> Ranker:
    """Load a ranker from its three tables in ``ranker_dir`` and validate that they are consistent."""
    ranker = Ranker.from_tables(Tables(spark, ranker_dir))
    ranker.check_factors()
    return ranker


@guarded
def write_similar_movies(
    spark: SparkSession,
    data_dir: str,
    output: str,
    pool_size: int = SIMILAR_POOL_SIZE,
    list_size: int = SIMILAR_LIST_SIZE,
    exclude_self: bool = False,
) -> DataFrame:
    """Write the similar movies (at most 500) for each catalog movie that has a vector."""
    tables = Tables(spark, data_dir)
    similar_movies = build_top_rated_pool(tables, pool_size).similar_movies(
        load_movie_vectors(tables), list_size, exclude_self
    )
    return write_table(similar_movies, output)


@guarded
def write_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str,
    ranker_dir: str | None = None,
    pool_size: int = USER_POOL_SIZE,
    list_size: int = USER_LIST_SIZE,
    exclude_seen: bool = False,
) -> DataFrame:
    """Write each user's recommendations, re-ranked if a ranker is given and otherwise in retrieval order."""
    tables = Tables(spark, data_dir)
    pool = build_top_rated_pool(
        tables, pool_size, load_ranker(spark, ranker_dir) if ranker_dir else None
    )
    recommendations = pool.recommend(
        load_user_vectors(tables),
        list_size,
        seen=tables["ratings"] if exclude_seen else None,
    )
    return write_table(recommendations, output)


@guarded
def serve_requests(
    spark: SparkSession,
    built_dir: str,
    ranker_dir: str,
    requests_path: str,
    output: str,
) -> DataFrame:
    """Write one JSON response per logged request, for any route, without reading the ratings.

    ``built_dir`` is a release, or any directory containing prebuilt catalog and profiles tables under those names.
    """
    read_built = Tables(spark, built_dir).built
    requests = read_table(spark, "api_requests", requests_path)
    responses_df = build_responses(
        requests,
        read_built(CATALOG),
        read_built(PROFILES),
        load_ranker(spark, ranker_dir),
    )
    return write_table(responses_df, output, compression=DOCUMENT_COMPRESSION)


@guarded
def score_batches(
    spark: SparkSession, requests_path: str, ranker_dir: str, output: str
) -> DataFrame:
    """Score JSON batches of user-movie pairs. Write scores and one response per valid request; quarantine the rest."""
    parsed = parse_requests(read_table(spark, "score_requests", requests_path))
    write_table(
        parsed.filter(col("pairs").isNull()).drop("pairs"), f"{output}/quarantine"
    )
    pairs = request_pairs(parsed)
    scored = write_table(
        load_ranker(spark, ranker_dir).score(pairs, skewed_like=pairs),
        f"{output}/scores",
    )
    write_table(responses(parsed, scored), f"{output}/responses")
    return scored
