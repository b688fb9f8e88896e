"""Streaming jobs backfilled from stored tables. Each job's final state matches the equivalent batch query."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.functions.vectors import explode_vector
from matinee.queries import sql
from matinee.sources.lines import restore_files, scan_text
from matinee.sources.tables import Tables
from matinee.sources.workspace import new_folder
from matinee.streaming import ingest, ratings, requests
from matinee.streaming.runner import REPLAY_BATCHES, replay


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived rating files to a landing directory, ingest them as a stream, and return the file ledger."""
    landing_dir = new_folder(spark, "rating-files")
    restore_files(Tables(spark, data_dir)["file_lines"], "ratings", landing_dir)
    files_per_batch = max(
        1,
        math.ceil(
            len(scan_text(spark.read, landing_dir).inputFiles()) / REPLAY_BATCHES
        ),
    )
    return ingest.follow_rating_files(
        spark, landing_dir, _new_output_dir(spark), files_per_batch
    )


FILE_LEDGER_SQL = sql.build_statement("""
    SELECT l.file_name, count(good.line_id) AS accepted_lines,
        count(*) FILTER (l.line_no <> 1) - accepted_lines AS rejected_lines,
        count(*) FILTER (rating >= 3.5) AS liked_lines, min(ts) AS first_ts, max(ts) AS last_ts
    FROM file_lines l LEFT JOIN data_lines good ON good.line_id = l.line_id AND reason IS NULL
    WHERE l.feed = 'ratings' GROUP BY l.file_name
""")


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and movie, handling duplicates and late-arriving rows."""
    return ratings.follow_current_ratings(
        _replay_table(spark, data_dir, "ratings"), _new_output_dir(spark)
    )


CURRENT_RATINGS_SQL = """
    SELECT * FROM ratings
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) = 1
"""


def stream_movie_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and average rating for each catalog movie."""
    movies = Tables(spark, data_dir)["movies"]
    return ratings.follow_movie_summary(
        _replay_table(spark, data_dir, "ratings"), movies, _new_output_dir(spark)
    )


MOVIE_SUMMARY_SQL = sql.build_statement(
    "SELECT movie_id, rating_count, avg_rating FROM movie_summary"
)


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's profile, created when their first rating arrives."""
    return ratings.follow_user_profiles(
        _replay_table(spark, data_dir, "ratings"), _new_output_dir(spark)
    )


RATING_PROFILES_SQL = sql.build_statement("FROM profiles")


def stream_top_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest ratings for each catalog movie."""
    movies = Tables(spark, data_dir)["movies"]
    return ratings.follow_top_ratings(
        _replay_table(spark, data_dir, "ratings"), movies, _new_output_dir(spark)
    )


def stream_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's embedding, updated as their likes arrive."""
    movie_vectors = Tables(spark, data_dir)["movie_vectors"]
    user_vectors = ratings.follow_user_vectors(
        _replay_table(spark, data_dir, "ratings"), movie_vectors, _new_output_dir(spark)
    )
    return user_vectors.select("user_id", "like_count", explode_vector(col("emb")))


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten serving features of each user's latest sample, handling out-of-order ratings."""
    movies = Tables(spark, data_dir)["movies"]
    return ratings.follow_user_features(
        _replay_table(spark, data_dir, "ratings"), movies, _new_output_dir(spark)
    )


def stream_genre_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies per genre."""
    movies = Tables(spark, data_dir)["movies"]
    return ratings.follow_genre_leaderboard(
        _replay_table(spark, data_dir, "ratings"), movies, _new_output_dir(spark)
    )


GENRE_LEADERBOARD_SQL = sql.build_statement("""
    SELECT genre, rank, movie_id, rating_count, avg_rating FROM genre_ranks WHERE rank <= 10
""")


def stream_monthly_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, like count and average rating per genre and event-time calendar month."""
    movies = Tables(spark, data_dir)["movies"]
    return ratings.follow_monthly_genres(
        _replay_table(spark, data_dir, "ratings"), movies, _new_output_dir(spark)
    )


MONTHLY_GENRE_RATINGS_SQL = sql.build_statement("""
    SELECT date_trunc('month', make_timestamp(ts * 1000000))::DATE AS month_start, genre, count(*) AS rating_count,
        count(*) FILTER (rating >= 3.5) AS like_count, coalesce(avg(rating), 0) AS avg_rating
    FROM ratings JOIN movie_genres USING (movie_id) GROUP BY ALL
""")


def stream_rerank_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank the candidates of each incoming scoring request with the neural ranker."""
    return requests.follow_score_requests(
        _replay_table(spark, data_dir, "score_requests"),
        data_dir,
        _new_output_dir(spark),
    )


RERANKED_REQUESTS_SQL = sql.build_statement(f"""
    SELECT request_id, pairs IS NOT NULL AS valid, len(pairs)::INT AS pair_count,
        if(valid, coalesce(scored, 0), NULL)::INT AS scored_count, if(valid, coalesce(ranked, ''), NULL) AS movie_ids
    FROM payloads LEFT JOIN (
        SELECT request_id, count(logit) AS scored,
            string_agg(movie_id, ' ' ORDER BY logit DESC NULLS LAST, position) AS ranked
        FROM {sql.with_logit("request_pairs")} GROUP BY request_id) USING (request_id)
""")


def stream_foryou_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each incoming personalized recommendation request exactly once, using retrieval and re-ranking."""
    request_stream = _replay_table(spark, data_dir, "api_requests")
    return requests.follow_foryou_requests(
        request_stream, data_dir, _new_output_dir(spark), ranker_dir=data_dir
    )


def _replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay(spark, table_name, Tables(spark, data_dir).path(table_name))


def _new_output_dir(spark: SparkSession) -> str:
    return new_folder(spark, "stream")
