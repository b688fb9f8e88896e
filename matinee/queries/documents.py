"""Queries that export JSON documents."""

from pyspark.sql import DataFrame, SparkSession

from matinee.plans import exports
from matinee.queries import sql
from matinee.sources.tables import Tables
from matinee.sources.workspace import new_folder

_RATING_SQL = (
    "{rating: {movieId: movie_id, userId: user_id, score: rating, timestamp: ts}}"
)


def _list_summary_sql(key: str, movie_id_col: str, lists_sql: str) -> str:
    return sql.build_statement(f"""
        SELECT l.{key}, count(*)::INT AS list_length, string_agg(s.movie_id, ' ' ORDER BY rank) AS movie_ids,
            sum(s.rating_count)::BIGINT AS rating_total
        FROM ({lists_sql}) l JOIN movie_summary s ON s.movie_id = l.{movie_id_col} GROUP BY l.{key}
    """)


def movie_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one document per movie, with its links, rating statistics and 10 highest ratings."""
    return exports.export_movie_documents(
        spark, data_dir, new_folder(spark, "movie-documents")
    )


MOVIE_DOCUMENTS_SQL = sql.build_statement(f"""
    SELECT movie_id, to_json({{
        movieId: movie_id, title: title, releaseYear: release_year, imdbId: imdb_id, tmdbId: tmdb_id, genres: genres,
        ratingNumber: rating_count, averageRating: avg_rating, topRatings: coalesce(best, [])}})::VARCHAR AS document
    FROM movie_summary
    LEFT JOIN links USING (movie_id)
    LEFT JOIN (SELECT movie_id, list({_RATING_SQL} ORDER BY rank DESC) AS best FROM top_ratings GROUP BY movie_id)
        USING (movie_id)
""")


def user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's profile and full rating history, paginated to bound the document size."""
    ratings_path = Tables(spark, data_dir).path("ratings")
    return exports.export_user_documents(
        spark, ratings_path, new_folder(spark, "user-documents")
    )


USER_DOCUMENTS_SQL = sql.build_statement(f"""
    SELECT user_id, page, to_json({{
        userId: user_id, averageRating: avg_rating, highestRating: highest_rating, lowestRating: lowest_rating,
        ratingCount: rating_count, ratings: entries}})::VARCHAR AS document
    FROM (
        SELECT user_id, ((position - 1) // 5000)::INT AS page, list({_RATING_SQL} ORDER BY position) AS entries
        FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {sql.USER_ORDER}) AS position FROM ratings)
        GROUP BY user_id, page)
    JOIN profiles USING (user_id)
""")


def genre_list_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each genre page as an array of documents for its 100 top-rated movies."""
    return exports.export_genre_lists(spark, data_dir, new_folder(spark, "genre-lists"))


GENRE_LISTS_SQL = _list_summary_sql(
    "genre", "movie_id", "FROM genre_ranks WHERE rank <= 100"
)


def similar_list_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each movie's similar movies as an array of 20 movie documents."""
    return exports.export_similar_lists(
        spark, data_dir, new_folder(spark, "similar-lists")
    )


SIMILAR_LISTS_SQL = _list_summary_sql("movie_id", "similar_id", "FROM related")


def recommendation_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's recommendations as an array of 18 movie documents."""
    output = new_folder(spark, "recommendation-lists")
    return exports.export_recommendation_lists(
        spark, data_dir, output, ranker_dir=data_dir
    )


RECOMMENDATION_LISTS_SQL = _list_summary_sql(
    "user_id", "movie_id", "FROM reranked WHERE rank <= 18"
)
