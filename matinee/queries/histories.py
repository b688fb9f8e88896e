"""Queries over chronological rating histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from matinee.functions.text import join_with_spaces
from matinee.operators import histories
from matinee.queries import sql
from matinee.sources.tables import Tables


def movie_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog movie's ratings in chronological order, paginated to bound row size for popular movies."""
    tables = Tables(spark, data_dir)
    return histories.paginate_movie_ratings(tables["ratings"], tables["movies"]).select(
        "movie_id",
        "page",
        size("entries").alias("entry_count"),
        join_with_spaces(col("entries")).alias("entries"),
    )


MOVIE_RATING_LISTS_SQL = sql.build_statement("""
    SELECT movie_id, ((position - 1) // 5000)::INT AS page, count(*)::INT AS entry_count,
        string_agg(concat(user_id, ':', printf('%.1f', rating), ':', ts), ' ' ORDER BY position) AS entries
    FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY ts, user_id, rating NULLS FIRST) AS position
          FROM ratings SEMI JOIN movies USING (movie_id))
    GROUP BY ALL
""")


def liked_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item2vec corpus: each user's liked movies in chronological order, as sentences of up to 1,000 ids."""
    return histories.build_liked_sequences(
        histories.likes(Tables(spark, data_dir)["ratings"])
    ).select(
        "user_id",
        "piece",
        size("movie_ids").alias("movie_count"),
        join_with_spaces(col("movie_ids")).alias("sentence"),
    )


LIKED_SEQUENCES_SQL = sql.build_statement("""
    SELECT user_id, ((position - 1) // 1000)::INT AS piece, count(*)::INT AS movie_count,
        string_agg(movie_id, ' ' ORDER BY position) AS sentence
    FROM numbered_likes GROUP BY ALL
""")


def user_history_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's watched catalog movies in chronological order, with their movie card fields."""
    tables = Tables(spark, data_dir)
    return histories.build_history_cards(tables["ratings"], tables["movies"]).select(
        "user_id",
        "position",
        "movie_id",
        "rating",
        "ts",
        "title",
        "release_year",
        "rating_count",
        "avg_rating",
    )


USER_HISTORY_CARDS_SQL = sql.build_statement(f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY {sql.USER_ORDER}) AS position,
        movie_id, rating, ts, title, release_year, rating_count, avg_rating
    FROM ratings JOIN movie_summary USING (movie_id)
""")


def co_liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top 20 related movies, ranked by co-occurrence within five positions in users' likes."""
    return histories.find_co_liked_movies(
        histories.likes(Tables(spark, data_dir)["ratings"])
    )


CO_LIKED_MOVIES_SQL = sql.build_statement("""
    SELECT a.movie_id, row_number() OVER (PARTITION BY a.movie_id ORDER BY count(*) DESC, b.movie_id)::INT AS rank,
        b.movie_id AS other_id, count(*) AS pair_count
    FROM (SELECT *, position + unnest(range(-5, 6)) AS nearby FROM numbered_likes) a
    JOIN numbered_likes b ON a.user_id = b.user_id AND a.nearby = b.position AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id QUALIFY rank <= 20
""")
