"""Queries for the movie and user tables, and the charts and cards derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col

from matinee.functions.text import join_with_spaces
from matinee.operators import catalog, charts, profiles
from matinee.operators.retrieval import SIMILAR_POOL_SIZE
from matinee.plans.catalog import write_catalog, write_genre_index, write_profiles
from matinee.plans.serving import load_movie_summary
from matinee.queries import sql
from matinee.sources.tables import Tables
from matinee.sources.workspace import new_folder

_TOP_MOVIE_COLUMNS = (
    "sort_by",
    "rank",
    "movie_id",
    "release_year",
    "rating_count",
    "avg_rating",
)


def build_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movie catalog that backs all pages, and return it with its array columns flattened."""
    paths = Tables(spark, data_dir).paths(
        "movies", "movie_links", "ratings", "movie_vectors"
    )
    return write_catalog(spark, *paths, new_folder(spark, "catalog")).select(
        "movie_id",
        "title",
        "release_year",
        array_join("genres", "|").alias("genres"),
        "imdb_id",
        "tmdb_id",
        "rating_count",
        "avg_rating",
        join_with_spaces(col("top_ratings.user_id")).alias("top_raters"),
        array_size("emb").alias("vector_length"),
    )


MOVIE_CATALOG_SQL = sql.build_statement("""
    SELECT movie_id, title, release_year, coalesce(array_to_string(genres, '|'), '') AS genres, imdb_id, tmdb_id,
        rating_count, avg_rating, coalesce(top_raters, '') AS top_raters, len(emb)::INT AS vector_length
    FROM movie_summary
    LEFT JOIN links USING (movie_id)
    LEFT JOIN (SELECT movie_id, string_agg(user_id, ' ' ORDER BY rank) AS top_raters FROM top_ratings GROUP BY ALL)
        USING (movie_id)
    LEFT JOIN movie_vectors USING (movie_id)
""")


def build_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user profiles table, and return it with each vector replaced by its length."""
    paths = Tables(spark, data_dir).paths("ratings", "user_vectors")
    users = write_profiles(spark, *paths, new_folder(spark, "profiles"))
    return users.withColumn("vector_length", array_size("emb")).drop("emb")


USER_PROFILES_SQL = sql.build_statement("""
    SELECT p.*, len(emb)::INT AS vector_length FROM profiles p LEFT JOIN user_vectors USING (user_id)
""")


def home_page_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 top-rated movies for each of the seven home page genres."""
    shelves = charts.home_page(load_movie_summary(Tables(spark, data_dir)))
    return shelves.select(
        "genre",
        "rank",
        "movie_id",
        "title",
        "release_year",
        "rating_count",
        "avg_rating",
    )


HOME_PAGE_SHELVES_SQL = sql.build_statement(f"""
    SELECT * EXCLUDE (genres) FROM genre_ranks WHERE rank <= 10 AND genre IN {sql.HOME_GENRES}
""")


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10,000 top-rated movies (the retrieval candidates) and the 10,000 newest."""
    return charts.overall_charts(
        load_movie_summary(Tables(spark, data_dir)), SIMILAR_POOL_SIZE
    ).select(*_TOP_MOVIE_COLUMNS)


TOP_MOVIES_SQL = sql.build_statement("""
    SELECT sort_by,
        row_number() OVER (
            PARTITION BY sort_by ORDER BY if(sort_by = 'rating', avg_rating, release_year) DESC, movie_id)::INT AS rank,
        movie_id, release_year, rating_count, avg_rating
    FROM (SELECT *, unnest(['rating', 'releaseYear']) AS sort_by FROM movie_summary)
    QUALIFY rank <= 10000
""")


def top_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 top-rated and 100 newest movies for each genre page."""
    summary = load_movie_summary(Tables(spark, data_dir))
    pages = charts.genre_charts(
        summary, charts.GENRE_PAGE_SIZE, list(charts.SORT_COLUMNS)
    )
    return pages.select("genre", *_TOP_MOVIE_COLUMNS)


TOP_MOVIES_BY_GENRE_SQL = sql.build_statement("""
    SELECT genre, sort_by,
        row_number() OVER (PARTITION BY genre, sort_by
            ORDER BY if(sort_by = 'rating', avg_rating, release_year) DESC, movie_id)::INT AS rank,
        movie_id, release_year, rating_count, avg_rating
    FROM (SELECT *, unnest(['rating', 'releaseYear']) AS sort_by FROM movie_summary JOIN movie_genres USING (movie_id))
    QUALIFY rank <= 100
""")


def genre_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index from each genre to its movies."""
    return write_genre_index(
        spark, Tables(spark, data_dir).path("movies"), new_folder(spark, "genre-index")
    )


GENRE_INDEX_SQL = sql.build_statement("""
    SELECT genre, movie_id, row_number() OVER (PARTITION BY genre ORDER BY movie_id) AS position,
        count(*) OVER (PARTITION BY genre) AS genre_size
    FROM movie_genres
""")


def top_ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest ratings for each catalog movie."""
    tables = Tables(spark, data_dir)
    return catalog.top_ratings(tables["ratings"]).join(
        tables["movies"].select("movie_id"), "movie_id"
    )


TOP_RATINGS_SQL = sql.build_statement("FROM top_ratings")


def movie_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display fields for each movie: title, year, rounded rating, genres and external links."""
    tables = Tables(spark, data_dir)
    return catalog.movie_cards(
        catalog.with_links(load_movie_summary(tables), tables["movie_links"])
    )


def _format_rating_sql(column: str) -> str:
    decimal_sql = f"printf('%.30f', {column})::DECIMAL(38, 30)"
    return f"if({column} > 0 AND round({decimal_sql}, 2) < 1, round({decimal_sql}, 2)::VARCHAR, round({decimal_sql}, 1)::VARCHAR)"


MOVIE_CARDS_SQL = sql.build_statement(f"""
    SELECT movie_id, title, release_year, coalesce(array_to_string(genres, ', '), '') AS genre_text, rating_count,
        {_format_rating_sql("avg_rating")} AS rating_text,
        'https://imdb.example/title/tt' || imdb_id AS imdb_url, 'https://tmdb.example/movie/' || tmdb_id AS tmdb_url
    FROM movie_summary LEFT JOIN links USING (movie_id)
""")


def user_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display fields for each user: rating count and rounded mean, highest and lowest rating."""
    return profiles.format_user_cards(
        profiles.compute_user_profiles(Tables(spark, data_dir)["ratings"])
    )


USER_CARDS_SQL = sql.build_statement(f"""
    SELECT user_id, rating_count, {_format_rating_sql("avg_rating")} AS avg_text,
        {_format_rating_sql("highest_rating")} AS highest_text, {_format_rating_sql("lowest_rating")} AS lowest_text
    FROM profiles
""")
