"""The movie catalog used to serve pages. Links, ratings and vectors for unknown movies are excluded."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    struct,
)

from matinee.functions.aggregates import collect_ordered_list
from matinee.functions.movies import (
    bare_title,
    explode_genres,
    genre_list,
    release_year,
)
from matinee.functions.text import star_text, trim_to_null
from matinee.operators.skew import (
    lookup_join,
    top_n_per_key,
    union_all,
    with_row_number,
)
from matinee.operators.statistics import movie_statistics
from matinee.sources.workspace import materialize

TOP_RATINGS = 10

# URL prefixes for the external ids on a movie card.
IMDB_URL = "https://imdb.example/title/tt"
TMDB_URL = "https://tmdb.example/movie/"


def parse_movies(movies: DataFrame) -> DataFrame:
    """Return ``movie_id``, ``title`` without the year, ``release_year`` (0 if missing) and the ``genres`` array."""
    return movies.select(
        "movie_id",
        bare_title(col("title")).alias("title"),
        coalesce(release_year(col("title")), lit(0)).alias("release_year"),
        genre_list(col("genres")).alias("genres"),
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return one row per ``genre`` and ``movie_id``, deduplicating each movie's genres."""
    return movies.select(explode_genres(genre_list(col("genres"))), "movie_id")


def with_rating_summary(catalog: DataFrame, statistics: DataFrame) -> DataFrame:
    """Add ``rating_count`` and ``avg_rating`` from per-movie statistics; both are 0 for an unrated movie."""
    summary = statistics.select("movie_id", "rating_count", "avg_rating")
    return catalog.join(summary, "movie_id", "left").fillna(
        0, ["rating_count", "avg_rating"]
    )


def movie_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return every movie's parsed metadata with its rating count and mean."""
    return with_rating_summary(parse_movies(movies), movie_statistics(ratings))


def clean_links(links: DataFrame) -> DataFrame:
    """Trim external ids and convert blanks to null. Ids stay strings to preserve leading zeros."""
    return links.select(
        "movie_id",
        *(trim_to_null(col(name)).alias(name) for name in ("imdb_id", "tmdb_id")),
    )


def with_links(catalog: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``imdb_id`` and ``tmdb_id``, null for a movie without a link."""
    return catalog.join(clean_links(links), "movie_id", "left")


def filter_by_movies(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Filter a table with one row per movie, such as vectors or links, to the ``movie_id`` values in ``movies``."""
    return df.join(movies.select("movie_id"), "movie_id", "left_semi")


def filter_ratings_by_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ratings whose ``movie_id`` occurs in ``movies``."""
    return lookup_join(
        ratings,
        movies.select("movie_id"),
        "movie_id",
        how="left_semi",
        skewed_like=ratings,
    )


def top_ratings(ratings: DataFrame, size: int = TOP_RATINGS) -> DataFrame:
    """Return the highest non-null ratings for each movie, breaking ties by earliest timestamp."""
    non_null_ratings = ratings.filter(col("rating").isNotNull())
    ranked = top_n_per_key(
        non_null_ratings, ["movie_id"], [desc("rating"), "ts", "user_id"], size
    )
    return ranked.select("movie_id", "rank", "user_id", "rating", "ts")


def top_rating_lists(ratings: DataFrame, size: int = TOP_RATINGS) -> DataFrame:
    """Collect ``top_ratings`` into one array per movie, ordered by rank."""
    ordered_ratings = collect_ordered_list(
        col("rank"), struct("user_id", "rating", "ts")
    )
    return (
        top_ratings(ratings, size)
        .groupBy("movie_id")
        .agg(ordered_ratings.alias("top_ratings"))
    )


def build_catalog(
    movies: DataFrame,
    links: DataFrame,
    ratings: DataFrame,
    vectors: DataFrame | None = None,
) -> DataFrame:
    """Build one row per movie with its summary, links, top ten ratings and, if vectors are given, ``emb``."""
    catalog = (
        with_links(movie_summary(movies, ratings), links)
        .join(top_rating_lists(ratings), "movie_id", "left")
        .withColumn("top_ratings", coalesce("top_ratings", array()))
    )
    return catalog if vectors is None else catalog.join(vectors, "movie_id", "left")


def require_unique(key: str, tables: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` with a few examples if any of the tables contains duplicate keys."""
    keys = union_all(
        [df.select(lit(name).alias("table"), key) for name, df in tables.items()]
    )
    duplicates = keys.groupBy("table", key).count().filter(col("count") > 1).take(5)
    if duplicates:
        examples = ", ".join(f"{row[key]} in {row['table']}" for row in duplicates)
        raise ValueError(
            f"{key} must be unique, but these occur more than once: {examples}"
        )


def movie_cards(
    catalog: DataFrame, imdb_url: str = IMDB_URL, tmdb_url: str = TMDB_URL
) -> DataFrame:
    """Format the display columns for movie cards from movie summaries joined with links."""
    return catalog.select(
        "movie_id",
        "title",
        "release_year",
        array_join("genres", ", ").alias("genre_text"),
        "rating_count",
        star_text(col("avg_rating")).alias("rating_text"),
        concat(lit(imdb_url), "imdb_id").alias("imdb_url"),
        concat(lit(tmdb_url), "tmdb_id").alias("tmdb_url"),
    )


def genre_index(movies: DataFrame) -> DataFrame:
    """Build an inverted index from genre to movies, with ``position`` (ordered by movie id) and ``genre_size``."""
    members = movie_genres(movies)
    sizes = members.groupBy("genre").agg(count("*").alias("genre_size"))
    return lookup_join(
        with_row_number(members, ["genre"], ["movie_id"]),
        materialize(sizes),
        "genre",
        skewed_like=members,
    )
