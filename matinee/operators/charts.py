"""Top-rated and newest movies, overall and per genre. All charts take the output of ``catalog.movie_summary``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, desc, inline, lit, row_number, struct

from matinee.functions.movies import explode_genres
from matinee.operators.skew import top_n_per_key, union_all

# Maps each supported sort key to the column it sorts by, in descending order.
SORT_COLUMNS = {"rating": "avg_rating", "releaseYear": "release_year"}

# The genres shown as home page shelves, and the number of movies per shelf and per genre page.
HOME_GENRES = (
    "Thriller",
    "Action",
    "Adventure",
    "Romance",
    "Animation",
    "Comedy",
    "Drama",
)
SHELF_SIZE = 10
GENRE_PAGE_SIZE = 100


def sort_value(sort_by: str | None) -> Column:
    """Return the value a chart sorts by, descending. Without a sort key, all movies tie and are ordered by id."""
    if sort_by is None:
        return lit(0.0)
    if sort_by not in SORT_COLUMNS:
        raise ValueError(
            f"unknown sort key {sort_by!r}; choose from {sorted(SORT_COLUMNS)}"
        )
    return col(SORT_COLUMNS[sort_by]).cast("double")


def top_movies(
    summary: DataFrame, size: int, sort_by: str | None = "rating"
) -> DataFrame:
    """Return the top ``size`` movies in the catalog. No minimum rating count is applied."""
    return summary.orderBy(sort_value(sort_by).desc(), "movie_id").limit(size)


def overall_charts(
    summary: DataFrame, size: int, sort_keys: Sequence[str] = tuple(SORT_COLUMNS)
) -> DataFrame:
    """Return ``top_movies`` for each sort key, with ``sort_by`` and ``rank``."""
    charts = [
        top_movies(summary, size, key).withColumns(
            {"sort_by": lit(key), "_value": sort_value(key)}
        )
        for key in sort_keys
    ]
    rank = row_number().over(
        Window.partitionBy("sort_by").orderBy(desc("_value"), "movie_id")
    )
    return union_all(charts).withColumn("rank", rank).drop("_value")


def genre_charts(
    summary: DataFrame, size: int, sort_keys: Sequence[str | None] = ("rating",)
) -> DataFrame:
    """Return the top ``size`` movies per genre and sort key, with ``genre``, ``sort_by`` and ``rank``."""
    sort_structs = [
        struct(
            lit(key).cast("string").alias("sort_by"), sort_value(key).alias("_value")
        )
        for key in sort_keys
    ]
    entries = summary.select("*", explode_genres(col("genres"))).select(
        "*", inline(array(*sort_structs))
    )
    return top_n_per_key(
        entries, ["genre", "sort_by"], [desc("_value"), "movie_id"], size
    ).drop("_value")


def home_page(
    summary: DataFrame, genres: Sequence[str] = HOME_GENRES, size: int = SHELF_SIZE
) -> DataFrame:
    """Return the top-rated movies for each of the given home page genres."""
    return genre_charts(summary, size).filter(col("genre").isin(*genres))
