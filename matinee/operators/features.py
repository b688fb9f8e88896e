"""Feature engineering for training samples: seven movie features and ten user features.

Movie features aggregate all input ratings of the movie. User features aggregate the user's previous 100 ratings,
always excluding the current row.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    lit,
    split,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from matinee import settings
from matinee.functions.aggregates import (
    distinct_by_frequency,
    stddev_from_totals,
    mean_from_totals,
    array_to_columns,
)
from matinee.functions.movies import genre_list, release_year
from matinee.functions.ratings import USER_ORDER, is_like
from matinee.kernels.frames import trailing_favourites
from matinee.operators.sampling import with_label
from matinee.operators.skew import LookbackWindow, SortOrder, lookup_join, top_n_per_key
from matinee.operators.statistics import movie_statistics
from matinee.sources.workspace import materialize

# Default for a missing release year, and the number of preceding ratings used for user features.
DEFAULT_YEAR = 1990
HISTORY_DEPTH = 100

MOVIE_GENRES = ("movie_genre1", "movie_genre2", "movie_genre3")
USER_GENRES = (
    "user_genre1",
    "user_genre2",
    "user_genre3",
    "user_genre4",
    "user_genre5",
)

# Feature columns and their types, in sample file column order.
MOVIE_FEATURES = {
    "release_year": "int",
    **dict.fromkeys(MOVIE_GENRES, "string"),
    "movie_rating_count": "bigint",
    "movie_avg_rating": "double",
    "movie_rating_stddev": "double",
}
USER_STATISTICS = {
    "user_avg_rating": "double",
    "user_rating_stddev": "double",
    "user_avg_release_year": "int",
    "user_release_year_stddev": "double",
    "user_rating_count": "bigint",
}
USER_FEATURES = {**USER_STATISTICS, **dict.fromkeys(USER_GENRES, "string")}
MOVIE_STATISTIC_NAMES = {
    name: f"movie_{name}" for name in ("rating_count", "avg_rating", "rating_stddev")
}
SAMPLE_COLUMNS = (
    "movie_id",
    "user_id",
    "rating",
    "ts",
    "label",
    *MOVIE_FEATURES,
    *USER_FEATURES,
)


def parse_movie_attributes(movies: DataFrame) -> DataFrame:
    """Parse ``release_year`` and the ``genres`` array once per movie rather than once per rating."""
    return movies.select(
        "movie_id",
        release_year(col("title")).alias("release_year"),
        genre_list(col("genres")).alias("genres"),
    )


def compute_movie_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the seven features and full ``genres`` array for every movie in ``ratings``, even if not in the catalog.

    The statistics cover exactly the ratings passed in. Pass only training rows to avoid leaking test labels.
    """
    statistics = movie_statistics(ratings).withColumnsRenamed(MOVIE_STATISTIC_NAMES)
    enriched = _with_movie_defaults(
        statistics.join(parse_movie_attributes(movies), "movie_id", "left")
    )
    return enriched.withColumns(array_to_columns(col("genres"), MOVIE_GENRES)).select(
        "movie_id", *MOVIE_FEATURES, "genres"
    )


def with_movie_columns(
    df: DataFrame, per_movie: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Join the output of ``parse_movie_attributes`` or ``compute_movie_features`` onto ``df``.

    Unmatched movies get the default year and no genres.
    """
    return _with_movie_defaults(
        lookup_join(df, per_movie, "movie_id", skewed_like=skewed_like)
    )


def with_movie_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the seven movie features to each rating, computed from all input ratings of that movie."""
    per_movie = materialize(compute_movie_features(ratings, movies).drop("genres"))
    return lookup_join(ratings, per_movie, "movie_id", skewed_like=ratings)


def compute_trailing_features(
    ratings: DataFrame,
    per_movie: DataFrame,
    depth: int = HISTORY_DEPTH,
    genres: bool = True,
    order: SortOrder = USER_ORDER,
) -> DataFrame:
    """Return each rating with its ``position`` in the user's history, the ``per_movie`` columns and the user features.

    ``genres=False`` skips the top five genres, the only step that runs outside the JVM.
    """
    lookback = LookbackWindow("user_id", order, depth)
    df = lookback.arrange(
        with_movie_columns(lookback.split(ratings), per_movie, skewed_like=ratings)
    )
    df = _with_trailing_statistics(df, lookback)
    return lookback.merge(
        _with_trailing_genres(df, lookback) if genres else df.drop("genres")
    )


def compute_trailing_genres(
    ratings: DataFrame, movies: DataFrame, depth: int = HISTORY_DEPTH
) -> DataFrame:
    """Add only ``position`` and the top five liked genres from the user's preceding ratings to each rating."""
    lookback = LookbackWindow("user_id", USER_ORDER, depth)
    df = with_movie_columns(
        lookback.split(ratings), parse_movie_attributes(movies), skewed_like=ratings
    )
    return lookback.merge(
        _with_trailing_genres(lookback.arrange(df.drop("release_year")), lookback)
    )


def build_training_samples(
    ratings: DataFrame, movies: DataFrame, depth: int = HISTORY_DEPTH
) -> DataFrame:
    """Build one labelled 22-column training sample per rating."""
    per_movie = materialize(compute_movie_features(ratings, movies))
    return with_label(compute_trailing_features(ratings, per_movie, depth)).select(
        *SAMPLE_COLUMNS
    )


def compute_latest_user_features(
    ratings: DataFrame,
    movies: DataFrame,
    *extra_aggs: Column,
    depth: int = HISTORY_DEPTH,
) -> DataFrame:
    """Compute ``last_ts`` and the user features as of each user's latest rating.

    Movies are joined first so that ranking and aggregation share one shuffle by user. Each task shuffles only a user's
    latest rating and the ``depth`` ratings before it, with genres encoded as a delimited string, which is far smaller
    than an array. ``extra_aggs`` are evaluated over these rows.
    """
    enriched = with_movie_columns(
        ratings, parse_movie_attributes(movies), skewed_like=ratings
    )
    enriched = enriched.withColumn("genres", when(is_like(), array_join("genres", "|")))
    recent = top_n_per_key(
        enriched, ["user_id"], [desc(name) for name in USER_ORDER], depth + 1, "recency"
    )
    in_frame = col("recency") > 1
    genres = col("genres")
    totals = recent.groupBy("user_id").agg(
        F.max("ts").alias("last_ts"),
        *(
            F.sum(when(in_frame, term).otherwise(0)).alias(name)
            for name, term in _window_sum_terms().items()
        ),
        flatten(
            collect_list(when(in_frame & (genres != ""), split(genres, r"\|")))
        ).alias("liked_genres"),
        *extra_aggs,
    )
    return (
        _with_user_statistics(totals)
        .withColumn("liked_genres", distinct_by_frequency(col("liked_genres")))
        .withColumns(array_to_columns(col("liked_genres"), USER_GENRES))
        .drop("liked_genres")
    )


def fill_missing_features(df: DataFrame) -> DataFrame:
    """Fill null features with the defaults used in training: the default year, 0 and the empty genre."""
    features = {**MOVIE_FEATURES, **USER_FEATURES}
    defaults = {
        name: "" if dtype == "string" else 0 for name, dtype in features.items()
    } | {"release_year": DEFAULT_YEAR}
    return df.fillna(
        {name: value for name, value in defaults.items() if name in df.columns}
    )


def _with_movie_defaults(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "release_year": coalesce("release_year", lit(DEFAULT_YEAR)),
            "genres": coalesce("genres", array()),
        }
    )


def _window_sum_terms() -> dict[str, Column]:
    """Return the per-rating expressions to sum over a window frame."""
    rating = coalesce("rating", lit(0.0))
    year = col("release_year")
    return {
        "_rows": lit(1),
        "_scores": col("rating").isNotNull().cast("int"),
        "_score_sum": rating,
        "_score_squares": rating * rating,
        "_year_sum": year,
        "_year_squares": year * year,
    }


def _with_user_statistics(totals: DataFrame) -> DataFrame:
    """Derive the five numeric user features from the sums of ``_window_sum_terms``."""
    row_count = col("_rows")
    score_count = col("_scores")
    score_sum = col("_score_sum")
    year_sum = col("_year_sum")
    statistics = {
        "user_avg_rating": mean_from_totals(score_count, score_sum),
        "user_rating_stddev": stddev_from_totals(
            score_count, score_sum, col("_score_squares")
        ),
        "user_avg_release_year": mean_from_totals(row_count, year_sum).cast("int"),
        "user_release_year_stddev": stddev_from_totals(
            row_count, year_sum, col("_year_squares")
        ),
        "user_rating_count": row_count,
    }
    return totals.withColumns(statistics).drop(*_window_sum_terms())


def _with_trailing_statistics(df: DataFrame, lookback: LookbackWindow) -> DataFrame:
    """Add rolling user statistics, computing each frame's sum as the difference of two cumulative sums.

    Spark would re-aggregate a sliding frame for every row.
    """
    before_row = lookback.window.rowsBetween(Window.unboundedPreceding, -1)
    before_frame = lookback.window.rowsBetween(
        Window.unboundedPreceding, -1 - lookback.depth
    )
    totals = {
        name: coalesce(F.sum(term).over(before_row), lit(0))
        - coalesce(F.sum(term).over(before_frame), lit(0))
        for name, term in _window_sum_terms().items()
    }
    return _with_user_statistics(df.withColumns(totals))


def _with_trailing_genres(df: DataFrame, lookback: LookbackWindow) -> DataFrame:
    """Add the user's top genres using running counts per genre over the sorted partitions.

    A SQL implementation would build and count a large array for every row.
    """
    settings.batch_arrow_by_rows(df.sparkSession)
    kernel_input = df.withColumns(
        {"labels": when(is_like(), col("genres")), "reach": lookback.rows_behind()}
    )
    schema = StructType(
        df.drop("genres").schema.fields
        + [StructField(name, StringType()) for name in USER_GENRES]
    )
    count_genres = partial(
        trailing_favourites, depth=lookback.depth, slot_names=USER_GENRES
    )
    return lookback.in_order(kernel_input.drop("genres")).mapInArrow(
        count_genres, schema
    )
