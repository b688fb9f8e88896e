"""Chronological rating histories per user and per movie. No operator collects an unbounded history into one row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    stack,
    struct,
)

from matinee.functions.ratings import LIKE_THRESHOLD, MOVIE_ORDER, USER_ORDER, is_like
from matinee.operators.catalog import (
    parse_movies,
    filter_ratings_by_movies,
    with_rating_summary,
)
from matinee.operators.skew import (
    LookbackWindow,
    lookup_join,
    lookup_join_small,
    paginate,
    top_n_per_key,
    with_row_number,
)
from matinee.operators.statistics import movie_statistics
from matinee.sources.workspace import materialize

LIKE_ORDER = ("ts", "movie_id")

PAGE_SIZE = 5_000

# item2vec: maximum likes per sequence, context window size, and minimum likes for a movie to get an embedding.
MAX_SEQUENCE_LENGTH = 1_000
CONTEXT_WINDOW = 5
MIN_LIKES = 5


def likes(ratings: DataFrame, threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """Return ``user_id``, ``movie_id`` and ``ts`` for every like, without deduplicating."""
    return ratings.filter(is_like(threshold)).select("user_id", "movie_id", "ts")


def build_liked_sequences(
    liked: DataFrame,
    length: int = MAX_SEQUENCE_LENGTH,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Collect each user's likes chronologically into ``movie_ids``, in numbered chunks of up to ``length``."""
    chunks = paginate(
        liked, "user_id", LIKE_ORDER, length, col("movie_id"), skewed_like
    )
    return chunks.toDF("user_id", "piece", "movie_ids")


def hold_out_last(liked: DataFrame) -> DataFrame:
    """Remove each user's likes of their last liked movie and add its id to their remaining rows as ``target_id``."""
    targets = liked.groupBy("user_id").agg(
        F.max(struct(*LIKE_ORDER))["movie_id"].alias("target_id")
    )
    return lookup_join(liked, targets, "user_id", skewed_like=liked).filter(
        col("movie_id") != col("target_id")
    )


def find_co_liked_movies(
    liked: DataFrame, size: int = 20, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Find each movie's top ``size`` co-occurring movies within ``window`` positions in users' like sequences.

    Each like is paired only with the preceding ``window`` likes, so the pair count is linear in the input size.
    """
    lookback = LookbackWindow("user_id", LIKE_ORDER, window)
    preceding_ids = array(
        *(
            lag("movie_id", offset).over(lookback.window)
            for offset in range(1, window + 1)
        )
    )
    contexts = lookback.merge(
        lookback.arrange(lookback.split(liked)).withColumn("earlier", preceding_ids)
    )
    pair_counts = (
        contexts.select("movie_id", explode("earlier").alias("other_id"))
        .filter(col("movie_id") != col("other_id"))
        .groupBy(
            least("movie_id", "other_id").alias("low"),
            greatest("movie_id", "other_id").alias("high"),
        )
        .agg(count("*").alias("pair_count"))
    )
    symmetric_counts = pair_counts.select(
        stack(lit(2), "low", "high", "high", "low").alias("movie_id", "other_id"),
        "pair_count",
    )
    top_pairs = top_n_per_key(
        symmetric_counts, ["movie_id"], [desc("pair_count"), "other_id"], size
    )
    return top_pairs.select("movie_id", "rank", "other_id", "pair_count")


def paginate_movie_ratings(
    ratings: DataFrame, movies: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each catalog movie's ratings chronologically as ``user_id:rating:ts`` entries."""
    entry = concat_ws(
        ":", "user_id", coalesce(col("rating").cast("string"), lit("")), "ts"
    )
    return paginate(
        filter_ratings_by_movies(ratings, movies),
        "movie_id",
        MOVIE_ORDER,
        page_size,
        entry,
        skewed_like=ratings,
    )


def build_history_cards(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Number each user's ratings of catalog movies chronologically and join the movie summaries.

    Unknown movies are far fewer than known ones, so an anti join can usually drop their ratings without a shuffle.
    """
    statistics = materialize(
        movie_statistics(ratings).select("movie_id", "rating_count", "avg_rating")
    )
    unknown_movies = materialize(
        statistics.select("movie_id").join(movies, "movie_id", "left_anti")
    )
    catalog_ratings = lookup_join_small(
        ratings, unknown_movies, "movie_id", "left_anti"
    ).dropna(subset="movie_id")
    numbered_ratings = with_row_number(
        catalog_ratings, ["user_id"], USER_ORDER, skewed_like=ratings
    )
    summary = materialize(with_rating_summary(parse_movies(movies), statistics))
    return lookup_join(numbered_ratings, summary, "movie_id", skewed_like=ratings)


def compute_rating_gaps(ratings: DataFrame) -> DataFrame:
    """Compute ``gap_seconds`` between each user's consecutive ratings."""
    lookback = LookbackWindow("user_id", ["ts"], 1)
    timestamps = lookback.arrange(lookback.split(ratings.select("user_id", "ts")))
    gaps = lookback.merge(
        timestamps.withColumn(
            "gap_seconds", col("ts") - lag("ts").over(lookback.window)
        )
    )
    return gaps.filter(col("position") > 1).select("user_id", "gap_seconds")
