"""Rating statistics, stored as additive totals that can be merged across partitions, deliveries and micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from matinee.functions.aggregates import stddev_from_totals, mean_from_totals
from matinee.functions.ratings import is_like

TOTALS_SCHEMA = "rating_count bigint, like_count bigint, score_count bigint, score_sum double, score_squares double"


def aggregate_rating_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute each key's row count and like count, plus the count, sum and sum of squares of its non-null ratings."""
    rating = col("rating")
    return ratings.groupBy(*keys).agg(
        count("*").alias("rating_count"),
        count_if(is_like()).alias("like_count"),
        count(rating).alias("score_count"),
        F.sum(rating).alias("score_sum"),
        F.sum(rating * rating).alias("score_squares"),
    )


def combine_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Merge partial totals by summing every non-key column per key."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in totals.columns if name not in keys)
    )


def with_statistics(totals: DataFrame) -> DataFrame:
    """Add ``avg_rating`` and ``rating_stddev`` computed from the totals, defaulting to 0 where undefined."""
    score_count = col("score_count")
    score_sum = col("score_sum")
    sum_of_squares = col("score_squares")
    return totals.withColumns(
        {
            "avg_rating": mean_from_totals(score_count, score_sum),
            "rating_stddev": stddev_from_totals(score_count, score_sum, sum_of_squares),
        }
    )


def movie_statistics(ratings: DataFrame) -> DataFrame:
    """Compute the rating count, like count, mean and sample standard deviation per rated movie, in the catalog or not."""
    statistics = with_statistics(aggregate_rating_totals(ratings, "movie_id"))
    return statistics.select(
        "movie_id", "rating_count", "like_count", "avg_rating", "rating_stddev"
    )
