"""Approximate aggregations using mergeable sketches, whose size does not grow with the ratings log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    stack,
    when,
    year,
)

from matinee.functions.movies import genre_list
from matinee.functions.ratings import is_like, rating_date
from matinee.operators.histories import compute_rating_gaps
from matinee.operators.skew import lookup_join, union_all
from matinee.operators.statistics import aggregate_rating_totals

# 2^14 HyperLogLog registers give a standard error below one percent.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
PERMILLES = (100, 500, 900, 990, 999)

ALL_YEARS = 0


def estimate_genre_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct users who rated (``raters``) and liked (``fans``) each genre per year.

    All-time rows have ``rating_year`` 0 and merge the yearly sketches to avoid rescanning the ratings.
    """
    genres = movies.select(
        "movie_id", array_distinct(genre_list(col("genres"))).alias("genres")
    )
    yearly_sketches = (
        lookup_join(ratings, genres, "movie_id", skewed_like=ratings)
        .select(
            "user_id",
            "rating",
            year(rating_date()).alias("year"),
            explode("genres").alias("genre"),
        )
        .groupBy("genre", "year")
        .agg(
            count("*").alias("rating_count"),
            hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("raters"),
            hll_sketch_agg(when(is_like(), col("user_id")), HLL_LG_CONFIG_K).alias(
                "fans"
            ),
        )
    )
    return (
        yearly_sketches.withColumn(
            "rating_year", explode(array("year", lit(ALL_YEARS)))
        )
        .groupBy("genre", "rating_year")
        .agg(
            F.sum("rating_count").alias("rating_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("raters", "fans")
            ),
        )
    )


def estimate_activity_quantiles(
    ratings: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Estimate quantiles of ratings and likes per user, ratings per movie, and seconds between a user's ratings."""
    user_measures = stack(
        lit(2),
        lit("ratings_per_user"),
        "rating_count",
        lit("likes_per_user"),
        "like_count",
    )
    measures = [
        aggregate_rating_totals(ratings, "user_id").select(user_measures),
        aggregate_rating_totals(ratings, "movie_id").select(
            lit("ratings_per_movie"), "rating_count"
        ),
        compute_rating_gaps(ratings).select(lit("gap_seconds"), "gap_seconds"),
    ]
    estimates = percentile_approx(
        "value", [permille / 1000 for permille in permilles], QUANTILE_ACCURACY
    )
    summaries = (
        union_all([df.toDF("measure", "value") for df in measures])
        .groupBy("measure")
        .agg(
            count("*").alias("value_count"),
            _to_labelled_map(permilles, estimates).alias("estimates"),
        )
    )
    quantiles = summaries.select(
        "*", explode("estimates").alias("permille", "estimate")
    )
    return quantiles.select("measure", "permille", "value_count", "estimate")


def _to_labelled_map(labels: Sequence[int], values: Column) -> Column:
    return map_from_arrays(lit(list(labels)), values)
