"""Consistency and coverage reports for the tables, the delivered feeds and the feature store."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from matinee.functions.movies import explode_genres, genre_list
from matinee.operators.embeddings import filter_valid_vectors
from matinee.operators.histories import MIN_LIKES
from matinee.operators.skew import union_all
from matinee.operators.statistics import movie_statistics
from matinee.sources.deliveries import FEEDS, accepted, parse_feed
from matinee.sources.store import MOVIE_FEATURE_KEYS, read_features
from matinee.sources.workspace import materialize

# Stored means are rounded to two decimals, so a current value may be off by up to 0.005.
STORED_MEAN_TOLERANCE = 0.0051


def orphan_audit(
    reference: DataFrame, key: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each table's rows, its orphan rows and ids (not in ``reference``), and the reference ids it is missing.

    All tables are counted by id in a single aggregation, which avoids joins.
    """
    sources = [reference, *tables.values()]
    tagged = union_all(
        [df.select(key, lit(index).alias("source")) for index, df in enumerate(sources)]
    )
    counts = [count_if(col("source") == index) for index in range(len(sources))]
    per_id = tagged.groupBy(key).agg(*counts).toDF(key, "known", *tables)
    is_known = col("known") > 0

    def audit_table(name: str) -> Column:
        row_count = col(name)
        return struct(
            lit(name).alias("table_name"),
            _sum_or_zero(row_count).alias("row_count"),
            _sum_or_zero(when(~is_known, row_count)).alias("orphan_rows"),
            count_if(~is_known & (row_count > 0)).alias("orphan_ids"),
            count_if(is_known & (row_count == 0)).alias("uncovered_ids"),
        )

    return per_id.agg(array(*map(audit_table, tables)).alias("audits")).select(
        inline("audits")
    )


def load_report(lines: DataFrame) -> DataFrame:
    """Count the rejected, orphan, loaded and duplicate lines per feed for an initial load from ``lines`` alone.

    Known movies come from the movies feed and known users from the ratings feed. Orphan ratings are loaded; other
    orphans are not.
    """
    feed = col("feed")
    line_count = col("lines")
    is_valid = col("reason").isNull()
    per_record = materialize(
        parse_feed(lines, *FEEDS).groupBy(feed, "reason", "movie_id", "user_id").count()
    )

    # User vectors are checked against the known users, and all other lines against the known movies.
    is_user_feed = (feed == "user_vectors").alias("is_user")
    foreign_key = (
        when(is_user_feed, col("user_id")).otherwise(col("movie_id")).alias("id")
    )
    per_id = per_record.groupBy(feed, "reason", is_user_feed, foreign_key).agg(
        F.sum("count").alias("lines"), count("*").alias("records")
    )
    reference = accepted(per_record).filter(feed.isin("movies", "ratings"))
    known_ids = reference.select(
        feed == "ratings", coalesce("user_id", "movie_id"), lit(True)
    ).distinct()
    joined = per_id.join(
        known_ids.toDF("is_user", "id", "known"), ["is_user", "id"], "left"
    )

    is_orphan = is_valid & col("known").isNull()
    is_loaded = is_valid & ((feed == "ratings") | ~is_orphan)
    all_feeds = per_record.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(FEEDS))).alias("feed")
    )
    return (
        union_all([joined, all_feeds])
        .groupBy(feed)
        .agg(
            _sum_or_zero(line_count).alias("data_lines"),
            _sum_or_zero(when(~is_valid, line_count)).alias("rejected_lines"),
            _sum_or_zero(when(is_orphan, line_count)).alias("orphan_lines"),
            _sum_or_zero(when(is_loaded, line_count)).alias("loaded_lines"),
            _sum_or_zero(when(is_loaded, line_count - col("records"))).alias(
                "repeated_lines"
            ),
        )
    )


def genre_coverage(
    movies: DataFrame, ratings: DataFrame, vectors: DataFrame, factors: DataFrame
) -> DataFrame:
    """Report movie coverage counts per genre, and the fraction of ratings covered by both retrieval and the ranker."""
    rating_count = col("rating_count")
    has_vector = col("has_vector")
    has_factors = col("has_factors")
    per_movie = (
        movies.join(movie_statistics(ratings), "movie_id", "left")
        .join(
            filter_valid_vectors(vectors).select(
                "movie_id", lit(True).alias("has_vector")
            ),
            "movie_id",
            "left",
        )
        .join(
            factors.select("movie_id", lit(True).alias("has_factors")),
            "movie_id",
            "left",
        )
    )
    return (
        per_movie.select("*", explode_genres(genre_list(col("genres"))))
        .groupBy("genre")
        .agg(
            count("*").alias("movie_count"),
            count(rating_count).alias("rated_movies"),
            count_if(col("like_count") >= MIN_LIKES).alias("trainable_movies"),
            count(has_vector).alias("vector_movies"),
            count(has_factors).alias("factor_movies"),
            _sum_or_zero(rating_count).alias("rating_rows"),
            try_divide(
                _sum_or_zero(when(has_vector & has_factors, rating_count)),
                F.sum(rating_count),
            ).alias("covered_share"),
        )
    )


def feature_store_drift(ratings: DataFrame, store: DataFrame) -> DataFrame:
    """Classify each rated movie's stored count and mean as ``missing``, ``unreadable``, ``current`` or ``stale``."""
    features = read_features(
        store,
        MOVIE_FEATURE_KEYS,
        {"movie_rating_count": "bigint", "movie_avg_rating": "double"},
    )
    stored_count = col("movie_rating_count")
    stored_avg = col("movie_avg_rating")
    is_current = (stored_count == col("rating_count")) & (
        F.abs(stored_avg - col("avg_rating")) < STORED_MEAN_TOLERANCE
    )
    status = (
        when(col("field_count").isNull(), "missing")
        .when(stored_count.isNull() | stored_avg.isNull(), "unreadable")
        .when(is_current, "current")
        .otherwise("stale")
    )
    stored_cols = (
        stored_count.alias("stored_count"),
        stored_avg.alias("stored_avg"),
        status.alias("status"),
    )
    joined = movie_statistics(ratings).join(features, "movie_id", "left")
    return joined.select("movie_id", "rating_count", "avg_rating", *stored_cols)


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))
