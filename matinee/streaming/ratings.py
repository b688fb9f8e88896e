"""Streaming jobs that maintain tables from the rating stream. Each returns its table's state when the stream stops.

Simple aggregates keep their state in Spark's state store and upsert the rows that changed. State that is a list, or
that needs a join, is merged into the output table instead: there the batch operators handle hot keys, whereas a
stateful function would receive all rows of a key in one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    lit,
    posexplode,
    struct,
    trunc,
)

from matinee.functions.ratings import USER_ORDER, rating_date
from matinee.functions.vectors import vector_sum
from matinee.operators.catalog import (
    parse_movies,
    movie_genres,
    filter_ratings_by_movies,
    top_rating_lists,
    with_rating_summary,
)
from matinee.operators.charts import SHELF_SIZE, genre_charts
from matinee.operators.embeddings import mean_vectors, sum_liked_vectors
from matinee.operators.features import USER_FEATURES, compute_latest_user_features
from matinee.operators.histories import likes
from matinee.operators.profiles import PROFILE_SCHEMA, compute_user_profiles
from matinee.operators.skew import top_n_per_key, union_all
from matinee.operators.statistics import (
    TOTALS_SCHEMA,
    combine_totals,
    movie_statistics,
    aggregate_rating_totals,
    with_statistics,
)
from matinee.sources import store
from matinee.sources.batches import KeyedTable
from matinee.sources.files import write_table
from matinee.sources.guard import guarded
from matinee.sources.tables import SCHEMAS
from matinee.sources.workspace import cached, materialize
from matinee.streaming.runner import Stream, run_stream

SUMMARY_SCHEMA = "movie_id bigint, rating_count bigint, avg_rating double"
LEADERBOARD_SCHEMA = f"genre string, rank int, {SUMMARY_SCHEMA}"
TOP_SCHEMA = "movie_id bigint, top_ratings array<struct<user_id: bigint, rating: double, ts: bigint>>"
FEATURE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in USER_FEATURES.items())
RECENT_SCHEMA = "recent array<struct<ts: bigint, movie_id: bigint, rating: double>>"

# State tables stored under a job's output directory, as name -> (schema, *key columns).
STATE_TABLES = {
    "current_ratings": (SCHEMAS["ratings"], "user_id", "movie_id"),
    "profiles": (PROFILE_SCHEMA, "user_id"),
    "movie_statistics": (SUMMARY_SCHEMA, "movie_id"),
    "monthly_genres": (
        f"month_start date, genre string, {TOTALS_SCHEMA}",
        "month_start",
        "genre",
    ),
    "top_ratings": (TOP_SCHEMA, "movie_id"),
    "user_features": (
        f"user_id bigint, last_ts bigint, {FEATURE_SCHEMA}, {RECENT_SCHEMA}",
        "user_id",
    ),
    "sums": ("user_id bigint, like_count bigint, total array<double>", "user_id"),
    "records": (SCHEMAS["store_entries"], *store.ENTRY_KEY),
}


def read_state_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the current rows of a table in ``STATE_TABLES``. Reading its files directly also returns superseded rows."""
    return _get_state_table(spark, output, name).read()


def _get_state_table(spark: SparkSession, output: str, name: str) -> KeyedTable:
    precedence = [desc("ts"), desc("rating")] if name == "current_ratings" else []
    return KeyedTable(
        spark, f"{output}/{name}", *STATE_TABLES[name], precedence=precedence
    )


@guarded
def follow_current_ratings(
    ratings: Stream, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user and movie, breaking timestamp ties by the higher rating.

    The table resolves conflicts by event time rather than batch order, so upserting a batch needs no table read.
    """
    table = _get_state_table(ratings.sparkSession, output, "current_ratings")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(top_n_per_key(batch_df, table.keys, table.precedence, 1), batch_id)

    run_stream(ratings, output, process_batch, interval)
    return table.read()


@guarded
def follow_user_profiles(
    ratings: Stream, output: str, interval: str | None = None
) -> DataFrame:
    """Create a profile on each user's first rating and keep its rating statistics up to date."""
    table = _get_state_table(ratings.sparkSession, output, "profiles")
    run_stream(
        compute_user_profiles(ratings),
        output,
        table.write,
        interval,
        output_mode="update",
    )
    return table.read()


@guarded
def follow_movie_summary(
    ratings: Stream, movies: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain the rating count and average rating of every catalog movie."""
    table = _get_state_table(ratings.sparkSession, output, "movie_statistics")
    run_stream(
        movie_statistics(ratings), output, table.write, interval, output_mode="update"
    )
    return with_rating_summary(movies.select("movie_id"), table.read())


@guarded
def follow_genre_leaderboard(
    ratings: Stream,
    movies: DataFrame,
    output: str,
    size: int = SHELF_SIZE,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the top-rated movies per genre. Statistics cover all movies, so one that drops out can re-enter."""
    spark = ratings.sparkSession
    path = f"{output}/leaderboard"
    table = _get_state_table(spark, output, "movie_statistics")

    def write_leaderboard() -> None:
        charts = genre_charts(
            with_rating_summary(parse_movies(movies), table.read()), size
        )
        write_table(charts.select("genre", "rank", *table.columns), path)

    def process_batch(updated_stats: DataFrame, batch_id: int) -> None:
        table.write(updated_stats, batch_id)
        write_leaderboard()

    run_stream(
        movie_statistics(ratings), output, process_batch, interval, output_mode="update"
    )
    if not table.batches():
        write_leaderboard()
    return spark.read.schema(LEADERBOARD_SCHEMA).parquet(path)


@guarded
def follow_monthly_genres(
    ratings: Stream, movies: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain rating count, like count and average per genre and UTC event-time month. Late data is never dropped."""
    table = _get_state_table(ratings.sparkSession, output, "monthly_genres")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_month = batch_df.withColumn("month_start", trunc(rating_date(), "month"))
        per_movie = aggregate_rating_totals(with_month, "month_start", "movie_id")
        deltas = (
            per_movie.join(movie_genres(movies), "movie_id")
            .drop("movie_id")
            .withColumn("changes", lit(1))
        )
        totals = combine_totals(
            union_all([deltas, table.read(before=batch_id)]), *table.keys
        )
        table.write(totals.filter(col("changes") > 0), batch_id)

    run_stream(ratings, output, process_batch, interval)
    return with_statistics(table.read()).select(
        *table.keys, "rating_count", "like_count", "avg_rating"
    )


@guarded
def follow_top_ratings(
    ratings: Stream, movies: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain the ten highest ratings of every catalog movie."""
    table = _get_state_table(ratings.sparkSession, output, "top_ratings")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            previous = table.read(before=batch_id, only=batch_df).select(
                "movie_id", inline("top_ratings")
            )
            table.write(
                top_rating_lists(
                    filter_ratings_by_movies(batch_df, movies).unionByName(previous)
                ),
                batch_id,
            )

    run_stream(ratings, output, process_batch, interval)
    ranked = table.read().select(
        "movie_id", posexplode("top_ratings").alias("place", "top")
    )
    return ranked.select("movie_id", (col("place") + 1).alias("rank"), "top.*")


@guarded
def follow_user_features(
    ratings: Stream, movies: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain the features of each user's latest sample.

    Each row also stores the user's last 101 ratings, enough to recompute the features when a rating arrives late.
    """
    table = _get_state_table(ratings.sparkSession, output, "user_features")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        recent_agg = collect_list(struct(*USER_ORDER)).alias("recent")
        with cached(batch_df):
            previous = table.read(before=batch_id, only=batch_df).select(
                "user_id", inline("recent")
            )
            table.write(
                compute_latest_user_features(
                    batch_df.unionByName(previous), movies, recent_agg
                ),
                batch_id,
            )

    run_stream(ratings, output, process_batch, interval)
    return table.read().drop("recent")


@guarded
def follow_user_vectors(
    ratings: Stream, movie_vectors: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain each user's vector, storing the running sum in one table and the serving record in another."""
    spark = ratings.sparkSession
    sums = _get_state_table(spark, output, "sums")
    records = _get_state_table(spark, output, "records")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            deltas = materialize(
                sum_liked_vectors(batch_df, movie_vectors).select(sums.columns)
            )
        per_user = deltas.unionByName(sums.read(before=batch_id, only=deltas)).groupBy(
            "user_id"
        )
        totals = per_user.agg(
            F.sum("like_count").alias("like_count"),
            vector_sum(col("total")).alias("total"),
        )
        vectors = mean_vectors(sums.write(totals, batch_id)).withColumn(
            "emb", col("emb").cast("array<float>")
        )
        records.write(
            store.to_vector_entries(vectors, store.USER_VECTOR_KEYS), batch_id
        )

    run_stream(likes(ratings), output, process_batch, interval)
    return mean_vectors(sums.read())
