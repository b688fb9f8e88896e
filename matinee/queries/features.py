"""Queries for training samples, labels and features."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import features, sampling
from matinee.operators.features import (
    MOVIE_FEATURES,
    USER_FEATURES,
    USER_GENRES,
    USER_STATISTICS,
)
from matinee.plans.samples import write_split, write_training_samples
from matinee.queries import sql
from matinee.sources.tables import Tables
from matinee.sources.workspace import new_folder

_POSITIONED_RATING_COLUMNS = ("user_id", "position", "movie_id", "rating", "ts")


def _hash_fraction_sql(salt: str) -> str:
    return f"('0x' || md5(concat_ws(':', '{salt}', user_id, movie_id, ts))[:8])::BIGINT / 4294967296"


_SPLIT_SQL = f"if({_hash_fraction_sql('split')} < 0.8, 'train', 'test') AS split"


def sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the rating log."""
    return sampling.sample_ratings(Tables(spark, data_dir)["ratings"])


SAMPLE_RATINGS_SQL = f"SELECT * FROM ratings WHERE {_hash_fraction_sql('sample')} < 0.1"


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all ratings and write an 80/20 train/test split."""
    return write_split(
        spark, Tables(spark, data_dir).path("ratings"), new_folder(spark, "split")
    )


TRAIN_TEST_SPLIT_SQL = (
    f"SELECT *, coalesce(rating >= 3.5, false)::INT AS label, {_SPLIT_SQL} FROM ratings"
)


def training_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write training and test samples with all 17 features, using 10% of the rating log."""
    paths = Tables(spark, data_dir).paths("ratings", "movies")
    return write_training_samples(spark, *paths, new_folder(spark, "samples"))


TRAINING_SAMPLES_SQL = sql.build_statement(f"""
    SELECT * EXCLUDE (position), {_SPLIT_SQL} FROM {sql.build_samples(f"({SAMPLE_RATINGS_SQL})")}
""")


def labelled_movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with its label and seven movie features."""
    tables = Tables(spark, data_dir)
    return features.with_movie_features(
        sampling.with_label(tables["ratings"]), tables["movies"]
    )


LABELLED_MOVIE_FEATURES_SQL = sql.build_statement(f"""
    SELECT user_id, movie_id, rating, ts, label, {", ".join(MOVIE_FEATURES)} FROM {sql.build_samples("ratings")}
""")


def trailing_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rating, compute score and release year statistics over the user's previous 100 ratings."""
    tables = Tables(spark, data_dir)
    features_df = features.compute_trailing_features(
        tables["ratings"],
        features.parse_movie_attributes(tables["movies"]),
        genres=False,
    )
    return features_df.select(*_POSITIONED_RATING_COLUMNS, *USER_STATISTICS)


TRAILING_USER_STATS_SQL = sql.build_statement(f"""
    SELECT {", ".join([*_POSITIONED_RATING_COLUMNS, *USER_STATISTICS])} FROM {sql.build_samples("ratings")}
""")


def trailing_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rating, return the five most-liked genres in the user's previous 100 ratings."""
    tables = Tables(spark, data_dir)
    return features.compute_trailing_genres(tables["ratings"], tables["movies"]).select(
        *_POSITIONED_RATING_COLUMNS, *USER_GENRES
    )


TRAILING_TOP_GENRES_SQL = sql.build_statement(f"""
    SELECT {", ".join([*_POSITIONED_RATING_COLUMNS, *USER_GENRES])} FROM {sql.build_samples("ratings")}
""")


def latest_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 user features from each user's latest sample, typed and unrounded."""
    tables = Tables(spark, data_dir)
    latest = features.compute_latest_user_features(tables["ratings"], tables["movies"])
    return latest.select("user_id", "last_ts", *USER_FEATURES)


LATEST_USER_FEATURES_SQL = sql.build_statement(f"""
    SELECT user_id, ts AS last_ts, {", ".join(USER_FEATURES)} FROM latest_samples
""")


def rated_movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven features of each rated movie, typed and unrounded."""
    tables = Tables(spark, data_dir)
    return features.compute_movie_features(tables["ratings"], tables["movies"]).drop(
        "genres"
    )


RATED_MOVIE_FEATURES_SQL = sql.build_statement(f"""
    SELECT DISTINCT ON (movie_id) movie_id, {", ".join(MOVIE_FEATURES)} FROM {sql.build_samples("ratings")}
""")
