"""Tests that evaluate models on held-out data and on synthetic data with known structure."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, floor, when, xxhash64

from matinee import settings
from matinee.kernels.arrays import to_lists
from matinee.kernels.network import pair_logits
from matinee.queries import features
from tests.support import options, run_sql

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def load_train_test_split(data_dir):
    df = run_sql(features.TRAIN_TEST_SPLIT_SQL, data_dir).to_pandas()
    return df[df.split == "train"], df[df.split == "test"]


def load_sorted_positive_ratings(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/ratings.parquet")
        .query("rating >= 3.5")
        .sort_values(["ts", "movie_id"])
    )


def assert_same_ratings(actual, expected, columns=RATING_COLUMNS):
    actual, expected = (
        df[columns].sort_values(columns, ignore_index=True) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(actual, expected)


def is_cold_start(df, train_df):
    return ~(df.user_id.isin(train_df.user_id) & df.movie_id.isin(train_df.movie_id))


@pytest.fixture(params=[10_000, 300], ids=["3 shards", "97 shards"])
def two_camps(request, spark):
    """Yield ratings of 5 where user and movie ID parity match and 1 otherwise, which bias terms cannot explain."""
    user = floor(col("id") / 120)
    movie = col("id") % 120
    rating = when(user % 2 == movie % 2, 5.0).otherwise(1.0)
    with options(spark, {settings.SHARD_ROWS.option: request.param}):
        yield spark.range(300 * 120).select(
            user, movie + 2**40, rating, xxhash64("id")
        ).toDF(*RATING_COLUMNS)


def test_pair_logits_are_independent_of_batch_size_and_position():
    rng = np.random.default_rng(0)
    layers = [
        (rng.normal(size=(32, output_dim)), rng.normal(size=output_dim))
        for output_dim in (32, 32, 1)
    ]
    for pair in rng.normal(size=(10, 2, 1, 16)):
        batches = (
            [to_lists(embedding.repeat(size, axis=0)) for embedding in pair]
            for size in (1, 2, 7, 1_003)
        )
        assert (
            len(
                {
                    logit
                    for batch in batches
                    for logit in pair_logits(layers, *batch).to_pylist()
                }
            )
            == 1
        )
