"""User embeddings derived from movie embeddings, and metrics for both."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    lit,
    posexplode,
    size,
    when,
)

from matinee.functions.vectors import (
    DIMENSIONS,
    are_comparable,
    components,
    cosine,
    divided,
    explode_vector,
    is_valid_vector,
    vector_sum,
    weighted_sum,
)
from matinee.operators.skew import lookup_join, union_all

# The width of a random-projection bucket, and the number of independent projections.
BUCKET_LENGTH = 0.1
HASH_TABLES = 3


def filter_by_dimension(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Keep rows whose ``emb`` has the expected dimension."""
    return vectors.filter(size("emb") == dimensions)


def filter_valid_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Keep rows whose ``emb`` is non-zero and has the expected dimension."""
    return vectors.filter(is_valid_vector(col("emb"), dimensions))


def sum_liked_vectors(
    likes: DataFrame, movie_vectors: DataFrame, *keys: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return ``like_count``, ``vector_count`` (likes with a vector) and the vector sum ``total`` by user and keys."""
    vectors = filter_by_dimension(movie_vectors.select("movie_id", "emb"), dimensions)
    return (
        lookup_join(likes, vectors, "movie_id", skewed_like=likes)
        .groupBy("user_id", *keys)
        .agg(
            count("*").alias("like_count"),
            count("emb").alias("vector_count"),
            vector_sum(col("emb"), dimensions).alias("total"),
        )
    )


def mean_vectors(totals: DataFrame) -> DataFrame:
    """Return ``user_id``, ``like_count`` and the mean ``emb`` from the output of ``sum_liked_vectors``.

    Likes without a vector still count in the denominator.
    """
    return totals.select(
        "user_id", "like_count", divided(col("total"), col("like_count")).alias("emb")
    )


def user_vectors(
    likes: DataFrame, movie_vectors: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Average the liked movies' vectors, in double precision, for every user with at least one like."""
    return mean_vectors(sum_liked_vectors(likes, movie_vectors, dimensions=dimensions))


def vector_drift(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Label each user ``new``, ``gone`` or ``both``, with the cosine similarity of the stored and current vectors."""
    old, new = col("stored"), col("emb")
    return current.join(
        stored.withColumnRenamed("emb", "stored"), "user_id", "full"
    ).select(
        "user_id",
        when(old.isNull(), "new")
        .when(new.isNull(), "gone")
        .otherwise("both")
        .alias("status"),
        coalesce("like_count", lit(0)).alias("like_count"),
        when(old.isNotNull() & new.isNotNull(), cosine(new, old)).alias("cosine"),
    )


def components_by_kind(
    movies: DataFrame, users: DataFrame, *extra_cols: str
) -> DataFrame:
    """Explode movie and user vectors to long format: ``kind``, ``entity_id``, extra columns, ``dim``, ``component``."""
    return union_all(
        [
            df.select(
                lit(kind).alias("kind"),
                col(f"{kind}_id").alias("entity_id"),
                *extra_cols,
                "emb",
            )
            for kind, df in (("movie", movies), ("user", users))
        ]
    ).select("kind", "entity_id", *extra_cols, explode_vector(col("emb")))


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` and ``movie_id`` pairs in ``ratings``."""
    return ratings.select("user_id", "movie_id").distinct()


def rated_pair_cosines(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the ``cosine`` of the user and movie vectors for each rated pair, and whether they are ``comparable``."""
    user = col("user_emb")
    movie = col("movie_emb")
    pairs = lookup_join(
        rated_pairs(ratings),
        users.withColumnRenamed("emb", "user_emb"),
        "user_id",
        skewed_like=ratings,
    )
    pairs = lookup_join(
        pairs,
        movies.withColumnRenamed("emb", "movie_emb"),
        "movie_id",
        skewed_like=ratings,
    )
    return pairs.select(
        "user_id",
        "movie_id",
        cosine(user, movie).alias("cosine"),
        are_comparable(user, movie).alias("comparable"),
    )


def projection_buckets(
    vectors: DataFrame,
    num_hash_tables: int = HASH_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    dimensions: int = DIMENSIONS,
    seed: int = 0,
) -> DataFrame:
    """Assign each movie an LSH ``bucket`` along one random unit vector per ``table_no`` (Datar et al., 2004)."""
    directions = np.random.default_rng(seed).normal(size=(num_hash_tables, dimensions))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    values = components(col("emb"), dimensions)
    buckets = array(
        *(
            floor(weighted_sum(values, row) / bucket_length)
            for row in directions.tolist()
        )
    )
    return filter_by_dimension(vectors, dimensions).select(
        "movie_id", posexplode(buckets).alias("table_no", "bucket")
    )
