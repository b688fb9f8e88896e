"""Expressions over the rating log columns: ``user_id``, ``movie_id``, ``rating`` and ``ts``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    date_from_unix_date,
    floor,
    lit,
    md5,
    substring,
    when,
)

# Bounds of the rating scale, and the minimum rating that counts as a like.
LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0
LIKE_THRESHOLD = 3.5

# The log has no primary key, so each sort order includes all remaining columns. Only exact duplicates can tie.
USER_ORDER = ("ts", "movie_id", "rating")
MOVIE_ORDER = ("ts", "user_id", "rating")

SECONDS_PER_DAY = 86_400


def is_like(threshold: float = LIKE_THRESHOLD) -> Column:
    """Check whether the rating is at least ``threshold``. Return null for a null rating."""
    return col("rating") >= threshold


def label(threshold: float = LIKE_THRESHOLD) -> Column:
    """Return a binary label: 1 for a like, otherwise 0."""
    return when(is_like(threshold), 1).otherwise(0)


def is_valid_rating() -> Column:
    """Check whether the rating is null or a multiple of 0.5 within the rating scale."""
    rating = col("rating")
    return rating.isNull() | (
        rating.between(LOWEST_RATING, HIGHEST_RATING) & (rating % 0.5 == 0)
    )


def deterministic_uniform(salt: str) -> Column:
    """Hash the salt, user id, movie id and timestamp to a uniform value in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    digest = md5(concat_ws(":", lit(salt), "user_id", "movie_id", "ts"))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)


def rating_date() -> Column:
    """Return the UTC date of ``ts``, regardless of the session time zone."""
    return date_from_unix_date(floor(col("ts") / SECONDS_PER_DAY).cast("int"))
