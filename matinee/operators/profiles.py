"""User profiles. Users are derived entirely from the ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from matinee.functions.text import star_text

PROFILE_SCHEMA = "user_id bigint, rating_count bigint, avg_rating double, highest_rating double, lowest_rating double"


def get_known_users(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values in ``ratings``."""
    return ratings.select("user_id").distinct()


def filter_known_users(df: DataFrame, ratings: DataFrame) -> DataFrame:
    """Filter a DataFrame with one row per user, such as embeddings, to the users present in ``ratings``."""
    return df.join(get_known_users(ratings), "user_id", "left_semi")


def compute_user_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each user's row count and mean, maximum and minimum rating. Also supports streaming DataFrames."""
    return ratings.groupBy("user_id").agg(
        count("*").alias("rating_count"),
        coalesce(avg("rating"), lit(0.0)).alias("avg_rating"),
        F.max("rating").alias("highest_rating"),
        F.min("rating").alias("lowest_rating"),
    )


def format_user_cards(profiles: DataFrame) -> DataFrame:
    """Return the user page's display columns, formatting the three rating statistics to two significant digits."""
    text_cols = (
        star_text(col(f"{name}_rating")).alias(f"{name}_text")
        for name in ("avg", "highest", "lowest")
    )
    return profiles.select("user_id", "rating_count", *text_cols)
