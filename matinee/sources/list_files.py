"""Read and write ranked lists as JSON Lines of the form ``{"userId":7,"movies":[<movie document>, ...]}``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
)

from matinee.functions.text import to_camel_case, join_with_spaces
from matinee.sources.files import write_lines

# The same few movie documents repeat across lists, so even a fast codec achieves a high compression ratio.
LIST_COMPRESSION = "lz4"


def write_lists(
    lists: DataFrame, key: str, path: str, compression: str = LIST_COMPRESSION
) -> None:
    """Overwrite ``path`` with one JSON line per row, built from ``key`` and the JSON array in ``document``."""
    json_prefix = regexp_replace(
        to_json(struct(col(key).alias(to_camel_case(key)))), r"\}\z", ',"movies":'
    )
    write_lines(lists, concat(json_prefix, "document", lit("}")), path, compression)


def summarize_lists(
    spark: SparkSession, path: str, key: str, key_type: str
) -> DataFrame:
    """Read the written lists and return each one's length, ``movie_ids`` and total rating count."""
    schema = f"{to_camel_case(key)} {key_type}, movies array<struct<movieId: bigint, ratingNumber: bigint>>"
    rating_total = aggregate(
        "movies.ratingNumber", lit(0).cast("bigint"), lambda total, count: total + count
    )
    return spark.read.json(path, schema, mode="FAILFAST", lineSep="\n").select(
        col(to_camel_case(key)).alias(key),
        size("movies").alias("list_length"),
        join_with_spaces(col("movies.movieId")).alias("movie_ids"),
        rating_total.alias("rating_total"),
    )
