"""Column expressions shared by the text operators, and helpers for running their Arrow kernels."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
    translate,
    xxhash64,
)

from matinee import settings
from matinee.llm.kernels.workers import make_batch_mapper, make_partition_mapper

# Spark regular expressions treat only U+0020 and U+0009 to U+000D as whitespace.
WORD = r"\S+"


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> Column:
    """Return a non-null hash of ``doc_id`` and ``text`` that distinguishes different texts with the same id."""
    return xxhash64("doc_id", sanitize_text())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often it is referenced, even inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def apply_arrow_kernel(
    spark: SparkSession, start: Callable[[], Callable], column: Column, result_type: str
) -> Column:
    """Map a column in Arrow batches of a few megabytes. ``start`` runs once per worker and returns the kernel."""
    settings.batch_arrow_by_bytes(spark)
    return arrow_udf(
        make_batch_mapper(start, spark.sparkContext.broadcast([])), result_type
    )(column)


def map_batches(rows: DataFrame, kernel: Callable, schema: str) -> DataFrame:
    """Stream each partition through a kernel in Arrow batches of a few megabytes."""
    settings.batch_arrow_by_bytes(rows.sparkSession)
    return rows.mapInArrow(make_partition_mapper(kernel), schema)
