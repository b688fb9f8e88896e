"""Arithmetic and parsing for vectors stored as arrays of floats or doubles."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    forall,
    get,
    lit,
    posexplode,
    size,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

from matinee.functions.text import NUMBER, is_finite, matches_fully, trimmed

# Dimension of movie and user embeddings, and the fallback value when cosine similarity is undefined.
DIMENSIONS = 10
UNDEFINED_COSINE = -1.0


def components(vector: Column, dimensions: int = DIMENSIONS) -> list[Column]:
    """Return the first ``dimensions`` elements as double columns."""
    return [get(vector, dim).cast("double") for dim in range(dimensions)]


def weighted_sum(values: Sequence[Column], weights: Sequence[Column | float]) -> Column:
    """Compute the weighted sum, adding terms from left to right."""
    return reduce(
        add, (value * weight for value, weight in zip(values, weights, strict=True))
    )


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two equal-length vectors in double precision.

    The sum is unrolled for vectors of length ``DIMENSIONS`` to avoid allocating a temporary array per row.
    """
    products = zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    unrolled_sum = weighted_sum(components(left), components(right))
    return when(size(left) == DIMENSIONS, unrolled_sum).otherwise(
        aggregate(products, lit(0.0), add)
    )


def norm(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm."""
    return sqrt(dot(vector, vector))


def is_nonzero_vector(vector: Column) -> Column:
    """Check whether the vector is non-null and has a nonzero element."""
    return coalesce((array_max(vector) != 0) | (array_min(vector) != 0), lit(False))


def is_valid_vector(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Check whether the vector is nonzero and has the expected dimension."""
    return (size(vector) == dimensions) & is_nonzero_vector(vector)


def are_comparable(left: Column, right: Column) -> Column:
    """Check whether both vectors are nonzero and have the same dimension."""
    return (
        is_nonzero_vector(left) & is_nonzero_vector(right) & (size(left) == size(right))
    )


def cosine(left: Column, right: Column) -> Column:
    """Compute cosine similarity, returning -1 if either vector is null or zero, or if their dimensions differ."""
    return when(
        are_comparable(left, right), dot(left, right) / (norm(left) * norm(right))
    ).otherwise(UNDEFINED_COSINE)


def vector_sum(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Sum a group's vectors element-wise. One sum per dimension allows partial aggregation before the shuffle."""
    return array(
        *(coalesce(F.sum(value), lit(0.0)) for value in components(vector, dimensions))
    )


def divided(vector: Column, divisor: Column) -> Column:
    """Divide each element of the vector by a scalar."""
    return transform(vector, lambda value: value / divisor)


def explode_vector(vector: Column) -> Column:
    """Explode a vector into one row per element, with columns ``dim`` and ``component``."""
    return posexplode(vector).alias("dim", "component")


def parse_vector(text: Column, element_type: str = "float") -> Column:
    """Trim the text and parse finite numbers delimited by single spaces into an array. Return null if malformed."""
    text = trimmed(text)
    values = split(text, " ").try_cast(f"array<{element_type}>")
    return when(
        matches_fully(text, f"{NUMBER}(?: {NUMBER})*+") & forall(values, is_finite),
        values,
    )
