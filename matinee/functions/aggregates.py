"""Helpers for computing statistics from additive aggregates and building ordered arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    collect_list,
    get,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

# Floating-point error can give identical values a nonzero variance, up to this fraction of their mean square.
VARIANCE_TOLERANCE = 1e-14


def mean_from_totals(count: Column, total: Column) -> Column:
    """Compute the mean from a count and a sum, returning 0 if the count is zero."""
    return when(count > 0, total / count).otherwise(0.0)


def stddev_from_totals(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation, returning 0 for fewer than two values.

    Half-star ratings and years sum exactly in floating point, so the result does not depend on row order.
    """
    count = count.cast("double")
    total = total.cast("double")
    variance_numerator = count * sum_squares - total * total
    has_variance = (count > 1) & (
        variance_numerator > VARIANCE_TOLERANCE * count * sum_squares
    )
    return when(
        has_variance, sqrt(variance_numerator / (count * (count - 1)))
    ).otherwise(0.0)


def collect_ordered_list(sort_key: Column, value: Column) -> Column:
    """Collect a group's values into an array in ascending ``sort_key`` order. Use only for groups of bounded size."""
    return sort_array(
        collect_list(struct(sort_key.alias("place"), value.alias("value")))
    )["value"]


def distinct_by_frequency(values: Column) -> Column:
    """Return an array's distinct elements by descending frequency, breaking ties by ascending value."""

    def build_sort_key(value: Column) -> Column:
        return struct(
            size(array_remove(values, value)).alias("others"), value.alias("value")
        )

    return sort_array(transform(array_distinct(values), build_sort_key))["value"]


def array_to_columns(values: Column, names: tuple[str, ...]) -> dict[str, Column]:
    """Extract the leading elements of an array into named columns, padding with nulls if it is too short."""
    return {name: get(values, index) for index, name in enumerate(names)}
