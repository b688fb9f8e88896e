"""Optimizer barriers that prevent Spark from re-evaluating an expression."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def evaluated_once(columns: Mapping[str, Column]) -> Column:
    """Wrap named columns for a ``select`` so they are evaluated once per row, even if downstream filters use them.

    Predicate pushdown inlines a column's expression into every pushed filter, which repeats expensive parsing. Spark
    cannot push a filter through a generator, even one that yields a single row.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
