"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges point from a ``node`` to a ``parent`` with a smaller id. Each step needs only a partial aggregate for each node's
minimum neighbour and a join salted for high-degree nodes, so no task ever holds a whole neighbourhood.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from matinee.operators.skew import lookup_join
from matinee.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, the smallest reachable node id, from a two-column edge list.

    The smallest node of a component has no row. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    edges = edges.toDF("first", "second").filter(col("first") != col("second"))
    edges = edges.select(
        greatest("first", "second").alias("node"),
        least("first", "second").alias("parent"),
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "component")


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the component of ``node_col``. An isolated node is its own component."""
    joined = lookup_join(df, components.toDF(node_col, output_col), node_col)
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "lowest")
    joined = lookup_join(edges, min_neighbours, "parent", skewed_like=edges)
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        lookup_join(edges, min_neighbours, "node", skewed_like=edges)
        .select(child, "lowest")
        .toDF("node", "parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg(F.max("has_parent") * count("*") > 1)
        .toDF("end", "inner")
        .filter("inner")
        .isEmpty()
    )
