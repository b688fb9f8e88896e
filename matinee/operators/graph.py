"""Graph reachability over ``source``/``target`` edge lists. Each iteration is a join whose result is materialized."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from matinee import settings
from matinee.kernels.forest import as_stars
from matinee.operators.skew import lookup_join
from matinee.sources.batches import BatchTable
from matinee.sources.workspace import materialize, new_folder

EDGE_SCHEMA = "source bigint, target bigint"


def compute_bfs_depths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``depth``, the shortest directed path length from any ``node`` in ``start_nodes``.

    Uses breadth-first search with no depth limit. Unreachable nodes are omitted.
    """
    spark = edges.sparkSession
    edges = materialize(edges.select(col("source").alias("node"), "target"))
    levels = BatchTable(spark, new_folder(spark, "levels"), "node bigint")
    frontier = levels.write(start_nodes.distinct(), 0)
    for depth in count(1):
        if frontier.isEmpty():
            break
        neighbours = (
            edges.join(frontier, "node", "left_semi")
            .select(col("target").alias("node"))
            .distinct()
        )
        frontier = levels.write(
            neighbours.join(levels.read(), "node", "left_anti"), depth
        )
    return levels.read_batches(levels.batches()).select(
        "node", col("batch").cast("int").alias("depth")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, identified by a member's id.

    Each iteration merges every node into the minimum of itself and its neighbours. Even iterations order nodes by id,
    which contracts stars immediately. Odd iterations use a new random order, which shrinks any graph, including long
    paths, by a constant fraction (Bögeholz et al., 2020). Labels are then propagated back through the merges to the
    original nodes.
    """
    settings.batch_arrow_by_rows(edges.sparkSession)
    merges = []
    edges = _sparsify_edges(edges)
    while not edges.isEmpty():
        merges.append(materialize(_select_leaders(edges, step=len(merges))))
        edges = _sparsify_edges(_contract_edges(edges, merges[-1]))

    components = merges.pop() if merges else edges
    for leaders in reversed(merges):
        joined = lookup_join(
            leaders, components.toDF("leader", "last"), "leader", skewed_like=leaders
        )
        components = materialize(
            joined.select("node", coalesce("last", "leader").alias("leader"))
        )
    return components.toDF("node", "component")


def _sparsify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops, duplicate edges and cycles within a partition while preserving connectivity."""
    normalized = edges.select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return materialize(
        normalized.filter(col("source") != col("target"))
        .distinct()
        .mapInArrow(as_stars, EDGE_SCHEMA)
    )


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Select the ``leader`` that each ``node`` merges into."""
    source, target = col("source"), col("target")

    def priority(node: Column) -> Column:
        return xxhash64(node, lit(step)) if step % 2 else node

    min_endpoint = when(priority(source) < priority(target), source).otherwise(target)
    candidates = edges.select(
        explode(array(source, target)).alias("node"), min_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", priority(col("leader"))).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each edge endpoint with its leader."""
    contracted = edges
    for endpoint in ("source", "target"):
        contracted = lookup_join(
            contracted,
            leaders.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            skewed_like=edges,
        )
    return contracted.select("new_source", "new_target").toDF("source", "target")
