"""Exact radius search for near-duplicate movie vectors, without an all-pairs comparison.

The vector space is partitioned into a quantile grid whose resolution depends on the number of vectors. A vector near
its cell's upper boundary is replicated into the next cell, so any two close vectors share a cell. A fixed grid cannot
adapt to clusters, so cells that remain dense are split repeatedly based on their own distribution.
"""

import math
from functools import partial
from itertools import starmap

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    log2,
    percentile_approx,
    pmod,
    sequence,
    size,
    sort_array,
    stddev,
    struct,
    when,
    xxhash64,
)

from matinee import settings
from matinee.functions.vectors import DIMENSIONS, components
from matinee.kernels.proximity import close_links, close_pairs
from matinee.operators.embeddings import BUCKET_LENGTH, filter_valid_vectors
from matinee.operators.graph import EDGE_SCHEMA, connected_components
from matinee.operators.search import Kernel, scan_tiles
from matinee.operators.skew import lookup_join
from matinee.sources.workspace import materialize

# Target number of vectors per cell, and maximum number of bins per axis.
CELL_ROWS = 512
MAX_GRID_BINS = 60

# Splitting a cell replicates about a third of its rows. Each replica costs thousands of comparisons, so splitting
# only pays off above this size.
CROWDED_ROWS = 4_096

# Maximum axes to split a dense cell on at once, and the minimum standard deviation (in radii) for an axis to qualify.
MAX_SPLIT_AXES = 3
MIN_DEVIATION = 1.25

# Each split uses one bit of the replica bitmask.
REPLICA_BITS = 63

# Approximate number of pivots sampled per dense cell. All vectors in the cell are compared with these first.
NUM_PIVOTS = 64


def find_near_pairs(
    vectors: DataFrame, radius: float = BUCKET_LENGTH, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return ``movie_a`` < ``movie_b`` and ``distance`` for all pairs of valid vectors less than ``radius`` apart."""
    cell_vectors = _assign_grid_cells(
        filter_valid_vectors(vectors, dimensions), radius, dimensions
    )
    pairs = _compare_vectors(
        cell_vectors,
        cell_vectors,
        partial(close_pairs, radius=radius),
        f"{EDGE_SCHEMA}, distance double",
    )
    return pairs.toDF("movie_a", "movie_b", "distance")


def find_near_groups(
    vectors: DataFrame, radius: float = BUCKET_LENGTH, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Group movies into connected components of near pairs, with ``group_id`` (lowest movie id) and ``group_size``.

    Cost is linear rather than quadratic in group size: identical vectors are deduplicated before the search, members
    of a dense cluster are not compared pairwise, and each tile emits a spanning forest instead of all its pairs.
    """
    movies = filter_valid_vectors(vectors, dimensions)
    points = materialize(
        movies.groupBy("emb").agg(
            F.min("movie_id").alias("movie_id"), count("*").alias("copies")
        )
    )
    labelled = _with_component(
        points,
        _build_connectivity_edges(
            _assign_grid_cells(points, radius, dimensions), radius
        ),
    )
    groups = labelled.groupBy("component").agg(
        F.min("movie_id").alias("group_id"), F.sum("copies").alias("group_size")
    )
    by_vector = lookup_join(labelled, groups, "component", skewed_like=labelled).select(
        "emb", "group_id", "group_size"
    )
    return lookup_join(movies, by_vector, "emb", skewed_like=movies).select(
        "movie_id", "group_id", "group_size"
    )


def _build_connectivity_edges(cell_vectors: DataFrame, radius: float) -> DataFrame:
    """Build edges with the same connected components as the full set of near pairs.

    Vectors in a dense cell are first compared with a few pivots, which is enough to connect a dense cluster. Pairs
    within the cell's largest component add no connectivity, so its members are then only compared with non-members.
    """
    kernel = partial(close_links, radius=radius)
    dense_cells = (
        cell_vectors.groupBy("cell")
        .count()
        .filter(col("count") > settings.TILE_ROWS.get(cell_vectors.sparkSession))
    )
    if dense_cells.isEmpty():
        return _compare_vectors(cell_vectors, cell_vectors, kernel, EDGE_SCHEMA)

    dense_rows = lookup_join(
        cell_vectors, dense_cells, "cell", how="inner", skewed_like=cell_vectors
    )
    pivots = dense_rows.filter(pmod(xxhash64("movie_id"), col("count")) < NUM_PIVOTS)
    pivot_edges = materialize(_compare_vectors(dense_rows, pivots, kernel, EDGE_SCHEMA))
    labelled = _with_component(dense_rows.select("cell", "movie_id"), pivot_edges)
    sizes = labelled.groupBy("cell", "component").count()
    largest = sizes.groupBy("cell").agg(
        F.max(struct("count", "component"))["component"].alias("component")
    )
    in_largest = lookup_join(
        labelled, largest, "cell", "component", how="left_semi", skewed_like=labelled
    )
    remaining = cell_vectors.join(in_largest, ["cell", "movie_id"], "left_anti")
    return pivot_edges.unionByName(
        _compare_vectors(remaining, cell_vectors, kernel, EDGE_SCHEMA)
    )


def _with_component(points: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = points.join(
        connected_components(edges).toDF("movie_id", "component"), "movie_id", "left"
    )
    return labelled.withColumn("component", coalesce("component", "movie_id"))


def _compare_vectors(
    queries: DataFrame, targets: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    return scan_tiles(
        queries.withColumnRenamed("movie_id", "query_id"),
        targets.withColumnRenamed("movie_id", "target_id"),
        kernel,
        schema,
    )


def _assign_grid_cells(points: DataFrame, radius: float, dimensions: int) -> DataFrame:
    """Return one row per vector and assigned ``cell``.

    Each close pair shares exactly one cell in which their ``copied`` bitmasks have no bit in common.
    """
    reach = radius * (1 + 1e-9)
    df = points.select(
        "movie_id",
        "emb",
        *(lit(0).cast("bigint").alias(name) for name in ("cell", "copied")),
    )
    for value, boundaries in zip(
        components(col("emb"), dimensions),
        _compute_bin_boundaries(points, radius, dimensions),
    ):
        if boundaries:
            primary_bin = _piece(value, boundaries)
            bin_id = col("piece")
            df = df.withColumn(
                "piece",
                explode(sequence(primary_bin, _piece(value + reach, boundaries))),
            )
            cell = col("cell") * (len(boundaries) + 1) + bin_id
            replica_mask = col("copied") * 2 + (bin_id > primary_bin).cast("int")
            df = df.withColumns({"cell": cell, "copied": replica_mask}).drop("piece")
    for _ in range((REPLICA_BITS - dimensions) // MAX_SPLIT_AXES):
        df = materialize(df)
        splits = materialize(_find_cell_splits(df, reach, dimensions))
        if splits.isEmpty():
            break
        df = _split_dense_cells(lookup_join(df, splits, "cell", skewed_like=df), reach)
    return df


def _find_cell_splits(
    cell_vectors: DataFrame, reach: float, dimensions: int
) -> DataFrame:
    """For each dense ``cell`` with enough spread, find its highest-variance axes and a bisecting boundary on each."""

    def summarize_axis(axis: int, value: Column) -> Column:
        boundary = avg(value) + reach / 2
        return struct(
            stddev(value).alias("deviation"),
            lit(axis).alias("axis"),
            boundary.alias("wall"),
        )

    axes = array(
        *starmap(summarize_axis, enumerate(components(col("emb"), dimensions)))
    )
    cells = cell_vectors.groupBy("cell").agg(
        count("*").alias("size"), sort_array(axes, asc=False).alias("axes")
    )
    eligible_axes = F.filter(
        "axes", lambda axis: axis["deviation"] >= MIN_DEVIATION * reach
    )
    num_splits = least(
        ceil(log2(greatest(col("size") / CROWDED_ROWS, lit(1)))), lit(MAX_SPLIT_AXES)
    )
    return cells.select(
        "cell", F.slice(eligible_axes, 1, num_splits.cast("int")).alias("cuts")
    ).filter(size("cuts") > 0)


def _split_dense_cells(df: DataFrame, reach: float) -> DataFrame:
    for i in range(MAX_SPLIT_AXES):
        split, side = get("cuts", i), col("side")
        value = get("emb", split["axis"]).cast("double")
        primary_side, max_side = (
            when(coord >= split["wall"], 1).otherwise(0)
            for coord in (value, value + reach)
        )
        df = df.withColumn("side", explode(sequence(primary_side, max_side)))
        df = df.withColumns(
            {
                "cell": xxhash64("cell", side),
                "copied": col("copied") * 2 + side - primary_side,
            }
        )
    return df.drop("cuts", "side")


def _piece(value: Column, boundaries: list[float]) -> Column:
    return sum((value >= boundary).cast("int") for boundary in boundaries)


def _compute_bin_boundaries(
    points: DataFrame, radius: float, dimensions: int
) -> list[list[float]]:
    """Compute equal-frequency bin boundaries per axis, greedily adding each bin to the axis with the widest bins."""
    probabilities = np.linspace(0, 1, MAX_GRID_BINS + 1)
    quantile_aggs = (
        percentile_approx(value, probabilities.tolist(), 200)
        for value in components(col("emb"), dimensions)
    )
    row_count, *quantiles = points.agg(count("*"), *quantile_aggs).first()
    if row_count <= CELL_ROWS:
        return []
    extents = np.array([axis[-2] - axis[1] for axis in quantiles])
    num_bins = np.ones(dimensions, int)
    # Bins only a few radii wide would replicate more vectors than they separate.
    while math.prod(num_bins.tolist()) * CELL_ROWS < row_count:
        widths = np.where(num_bins < MAX_GRID_BINS, extents / (num_bins + 1), 0)
        if widths.max() < 2 * radius:
            break
        num_bins[widths.argmax()] += 1
    boundaries_per_axis = (
        np.interp(np.arange(1, n) / n, probabilities, axis)
        for n, axis in zip(num_bins, quantiles)
    )
    return [np.unique(boundaries).tolist() for boundaries in boundaries_per_axis]
