"""Approximate nearest neighbour search over all movies, for catalogs too large for brute-force search.

Vectors are deduplicated and clustered by direction into about 2 * sqrt(n) cells. A query probes its nearest cell, and
each vector is replicated to several of its nearest cells. The replication factor is calibrated by running an exact
search for a sample of queries and choosing the smallest value that reaches the target recall.
Queries with too few results probe additional cells. The same algorithm is used at every catalog size.
"""

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    xxhash64,
)

from matinee.functions.vectors import DIMENSIONS, divided, norm, vector_sum
from matinee.kernels.arrays import to_lists, to_matrix
from matinee.kernels.similarity import (
    centroid_ranks,
    nearest_centroids,
    normalize_rows,
    nearest_targets,
)
from matinee.operators.embeddings import filter_valid_vectors
from matinee.operators.retrieval import SIMILAR_LIST_SIZE, USER_LIST_SIZE, as_exclusions
from matinee.operators.search import (
    MATCH_SCHEMA,
    TargetIndex,
    merge_matches,
    scan_tiles,
    with_list_size,
)
from matinee.operators.skew import (
    lookup_join,
    lookup_join_small,
    force_repartition,
    union_all,
    with_row_number,
)
from matinee.sources.tables import empty_table
from matinee.sources.workspace import materialize

logger = logging.getLogger(__name__)

# The target fraction of true neighbours to find. The calibration estimate is off by a percentage point or two.
TARGET_RECALL = 0.96

# Sample sizes: vectors per cell for fitting the centroids, and queries for calibration.
SAMPLE_PER_CELL = 16
KMEANS_ITERATIONS = 3
CALIBRATION_QUERIES = 500

# Each retry of a query multiplies the number of probed cells by this factor.
EXPANSION_FACTOR = 4


def nearest_movies(
    movies: DataFrame, size: int = SIMILAR_LIST_SIZE, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return approximate nearest other movies with valid vectors: ``movie_id``, ``rank``, ``similar_id``, ``cosine``."""
    vectors = filter_valid_vectors(movies, dimensions).select("movie_id", "emb")
    queries = vectors.toDF("query_id", "emb").withColumn("hidden", array("query_id"))
    matches = approximate_nearest(queries, vectors.toDF("target_id", "emb"), size)
    return matches.toDF("movie_id", "rank", "similar_id", "cosine")


def nearest_unseen_movies(
    users: DataFrame,
    movies: DataFrame,
    seen: DataFrame,
    size: int = USER_LIST_SIZE,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return approximate nearest movies each user has not ``seen``: ``user_id``, ``rank``, ``movie_id``, ``cosine``."""
    queries = filter_valid_vectors(users, dimensions).select(
        col("user_id").alias("query_id"), "emb"
    )
    targets = filter_valid_vectors(movies, dimensions).select(
        col("movie_id").alias("target_id"), "emb"
    )
    matches = approximate_nearest(queries, targets, size, as_exclusions(seen))
    return matches.toDF("user_id", "rank", "movie_id", "cosine")


def approximate_nearest(
    queries: DataFrame,
    targets: DataFrame,
    size: int,
    excluded: DataFrame | None = None,
    recall: float = TARGET_RECALL,
    seed: int = 0,
) -> DataFrame:
    """Approximate ``TargetIndex.nearest`` with roughly the given ``recall``. Cosine similarities are exact.

    All vectors must be non-zero and have the same dimension.
    """
    spark = targets.sparkSession
    distinct = targets.groupBy("emb").agg(
        F.min("target_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct = materialize(distinct)
    if distinct.isEmpty():
        return empty_table(spark, MATCH_SCHEMA).drop("list_size")
    queries = materialize(with_list_size(queries, size))
    excluded = (
        empty_table(spark, "query_id bigint, target_id bigint")
        if excluded is None
        else excluded
    )
    if "hidden" in queries.columns:
        excluded = excluded.union(queries.select("query_id", explode("hidden")))

    # Only duplicated vectors need exclusion counts. A unique vector is fully excluded by a single exclusion.
    duplicates = lookup_join(
        targets,
        distinct.filter(col("copies") > 1),
        "emb",
        how="inner",
        skewed_like=targets,
    )
    duplicates = materialize(duplicates.select("first_id", "copies", "target_id"))
    duplicates = materialize(
        with_row_number(duplicates, ["first_id"], ["target_id"], "copy")
    )
    excluded_copies = materialize(
        lookup_join_small(excluded, duplicates, "target_id", "inner").distinct()
    )
    exclusion_counts = materialize(
        excluded_copies.groupBy("query_id", "first_id", "copies").agg(
            F.count("*").alias("barred")
        )
    )
    fully_excluded = exclusion_counts.filter(col("barred") == col("copies")).select(
        "query_id", col("first_id").alias("target_id")
    )
    fully_excluded = fully_excluded.unionByName(
        lookup_join_small(excluded, duplicates, "target_id", "left_anti")
    )
    vectors = distinct.select(col("first_id").alias("target_id"), "emb")
    candidates = _search_cells(
        queries.drop("hidden"), vectors, size, fully_excluded, recall, seed
    )
    singletons = lookup_join_small(
        candidates, duplicates, "target_id", "left_anti"
    ).drop("rank")

    # Expand each deduplicated vector back into as many of its target ids as the query could need, lowest first.
    candidates = lookup_join_small(
        candidates,
        duplicates.filter(col("copy") == 1).drop("copy"),
        "target_id",
        "inner",
    )
    candidates = candidates.join(
        exclusion_counts.drop("copies"), ["query_id", "first_id"], "left"
    )
    copy_numbers = sequence(lit(1), least("copies", size + coalesce("barred", lit(0))))
    expanded = materialize(
        candidates.select(
            "query_id", "first_id", "cosine", explode(copy_numbers).alias("copy")
        )
    )
    matches = lookup_join(
        expanded, duplicates, "first_id", "copy", skewed_like=expanded
    )
    matches = singletons.union(
        matches.join(excluded_copies, ["query_id", "target_id"], "left_anti").select(
            singletons.columns
        )
    )
    return merge_matches(
        matches.join(queries.select("query_id", "list_size"), "query_id"), size
    )


def _search_cells(
    queries: DataFrame,
    vectors: DataFrame,
    size: int,
    excluded: DataFrame,
    recall: float,
    seed: int,
) -> DataFrame:
    """Find approximate neighbours among distinct vectors, returning fewer than ``list_size`` only if none remain."""
    centroids = _fit_centroids(vectors, seed)
    # Exclusions push results to more distant neighbours, so calibrate on more neighbours than requested.
    num_cells = _calibrate_cell_count(
        queries, vectors, centroids, 2 * size, recall, seed
    )
    logger.info("entering each vector in %d of %d cells", num_cells, len(centroids))

    def search(batch: DataFrame, query_cells: int, vector_cells: int) -> DataFrame:
        left = materialize(
            force_repartition(batch, "query_id").withColumn(
                "cell", _explode_nearest_cells(centroids, query_cells)
            )
        )
        right = materialize(
            force_repartition(vectors, "target_id").withColumn(
                "cell", _explode_nearest_cells(centroids, vector_cells)
            )
        )
        return materialize(
            merge_matches(
                scan_tiles(left, right, nearest_targets, MATCH_SCHEMA, excluded), size
            )
        )

    results = []
    matches = search(queries, 1, num_cells)
    while num_cells < len(centroids):
        filled_ranks = matches.select("query_id", col("rank").alias("list_size"))
        queries = materialize(
            queries.join(filled_ranks, ["query_id", "list_size"], "left_anti")
        )
        if queries.isEmpty():
            break
        results.append(matches.join(queries, "query_id", "left_anti"))
        excluded = materialize(
            lookup_join_small(
                excluded, queries.select("query_id"), "query_id", "left_semi"
            ).distinct()
        )
        num_cells = min(EXPANSION_FACTOR * num_cells, len(centroids))
        matches = search(queries, num_cells, 1)
    return union_all([*results, matches])


def _fit_centroids(targets: DataFrame, seed: int) -> np.ndarray:
    """Fit unit-length centroids with a few k-means iterations on a sample, initialized from a subset of it."""
    num_targets, dimensions = targets.agg(F.count("*"), F.max(F.size("emb"))).first()
    num_cells = math.ceil(2 * math.sqrt(num_targets))
    sample = _deterministic_sample(
        targets, "target_id", SAMPLE_PER_CELL * num_cells / num_targets, seed
    ).withColumn("norm", norm(col("emb")))
    sample = sample.select("target_id", divided(col("emb"), col("norm")).alias("emb"))

    def collect_centroids(cell_vectors: DataFrame) -> np.ndarray:
        matrix = to_matrix(cell_vectors.toArrow()["emb"], dimensions)
        return np.unique(normalize_rows(matrix), axis=0).astype(np.float64)

    centroids = collect_centroids(sample.orderBy(F.hash("target_id")).limit(num_cells))
    cell_sum = vector_sum(col("emb"), dimensions).alias("emb")
    for _ in range(KMEANS_ITERATIONS):
        assigned = force_repartition(sample, "target_id").withColumn(
            "cell", _explode_nearest_cells(centroids, 1)
        )
        centroids = collect_centroids(assigned.groupBy("cell").agg(cell_sum))
    return centroids


def _calibrate_cell_count(
    queries: DataFrame,
    targets: DataFrame,
    centroids: np.ndarray,
    size: int,
    recall: float,
    seed: int,
) -> int:
    """Estimate how many cells each target must be assigned to in order to reach ``recall``."""

    @arrow_udf("bigint")
    def count_required_cells(query: pa.Array, neighbour: pa.Array) -> pa.Array:
        return pa.array(
            centroid_ranks(
                neighbour, centroids, nearest_centroids(query, centroids, 1)[:, 0]
            )
        )

    # The small query sample is the broadcast side here, and the targets are the streamed side.
    sample = _deterministic_sample(
        queries, "query_id", CALIBRATION_QUERIES / max(1, queries.count()), seed
    ).select("query_id", "emb")
    vectors = targets.select("target_id", "emb")
    ground_truth = TargetIndex(sample.toDF("target_id", "emb")).audiences(
        vectors.toDF("query_id", "emb"), size
    )
    pairs = ground_truth.toDF("query_id", "rank", "target_id", "cosine").join(
        sample.toDF("query_id", "query"), "query_id"
    )
    required_cells = pairs.join(vectors, "target_id").select(
        count_required_cells("query", "emb").alias("cells")
    )
    return required_cells.agg(percentile_approx("cells", recall)).first()[0] or 1


def _deterministic_sample(
    df: DataFrame, id_column: str, fraction: float, seed: int
) -> DataFrame:
    """Sample about ``fraction`` of the rows by id hash, so the result is stable across reads and row orders."""
    return df.filter(
        pmod(xxhash64(id_column, lit(seed)), lit(2**48)) < fraction * 2**48
    )


def _explode_nearest_cells(centroids: np.ndarray, count: int) -> Column:
    @arrow_udf("array<int>")
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        return to_lists(nearest_centroids(vectors, centroids, count))

    return explode(find_nearest_cells("emb"))
