"""K-means clustering of movie embeddings."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, percentile_approx, sqrt

from matinee.functions.vectors import DIMENSIONS, components, weighted_sum
from matinee.operators.embeddings import filter_valid_vectors
from matinee.operators.skew import force_repartition
from matinee.sources.tables import empty_table

CLUSTERS = 20

# K-means converges once no centroid moves more than this fraction of the distance between the Q1 and Q3 vectors.
CONVERGENCE_TOLERANCE = 0.005
MAX_ITERATIONS = 100


def cluster_movies(
    vectors: DataFrame,
    n_clusters: int = CLUSTERS,
    dimensions: int = DIMENSIONS,
    seed: int = 0,
) -> DataFrame:
    """Return each valid vector's ``cluster_no`` and its ``distance`` to the mean of that cluster's members."""
    values = components(col("emb"), dimensions)
    movies = filter_valid_vectors(vectors, dimensions)
    quartiles = movies.agg(
        *(percentile_approx(value, [0.25, 0.75], 100) for value in values)
    ).first()
    if quartiles[0] is None:
        return empty_table(
            vectors.sparkSession, "movie_id bigint, cluster_no int, distance double"
        )

    iqr_norm = math.dist(*zip(*quartiles))
    movies = movies.withColumn("features", array_to_vector("emb"))
    # MLlib's block solver fails if there are fewer distinct vectors than clusters.
    estimator = KMeans(
        k=n_clusters,
        predictionCol="cluster_no",
        solver="row",
        tol=CONVERGENCE_TOLERANCE * iqr_norm,
        maxIter=MAX_ITERATIONS,
        seed=seed,
    )
    assignments = estimator.fit(force_repartition(movies, "movie_id")).transform(movies)
    centroids = assignments.groupBy("cluster_no").agg(
        array(*map(avg, values)).alias("centre")
    )
    offsets = [
        value - mean
        for value, mean in zip(values, components(col("centre"), dimensions))
    ]
    distance = sqrt(weighted_sum(offsets, offsets)).alias("distance")
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of movies.
    return assignments.join(broadcast(centroids), "cluster_no").select(
        "movie_id", "cluster_no", distance
    )
