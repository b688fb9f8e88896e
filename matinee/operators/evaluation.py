"""Offline evaluation metrics for retrieval and ranking."""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_last,
    exp,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    log2,
    percentile_approx,
    row_number,
    sort_array,
    split,
    struct,
    try_divide,
)

from matinee import settings
from matinee.functions.movies import genre_list
from matinee.operators.catalog import filter_by_movies
from matinee.operators.charts import home_page
from matinee.operators.embeddings import sum_liked_vectors
from matinee.operators.graph import compute_bfs_depths
from matinee.operators.histories import hold_out_last, likes
from matinee.operators.ranking import Ranker, probability
from matinee.operators.retrieval import (
    MAX_CANDIDATES,
    SIMILAR_LIST_SIZE,
    USER_LIST_SIZE,
    CandidatePool,
)
from matinee.operators.skew import lookup_join, union_all
from matinee.operators.statistics import aggregate_rating_totals
from matinee.sources.workspace import materialize

HIT_CUTOFFS = (USER_LIST_SIZE, 100, MAX_CANDIDATES)
ALL_GENRES = ""
BANDS_PER_TASK = 4


def ranking_quality(ratings: DataFrame, movies: DataFrame, ranker: Ranker) -> DataFrame:
    """Compute mean score, log loss and exact AUC for ratings with a logit, per genre and overall (the empty genre).

    AUC is computed without generating row pairs or sorting a whole genre in one task. Logits are bucketed into bands,
    and cumulative sums within and then across bands give ``lead``: concordant pairs minus discordant pairs. Ties
    contribute zero to ``lead``, so they count as half in the AUC.
    """
    logit = col("logit")
    positives = col("likes")
    negatives = col("others")
    pairs = aggregate_rating_totals(ratings, "user_id", "movie_id").withColumnRenamed(
        "like_count", "likes"
    )
    pairs = pairs.select(
        "user_id",
        "movie_id",
        positives,
        (col("rating_count") - positives).alias("others"),
    )
    movie_genres = _genre_sets(movies).withColumn(
        "genres", array_join(array_append("genres", ALL_GENRES), "|")
    )
    scored = ranker.with_logit(pairs, skewed_like=ratings, per_movie=movie_genres)
    label_counts = materialize(
        scored.select(logit, "genres", positives, negatives)
    ).filter(logit.isNotNull())
    genre = explode(split(coalesce("genres", lit(ALL_GENRES)), r"\|"))
    banded = _partition_by_band(label_counts).withColumn("genre", genre)

    def net_concordance(window: WindowSpec) -> Column:
        return positives.cast("double") * F.sum(negatives).over(
            window
        ) - negatives.cast("double") * F.sum(positives).over(window)

    band_totals = (
        banded.withColumn(
            "lead", net_concordance(Window.partitionBy("genre", "band").orderBy(logit))
        )
        .groupBy("genre", "band")
        .agg(
            F.sum("lead").alias("lead"),
            F.sum((positives + negatives) * probability(logit)).alias("score"),
            F.sum(positives * _softplus(-logit) + negatives * _softplus(logit)).alias(
                "loss"
            ),
            F.sum(positives).alias("likes"),
            F.sum(negatives).alias("others"),
        )
    )

    row_count = F.sum(positives + negatives)
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        band_totals.withColumn(
            "lead",
            col("lead") + net_concordance(Window.partitionBy("genre").orderBy("band")),
        )
        .groupBy("genre")
        .agg(
            row_count.alias("row_count"),
            F.sum(positives).alias("positives"),
            (F.sum("score") / row_count).alias("mean_score"),
            (F.sum("loss") / row_count).alias("log_loss"),
            (0.5 + try_divide(F.sum("lead"), 2 * pair_count)).alias("auc"),
        )
    )


def hit_rate(
    liked: DataFrame, pool: CandidatePool, cutoffs: Sequence[int] = HIT_CUTOFFS
) -> DataFrame:
    """Count leave-one-out hits per ``cutoff``, ranking each user's last liked movie by a vector of their other likes.

    ``ranked_hits`` evaluates the embeddings alone; ``served_hits`` also requires the movie to be in the candidate pool.
    """
    user_vectors = sum_liked_vectors(
        hold_out_last(liked), pool.vectors, "target_id"
    ).filter(col("vector_count") > 0)
    queries = materialize(
        user_vectors.select("user_id", "total", "target_id").toDF(
            "query_id", "emb", "probe_id"
        )
    )
    probes = lookup_join(
        queries,
        pool.vectors.toDF("probe_id", "probe_emb"),
        "probe_id",
        skewed_like=queries,
    )
    pool_flags = pool.members.select(
        col("movie_id").alias("probe_id"), lit(True).alias("pooled")
    )
    results = lookup_join(queries, pool_flags, "probe_id", skewed_like=queries)
    results = results.join(pool.targets.places(probes), "query_id", "left")

    def count_hits(cutoff: int) -> Column:
        is_hit = coalesce("place", lit(1)) <= cutoff
        return struct(
            lit(cutoff).alias("cutoff"),
            count("*").alias("user_count"),
            count("pooled").alias("pooled_targets"),
            count_if(is_hit).alias("ranked_hits"),
            count_if(is_hit & col("pooled")).alias("served_hits"),
        )

    return results.agg(array(*map(count_hits, cutoffs)).alias("counts")).select(
        inline("counts")
    )


def list_quality(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    pool: CandidatePool,
) -> DataFrame:
    """Compute mean precision, recall and NDCG per recommendation method, over the ``users`` with a like in ``test``.

    ``method`` is ``popular`` (the most liked in ``train``), ``retrieval`` or ``reranked``. All three metrics are sums
    over hits, so recommendation lists are never collected. The means are null if there are no users to evaluate.
    """
    k, rank = USER_LIST_SIZE, col("rank")
    test_likes = lookup_join(
        likes(test),
        users.select("user_id"),
        "user_id",
        how="left_semi",
        skewed_like=test,
    )
    targets = materialize(test_likes.select("user_id", "movie_id").distinct())
    eval_users = materialize(
        users.join(
            targets.groupBy("user_id").agg(count("*").alias("targets")), "user_id"
        )
    )

    popularity = movies.select("movie_id").join(
        likes(train).groupBy("movie_id").count(), "movie_id", "left"
    )
    order = [desc_nulls_last("count"), "movie_id"]
    top_movies = (
        popularity.orderBy(*order)
        .limit(k)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )
    hits_by_method = {
        "popular": targets.join(broadcast(top_movies), "movie_id"),
        "retrieval": targets.join(
            pool.candidates(eval_users.drop("targets"), k), ["user_id", "movie_id"]
        ),
        "reranked": targets.join(
            pool.recommend(eval_users.drop("targets"), k), ["user_id", "movie_id"]
        ),
    }
    hits = union_all(
        [
            df.select(lit(method).alias("method"), "user_id", rank)
            for method, df in hits_by_method.items()
        ]
    )
    all_methods = train.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(hits_by_method))).alias("method")
    )
    ideal_dcgs = lit(list(accumulate(1 / math.log2(i + 2) for i in range(k))))
    ideal_dcg = get(ideal_dcgs, (least("targets", lit(k)) - 1).cast("int"))
    user_count = lit(eval_users.count()).cast("bigint")
    totals = {
        "mean_precision": count(rank) / k,
        "mean_recall": F.sum(1 / col("targets")),
        "mean_ndcg": F.sum(1 / log2(rank + 1) / ideal_dcg),
    }
    means = (
        try_divide(coalesce(total, lit(0.0)), user_count).alias(name)
        for name, total in totals.items()
    )
    scored = union_all([hits.join(eval_users.drop("emb"), "user_id"), all_methods])
    return scored.groupBy("method").agg(user_count.alias("user_count"), *means)


def genre_agreement(
    movies: DataFrame, pool: CandidatePool, size: int = SIMILAR_LIST_SIZE
) -> DataFrame:
    """Count, per genre, how many of its movies' nearest neighbours share it. ``pool_share`` is the random baseline."""
    genres = _genre_sets(movies)
    pool_genres = genres.join(pool.members, "movie_id", "left_semi")
    similar = pool.similar_movies(
        pool.vectors.join(genres, "movie_id", "left_semi"), size, exclude_self=True
    )
    similar = materialize(similar.select("movie_id", "similar_id"))
    neighbour_genres = lookup_join(
        similar,
        pool_genres.toDF("similar_id", "theirs"),
        "similar_id",
        skewed_like=similar,
    )
    neighbourhoods = neighbour_genres.groupBy("movie_id").agg(
        collect_list("theirs").alias("neighbours")
    )

    neighbours = coalesce("neighbours", array())
    genre = explode("genres").alias("genre")
    same_genre_neighbours = F.filter(
        neighbours, lambda genre_set: array_contains(genre_set, col("genre"))
    )
    counts = (
        genres.join(pool.vectors, "movie_id", "left_semi")
        .join(neighbourhoods, "movie_id", "left")
        .select("neighbours", genre)
        .groupBy("genre")
        .agg(
            count("*").alias("query_count"),
            F.sum(F.size(neighbours)).alias("neighbour_count"),
            F.sum(F.size(same_genre_neighbours)).alias("same_genre_count"),
        )
    )
    shares = (
        pool_genres.select(genre)
        .groupBy("genre")
        .agg((count("*") / pool.members.count()).alias("pool_share"))
    )
    return counts.join(shares, "genre", "left").fillna({"pool_share": 0.0})


def browse_depth(
    summary: DataFrame, pool: CandidatePool, size: int = SIMILAR_LIST_SIZE
) -> DataFrame:
    """Compute each catalog movie's minimum click depth from the home page via similar movies; null if unreachable.

    Links only point into the candidate pool, so similar movies are computed only for home page and pool movies.
    """
    home_movies = materialize(home_page(summary).select("movie_id"))
    edges = pool.similar_movies(
        filter_by_movies(pool.vectors, pool.members.unionByName(home_movies)), size
    )
    depths = compute_bfs_depths(
        edges.select("movie_id", "similar_id").toDF("source", "target"),
        home_movies.toDF("node"),
    )
    return summary.select("movie_id").join(
        depths.toDF("movie_id", "depth"), "movie_id", "left"
    )


def _partition_by_band(df: DataFrame) -> DataFrame:
    """Repartition by ``band``, an ascending quantile bucket of ``logit``, so per-band work needs no further shuffle."""
    num_bands = BANDS_PER_TASK * settings.task_count(df.sparkSession)
    quantiles = percentile_approx(
        "logit", [i / num_bands for i in range(1, num_bands)], 4 * num_bands
    )
    boundaries = np.array(df.agg(quantiles).first()[0] or [])

    @arrow_udf("int")
    def assign_band(logits: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, logits.to_numpy(zero_copy_only=False)),
            pa.int32(),
        )

    return df.withColumn("band", assign_band("logit")).repartitionById(
        num_bands, "band"
    )


def _genre_sets(movies: DataFrame) -> DataFrame:
    return movies.select(
        "movie_id",
        sort_array(array_distinct(genre_list(col("genres")))).alias("genres"),
    )


def _softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))
