"""Similar movies and personalized recommendations, retrieved from a candidate pool of top-rated movies."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from matinee.kernels.network import (
    EXPOSURE_COUNTS,
    exposure_counts,
    recommended_targets,
)
from matinee.operators.charts import top_movies
from matinee.operators.ranking import Ranker, probability
from matinee.operators.search import TargetIndex, with_list_size
from matinee.sources.workspace import materialize

# Pool and list sizes for similar movies and recommendations, and the maximum candidates retrieved per query.
SIMILAR_POOL_SIZE = 10_000
SIMILAR_LIST_SIZE = 20
USER_POOL_SIZE = 1_000
USER_LIST_SIZE = 18
MAX_CANDIDATES = 500

RECOMMENDATION_SCHEMA = "user_id bigint, rank int, movie_id bigint, retrieval_rank int, cosine double, logit double"
RECOMMENDATION_COLUMNS = (
    "user_id",
    "rank",
    "movie_id",
    "retrieval_rank",
    "cosine",
    "logit",
)


class CandidatePool:
    """A searchable pool of the ``size`` movies with the highest mean rating in a movie summary or prebuilt catalog.

    Pool movies without a comparable vector remain eligible, with a cosine of -1. Queries are rows with an id and
    ``emb``, and may include a per-query ``list_size``, capped at the method's ``size`` argument.
    """

    def __init__(
        self,
        summary: DataFrame,
        vectors: DataFrame,
        size: int,
        ranker: Ranker | None = None,
    ):
        self.members = materialize(top_movies(summary, size).select("movie_id"))
        self.vectors = vectors.select("movie_id", "emb")
        self.ranker = ranker

    @cached_property
    def targets(self) -> TargetIndex:
        """The search index of pool movies, with their vectors and, if a ranker is set, their factors."""
        movies = self.members
        for table in (
            [self.vectors]
            if self.ranker is None
            else [self.vectors, self.ranker.movie_factors]
        ):
            # Semi-join to the pool first so that the outer join does not shuffle the full table.
            movies = movies.join(
                table.join(self.members, "movie_id", "left_semi"), "movie_id", "left"
            )
        return TargetIndex(movies.withColumnRenamed("movie_id", "target_id"))

    def similar_movies(
        self,
        movies: DataFrame,
        size: int = SIMILAR_LIST_SIZE,
        exclude_self: bool = False,
    ) -> DataFrame:
        """Return ``movie_id``, ``rank``, ``similar_id`` and ``cosine`` for the pool movies nearest to each movie."""
        queries = movies.withColumnRenamed("movie_id", "query_id")
        if exclude_self:
            queries = queries.withColumn("hidden", array("query_id"))
        return self.targets.nearest(queries, min(size, MAX_CANDIDATES)).toDF(
            "movie_id", "rank", "similar_id", "cosine"
        )

    def candidates(
        self,
        users: DataFrame,
        size: int = MAX_CANDIDATES,
        seen: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``user_id``, ``rank``, ``movie_id`` and ``cosine`` for the pool movies nearest to each user.

        Pairs in ``seen`` are excluded before the list is truncated.
        """
        queries = users.withColumnRenamed("user_id", "query_id")
        matches = self.targets.nearest(
            queries, min(size, MAX_CANDIDATES), as_exclusions(seen)
        )
        return matches.toDF("user_id", "rank", "movie_id", "cosine")

    def recommend(
        self,
        users: DataFrame,
        size: int = USER_LIST_SIZE,
        seen: DataFrame | None = None,
    ) -> DataFrame:
        """Return each user's top ``size`` candidates after reranking, or in retrieval order if there is no ranker."""
        size = min(size, MAX_CANDIDATES)
        if self.ranker is None:
            fallback_columns = {
                "retrieval_rank": col("rank"),
                "logit": lit(None).cast("double"),
            }
            recommendations = self.candidates(users, size, seen).withColumns(
                fallback_columns
            )
        elif self.targets.is_broadcast:
            recommendations = self._rerank_in_place(with_list_size(users, size), seen)
        else:
            recommendations = self._rerank_by_joins(
                with_list_size(users, size), size, seen
            )
        return recommendations.select(
            *RECOMMENDATION_COLUMNS, probability(col("logit")).alias("score")
        )

    def exposure(self, users: DataFrame, size: int = USER_LIST_SIZE) -> DataFrame:
        """Count the users each pool movie is retrieved for, and those it is shown to before and after reranking."""
        if self.ranker is not None and self.targets.is_broadcast:
            queries = self.with_factors(
                with_list_size(users, MAX_CANDIDATES)
            ).withColumnRenamed("user_id", "query_id")
            kernel = partial(
                exposure_counts,
                layers=self.ranker.layers,
                candidates=MAX_CANDIDATES,
                size=size,
            )
            schema = ", ".join(
                f"{name} bigint" for name in ("movie_id", *EXPOSURE_COUNTS)
            )
            counts = self.targets.scan(queries, kernel, schema)
        else:
            shown_flags = (
                (col(rank_column) <= size).cast("int")
                for rank_column in ("retrieval_rank", "rank")
            )
            counts = self.recommend(users, MAX_CANDIDATES).select(
                "movie_id", lit(1), *shown_flags
            )
        totals = (F.sum(name).alias(name) for name in EXPOSURE_COUNTS)
        counts = (
            counts.toDF("movie_id", *EXPOSURE_COUNTS).groupBy("movie_id").agg(*totals)
        )
        return self.members.join(counts, "movie_id", "left").fillna(0)

    def audiences(
        self, users: DataFrame, size: int, seen: DataFrame | None = None
    ) -> DataFrame:
        """Return ``movie_id``, ``rank``, ``user_id`` and ``cosine`` for users nearest to each pool movie with a vector."""
        movies = self.vectors.join(
            self.members, "movie_id", "left_semi"
        ).withColumnRenamed("movie_id", "target_id")
        matches = TargetIndex(movies).audiences(
            users.withColumnRenamed("user_id", "query_id"), size, as_exclusions(seen)
        )
        return matches.toDF("movie_id", "rank", "user_id", "cosine")

    def with_factors(self, users: DataFrame) -> DataFrame:
        """Add the ranker's user ``factors`` unless already present, so that repeated queries can reuse them."""
        if self.ranker is None or "factors" in users.columns:
            return users
        return users.join(self.ranker.user_factors, "user_id", "left")

    def _rerank_in_place(self, users: DataFrame, seen: DataFrame | None) -> DataFrame:
        """Retrieve and rerank within the same task to avoid shuffling the candidates."""
        queries = self.with_factors(users).withColumnRenamed("user_id", "query_id")
        kernel = partial(
            recommended_targets, layers=self.ranker.layers, candidates=MAX_CANDIDATES
        )
        return self.targets.scan(
            queries, kernel, RECOMMENDATION_SCHEMA, as_exclusions(seen)
        )

    def _rerank_by_joins(
        self, users: DataFrame, size: int, seen: DataFrame | None
    ) -> DataFrame:
        candidates = self.candidates(users.select("user_id", "emb"), seen=seen)
        reranked = self.ranker.rerank(
            candidates.withColumnRenamed("rank", "retrieval_rank"), size
        )
        return reranked.join(users.select("user_id", "list_size"), "user_id").filter(
            col("rank") <= col("list_size")
        )


def as_exclusions(seen: DataFrame | None) -> DataFrame | None:
    """Convert user-movie rows to the ``query_id`` and ``target_id`` pairs to exclude from a search."""
    return (
        None
        if seen is None
        else seen.select("user_id", "movie_id").toDF("query_id", "target_id")
    )
