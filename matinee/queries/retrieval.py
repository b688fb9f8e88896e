"""Similar-movie and recommendation queries over the top-rated candidate pool."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators.embeddings import user_vectors
from matinee.operators.histories import likes
from matinee.operators.ranking import Ranker
from matinee.operators.retrieval import USER_POOL_SIZE
from matinee.plans.serving import (
    build_top_rated_pool,
    load_user_vectors,
    write_recommendations,
    write_similar_movies,
)
from matinee.queries import sql
from matinee.sources.tables import Tables
from matinee.sources.workspace import new_folder

AUDIENCE_SIZE = 100


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each movie's 20 nearest neighbours by cosine similarity among the 10,000 top-rated movies."""
    return write_similar_movies(spark, data_dir, new_folder(spark, "similar-movies"))


SIMILAR_MOVIES_SQL = sql.build_statement("FROM related")


def user_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 500 candidates by cosine similarity, which is the fallback order without a ranker."""
    tables = Tables(spark, data_dir)
    return build_top_rated_pool(tables, USER_POOL_SIZE).candidates(
        load_user_vectors(tables)
    )


USER_CANDIDATES_SQL = sql.build_statement(
    "SELECT user_id, retrieval_rank AS rank, movie_id, cosine FROM candidates"
)


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 18 recommendations per user, retrieved by cosine similarity and re-ranked by the neural ranker."""
    return write_recommendations(
        spark, data_dir, new_folder(spark, "recommendations"), ranker_dir=data_dir
    )


RECOMMENDATIONS_SQL = sql.build_statement("""
    SELECT user_id, rank, movie_id, retrieval_rank, cosine, logit, score FROM reranked WHERE rank <= 18
""")


def refresh_and_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute user vectors from the ratings log and return each user's top 18 unrated movies after re-ranking."""
    tables = Tables(spark, data_dir)
    ratings = tables["ratings"]
    refreshed_vectors = user_vectors(likes(ratings), tables["movie_vectors"]).drop(
        "like_count"
    )
    recommendations = build_top_rated_pool(
        tables, USER_POOL_SIZE, Ranker.from_tables(tables)
    ).recommend(refreshed_vectors, seen=ratings)
    return recommendations.select("user_id", "rank", "movie_id", "cosine", "logit")


UNSEEN_RECOMMENDATIONS_SQL = sql.build_statement(f"""
    WITH unseen AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cosine DESC, movie_id) AS place
        FROM (SELECT user_id, movie_id, {sql.cosine("q.emb", "p.emb")} AS cosine FROM fresh_vectors q, user_pool p)
        ANTI JOIN ratings USING (user_id, movie_id)
        QUALIFY place <= 500)
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY logit DESC NULLS LAST, place)::INT AS rank,
        movie_id, cosine, logit
    FROM {sql.with_logit("unseen")} QUALIFY rank <= 18
""")


def movie_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run reverse retrieval: for each pool movie, return the 100 nearest users who have not rated it."""
    tables = Tables(spark, data_dir)
    return build_top_rated_pool(tables, USER_POOL_SIZE).audiences(
        load_user_vectors(tables), AUDIENCE_SIZE, tables["ratings"]
    )


MOVIE_AUDIENCES_SQL = sql.build_statement("""
    SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY cosine DESC, user_id)::INT AS rank,
        user_id, cosine
    FROM user_cosines SEMI JOIN movie_vectors USING (movie_id) ANTI JOIN ratings USING (user_id, movie_id)
    QUALIFY rank <= 100
""")
