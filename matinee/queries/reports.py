"""Data quality reports and evaluation metrics for retrieval and ranking."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import audits, evaluation, sketches
from matinee.operators.catalog import movie_summary
from matinee.operators.histories import likes
from matinee.operators.ranking import Ranker
from matinee.operators.retrieval import SIMILAR_POOL_SIZE, USER_POOL_SIZE, CandidatePool
from matinee.operators.sampling import train_and_test, with_split
from matinee.plans.serving import (
    build_top_rated_pool,
    load_movie_summary,
    load_user_vectors,
)
from matinee.queries import sql
from matinee.sources.tables import Tables
from matinee.sources.workspace import materialize

_MOVIE_KEYED_TABLES = ("ratings", "movie_links", "movie_vectors", "ranker_movies")
_USER_KEYED_TABLES = ("user_vectors", "ranker_users")


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity of links, ratings, vectors and ranker factors against known movies and users."""
    tables = Tables(spark, data_dir)
    movie_audit = audits.orphan_audit(
        tables["movies"],
        "movie_id",
        {name: tables[name] for name in _MOVIE_KEYED_TABLES},
    )
    user_audit = audits.orphan_audit(
        tables["ratings"],
        "user_id",
        {name: tables[name] for name in _USER_KEYED_TABLES},
    )
    return movie_audit.unionByName(user_audit)


def _audit_sql(table: str, join_key: str, reference_table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
            count(*) AS orphan_rows, count(DISTINCT {join_key}) AS orphan_ids,
            (SELECT count(DISTINCT {join_key}) FROM {reference_table} ANTI JOIN {table} USING ({join_key})) AS uncovered_ids
        FROM {table} ANTI JOIN {reference_table} USING ({join_key})"""


ORPHAN_AUDIT_SQL = " UNION ALL ".join(
    [_audit_sql(table, "movie_id", "movies") for table in _MOVIE_KEYED_TABLES]
    + [_audit_sql(table, "user_id", "ratings") for table in _USER_KEYED_TABLES]
)


def genre_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vector and ranker coverage of movies and ratings for each genre."""
    tables = Tables(spark, data_dir)
    return audits.genre_coverage(
        tables["movies"],
        tables["ratings"],
        tables["movie_vectors"],
        tables["ranker_movies"],
    )


GENRE_COVERAGE_SQL = sql.build_statement(f"""
    SELECT genre, count(*) AS movie_count, count(rating_count) AS rated_movies,
        count(*) FILTER (like_count >= 5) AS trainable_movies, count(emb) AS vector_movies,
        count(factors) AS factor_movies, coalesce(sum(rating_count), 0)::BIGINT AS rating_rows,
        sum(rating_count * (emb IS NOT NULL AND factors IS NOT NULL)::INT) / sum(rating_count) AS covered_share
    FROM movie_genres
    LEFT JOIN movie_statistics USING (movie_id)
    LEFT JOIN (FROM movie_vectors WHERE len(emb) = 10 AND {sql.dot("emb", "emb")} > 0) USING (movie_id)
    LEFT JOIN ranker_movies USING (movie_id)
    GROUP BY genre
""")


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pool movie is retrieved and shown, with and without re-ranking, to detect low coverage."""
    tables = Tables(spark, data_dir)
    pool = build_top_rated_pool(tables, USER_POOL_SIZE, Ranker.from_tables(tables))
    return pool.exposure(load_user_vectors(tables))


EXPOSURE_SQL = sql.build_statement("""
    SELECT movie_id, count(user_id) AS candidate_users, count(*) FILTER (retrieval_rank <= 18) AS fallback_users,
        count(*) FILTER (rank <= 18) AS shown_users
    FROM user_pool LEFT JOIN reranked USING (movie_id) GROUP BY movie_id
""")


def retrieval_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the retrieval hit rate, holding out each user's most recently liked movie."""
    tables = Tables(spark, data_dir)
    return evaluation.hit_rate(
        likes(tables["ratings"]), build_top_rated_pool(tables, USER_POOL_SIZE)
    )


HIT_RATE_SQL = sql.build_statement(f"""
    WITH targets AS (SELECT user_id, last(movie_id ORDER BY ts, movie_id) AS target_id FROM likes GROUP BY user_id),
    sums AS (
        SELECT user_id, target_id, dim, sum(emb[dim]::DOUBLE) AS total
        FROM (SELECT *, unnest(range(1, 11)) AS dim
              FROM likes JOIN targets USING (user_id) JOIN movie_vectors USING (movie_id)
              WHERE movie_id <> target_id AND len(emb) = 10)
        GROUP BY ALL),
    tested AS (
        SELECT u.*, {sql.cosine("taste", "emb")} AS bar
        FROM (SELECT user_id, target_id, list(total ORDER BY dim) AS taste FROM sums GROUP BY ALL) u
        LEFT JOIN movie_vectors ON movie_id = target_id),
    places AS (
        SELECT bool_or(movie_id = target_id) AS pooled,
            1 + count(*) FILTER (movie_id <> target_id AND (-cosine, movie_id) < (-bar, target_id)) AS place
        FROM (SELECT *, {sql.cosine("taste", "emb")} AS cosine FROM tested LEFT JOIN user_pool ON true)
        GROUP BY user_id)
    SELECT cutoff, count(place) AS user_count, count(*) FILTER (pooled) AS pooled_targets,
        count(*) FILTER (place <= cutoff) AS ranked_hits, count(*) FILTER (pooled AND place <= cutoff) AS served_hits
    FROM (SELECT unnest([18, 100, 500]) AS cutoff) LEFT JOIN places ON true GROUP BY cutoff
""")


def ranker_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the neural ranker's log loss and AUC for predicting likes, overall and per genre."""
    tables = Tables(spark, data_dir)
    return evaluation.ranking_quality(
        tables["ratings"], tables["movies"], Ranker.from_tables(tables)
    )


RANKER_EVALUATION_SQL = sql.build_statement(f"""
    WITH scored AS (SELECT *, coalesce(rating >= 3.5, false) AS liked FROM {sql.with_logit("ratings")}),
    grouped AS (
        SELECT genre, liked, score, rank() OVER (PARTITION BY genre ORDER BY logit)
            + (count(*) OVER (PARTITION BY genre, logit) - 1) / 2 AS place
        FROM (SELECT *, '' AS genre FROM scored UNION ALL BY NAME FROM scored JOIN movie_genres USING (movie_id))
        WHERE logit IS NOT NULL)
    SELECT genre, count(*) AS row_count, count(*) FILTER (liked) AS positives, avg(score) AS mean_score,
        avg(-ln(if(liked, score, 1 - score))) AS log_loss,
        (sum(place) FILTER (liked) - positives * (positives + 1) / 2) / nullif(positives * (row_count - positives), 0)
            AS auc
    FROM grouped GROUP BY genre
""")


def neighbour_genre_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate movie vectors by how often a movie's neighbours share its genre, against a random baseline."""
    tables = Tables(spark, data_dir)
    return evaluation.genre_agreement(
        tables["movies"], build_top_rated_pool(tables, SIMILAR_POOL_SIZE)
    )


GENRE_AGREEMENT_SQL = sql.build_statement("""
    SELECT q.genre, count(DISTINCT q.movie_id) AS query_count, count(similar_id) AS neighbour_count,
        count(n.genre) AS same_genre_count,
        (SELECT count(*) FROM similar_pool JOIN movie_genres p USING (movie_id) WHERE p.genre = q.genre)
            / (SELECT count(*) FROM similar_pool) AS pool_share
    FROM (FROM movie_genres SEMI JOIN movie_vectors USING (movie_id)) q
    LEFT JOIN related_others r ON r.movie_id = q.movie_id AND rank <= 20
    LEFT JOIN movie_genres n ON n.movie_id = similar_id AND n.genre = q.genre
    GROUP BY q.genre
""")


def browse_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of similar-movie clicks needed to reach each movie from the home page."""
    tables = Tables(spark, data_dir)
    summary = load_movie_summary(tables)
    return evaluation.browse_depth(
        summary, build_top_rated_pool(tables, SIMILAR_POOL_SIZE)
    )


BROWSE_DEPTH_SQL = sql.build_statement(f"""
    WITH RECURSIVE edges AS MATERIALIZED (FROM related),
    reached(movie_id, depth) USING KEY (movie_id) AS (
        SELECT DISTINCT movie_id, 0 FROM genre_ranks WHERE rank <= 10 AND genre IN {sql.HOME_GENRES}
        UNION ALL
        SELECT DISTINCT similar_id, depth + 1 FROM reached JOIN edges USING (movie_id)
        WHERE similar_id NOT IN (SELECT movie_id FROM recurring.reached))
    SELECT movie_id, depth FROM movies LEFT JOIN reached USING (movie_id)
""")


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated and liked each genre, per year and overall."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_genre_audience(tables["ratings"], tables["movies"])


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of history length, movie popularity and rating intervals to size window frames and pools."""
    return sketches.estimate_activity_quantiles(Tables(spark, data_dir)["ratings"])


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG on held-out likes for re-ranking, retrieval and a popularity baseline."""
    tables = Tables(spark, data_dir)
    train, test = train_and_test(materialize(with_split(tables["ratings"]), "split"))
    summary = movie_summary(tables["movies"], train)
    pool = CandidatePool(
        summary, tables["movie_vectors"], USER_POOL_SIZE, Ranker.from_tables(tables)
    )
    return evaluation.list_quality(
        train, test, tables["movies"], tables["user_vectors"], pool
    )


LIST_QUALITY_SQL = sql.build_statement(f"""
    WITH sides AS (
        SELECT *, ('0x' || md5(concat_ws(':', 'split', user_id, movie_id, ts))[:8])::BIGINT / 2 ^ 32 < 0.8 AS is_train
        FROM ratings),
    targets AS (
        SELECT DISTINCT user_id, movie_id FROM sides SEMI JOIN user_vectors USING (user_id)
        WHERE NOT is_train AND rating >= 3.5),
    judged AS (SELECT user_id, emb, count(*) AS n FROM targets JOIN user_vectors USING (user_id) GROUP BY ALL),
    trained AS (
        SELECT movie_id, coalesce(avg(rating), 0) AS mean, count(*) FILTER (rating >= 3.5) AS liked
        FROM movies LEFT JOIN (FROM sides WHERE is_train) USING (movie_id) GROUP BY movie_id),
    pool AS (FROM trained LEFT JOIN movie_vectors USING (movie_id) ORDER BY mean DESC, movie_id LIMIT 1000),
    retrieved AS (
        SELECT user_id, movie_id,
            row_number() OVER (PARTITION BY user_id ORDER BY {sql.cosine("q.emb", "p.emb")} DESC, movie_id) AS place
        FROM judged q, pool p QUALIFY place <= 500),
    lists AS (
        SELECT 'retrieval' AS method, * FROM retrieved
        UNION ALL SELECT 'reranked', user_id, movie_id,
            row_number() OVER (PARTITION BY user_id ORDER BY logit DESC NULLS LAST, place)
        FROM {sql.with_logit("retrieved")}
        UNION ALL SELECT 'popular', user_id, movie_id,
            row_number() OVER (PARTITION BY user_id ORDER BY liked DESC, movie_id)
        FROM judged, trained),
    found AS (
        SELECT method, user_id, count(*) AS hits, sum(1 / log2(place + 1)) AS gain
        FROM lists SEMI JOIN targets USING (user_id, movie_id) WHERE place <= 18 GROUP BY ALL)
    SELECT method, count(n) AS user_count, avg(coalesce(hits, 0 * n) / 18) AS mean_precision,
        avg(coalesce(hits, 0) / n) AS mean_recall,
        avg(coalesce(gain, 0) / list_sum([1 / log2(i + 2) FOR i IN range(n) IF i < 18])) AS mean_ndcg
    FROM (SELECT unnest(['popular', 'retrieval', 'reranked']) AS method)
    LEFT JOIN judged ON true LEFT JOIN found USING (method, user_id) GROUP BY method
""")
