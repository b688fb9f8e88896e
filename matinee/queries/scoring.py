"""Queries that score user-movie pairs with the neural ranker."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators.embeddings import rated_pairs
from matinee.operators.features import MOVIE_FEATURES, USER_FEATURES
from matinee.operators.ranking import Ranker
from matinee.operators.scoring import (
    parse_requests,
    request_pairs,
    with_stored_features,
)
from matinee.plans.serving import score_batches
from matinee.queries import sql
from matinee.sources.tables import Tables
from matinee.sources.workspace import new_folder


def score_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score JSON batches of user-movie pairs and write one JSON response per valid batch."""
    return score_batches(
        spark,
        Tables(spark, data_dir).path("score_requests"),
        data_dir,
        new_folder(spark, "scores"),
    )


REQUEST_SCORES_SQL = sql.build_statement(f"FROM {sql.with_logit('request_pairs')}")


def rated_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranker's logit and score for each rated user-movie pair."""
    tables = Tables(spark, data_dir)
    return Ranker.from_tables(tables).score(
        rated_pairs(tables["ratings"]), skewed_like=tables["ratings"]
    )


RATED_PAIR_SCORES_SQL = sql.build_statement(
    f"FROM {sql.with_logit('(SELECT DISTINCT user_id, movie_id FROM ratings)')}"
)


def request_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the 17 stored features for each requested pair, filling missing values with the training defaults."""
    tables = Tables(spark, data_dir)
    return with_stored_features(
        request_pairs(parse_requests(tables["score_requests"])), tables["store_entries"]
    )


_FILLED_FEATURES_SQL = ", ".join(
    f"coalesce({name}, {1990 if name == 'release_year' else repr('') if dtype == 'string' else 0}) AS {name}"
    for name, dtype in {**MOVIE_FEATURES, **USER_FEATURES}.items()
)

REQUEST_FEATURE_ROWS_SQL = sql.build_statement(f"""
    SELECT p.*, m.store_key IS NOT NULL AS movie_found, u.store_key IS NOT NULL AS user_found, {_FILLED_FEATURES_SQL}
    FROM request_pairs p
    LEFT JOIN movie_records m ON m.store_key = 'mf:' || movie_id
    LEFT JOIN user_records u ON u.store_key = 'uf:' || user_id
""")
