"""Queries that publish to and read from the key-value store."""

from pyspark.sql import DataFrame, SparkSession

from matinee.functions.text import to_camel_case
from matinee.operators import audits
from matinee.operators.embeddings import components_by_kind
from matinee.operators.features import MOVIE_FEATURES, USER_FEATURES
from matinee.operators.profiles import get_known_users
from matinee.plans import publish
from matinee.queries import sql
from matinee.sources import store
from matinee.sources.tables import Tables
from matinee.sources.workspace import new_folder


def _upsert_sql(updates_sql: str, key_pattern: str) -> str:
    return f"""
        SELECT store_key, field_name, coalesce(e.field_value, s.field_value) AS field_value,
            e.field_value IS NOT NULL AS refreshed
        FROM store_entries s FULL JOIN ({updates_sql}) e USING (store_key, field_name)
        WHERE regexp_matches(store_key, '^{key_pattern}:')"""


def _entries_sql(key_expr: str, features: dict[str, str], source: str) -> str:
    value_exprs = (
        f"printf('%.2f', {name})" if dtype == "double" else f"concat({name})"
        for name, dtype in features.items()
    )
    return f"""
        SELECT {key_expr} AS store_key, unnest({[to_camel_case(name) for name in features]}) AS field_name,
            unnest([{", ".join(value_exprs)}]) AS field_value
        FROM {source}"""


def publish_movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each rated movie's seven features into the store and return all movie feature entries."""
    paths = Tables(spark, data_dir).paths("ratings", "movies", "store_entries")
    merged = publish.publish_movie_features(spark, *paths, new_folder(spark, "store"))
    return merged.filter(store.MOVIE_FEATURE_KEYS.has_prefix())


_RATED_MOVIES_SQL = (
    f"(SELECT DISTINCT ON (movie_id) * FROM {sql.build_samples('ratings')})"
)
PUBLISHED_MOVIE_FEATURES_SQL = sql.build_statement(
    _upsert_sql(
        _entries_sql("'mf:' || movie_id", MOVIE_FEATURES, _RATED_MOVIES_SQL), "mf"
    )
)


def publish_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ten features of each user's latest sample into the store and return all user feature entries."""
    paths = Tables(spark, data_dir).paths("ratings", "movies", "store_entries")
    merged = publish.publish_user_features(spark, *paths, new_folder(spark, "store"))
    return merged.filter(store.USER_FEATURE_KEYS.has_prefix())


PUBLISHED_USER_FEATURES_SQL = sql.build_statement(
    _upsert_sql(_entries_sql("'uf:' || user_id", USER_FEATURES, "latest_samples"), "uf")
)


def publish_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all vectors into the store as text and return its vector entries with metrics on the parsed values."""
    paths = Tables(spark, data_dir).paths(
        "movie_vectors", "user_vectors", "store_entries"
    )
    merged = publish.publish_vectors(spark, *paths, new_folder(spark, "store"))
    is_vector = (
        store.MOVIE_VECTOR_KEYS.has_prefix() | store.USER_VECTOR_KEYS.has_prefix()
    )
    return store.with_vector_measures(merged.filter(is_vector))


def load_store_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vectors of known movies and users from the store."""
    paths = Tables(spark, data_dir).paths("store_entries", "movies", "ratings")
    return components_by_kind(
        *publish.load_store_vectors(spark, *paths, new_folder(spark, "vectors"))
    )


STORED_VECTORS_SQL = f"""
    WITH entities AS (
        SELECT 'movie' AS kind, movie_id AS entity_id, 'i2vEmb:' || movie_id AS store_key FROM movies
        UNION SELECT 'user', user_id, 'uEmb:' || user_id FROM ratings)
    SELECT kind, entity_id, unnest(range(len(emb)))::INT AS dim, unnest(emb) AS component
    FROM (SELECT *, {sql.parse_vector("field_value")} AS emb FROM store_entries WHERE field_name = '')
    JOIN entities USING (store_key)
"""


def load_store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalog movie with its stored features parsed into typed columns."""
    tables = Tables(spark, data_dir)
    features = store.read_features(
        tables["store_entries"], store.MOVIE_FEATURE_KEYS, MOVIE_FEATURES
    )
    return (
        tables["movies"]
        .select("movie_id")
        .join(features, "movie_id", "left")
        .fillna({"field_count": 0})
    )


STORED_MOVIE_FEATURES_SQL = sql.build_statement("""
    SELECT movie_id, coalesce(field_count, 0) AS field_count, r.* EXCLUDE (store_key, field_count)
    FROM movies LEFT JOIN movie_records r ON store_key = 'mf:' || movie_id
""")


def load_store_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every known user with their stored features parsed into typed columns."""
    tables = Tables(spark, data_dir)
    features = store.read_features(
        tables["store_entries"], store.USER_FEATURE_KEYS, USER_FEATURES
    )
    return (
        get_known_users(tables["ratings"])
        .join(features, "user_id", "left")
        .fillna({"field_count": 0})
    )


STORED_USER_FEATURES_SQL = sql.build_statement("""
    SELECT user_id, coalesce(field_count, 0) AS field_count, r.* EXCLUDE (store_key, field_count)
    FROM profiles LEFT JOIN user_records r ON store_key = 'uf:' || user_id
""")


def feature_store_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored movie statistics with current ratings to find records that need republishing."""
    tables = Tables(spark, data_dir)
    return audits.feature_store_drift(tables["ratings"], tables["store_entries"])


FEATURE_STORE_DRIFT_SQL = sql.build_statement("""
    SELECT movie_id, rating_count, avg_rating, movie_rating_count AS stored_count, movie_avg_rating AS stored_avg, CASE
        WHEN store_key IS NULL THEN 'missing'
        WHEN stored_count IS NULL OR stored_avg IS NULL THEN 'unreadable'
        WHEN stored_count = rating_count AND abs(stored_avg - avg_rating) < 0.0051 THEN 'current'
        ELSE 'stale' END AS status
    FROM movie_statistics LEFT JOIN movie_records ON store_key = 'mf:' || movie_id
""")
