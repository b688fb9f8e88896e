"""Batch scoring of user-movie pairs sent to the ranker as JSON.

Each request is one input row, so per-request lists are bounded by the size of the request payload.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from matinee.functions.aggregates import collect_ordered_list
from matinee.functions.barriers import evaluated_once
from matinee.functions.formats import to_compact_json, payload_pairs
from matinee.functions.text import join_with_spaces
from matinee.operators.features import (
    MOVIE_FEATURES,
    USER_FEATURES,
    fill_missing_features,
)
from matinee.operators.ranking import Ranker
from matinee.operators.skew import repartition_if_small, lookup_join
from matinee.sources.store import MOVIE_FEATURE_KEYS, USER_FEATURE_KEYS, read_features
from matinee.sources.workspace import materialize


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace each fully valid ``payload`` with parsed ``pairs``. Invalid requests keep it and get null pairs.

    The result is materialized because it is read more than once and parsing costs more than all downstream steps.
    """
    parsed = repartition_if_small(requests).select(
        "*", evaluated_once({"pairs": payload_pairs(col("payload"))})
    )
    return materialize(
        parsed.withColumn("payload", when(col("pairs").isNull(), col("payload")))
    )


def request_pairs(parsed_requests: DataFrame) -> DataFrame:
    """Explode valid requests into ``request_id``, zero-based ``position``, ``user_id`` and ``movie_id`` rows."""
    exploded = parsed_requests.select(
        "request_id", posexplode("pairs").alias("position", "pair")
    )
    return _with_pair_ids(exploded)


def responses(parsed_requests: DataFrame, scored_pairs: DataFrame) -> DataFrame:
    """Return ``request_id`` and a ``{"data":[...]}`` ``response`` per valid request, with scores in input order."""
    scores = scored_pairs.groupBy("request_id").agg(
        collect_ordered_list(col("position"), col("score")).alias("data")
    )
    valid_requests = parsed_requests.filter(col("pairs").isNotNull()).select(
        "request_id"
    )
    response = to_compact_json(struct(coalesce("data", array()).alias("data")))
    return valid_requests.join(scores, "request_id", "left").select(
        "request_id", response.alias("response")
    )


def rerank_requests(requests: DataFrame, ranker: Ranker) -> DataFrame:
    """Return one row per request with a ``valid`` flag and, if valid, its ``movie_ids`` sorted by descending logit.

    Null logits sort last. Nulls and ties keep their input order.
    """
    is_valid, logit = col("valid"), col("logit")
    exploded = parse_requests(requests).select(
        "request_id",
        col("pairs").isNotNull().alias("valid"),
        posexplode_outer("pairs").alias("position", "pair"),
    )
    pairs = _with_pair_ids(exploded)
    ranked_movie_ids = collect_ordered_list(
        struct(logit.isNull(), 0 - logit, "position"), col("movie_id")
    )
    return (
        ranker.with_logit(pairs, skewed_like=pairs)
        .groupBy("request_id", "valid")
        .agg(
            when(is_valid, count("position").cast("int")).alias("pair_count"),
            when(is_valid, count(logit).cast("int")).alias("scored_count"),
            when(is_valid, join_with_spaces(ranked_movie_ids)).alias("movie_ids"),
        )
    )


def with_stored_features(pairs: DataFrame, store: DataFrame) -> DataFrame:
    """Add record-found flags and the 17 stored features to each pair, filling missing values with training defaults."""
    enriched = pairs
    for namespace, features, found_column in (
        (MOVIE_FEATURE_KEYS, MOVIE_FEATURES, "movie_found"),
        (USER_FEATURE_KEYS, USER_FEATURES, "user_found"),
    ):
        enriched = lookup_join(
            enriched,
            read_features(store, namespace, features),
            namespace.id_column,
            skewed_like=pairs,
        )
        enriched = enriched.withColumn(
            found_column, col("field_count").isNotNull()
        ).drop("field_count")
    columns = [
        *pairs.columns,
        "movie_found",
        "user_found",
        *MOVIE_FEATURES,
        *USER_FEATURES,
    ]
    return fill_missing_features(enriched).select(columns)


def _with_pair_ids(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"user_id": col("pair.userId"), "movie_id": col("pair.movieId")}
    ).drop("pair")
