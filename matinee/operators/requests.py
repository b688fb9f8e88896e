"""Batch processing of a site request log.

Each list is computed once per distinct query and then joined back to its requests, so a popular movie or a shared
account costs one search regardless of how often it is requested.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    isnull,
    least,
    length,
    lit,
    sequence,
    substr,
    when,
)

from matinee.functions.aggregates import collect_ordered_list
from matinee.functions.text import join_with_spaces
from matinee.operators.catalog import movie_genres, filter_by_movies
from matinee.operators.charts import SORT_COLUMNS, genre_charts
from matinee.operators.documents import (
    movie_documents,
    profile_json,
    with_list_document,
)
from matinee.operators.profiles import get_known_users
from matinee.operators.ranking import Ranker
from matinee.operators.retrieval import (
    MAX_CANDIDATES,
    SIMILAR_POOL_SIZE,
    USER_POOL_SIZE,
    CandidatePool,
)
from matinee.operators.skew import lookup_join, force_repartition, union_all
from matinee.sources.workspace import materialize

# The lookup key column of each route, and the routes that also take a list size.
ROUTE_KEY_COLUMNS = {
    "movie": "movie_id",
    "user": "user_id",
    "genre": "genre",
    "similar": "movie_id",
    "foryou": "user_id",
}
LIST_ROUTES = ("genre", "similar", "foryou")

# Long result lists are split into slices of this many ranks to spread them across tasks.
RANKS_PER_SLICE = 1_000


def get_route_requests(
    requests: DataFrame, route: str, *extra_columns: str
) -> DataFrame:
    """Return a route's deduplicated requests and parameters, dropping those that can only have an empty response."""
    key_column = ROUTE_KEY_COLUMNS[route]
    route_requests = requests.filter(
        (col("route") == route) & col(key_column).isNotNull()
    )
    if route in LIST_ROUTES:
        return (
            route_requests.filter(col("list_size") > 0)
            .select("request_id", key_column, "list_size", *extra_columns)
            .distinct()
        )
    return route_requests.select("request_id", key_column, *extra_columns).distinct()


def answer_lookups(requests: DataFrame, route: str, entities: DataFrame) -> DataFrame:
    """Join each ``movie`` or ``user`` request to its row in ``entities``, dropping unmatched requests."""
    raw_requests = requests.filter(col("route") == route)
    return lookup_join(
        get_route_requests(raw_requests, route),
        entities,
        ROUTE_KEY_COLUMNS[route],
        how="inner",
        skewed_like=raw_requests,
    )


def answer_genre_requests(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """``request_id``, ``rank`` and ``movie_id``. An unknown sort key orders a genre by id."""
    sort_key = when(col("sort_by").isin(*SORT_COLUMNS), col("sort_by")).otherwise("")
    genre_requests = get_route_requests(requests, "genre", "sort_by").withColumn(
        "sort_by", sort_key
    )
    max_list_size = (
        requests.filter(col("route") == "genre").agg(F.max("list_size")).first()[0] or 0
    )
    charts = genre_charts(summary, max_list_size, [*SORT_COLUMNS, None]).fillna(
        {"sort_by": ""}
    )
    return _join_ranked_lists(
        genre_requests,
        charts.select("genre", "sort_by", "rank", "movie_id"),
        "genre",
        "sort_by",
    )


def answer_similar_requests(
    requests: DataFrame,
    pool: CandidatePool,
    movie_vectors: DataFrame,
    exclude_self: bool = True,
) -> DataFrame:
    """Return ``request_id``, ``rank``, ``similar_id`` and ``cosine``, excluding the query movie by default."""
    similar_requests = get_route_requests(requests, "similar")
    lists = pool.similar_movies(
        _get_query_vectors(similar_requests, movie_vectors, "movie_id"),
        MAX_CANDIDATES,
        exclude_self,
    )
    return _join_ranked_lists(similar_requests, lists, "movie_id")


def answer_foryou_requests(
    route_requests: DataFrame, pool: CandidatePool, user_vectors: DataFrame
) -> DataFrame:
    """Return ``request_id``, ``rank``, ``movie_id`` and ``logit`` for ``get_route_requests(..., "foryou")`` rows."""
    lists = pool.recommend(
        _get_query_vectors(route_requests, user_vectors, "user_id"), MAX_CANDIDATES
    )
    return _join_ranked_lists(
        route_requests, lists.select("user_id", "rank", "movie_id", "logit"), "user_id"
    )


def build_responses(
    requests: DataFrame, catalog: DataFrame, profiles: DataFrame, ranker: Ranker
) -> DataFrame:
    """Build one JSON ``response`` per ``request_id`` for any ``route``, using only the prebuilt catalog and profiles.

    ``ids`` holds the movie ids or user id in the response, and ``rating_total`` is their total rating count. Requests
    with no result get empty strings and 0.
    """
    movies, users = (
        df.select(key, "emb").dropna()
        for df, key in ((catalog, "movie_id"), (profiles, "user_id"))
    )
    similar = answer_similar_requests(
        requests,
        CandidatePool(catalog, movies, SIMILAR_POOL_SIZE),
        movies,
        exclude_self=False,
    )
    lists = [
        answer_lookups(
            requests, "movie", catalog.select("movie_id", lit(1).alias("rank"))
        ),
        answer_genre_requests(requests, catalog),
        similar.withColumnRenamed("similar_id", "movie_id"),
        answer_foryou_requests(
            get_route_requests(requests, "foryou"),
            CandidatePool(catalog, movies, USER_POOL_SIZE, ranker),
            users,
        ),
    ]
    lists = materialize(union_all(lists).select("request_id", "rank", "movie_id"))
    with_counts = lookup_join(
        lists, catalog.select("movie_id", "rating_count"), "movie_id", skewed_like=lists
    )
    movie_ids = collect_ordered_list(col("rank"), col("movie_id")).alias("movie_ids")
    list_results = with_counts.groupBy("request_id").agg(
        movie_ids, F.sum("rating_count").alias("rating_count")
    )
    list_results = list_results.withColumn("ids", join_with_spaces(col("movie_ids")))
    user_results = profiles.select(
        "user_id",
        col("user_id").cast("string").alias("ids"),
        "rating_count",
        profile_json(),
    )
    results = union_all([list_results, answer_lookups(requests, "user", user_results)])

    document = col("document")
    response = when(
        col("route") == "movie", substr(document, lit(2), length(document) - 2)
    )
    request_results = (
        requests.select("request_id", "route")
        .distinct()
        .join(results, "request_id", "left")
    )
    return _with_documents(materialize(request_results), catalog).select(
        "request_id",
        "route",
        coalesce("ids", lit("")).alias("ids"),
        coalesce("rating_count", lit(0)).alias("rating_total"),
        coalesce(response, document, lit("")).alias("response"),
    )


def build_outcome_report(
    requests: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    movie_vectors: DataFrame,
    user_vectors: DataFrame,
) -> DataFrame:
    """Count requests by day, route and outcome: ``served``, ``bad_request``, ``unknown`` or ``no_vector``."""
    route = col("route")
    known_subjects = union_all(
        [
            _get_known_subjects(movies, "movie_id", movie_vectors),
            _get_known_subjects(get_known_users(ratings), "user_id", user_vectors),
            _get_known_subjects(
                movie_genres(movies).select("genre").distinct(), "genre"
            ),
        ]
    )
    subject = coalesce(
        *(
            when(route == name, _subject_key(column))
            for name, column in ROUTE_KEY_COLUMNS.items()
        )
    )
    has_invalid_size = route.isin(*LIST_ROUTES) & (coalesce("list_size", lit(-1)) < 0)
    # Pre-aggregate to one row per day, route and subject so that popular subjects do not skew the join.
    daily_counts = requests.groupBy(
        col("received_at").cast("date").alias("request_date"),
        route,
        when(~has_invalid_size, subject).alias("subject"),
    ).agg(count_distinct("request_id").alias("requests"))
    outcome = (
        when(col("subject").isNull(), "bad_request")
        .when(col("has_vector").isNull(), "unknown")
        .when(route.isin("similar", "foryou") & ~col("has_vector"), "no_vector")
        .otherwise("served")
    )
    outcomes = lookup_join(daily_counts, known_subjects, "subject").groupBy(
        "request_date", "route", outcome.alias("outcome")
    )
    return outcomes.agg(F.sum("requests").alias("request_count"))


def _with_documents(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Populate ``document`` for results with ``movie_ids``. This runs last to avoid shuffling the documents.

    A candidate pool's documents are few enough to broadcast. Other results can reference the whole catalog but repeat
    often, so they are deduplicated before rendering.
    """

    def render_documents(lists: DataFrame, key: str) -> DataFrame:
        listed_movies = filter_by_movies(
            catalog, lists.select(explode("movie_ids").alias("movie_id")).distinct()
        )
        return with_list_document(
            force_repartition(lists, key),
            key,
            materialize(movie_documents(listed_movies)),
        )

    uses_pool = coalesce(col("route").isin("similar", "foryou"), lit(False))
    lists = results.filter(col("movie_ids").isNotNull()).drop("document")
    catalog_lists = lists.filter(~uses_pool)
    distinct_documents = render_documents(
        materialize(catalog_lists.select("ids", "movie_ids").distinct()), "ids"
    ).select("ids", "document")
    catalog_results = lookup_join(
        catalog_lists.drop("movie_ids"),
        distinct_documents.hint("merge"),
        "ids",
        skewed_like=catalog_lists,
    )
    return union_all(
        [
            results.filter(isnull("movie_ids")),
            render_documents(lists.filter(uses_pool), "request_id"),
            catalog_results,
        ]
    )


def _subject_key(column: str) -> Column:
    return concat(lit(f"{column}="), col(column).cast("string"))


def _get_known_subjects(
    entities: DataFrame, column: str, vectors: DataFrame | None = None
) -> DataFrame:
    if vectors is None:
        return entities.select(
            _subject_key(column).alias("subject"), lit(False).alias("has_vector")
        )
    joined = entities.join(
        vectors.select(column, lit(True).alias("found")), column, "left"
    )
    return joined.select(
        _subject_key(column).alias("subject"),
        col("found").isNotNull().alias("has_vector"),
    )


def _get_query_vectors(requests: DataFrame, vectors: DataFrame, key: str) -> DataFrame:
    """Return the vector and maximum ``list_size`` for each requested id."""
    return (
        requests.groupBy(key)
        .agg(F.max("list_size").alias("list_size"))
        .join(vectors, key)
    )


def _join_ranked_lists(requests: DataFrame, lists: DataFrame, *keys: str) -> DataFrame:
    """Join each request to the top ``list_size`` rows of its ranked list.

    Requests are exploded to one row per returned rank and joined on the list keys and rank, so the work is proportional
    to the output. A hot list is distributed across its ranks, which are also salted.
    """
    lists = materialize(lists)
    lengths = lists.groupBy(*keys).agg(F.max("rank").alias("length"))
    with_lengths = lookup_join(
        requests, lengths, *keys, how="inner", skewed_like=requests
    )
    with_lengths = materialize(
        with_lengths.withColumn("last", least("list_size", "length"))
    )
    slices = with_lengths.withColumn(
        "first", explode(sequence(lit(1), "last", lit(RANKS_PER_SLICE)))
    )
    ranks = sequence(
        "first",
        col("first") + least(col("last") - col("first"), lit(RANKS_PER_SLICE - 1)),
    )
    request_ranks = force_repartition(slices, "request_id", "first").select(
        "request_id", *keys, explode(ranks).alias("rank")
    )
    return lookup_join(
        request_ranks, lists, *keys, "rank", skewed_like=request_ranks
    ).drop(*keys)
