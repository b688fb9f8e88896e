"""Streaming jobs that serve requests. Each appends its responses to a table and returns it when the stream stops."""

from pyspark.sql import DataFrame

from matinee.operators.requests import answer_foryou_requests, get_route_requests
from matinee.operators.retrieval import USER_POOL_SIZE
from matinee.operators.scoring import rerank_requests
from matinee.plans.serving import build_top_rated_pool, load_ranker, load_user_vectors
from matinee.sources.batches import BatchTable
from matinee.sources.guard import guarded
from matinee.sources.tables import Tables
from matinee.sources.workspace import materialize
from matinee.streaming.runner import Stream, run_stream


@guarded
def follow_score_requests(
    score_requests: Stream, ranker_dir: str, output: str, interval: str | None = None
) -> DataFrame:
    """Re-rank every batch of candidates with the neural ranker."""
    spark = score_requests.sparkSession
    schema = "request_id bigint, valid boolean, pair_count int, scored_count int, movie_ids string"
    table = BatchTable(spark, f"{output}/answers", schema)
    ranker = load_ranker(spark, ranker_dir)
    run_stream(
        score_requests,
        output,
        lambda df, batch_id: table.write(rerank_requests(df, ranker), batch_id),
        interval,
    )
    return table.read()


@guarded
def follow_foryou_requests(
    api_requests: Stream,
    data_dir: str,
    output: str,
    ranker_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Serve personalized recommendation requests, deduplicating those logged more than once.

    The candidate pool and user vectors are prepared at startup, not per batch. Deduplication state is kept in Spark's
    state store and never expires, so a batch does not need to read earlier responses.
    """
    spark = api_requests.sparkSession
    input_tables = Tables(spark, data_dir)
    table = BatchTable(
        spark,
        f"{output}/answers",
        "request_id bigint, rank int, movie_id bigint, logit double",
    )
    pool = build_top_rated_pool(
        input_tables,
        USER_POOL_SIZE,
        load_ranker(spark, ranker_dir) if ranker_dir else None,
    )
    users = materialize(pool.with_factors(load_user_vectors(input_tables)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            answer_foryou_requests(materialize(batch_df), pool, users), batch_id
        )

    run_stream(
        get_route_requests(api_requests, "foryou"), output, process_batch, interval
    )
    return table.read()
