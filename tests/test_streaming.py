"""Tests for streaming job recovery after a mid-batch failure."""

import os
import time

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from matinee.queries import catalog, features, streams
from matinee.queries.requests import FORYOU_ANSWERS_SQL
from matinee.sources.batches import BatchTable
from matinee.sources.rating_log import RatingLog
from matinee.sources.tables import SCHEMAS, Tables
from matinee.streaming import ingest, ratings, requests
from matinee.streaming.runner import replay, run_stream, watch
from tests.support import (
    assert_same_rows,
    write_lines,
    collect_sorted_rows,
    run_sql,
    interrupt_after_batch,
    interrupt_at,
    write_rows,
)


@pytest.fixture
def interrupted(spark, awkward_dir, tmp_path):
    """Run a job on two files, fail it after the second is written but before commit, then add a third and restart."""

    def run_with_restart(job, table_name, *static_args):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def write_parts_and_run(*part_ids):
            for part_id in part_ids:
                pq.write_table(
                    table.take(np.arange(part_id, len(table), 3)),
                    input_dir / f"{part_id}.parquet",
                )
            return job(
                watch(spark, table_name, str(input_dir), files_per_batch=1),
                *static_args,
                str(tmp_path / "out"),
            )

        with interrupt_after_batch(1), pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            write_parts_and_run(0, 1)
        return write_parts_and_run(2)

    return run_with_restart


@pytest.mark.parametrize(
    "job, static, definition",
    [
        (ratings.follow_current_ratings, [], streams.CURRENT_RATINGS_SQL),
        (ratings.follow_user_profiles, [], streams.RATING_PROFILES_SQL),
        (ratings.follow_movie_summary, ["movies"], streams.MOVIE_SUMMARY_SQL),
        (ratings.follow_genre_leaderboard, ["movies"], streams.GENRE_LEADERBOARD_SQL),
        (ratings.follow_monthly_genres, ["movies"], streams.MONTHLY_GENRE_RATINGS_SQL),
        (ratings.follow_top_ratings, ["movies"], catalog.TOP_RATINGS_SQL),
        (ratings.follow_user_features, ["movies"], features.LATEST_USER_FEATURES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_rating_tables_match_reference_sql_after_restart(
    spark, awkward_dir, interrupted, job, static, definition
):
    actual = interrupted(
        job,
        "ratings",
        *(Tables(spark, awkward_dir)[table_name] for table_name in static),
    )
    assert_same_rows(actual.toArrow(), run_sql(definition, awkward_dir))


def test_score_requests_get_exactly_one_response_after_restart(
    awkward_dir, interrupted
):
    responses = interrupted(
        requests.follow_score_requests, "score_requests", awkward_dir
    )
    assert_same_rows(
        responses.toArrow(), run_sql(streams.RERANKED_REQUESTS_SQL, awkward_dir)
    )


def test_requests_are_deduplicated_across_restarts(awkward_dir, interrupted):
    def run_job(stream, output_dir):
        return requests.follow_foryou_requests(
            stream, awkward_dir, output_dir, ranker_dir=awkward_dir
        )

    assert_same_rows(
        interrupted(run_job, "api_requests").toArrow(),
        run_sql(FORYOU_ANSWERS_SQL, awkward_dir),
    )


def test_rating_files_are_ingested_incrementally(spark, tmp_path):
    # Synthetic input files with intentionally malformed lines.
    header = "userId,movieId,rating,timestamp"
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    write_lines(
        input_dir / "a.csv", header, "1,1,4.0,1000000000", "1,2,1.0,999999999", ""
    )
    with interrupt_at(RatingLog, "commit"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        ingest.follow_rating_files(spark, str(input_dir), output_dir)
    write_lines(input_dir / "b.csv", header)
    write_lines(input_dir / "c.csv", header, header)
    assert collect_sorted_rows(
        ingest.follow_rating_files(spark, str(input_dir), output_dir)
    ) == [
        ("a.csv", 2, 1, 1, 999_999_999, 1_000_000_000),
        ("b.csv", 0, 0, 0, None, None),
        ("c.csv", 0, 1, 0, None, None),
    ]
    assert (
        len(pd.read_parquet(f"{output_dir}/ratings"))
        == len(pd.read_parquet(f"{output_dir}/quarantine"))
        == 2
    )


def test_files_with_old_modification_times_are_ingested(spark, tmp_path):
    parquet_dir = tmp_path / "tables"
    csv_dir = tmp_path / "texts"
    for user_id, age_days in ((1, 0), (2, 10), (3, 400)):
        write_rows(
            parquet_path := parquet_dir / f"{user_id}.parquet",
            [(user_id, 1, 4.0, 1)],
            "ratings",
        )
        write_lines(
            csv_path := csv_dir / str(user_id) / "ratings.csv",
            "userId,movieId,rating,timestamp",
            f"{user_id},1,4.0,1",
        )
        for path in (parquet_path, csv_path):
            os.utime(path, (time.time() - age_days * 86_400,) * 2)
        profiles = ratings.follow_user_profiles(
            watch(spark, "ratings", str(parquet_dir)), str(tmp_path / "profiles")
        )
        ingestion_log = ingest.follow_rating_files(
            spark, str(csv_dir), str(tmp_path / "log")
        )
    assert collect_sorted_rows(profiles.select("user_id", "rating_count")) == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert [row[:2] for row in collect_sorted_rows(ingestion_log)] == [
        (f"{user_id}/ratings.csv", 1) for user_id in (1, 2, 3)
    ]


def test_replay_delivers_each_row_exactly_once_across_batches(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    sink = BatchTable(spark, str(tmp_path / "copy"), SCHEMAS["ratings"])
    run_stream(
        replay(spark, "ratings", tables.path("ratings")), str(tmp_path), sink.write
    )
    assert sink.batches() == [0, 1, 2]
    assert collect_sorted_rows(sink.read()) == collect_sorted_rows(tables["ratings"])
