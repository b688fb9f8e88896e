"""Tests for the release job and the CLI used to run all jobs."""

import inspect
import json
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from matinee import cli
from matinee.sources.tables import Paths, Tables
from matinee.streaming.runner import Stream
from tests.support import (
    write_lines,
    collect_sorted_rows,
    read_output_lines,
    write_rows,
)
from tests.test_search import cosine


def test_release_accepts_ratings_ranker_and_deliveries_outside_data_dir(
    spark, command, awkward_dir, tmp_path
):
    previous_dir = tmp_path / "previous"
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "next"
    for table_name, rows in {
        "movies": [(1, "A", "War")],
        "movie_links": [],
        "store_entries": [],
    }.items():
        write_rows(previous_dir / f"{table_name}.parquet", rows, table_name)
    ratings_paths = [
        write_rows(tmp_path / f"{user_id}.parquet", [(user_id, 1, 4.0, 1)], "ratings")
        for user_id in (1, 2)
    ]
    write_lines(
        input_dir / "ratings" / "late.csv",
        "userId,movieId,rating,timestamp",
        "3,1,5.0,0",
        "6,2,7.25,8",
    )
    args = [
        "--data-dir",
        previous_dir,
        "--deliveries",
        input_dir,
        "--ratings-path",
        *ratings_paths,
        "--ranker-dir",
        awkward_dir,
    ]
    args.append("--stars-only")
    command("run-release", *args, "--output", output_dir)
    assert pd.read_parquet(output_dir / "quarantine").query(
        "reason == 'scale'"
    ).line_text.tolist() == ["6,2,7.25,8"]
    recommendations_df = spark.read.parquet(str(output_dir / "recommendations"))
    assert collect_sorted_rows(recommendations_df.select("user_id", "movie_id")) == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]

    assert Tables(spark, str(output_dir))["ratings"].count() == 3
    for ratings_path in ratings_paths:
        Path(ratings_path).write_text(
            "deliberately unreadable: serving from a release must not need the log"
        )
    for job in (
        "write-similar-movies",
        "write-recommendations",
        "export-genre-lists",
        "export-movie-documents",
    ):
        command(job, "--data-dir", output_dir, "--output", tmp_path / job)
    assert len(pd.read_parquet(tmp_path / "write-recommendations")) == 3
    assert (
        '"ratingNumber":3' in read_output_lines(tmp_path / "export-movie-documents")[0]
    )
    with pytest.raises(ValueError, match="other inputs"):
        command("run-release", *args, "--output", output_dir)


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_job_rejects_output_path_that_would_overwrite_input(
    spark, command, job, tmp_path
):
    parameters = dict(inspect.signature(job).parameters)
    paths = [
        name
        for name, param in parameters.items()
        if param.annotation in (str, str | None, Paths, DataFrame, Stream)
    ]
    paths = {
        name: f"{tmp_path}/{name}" for name in paths if name not in ("interval", "salt")
    }
    output_params = paths.keys() & {"output", "quarantine"}
    assert output_params and (input_params := paths.keys() - output_params - {"name"})
    for output_param, input_param in product(output_params, input_params):
        conflicting_paths = paths | {
            output_param: paths[input_param]
            + "/ratings.parquet" * input_param.endswith("_dir")
        }
        args = [
            f"--{name.replace('_', '-')}={path}"
            for name, path in conflicting_paths.items()
        ]
        with pytest.raises(ValueError, match="would replace the input"):
            command(job.__name__.replace("_", "-"), *args)
        if "spark" in parameters:
            with pytest.raises(ValueError, match="would replace the input"):
                job(spark, **conflicting_paths)
    assert not any(tmp_path.iterdir())


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_batch_job_accepts_multiple_ratings_paths_and_typed_options(command, tmp_path):
    ratings_paths = [
        write_rows(tmp_path / f"{user_id}.parquet", [(user_id, 1, 4.0, 1)], "ratings")
        for user_id in (1, 2)
    ]
    command(
        "write-split",
        "--ratings-path",
        *ratings_paths,
        "--output",
        tmp_path / "out",
        "--train-share",
        1,
    )
    assert sorted(pd.read_parquet(tmp_path / "out" / "split=train").user_id) == [1, 2]


def test_streaming_job_accepts_input_directory(spark, command, tmp_path):
    input_dir = tmp_path / "inbox"
    write_rows(input_dir / "1.parquet", [(1, 2, 4.0, 1)], "ratings")
    movies_path = write_rows(
        tmp_path / "movies.parquet", [(1, "A", "War"), (2, "B", "War")], "movies"
    )
    command(
        "follow-genre-leaderboard",
        "--ratings",
        input_dir,
        "--movies",
        movies_path,
        "--output",
        tmp_path / "out",
    )
    leaderboard = spark.read.parquet(str(tmp_path / "out" / "leaderboard"))
    assert collect_sorted_rows(leaderboard) == [
        ("War", 1, 2, 1, 4.0),
        ("War", 2, 1, 0, 0.0),
    ]


def test_run_query_resolves_query_by_name(command, small_dir, tmp_path):
    command(
        "run-query",
        "--name",
        "orphan_audit",
        "--data-dir",
        small_dir,
        "--output",
        tmp_path,
    )
    assert len(pd.read_parquet(tmp_path)) == 6
    with pytest.raises(SystemExit, match="home_page_shelves"):
        command("run-query", "--name", "mistyped", "--data-dir", small_dir)
