"""Tests for batch job outputs, read independently of the library where possible."""

import csv
import json
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct
from matinee.operators.ranking import Ranker
from matinee.plans import serving
from matinee.queries import store
from matinee.sources.tables import Tables, read_table
from tests.support import collect_sorted_rows

SAMPLE_HEADER = (
    "movieId,userId,rating,timestamp,label,releaseYear,movieGenre1,movieGenre2,movieGenre3,movieRatingCount,"
    "movieAvgRating,movieRatingStddev,userAvgRating,userRatingStddev,userAvgReleaseYear,userReleaseYearStddev,"
    "userRatingCount,userGenre1,userGenre2,userGenre3,userGenre4,userGenre5"
)


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


def test_read_table_supports_csv_with_header(spark, tmp_path):
    (tmp_path / "movies.csv").write_text(
        'movieId,title,genres\n1,"A, ""B"" (1990)", Drama\n2,C\\,\n'
    )
    movies = read_table(spark, "movies", str(tmp_path / "movies.csv"))
    assert collect_sorted_rows(movies) == [
        (1, 'A, "B" (1990)', " Drama"),
        (2, "C\\", None),
    ]


def test_recommendations_keep_retrieval_order_without_ranker(spark, tables, tmp_path):
    recs = serving.write_recommendations(
        spark, tables.folder, str(tmp_path), pool_size=20, list_size=4
    ).toPandas()
    assert (
        (recs["rank"] == recs.retrieval_rank).all()
        and recs.logit.isna().all()
        and recs.score.isna().all()
    )
    assert set(recs.groupby("user_id").size()) == {4} and recs.movie_id.nunique() <= 20


def test_similar_movies_are_capped_at_500_per_movie(spark, medium_dir, tmp_path):
    similar_df = serving.write_similar_movies(
        spark, medium_dir, str(tmp_path), pool_size=700, list_size=600
    )
    assert similar_df.agg(
        F.max("rank"), count_distinct("similar_id") <= 700
    ).first() == (500, True)


def test_ranker_rejects_mismatched_dimensions(tables):
    movies = tables["ranker_movies"]
    users = tables["ranker_users"]
    layers = tables["ranker_layers"]
    with pytest.raises(ValueError, match="exactly one output"):
        Ranker.from_frames(movies, users, layers.where("layer_no < 2"))
    with pytest.raises(ValueError, match="layer 0"):
        Ranker.from_frames(
            movies, users, layers.withColumn("weights", F.slice("weights", 1, 32))
        )
    with pytest.raises(ValueError, match="takes 32 inputs"):
        Ranker.from_frames(
            movies, users.withColumn("factors", F.slice("factors", 1, 8)), layers
        ).check_factors()


def test_every_request_gets_a_response_or_is_quarantined(spark, tables, tmp_path):
    scored_rows = collect_sorted_rows(
        serving.score_batches(
            spark, tables.path("score_requests"), tables.folder, str(tmp_path)
        )
    )
    payloads = dict(tables["score_requests"].select("request_id", "payload").collect())
    responses, quarantine = (
        pd.read_parquet(tmp_path / name) for name in ("responses", "quarantine")
    )
    assert sorted([*responses.request_id, *quarantine.request_id]) == sorted(payloads)
    assert all(
        payloads[request_id] == payload
        for request_id, payload in zip(quarantine.request_id, quarantine.payload)
    )
    for request_id, response in zip(responses.request_id, responses.response):
        scores = [row[-1] for row in scored_rows if row[0] == request_id]
        assert json.loads(response) == {"data": scores} and len(scores) == len(
            json.loads(payloads[request_id])
        )


def test_publish_vectors_round_trips_and_preserves_other_entries(spark, tables):
    published = {
        row[:2]: row[2:]
        for row in store.publish_vectors(spark, tables.folder).collect()
    }
    for prefix, table_name in (("i2vEmb", "movie_vectors"), ("uEmb", "user_vectors")):
        for entity_id, emb in tables[table_name].collect():
            serialized, refreshed, dimensions, norm = published.pop(
                (f"{prefix}:{entity_id}", "")
            )
            assert (
                refreshed and np.array(serialized.split(), np.float32).tolist() == emb
            )
            assert (dimensions, norm) == (
                (len(emb), pytest.approx(np.linalg.norm(emb))) if emb else (None, None)
            )
    assert published == {
        ("i2vEmb:1", "note"): ("1 2", False, 2, np.sqrt(5)),
        ("i2vEmb:999", ""): ("3 4", False, 2, 5.0),
        ("i2vEmb:3:bak", ""): ("1  2", False, None, None),
    }
