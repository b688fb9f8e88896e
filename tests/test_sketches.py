"""Tests comparing approximate aggregates with exact counts, and samples with their expected probabilities."""

import numpy as np
import pandas as pd
import pytest
from matinee.queries import reports, sql
from tests.support import LARGE_DATA_OPTIONS, options, collect_sorted_rows, run_sql

EXACT_AUDIENCE_SQL = sql.build_statement("""
    SELECT genre, coalesce(year, 0) AS rating_year, count(*) AS rating_count, count(DISTINCT user_id) AS raters,
        count(DISTINCT user_id) FILTER (rating >= 3.5) AS fans
    FROM (SELECT *, year(make_timestamp(ts * 1000000)) AS year FROM ratings JOIN movie_genres USING (movie_id))
    GROUP BY genre, ROLLUP (year)
""")


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request, spark):
    with options(spark, LARGE_DATA_OPTIONS):
        yield request.getfixturevalue(request.param)


def test_approx_genre_audience_is_within_tolerance(spark, data_dir):
    key_cols = ["genre", "rating_year"]
    actual = (
        reports.approx_genre_audience(spark, data_dir)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    exact = (
        run_sql(EXACT_AUDIENCE_SQL, data_dir)
        .to_pandas()
        .set_index(key_cols)
        .sort_index()
    )
    assert actual.rating_count.to_dict() == exact.rating_count.to_dict()
    for col_name in ("raters", "fans"):
        np.testing.assert_allclose(actual[col_name], exact[col_name], rtol=0.05)


def test_approx_activity_quantiles_are_within_rank_tolerance(spark, data_dir):
    ratings = pd.read_parquet(f"{data_dir}/ratings.parquet").sort_values("ts")
    measures = {
        "ratings_per_user": ratings.user_id.value_counts(),
        "likes_per_user": (ratings.rating >= 3.5).groupby(ratings.user_id).sum(),
        "ratings_per_movie": ratings.movie_id.value_counts(),
        "gap_seconds": ratings.groupby("user_id").ts.diff().dropna(),
    }
    actual = collect_sorted_rows(reports.approx_activity_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (name, permille)
        for name in sorted(measures)
        for permille in (100, 500, 900, 990, 999)
    ]
    for measure, permille, count, estimate in actual:
        values = measures[measure]
        min_rank = (values < estimate).sum() + 1
        max_rank = (values <= estimate).sum()
        tolerance = count / 2000 + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * permille / 1000 <= max_rank + tolerance
