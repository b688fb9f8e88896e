"""Tests for physical plan properties that affect query scalability."""

import re
from unittest.mock import patch

import pytest
from matinee.operators import skew
from matinee.operators.histories import likes
from matinee.plans import serving
from matinee.queries import (
    catalog,
    features,
    histories,
    reports,
    requests,
    retrieval,
    scoring,
    store,
)
from matinee.sources.workspace import materialize
from tests.support import get_executed_plan, options

NO_BROADCAST_OPTIONS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_final_plan(df):
    return get_executed_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "query",
    [
        features.trailing_top_genres,
        histories.co_liked_movies,
        reports.recommendation_exposure,
        retrieval.movie_audiences,
        scoring.rated_pair_scores,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_row_wise_udf(
    spark, small_dir, query
):
    with options(spark, NO_BROADCAST_OPTIONS):
        plan = get_final_plan(query(spark, small_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        catalog.top_ratings_per_movie,
        catalog.home_page_shelves,
        features.latest_user_features,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, query):
    with options(spark, NO_BROADCAST_OPTIONS):
        assert re.search(
            r"WindowGroupLimit .*Partial", get_final_plan(query(spark, small_dir))
        )


@pytest.mark.parametrize(
    "query",
    [
        features.trailing_user_stats,
        features.trailing_top_genres,
        histories.liked_sequences,
    ],
)
def test_unskewed_histories_are_shuffled_and_sorted_once(spark, small_dir, query):
    plan = get_final_plan(query(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == plan.count(" Sort [") == 1


def test_history_cards_shuffle_ratings_by_movie_once(spark, small_dir):
    with options(spark, NO_BROADCAST_OPTIONS):
        plan = get_final_plan(histories.user_history_cards(spark, small_dir))
    assert len(re.findall("SortMergeJoin|ShuffledHashJoin", plan)) == 1


def test_latest_features_shuffle_ratings_by_user_once(spark, small_dir):
    with options(spark, NO_BROADCAST_OPTIONS):
        plan = get_final_plan(features.latest_user_features(spark, small_dir))
    assert plan.count("Exchange hashpartitioning(user_id") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "GreaterThanOrEqual(rating,3.5)" in get_final_plan(
        histories.liked_sequences(spark, small_dir)
    )
    assert "StringStartsWith(store_key,mf:)" in get_final_plan(
        store.load_store_features(spark, small_dir)
    )
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in get_final_plan(
        catalog.movie_cards(spark, small_dir)
    )


def test_reading_published_store_does_not_recompute_merge(spark, small_dir):
    assert "Join" not in get_final_plan(store.publish_user_features(spark, small_dir))


@pytest.mark.parametrize(
    "query", [histories.user_history_cards, reports.ranker_evaluation]
)
def test_hot_keys_are_sampled_once_per_key_column(spark, small_dir, query):
    with patch.object(
        skew, "_sample_hot_sizes", wraps=skew._sample_hot_sizes
    ) as sample_spy:
        query(spark, small_dir)
    assert sorted(
        key for call in sample_spy.call_args_list for key in call.args[1]
    ) == ["movie_id", "user_id"]


def test_scored_ratings_are_not_shuffled_once_per_genre(spark, small_dir):
    plan = get_final_plan(reports.ranker_evaluation(spark, small_dir))
    assert not re.search(r"Exchange hashpartitioning\(genre#\d+, band", plan)


def test_rendered_responses_are_not_shuffled_by_request_id(spark, small_dir):
    with options(spark, NO_BROADCAST_OPTIONS), patch.object(
        serving, "write_table"
    ) as mock_write:
        requests.serve_request_log(spark, small_dir)
        assert "Exchange hashpartitioning(request_id" not in get_final_plan(
            mock_write.call_args.args[0]
        )
