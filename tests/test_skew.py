"""Tests that skew-aware operators match standard Spark results and distribute hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from matinee import settings
from matinee.operators.skew import (
    LookbackWindow,
    repartition_if_small,
    hot_key_filter,
    lookup_join,
    paginate,
    force_repartition,
    top_n_per_key,
    with_row_number,
)
from matinee.sources.workspace import materialize
from tests.support import get_executed_plan, options, collect_sorted_rows

ROWS = 12_000


def build_reference_window():
    return Window.partitionBy("key").orderBy("value")


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame: a third of the rows are duplicates with key 0, a third are distinct with a null key."""
    bucket = col("id") % 3
    key = when(bucket == 0, 0).when(bucket == 1, col("id") % 500 + 1).alias("key")
    value = when(bucket == 0, 7).otherwise(F.hash("id")).alias("value")
    with options(
        spark,
        {settings.GROUP_ROWS.option: 1_000, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        yield materialize(spark.range(ROWS, numPartitions=8).select(key, value))


def get_largest_partition_fraction(df):
    with options(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = (
            df.withColumn("task", spark_partition_id()).toPandas().task.value_counts()
        )
    return partition_sizes.max() / partition_sizes.sum()


def test_hot_key_filter_matches_only_hot_keys(rows):
    assert collect_sorted_rows(
        rows.where(hot_key_filter(rows, ["key"])).select("key").distinct()
    ) == [(None,), (0,)]
    assert hot_key_filter(rows.where("key > 0"), ["key"]) is None


def test_with_row_number_matches_standard_window(rows):
    numbered_df = with_row_number(rows, ["key"], ["value"])
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        rows.withColumn("position", row_number().over(build_reference_window()))
    )
    assert get_largest_partition_fraction(numbered_df) < 0.2


def test_pages_concatenate_to_full_sequence(rows):
    pages = [
        page
        for key, _, page in collect_sorted_rows(
            paginate(rows, "key", ["value"], 300, col("value"))
        )
        if key is None
    ]
    assert [len(page) for page in pages] == [300] * 13 + [100]
    assert sum(pages, []) == [
        value for key, value in collect_sorted_rows(rows) if key is None
    ]


@pytest.mark.parametrize("depth", [1, 30, 250])
def test_lookback_window_spans_block_boundaries(rows, depth):
    lookback = LookbackWindow("key", ["value"], depth)
    partitioned_df = lookback.arrange(lookback.split(rows))
    actual = lookback.merge(
        partitioned_df.withColumn("earlier", lag("value", depth).over(lookback.window))
    )
    expected = rows.select(
        "*",
        row_number().over(build_reference_window()),
        lag("value", depth).over(build_reference_window()),
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    assert get_largest_partition_fraction(actual) < 0.3


@pytest.mark.parametrize("size", [3, 2_500])
def test_top_n_per_key_matches_standard_window(rows, size):
    expected = rows.withColumn(
        "rank", row_number().over(build_reference_window())
    ).where(col("rank") <= size)
    assert collect_sorted_rows(
        top_n_per_key(rows, ["key"], ["value"], size)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_standard_join(rows, how):
    key_counts = rows.groupBy("key").count().where("key % 2 = 0")
    assert collect_sorted_rows(
        lookup_join(rows, key_counts, "key", how=how, skewed_like=rows)
    ) == collect_sorted_rows(rows.join(key_counts, "key", how))


def test_salted_lookup_join_distributes_hot_keys(rows):
    key_counts = rows.groupBy("key").count()
    assert get_largest_partition_fraction(rows.join(key_counts, "key", "left")) > 1 / 3
    assert (
        get_largest_partition_fraction(
            lookup_join(rows, key_counts, "key", skewed_like=rows)
        )
        < 0.15
    )
    plan = get_executed_plan(lookup_join(rows, key_counts, "key", skewed_like=rows))
    assert "hashpartitioning(_join_key" not in plan


def test_lost_shuffle_output_is_recomputed_deterministically(spark, rows):
    joined_df = lookup_join(
        with_row_number(rows, ["key"], ["value"]),
        rows.groupBy("key").count(),
        "key",
        skewed_like=rows,
    )
    expected = collect_sorted_rows(joined_df)
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(joined_df) == expected


def test_aqe_splits_skewed_lookup_join_against_aggregate(spark, rows):
    skew_join_options = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    key_counts = rows.groupBy("key").count()
    with options(spark, skew_join_options):
        assert "skew=true" not in get_executed_plan(
            rows.join(key_counts, "key", "left")
        )
        assert "skew=true" in get_executed_plan(lookup_join(rows, key_counts, "key"))


def test_force_repartition_applies_after_shuffle_on_same_key(spark, rows):
    assert force_repartition(
        rows.groupBy("key").count(), "key"
    ).rdd.getNumPartitions() == settings.task_count(spark)


def test_only_small_inputs_are_repartitioned(spark):
    assert (
        repartition_if_small(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    large_df = materialize(spark.range(3_000_000).select(xxhash64("id").alias("noise")))
    assert repartition_if_small(large_df) is large_df
