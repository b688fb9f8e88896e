"""Tests for batch tables and the shared workspace."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import desc
from pyspark.sql.conf import RuntimeConfig

from matinee.sources import workspace
from matinee.sources.batches import SNAPSHOT_INTERVAL, BatchTable, KeyedTable
from matinee.sources.files import write_table
from tests.support import create_df, collect_sorted_rows

SCHEMA = "key bigint, value bigint"


def test_batch_table_ignores_incomplete_batches_and_overwrites_on_retry(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty() and table.next_batch() == 0
    for batch_id, value in ((0, 1), (1, 2), (1, 3), (2, 4)):
        table.write(create_df(spark, [(1, value)], SCHEMA), batch_id)
    (tmp_path / "batch=2" / "_SUCCESS").unlink()
    assert (
        collect_sorted_rows(table.read()) == [(1, 1), (1, 3)]
        and table.next_batch() == 2
    )


def test_keyed_table_reads_from_latest_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "key")
    for batch_id in (0, 5, SNAPSHOT_INTERVAL, SNAPSHOT_INTERVAL, SNAPSHOT_INTERVAL + 1):
        table.write(
            create_df(spark, [(-1, batch_id), (batch_id, None)], SCHEMA), batch_id
        )
    assert collect_sorted_rows(table.read()) == [
        (-1, 17),
        (0, None),
        (5, None),
        (16, None),
        (17, None),
    ]
    assert {re.search(r"batch=\d+", path)[0] for path in table.read().inputFiles()} == {
        "batch=16",
        "batch=17",
    }
    assert collect_sorted_rows(table.read(before=SNAPSHOT_INTERVAL)) == [
        (-1, 5),
        (0, None),
        (5, None),
    ]


def test_key_lookup_skips_unrelated_part_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "key")
    table.write(create_df(spark, [(key, 0) for key in range(200)], SCHEMA), 0)
    table.write(create_df(spark, [(8, 1)], SCHEMA), 1)
    unrelated_files = [
        path
        for path in tmp_path.rglob("part-*")
        if not {7, 8} & set(pq.ParquetFile(path).read()[0].to_pylist())
    ]
    for path in unrelated_files:
        path.write_text("deliberately unreadable")
    assert len(unrelated_files) > 50 and collect_sorted_rows(
        table.read(2, only=create_df(spark, [(7,), (8,)], "key int"))
    ) == [(7, 0), (8, 1)]


def test_precedence_overrides_batch_order_including_in_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "key", precedence=[desc("value")])
    table.write(create_df(spark, [(1, 9), (2, 1)], SCHEMA), 0)
    for batch_id in (1, SNAPSHOT_INTERVAL):
        table.write(create_df(spark, [(1, 5), (2, 5)], SCHEMA), batch_id)
        assert collect_sorted_rows(table.read()) == [(1, 9), (2, 5)]


def test_write_table_overwrites_only_previous_output(spark, tmp_path):
    df = create_df(spark, [(1, 2)], SCHEMA)
    for _ in range(2):
        assert collect_sorted_rows(write_table(df, str(tmp_path / "table"), "key")) == [
            (1, 2)
        ]
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(df, str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_unrelated_file_among_part_files_prevents_overwrite(spark, tmp_path):
    for filename in [*(f"part-{i:05}" for i in range(150)), "thesis.txt"]:
        (tmp_path / filename).touch()
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))


def test_workspace_scope_cleans_up_only_its_own_tables(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_table_dir(workspace.materialize(spark.range(3)))
    with workspace.scope(spark):
        inner_dir = get_table_dir(workspace.materialize(spark.range(3)))
    assert outer_dir.exists() and not inner_dir.exists()
    assert outer_dir.parent == Path(urlparse(workspace.shared_root(spark)).path)


def test_shared_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(RuntimeConfig, "get", lambda self, key, default=None: default)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda self: None)
    monkeypatch.setenv(workspace.LOCAL_ROOT_VARIABLE, str(tmp_path))
    assert workspace.shared_root(spark) == str(tmp_path)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(spark)
