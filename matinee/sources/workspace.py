"""Intermediate tables in the cluster's shared checkpoint directory.

DataFrames are materialized here for reuse or to truncate lineage that would otherwise grow unbounded. A materialized
table survives executor loss and gives Spark accurate size statistics for choosing a join strategy.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from matinee import settings
from matinee.sources.files import hadoop_path, write_table

CHECKPOINT_OPTION = "spark.checkpoint.dir"
LOCAL_ROOT_VARIABLE = "MATINEE_WORK_DIR"
SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to ``MATINEE_WORK_DIR`` and then to the warehouse
    directory.
    """
    root = (
        spark.conf.get(CHECKPOINT_OPTION, None) or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_OPTION} to a folder that all executors share"
        )
    return (
        os.environ.get(LOCAL_ROOT_VARIABLE) or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    temp_dir = f"{shared_root(spark)}/matinee-{purpose}-{uuid.uuid4().hex}"
    tracked_dirs = _scoped_folders.get()
    if tracked_dirs is not None:
        tracked_dirs.append(temp_dir)
    return temp_dir


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories allocated by ``new_folder`` within this context."""
    tracked_dirs: list[str] = []
    token = _scoped_folders.set(tracked_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for temp_dir in tracked_dirs:
            fs, fs_path = hadoop_path(spark, temp_dir)
            fs.delete(fs_path, True)


def materialize(
    rows: DataFrame, *partition_columns: str, compression: str | None = None
) -> DataFrame:
    """Write the DataFrame to an intermediate table and read it back. Upstream shuffle files are freed immediately."""
    with settings.by_default(rows.sparkSession, SHUFFLE_CLEANUP_OPTION, "true"):
        return write_table(
            rows,
            new_folder(rows.sparkSession, "table"),
            *partition_columns,
            compression=compression,
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across several writes, and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
