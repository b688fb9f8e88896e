"""Helpers shared by the tests."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee import settings
from matinee.sources.batches import BatchTable
from matinee.sources.tables import SCHEMAS

# Thresholds low enough for a few thousand rows to exercise every large-data code path.
LARGE_DATA_OPTIONS = {
    settings.GROUP_ROWS.option: 150,
    settings.BROADCAST_KEYS.option: 1,
    settings.BROADCAST_VECTORS.option: 10,
    settings.BROADCAST_TEXT_BYTES.option: 1,
    settings.SCAN_ROWS.option: 25,
    settings.TILE_ROWS.option: 25,
    settings.SHARD_ROWS.option: 1_500,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def options(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily set Spark session options, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stop(Exception):
    """Raised to simulate a crashed or killed job."""


def interrupt_at(target_class: type, method_name: str) -> AbstractContextManager:
    """Patch the given method to raise ``Stop`` when called."""
    return patch.object(target_class, method_name, side_effect=Stop)


def interrupt_after_batch(target_batch: int) -> AbstractContextManager:
    """Patch ``BatchTable.write`` to raise ``Stop`` once the given batch is written to any table."""
    original_write = BatchTable.write

    def write_then_stop(table: BatchTable, df: DataFrame, batch: int) -> DataFrame:
        written_df = original_write(table, df, batch)
        if batch == target_batch:
            raise Stop
        return written_df

    return patch.object(BatchTable, "write", write_then_stop)


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")


def create_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(create_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_rows(path: Path, rows: Sequence[tuple], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, SCHEMAS.get(schema, schema)), path)
    return str(path)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted in ascending order with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text("utf-8").split("\n")[:-1]
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]

    def sort_table(table: pa.Table) -> pa.Table:
        sort_keys = pa.table(
            {name: table[name] for name in exact_cols}
            | {name: pc.round(table[name], 6) for name in float_cols}
        )
        return table.take(
            pc.sort_indices(
                sort_keys, [(name, "ascending") for name in sort_keys.column_names]
            )
        )

    actual, expected = sort_table(actual), sort_table(expected)
    assert (
        actual.select(exact_cols).to_pylist() == expected.select(exact_cols).to_pylist()
    )
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )


def auc(predictions: pd.DataFrame) -> float:
    """Compute ROC AUC: the fraction of positive-negative pairs in which the positive row scores higher."""
    n_positives = predictions.label.sum()
    rank_sum = predictions.score.rank()[predictions.label == 1].sum()
    return (rank_sum - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(predictions) - n_positives)
    )
