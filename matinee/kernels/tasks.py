"""Adapters from Spark's Arrow interfaces to kernels that take a table of queries and a table of targets."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast

from matinee.kernels.arrays import coalesce_batches

# Batch sizes, in rows, for a kernel's input queries and output results.
INPUT_ROWS = 50_000
OUTPUT_ROWS = 10_000


def against_broadcast(
    batches: Iterator[pa.RecordBatch], kernel: Callable, targets: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Run a kernel on each batch of queries in a partition against the broadcast targets."""
    for queries in coalesce_batches(batches, INPUT_ROWS):
        if len(targets.value):
            yield from coalesce_batches(
                kernel(pa.table(queries), targets.value), OUTPUT_ROWS
            )


def make_tile_runner(kernel: Callable) -> Callable:
    """Return a function that splits a tile's rows into queries and targets and runs the kernel on them."""

    def run_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).combine_chunks()
        queries, targets = (
            tile.filter(tile[id_col].is_valid()) for id_col in ("query_id", "target_id")
        )
        if len(queries) and len(targets):
            yield from coalesce_batches(
                kernel(queries, targets.sort_by("target_id")), OUTPUT_ROWS
            )

    return run_tile
