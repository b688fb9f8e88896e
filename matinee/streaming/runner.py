"""Helpers for running streaming queries and reading tables as streams."""

import math
from collections.abc import Callable
from typing import NewType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from matinee.sources.tables import SCHEMAS, read_table
from matinee.sources.workspace import new_folder, scope

# A streaming DataFrame, read from files or from any other source with the same schema.
Stream = NewType("Stream", DataFrame)

FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3
MAX_FILE_AGE = "36500d"


def file_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader for files of any age. By default Spark skips those over a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )


def watch(
    spark: SparkSession, name: str, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> Stream:
    """Stream the Parquet files that arrive in ``folder``, using the declared schema of the table ``name``."""
    return Stream(
        file_reader(spark, files_per_batch).schema(SCHEMAS[name]).parquet(folder)
    )


def replay(
    spark: SparkSession, name: str, path: str, num_batches: int = REPLAY_BATCHES
) -> Stream:
    """Replay a stored table as a stream of about ``num_batches`` micro-batches, to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise its rows are first copied, unchanged, into more files.
    """
    df = read_table(spark, name, path)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = new_folder(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
    return watch(
        spark,
        name,
        path,
        math.ceil(len(read_table(spark, name, path).inputFiles()) / num_batches),
    )


def run_stream(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its batch ID, checkpointing under ``output``.

    Without a trigger ``interval`` such as ``"1 minute"``, the query processes the available data and stops. With one it
    runs until stopped. A batch's intermediate tables are removed when the batch finishes.
    """

    def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scope(stream.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch_in_scope)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", f"{output}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
