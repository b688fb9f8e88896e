"""Parquet tables written incrementally in numbered batches.

Each batch has its own directory and becomes visible once its write completes. Rewriting a batch overwrites it, so an
interrupted job can safely retry its last batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from matinee.sources.files import SUCCESS_MARKER, glob_paths, is_complete, write_table
from matinee.sources.tables import empty_table

# Number of batches between full snapshots of a keyed table. Bounds the number of directories merged on read.
SNAPSHOT_INTERVAL = 16

# Snapshots are hash-partitioned by key into this many buckets. The value is part of the storage format.
NUM_KEY_BUCKETS = 64


class BatchTable:
    """An append-only table, read as the union of its batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def batches(self, before: int | None = None) -> list[int]:
        """Return the ids of completed batches in ascending order."""
        markers = glob_paths(self.spark, f"{self.path}/batch=*/{SUCCESS_MARKER}")
        batch_ids = sorted(
            int(marker.rsplit("/", 2)[1].removeprefix("batch=")) for marker in markers
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        """Return the id following the last completed batch."""
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return a DataFrame that reads it back."""
        return write_table(df.select(self.columns), f"{self.path}/batch={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        return self.read_batches(self.batches(before)).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return empty_table(self.spark, schema)
        batch_dirs = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*batch_dirs)
        )


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key, where writing a batch upserts its rows.

    Between snapshots, a batch stores only changed rows, so write cost scales with the changes rather than the table.
    Reads keep the latest version of each key or, if ``precedence`` is given, the first version in that sort order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *keys: str,
        precedence: Sequence[Column] = (),
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.precedence = precedence

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert rows with unique keys and return the written data: either those rows or a full snapshot."""
        if batch_id % SNAPSHOT_INTERVAL:
            return super().write(df, batch_id)
        if live_batch_ids := self._live_batches(batch_id):
            changes = df.select(*self.columns, lit(batch_id).alias("batch"))
            df = self._latest(self._versions(live_batch_ids).unionByName(changes))
        bucketed_df = df.select(*self.columns, self._part().alias("part")).hint(
            "rebalance", "part"
        )
        return write_table(bucketed_df, f"{self.path}/batch={batch_id}", "part").drop(
            "part"
        )

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table or its state prior to batch ``before``, optionally filtered to the keys in ``only``.

        When filtering, snapshot partitions that cannot contain any of the keys are pruned.
        """
        live_batch_ids = self._live_batches(before)
        if only is None or not live_batch_ids:
            versions = self._versions(live_batch_ids)
        else:
            buckets = [
                bucket for (bucket,) in only.select(self._part()).distinct().collect()
            ]
            versions = self._versions(live_batch_ids, buckets).join(
                only.select(self.keys).distinct(), self.keys, "left_semi"
            )
        return (
            self._latest(versions)
            if len(live_batch_ids) > 1
            else versions.select(self.columns)
        )

    def _part(self) -> Column:
        return pmod(
            xxhash64(*(col(key).cast("string") for key in self.keys)),
            lit(NUM_KEY_BUCKETS),
        ).cast("int")

    def _versions(
        self, batch_ids: list[int], buckets: list[int] | None = None
    ) -> DataFrame:
        if not batch_ids or batch_ids[0] % SNAPSHOT_INTERVAL:
            return self.read_batches(batch_ids)
        snapshot = self.spark.read.schema(f"{self.schema}, part int").parquet(
            f"{self.path}/batch={batch_ids[0]}"
        )
        snapshot = (
            snapshot if buckets is None else snapshot.filter(col("part").isin(buckets))
        )
        return self.read_batches(batch_ids[1:]).unionByName(
            snapshot.select(*self.columns, lit(batch_ids[0]).alias("batch"))
        )

    def _live_batches(self, before: int | None) -> list[int]:
        """Return batch ids from the latest snapshot onward. A stream's next micro-batch avoids listing older ones."""
        recent_ids = (
            range((before - 1) // SNAPSHOT_INTERVAL * SNAPSHOT_INTERVAL, before)
            if before
            else ()
        )
        batch_ids = [
            batch_id
            for batch_id in recent_ids
            if is_complete(self.spark, f"{self.path}/batch={batch_id}")
        ]
        if not batch_ids or batch_ids[0] % SNAPSHOT_INTERVAL:
            batch_ids = self.batches(before)
        snapshot_id = max(
            (batch_id for batch_id in batch_ids if batch_id % SNAPSHOT_INTERVAL == 0),
            default=0,
        )
        return [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]

    def _latest(self, versions: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(self.keys).orderBy(*self.precedence, desc("batch"))
        )
        return (
            versions.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .select(self.columns)
        )
