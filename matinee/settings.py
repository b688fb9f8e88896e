"""Size thresholds that control partitioning and broadcasting. Each can be set through the Spark configuration."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

ARROW_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
UNLIMITED_BATCH_BYTES = str(2**31 - 1)
TEXT_BATCH_BYTES = str(4 * 2**20 - 1)


@dataclass(frozen=True)
class LimitOption:
    """A positive integer session option with a default value."""

    option: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        value = int(spark.conf.get(self.option, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.option} must be positive, not {value}")
        return value


# Keys with more rows than this are split into ranges instead of being sorted in a single task.
GROUP_ROWS = LimitOption("spark.matinee.groupRows", 100_000)

# Maximum number of narrow numeric rows (e.g. special-case ids) to broadcast; larger sets use a regular join.
BROADCAST_KEYS = LimitOption("spark.matinee.broadcastKeys", 500_000)

# Maximum number of vectors to broadcast for a search; larger sets are shuffled into tiles.
BROADCAST_VECTORS = LimitOption("spark.matinee.broadcastVectors", 20_000)

# Maximum bytes of movie documents to broadcast when joining them to ranked lists; larger sets use a regular join.
BROADCAST_TEXT_BYTES = LimitOption("spark.matinee.broadcastTextBytes", 32 << 20)

# Approximate maximum number of vectors per side in one task of a non-broadcast exact search.
SCAN_ROWS = LimitOption("spark.matinee.scanRows", 500_000)

# Target number of vectors per side in one tile of a cell-based search.
TILE_ROWS = LimitOption("spark.matinee.tileRows", 8_192)

# Approximate maximum number of training examples per shard. Each task holds a bounded number of shards.
SHARD_ROWS = LimitOption("spark.matinee.shardRows", 500_000)


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, which AQE would coalesce because of its small input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def batch_arrow_by_rows(spark: SparkSession) -> None:
    """Disable the Arrow batch byte limit, unless the session has a custom one. The row limit still applies.

    Spark enforces the byte limit by recomputing the batch size after every row, which makes sending narrow rows to a
    Python kernel many times slower. The option is read at query execution time, so it must remain set.
    """
    _set_batch_bytes(spark, UNLIMITED_BATCH_BYTES)


def batch_arrow_by_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches of wide rows, such as text, to a few megabytes, unless the session has a custom limit."""
    _set_batch_bytes(spark, TEXT_BATCH_BYTES)


def _set_batch_bytes(spark: SparkSession, limit: str) -> None:
    if spark.conf.get(ARROW_BYTES_OPTION, None) in (
        None,
        UNLIMITED_BATCH_BYTES,
        TEXT_BATCH_BYTES,
    ):
        spark.conf.set(ARROW_BYTES_OPTION, limit)


@contextmanager
def by_default(spark: SparkSession, option: str, value: str) -> Iterator[None]:
    """Temporarily set a session option within the context, unless it is already set."""
    is_unset = spark.conf.get(option, None) is None
    if is_unset:
        spark.conf.set(option, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(option)
