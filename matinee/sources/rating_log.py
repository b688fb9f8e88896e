"""Storage for ingested ratings: typed rows, quarantined lines and a ledger of source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from matinee.functions.ratings import is_like
from matinee.sources.batches import BatchTable
from matinee.sources.deliveries import REJECT_SCHEMA, accepted, parse_feed, rejected
from matinee.sources.tables import SCHEMAS
from matinee.sources.workspace import cached

LINE_COUNTS = ("accepted_lines", "rejected_lines", "liked_lines")
LEDGER_SCHEMA = (
    "file_name string, accepted_lines bigint, rejected_lines bigint, liked_lines bigint, "
    "first_ts bigint, last_ts bigint"
)


class RatingLog:
    """The ratings, quarantine and ledger tables, stored under one directory with shared batch ids.

    The ledger is written last and commits the batch. Rows from an uncommitted batch are never visible to readers and
    are overwritten when the batch is retried.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._ratings = BatchTable(
            spark, f"{base_dir}/ratings", f"file_name string, {SCHEMAS['ratings']}"
        )
        self._quarantine = BatchTable(spark, f"{base_dir}/quarantine", REJECT_SCHEMA)
        self._ledger = BatchTable(spark, f"{base_dir}/ledger", LEDGER_SCHEMA)

    def next_batch(self) -> int:
        """Return the id following the last committed batch."""
        return self._ledger.next_batch()

    def ratings(self) -> DataFrame:
        """Return the accepted rows with their source ``file_name``."""
        return self._ratings.read(before=self.next_batch())

    def quarantine(self) -> DataFrame:
        """Return the rejected lines."""
        return self._quarantine.read(before=self.next_batch())

    def ledger(self) -> DataFrame:
        """Return one row per ingested file with its line counts and timestamp range."""
        return _aggregate_by_file(self._ledger.read())

    def unapplied(self, lines: DataFrame) -> DataFrame:
        """Return the lines from files not yet recorded in the ledger."""
        return lines.join(
            self._ledger.read().select("file_name"), "file_name", "left_anti"
        )

    def stage(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's accepted rows and rejected lines without committing, and return the accepted rows."""
        with cached(parse_feed(lines, "ratings")) as parsed:
            self._quarantine.write(rejected(parsed), batch_id)
            return self._ratings.write(accepted(parsed), batch_id)

    def commit(self, lines: DataFrame, batch_id: int) -> None:
        """Record the staged files in the ledger, with counts from the written data. Includes header-only files."""
        accepted_df = self._ratings.read_batches([batch_id]).select(
            "file_name",
            lit(1).alias("accepted_lines"),
            is_like().cast("int").alias("liked_lines"),
            col("ts").alias("first_ts"),
            col("ts").alias("last_ts"),
        )
        rejected_df = self._quarantine.read_batches([batch_id]).select(
            "file_name", lit(1).alias("rejected_lines")
        )
        headers = lines.filter(col("line_no") == 1).select("file_name")
        entries = accepted_df.unionByName(
            rejected_df, allowMissingColumns=True
        ).unionByName(headers, allowMissingColumns=True)
        self._ledger.write(_aggregate_by_file(entries), batch_id)


def _aggregate_by_file(entries: DataFrame) -> DataFrame:
    return entries.groupBy("file_name").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in LINE_COUNTS),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
