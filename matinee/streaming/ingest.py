"""Streaming ingestion of rating files."""

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.guard import guarded
from matinee.sources.lines import number_lines, scan_text
from matinee.sources.rating_log import RatingLog
from matinee.streaming.runner import FILES_PER_BATCH, file_reader, run_stream


@guarded
def follow_rating_files(
    spark: SparkSession,
    folder: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Stream rating CSV files from a directory, appending valid rows to the rating log and quarantining invalid lines.

    Returns the ledger, which has one row per file.
    """
    rating_log = RatingLog(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch_df, folder, "ratings")
        rating_log.stage(lines, batch_id)
        rating_log.commit(lines, batch_id)

    run_stream(
        scan_text(file_reader(spark, files_per_batch), folder),
        output,
        process_batch,
        interval,
    )
    return rating_log.ledger()
