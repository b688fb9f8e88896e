"""Schemas and a reader for the text corpus tables, and tokenizer path resolution."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from matinee.operators.skew import repartition_if_small

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, repartitioning across all cores if the input is too small to split."""
    return repartition_if_small(
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder`` (default ``TOKENIZER_DIR``). Only the driver needs the file."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))
