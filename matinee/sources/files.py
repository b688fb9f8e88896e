"""Path utilities and output writers for any Hadoop-compatible file system."""

import re
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

SUCCESS_MARKER = "_SUCCESS"

# Regardless of cluster defaults, overwrite the whole directory and write the success marker that reruns check for.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Codec for tables of JSON documents, whose repeated content falls outside the default codec's compression window.
DOCUMENT_COMPRESSION = "zstd"

# Matches entries in a Spark output directory: part files, partition directories, hidden markers and temporary files.
OUTPUT_ENTRY = re.compile(r"part-.*|.+=.*|[_.].*", re.DOTALL)


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    fs_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(fs_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match a glob pattern."""
    fs, fs_path = hadoop_path(spark, pattern)
    return (status.getPath().toString() for status in fs.globStatus(fs_path) or [])


def input_paths(df: DataFrame) -> list[str]:
    """Return the URL-decoded paths of the DataFrame's input files."""
    return [unquote(uri) for uri in df.inputFiles()]


def total_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size of the files in bytes."""
    resolved_paths = (hadoop_path(spark, path) for path in paths)
    return sum(fs.getFileStatus(fs_path).getLen() for fs, fs_path in resolved_paths)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a metadata-only fingerprint that changes when a file under ``paths`` is added, removed or modified."""
    files = spark.read.format("binaryFile").load(list(paths), recursiveFileLookup=True)
    file_count, checksum = files.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count}:{checksum}"


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains the success marker of a completed write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def require_no_overlap(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise ``ValueError`` if the output equals, contains or is inside an input, which writing would corrupt."""
    output_prefix = f"{hadoop_path(spark, output)[1].toString()}/"
    for input_path in inputs:
        input_prefix = f"{hadoop_path(spark, input_path)[1].toString()}/"
        if input_prefix.startswith(output_prefix) or output_prefix.startswith(
            input_prefix
        ):
            raise ValueError(
                f"the output {output} would replace the input {input_path}; write it to a new folder"
            )


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise ``FileExistsError`` if ``path`` is a file or holds non-Spark output."""
    fs, fs_path = hadoop_path(df.sparkSession, path)
    if fs.exists(fs_path):
        names = (
            entry.rsplit("/", 1)[1]
            for entry in glob_paths(df.sparkSession, f"{path}/*")
        )
        if fs.isFile(fs_path) or not all(map(OUTPUT_ENTRY.fullmatch, names)):
            raise FileExistsError(
                f"{path} holds something other than an earlier output, and won't be replaced"
            )
    return df.write.mode("overwrite").options(**WRITE_OPTIONS)


def write_table(
    df: DataFrame, path: str, *partition_columns: str, compression: str | None = None
) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` and return a DataFrame that reads it back."""
    overwrite_writer(df, path).partitionBy(*partition_columns).parquet(
        path, compression=compression
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(df.columns) if partition_columns else written_df


def write_lines(
    df: DataFrame, line: Column, path: str, compression: str = "none"
) -> None:
    """Overwrite the directory at ``path`` with UTF-8 text, one line per row."""
    overwrite_writer(df.select(line), path).text(path, compression=compression)
