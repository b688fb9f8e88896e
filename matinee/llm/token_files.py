"""Storage for a corpus as one ordered, Simple-8b encoded stream of token ids, with random access to any range.

A token folder contains two tables. Parquet is only the container format: it provides atomic commits on any file system,
so a lost executor never leaves a partially written shard.

``shards``
    One file per ``doc_id`` range, with one record per document in ascending order: ``shard``, ``doc_id``, ``offset``
    (token offset within the shard), ``n_tokens``, ``words`` (little-endian words, see ``kernels.simple8b``) and
    ``block_offsets`` (the word offset of each block of 1,024 ids, followed by the total word count).
``index``
    One row per shard with its range in the stream: ``shard``, ``shard_start`` and ``shard_end``. Written last.
"""

import json
import re
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    spark_partition_id,
    substring,
    xxhash64,
)

from matinee import settings
from matinee.llm.bpe import WORD_SEPARATORS
from matinee.llm.columns import map_batches, apply_arrow_kernel, sanitize_text
from matinee.llm.kernels.token_files import (
    BLOCK_IDS,
    WORD_TYPE,
    shard_records,
    make_text_encoder,
    unpack_ids,
)
from matinee.sources.files import WRITE_OPTIONS

RECORD_SCHEMA = "doc_id bigint, offset bigint, n_tokens bigint, block_offsets array<int>, words binary"
INDEX_SCHEMA = "shard int, shard_start bigint, shard_end bigint"
STREAM_END = 2**63 - 1


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    match_special: bool = True,
) -> None:
    """Tokenize each ``text`` with a ``tokenizer.json``, append ``end_id``, and write the ids to a new token folder.

    The tokenizer adds no special tokens. With ``match_special`` (the tokenizer's default), a special token appearing
    in the text is encoded as its id; otherwise it is treated as plain text. Null or empty text yields only ``end_id``.
    Every row is written: null ids sort first, and rows with the same id are ordered by a hash of their text. Other
    columns are ignored. The texts are shuffled once, into as many shards as the session has shuffle partitions.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    separators = (
        WORD_SEPARATORS if _can_split_after_words(json.loads(tokenizer_json)) else b""
    )
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    kernel = partial(
        shard_records,
        start=lambda: make_text_encoder(
            tokenizer_broadcast.value, separators, match_special
        ),
        slot=spark.sparkContext.broadcast([]),
        end_id=end_id,
    )
    # The source partition id is the last range key, so that even identical rows can be split across shards.
    tiebreakers = {"tie": xxhash64("text"), "origin": spark_partition_id()}
    records = (
        documents.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        .withColumns(tiebreakers)
        .repartitionByRange(settings.task_count(spark), "doc_id", *tiebreakers)
        .sortWithinPartitions("doc_id", "tie")
        .transform(map_batches, kernel, RECORD_SCHEMA)
        .withColumn("shard", spark_partition_id())
    )
    records.write.options(**WRITE_OPTIONS).parquet(
        f"{folder}/shards", compression="none"
    )

    shard_sizes = (
        _read_records(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_end = F.sum("size").over(Window.orderBy("shard"))
    index = shard_sizes.select(
        "shard",
        (shard_end - col("size")).alias("shard_start"),
        shard_end.alias("shard_end"),
    )
    index.write.options(**WRITE_OPTIONS).parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int = STREAM_END
) -> DataFrame:
    """Read the token ids in the stream range ``[start, stop)`` (all by default), one row per overlapping document.

    Returns ``doc_id``, ``ids`` and ``start``, the stream position of the row's first id. Only blocks that overlap the
    range are decoded.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    overlapping_shards = index.filter(
        (col("shard_end") > start) & (col("shard_start") < stop)
    )
    first_shard, last_shard = overlapping_shards.agg(
        F.min("shard"), F.max("shard")
    ).first()
    # The index has one row per shard. Filtering on the shard range lets the scan skip other files by their statistics.
    records = _read_records(spark, folder).filter(
        col("shard").between(first_shard, last_shard)
    )
    records = records.join(broadcast(overlapping_shards), "shard")

    doc_start = col("shard_start") + col("offset")
    first = greatest(start - doc_start, lit(0))
    end = least(stop - doc_start, col("n_tokens"))
    first_byte, end_byte = (
        get("block_offsets", block.cast("int")) * WORD_TYPE.itemsize
        for block in (floor(first / BLOCK_IDS), ceil(end / BLOCK_IDS))
    )
    blocks = substring("words", first_byte + 1, end_byte - first_byte)
    ids = apply_arrow_kernel(spark, lambda: unpack_ids, blocks, "array<int>")
    sliced_ids = F.slice(
        ids, (first % BLOCK_IDS + 1).cast("int"), (end - first).cast("int")
    )
    return records.filter(first < end).select(
        "doc_id", (doc_start + first).alias("start"), sliced_ids.alias("ids")
    )


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{RECORD_SCHEMA}, shard int").parquet(f"{folder}/shards")


def _can_split_after_words(tokenizer_config: dict) -> bool:
    """Return whether text can be split after words without changing its ids, and no word contains an added token."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    added_tokens = tokenizer_config.get("added_tokens") or []
    return (
        tokenizer_config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and all(
            re.fullmatch(r"<[^\s.,]+>", token["content"]) and not token["rstrip"]
            for token in added_tokens
        )
    )
