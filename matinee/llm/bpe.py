"""Byte-level BPE encoding and decoding from a merge-rank file, matching the output of tiktoken.

Both are narrow transformations and need no shuffle. All pairs of the same rank are merged in one step of a
bucket queue (``kernels.bpe``), so a megabyte without spaces costs no more than a megabyte of distinct words.
"""

import base64
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.llm.columns import apply_arrow_kernel, sanitize_text
from matinee.llm.kernels.bpe import make_decoder, encoder, round_tripper

# The GPT-2 pre-tokenization pattern, and some characters that always mark a pre-token boundary after a word.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_SEPARATORS = b" \n.,"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a token-to-rank mapping. Ranks also serve as token ids."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """BPE encoder and decoder with a broadcast vocabulary. Each match of ``pattern`` is encoded separately.

    There are no special tokens: strings that look like them are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self.ranks = spark.sparkContext.broadcast(ranks)
        self.pattern = pattern

    def encode(
        self, df: DataFrame, text_col: str = "text", output_col: str = "ids"
    ) -> DataFrame:
        """Add or replace ``output_col`` with token ids, keeping all rows. Null or empty text yields an empty array."""
        return df.withColumn(
            output_col, self._applied(df.sparkSession, encoder, text_col, "array<int>")
        )

    def decode(
        self, df: DataFrame, ids_col: str = "ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Add or replace ``output_col`` with decoded bytes. It is binary because a slice of ids may end mid-character.

        The result is null if the array is null or contains a null or out-of-vocabulary id.
        """
        ranks = self.ranks
        decoded = apply_arrow_kernel(
            df.sparkSession, lambda: make_decoder(ranks.value), col(ids_col), "binary"
        )
        return df.withColumn(output_col, decoded)

    def round_trip(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Run ``decode(encode(df))`` in one worker, so ids are transferred between Python and Spark only once."""
        result = self._applied(
            df.sparkSession,
            round_tripper,
            text_col,
            "struct<ids: array<int>, decoded: binary>",
        )
        return df.withColumn("ids", result).withColumns(
            {"decoded": col("ids.decoded"), "ids": col("ids.ids")}
        )

    def _applied(
        self, spark: SparkSession, kernel: Callable, text_col: str, result_type: str
    ) -> Column:
        ranks, pattern = self.ranks, self.pattern
        separators = WORD_SEPARATORS if pattern == SPLIT_PATTERN else b""
        return apply_arrow_kernel(
            spark,
            lambda: kernel(ranks.value, pattern, separators),
            sanitize_text(text_col),
            result_type,
        )
