"""Corpus preprocessing pipeline: quality filtering, line and fuzzy deduplication, decontamination and byte-level BPE.

Each stage's output is materialized as Parquet in the shared checkpoint directory and read by the next stage. All stages
except the last preserve their input columns. The first stage drops null and empty texts, but every stage accepts them,
as well as null or duplicate ids, extra columns and empty input; see each operator's docstring for how it handles them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from matinee.llm.bpe import BytePairCodec, read_ranks
from matinee.llm.columns import sanitize_text
from matinee.llm.decontamination import Decontaminator, build_completion_items
from matinee.llm.lines import LineDeduplicator
from matinee.llm.minhash import MinHash
from matinee.llm.quality import drop_low_quality
from matinee.llm.queries import MERGE_RANKS
from matinee.llm.tables import read_corpus_table, tokenizer_file
from matinee.sources.workspace import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or likely low quality based on the rules' combined votes."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within an edit distance of 3, or 3%, of an earlier line.

    Documents with no remaining words are dropped, and ``n_chars`` is recomputed if present.
    """
    deduped_df = LineDeduplicator().drop_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each connected component of near-duplicates (80% similarity on five-word shingles)."""
    return MinHash(shingle_words=5, percent=80).drop_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the ``benchmark`` table in ``sf_dir``."""
    return Decontaminator().drop_leaks(
        docs, build_completion_items(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``.

    ``round_trip`` indicates whether the token ids decode back to the document's text.
    """
    codec = BytePairCodec(spark, read_ranks(tokenizer_file(MERGE_RANKS)))
    return codec.round_trip(docs.select("doc_id", "text")).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (col("decoded") == sanitize_text().cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("byte_pair_encoding", byte_pair_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
