"""Queries that run each text operator on a full table in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    struct,
    transform,
)

from matinee.llm.bpe import BytePairCodec, read_ranks
from matinee.llm.class_model import ClassModelTrainer
from matinee.llm.columns import apply_arrow_kernel
from matinee.llm.decontamination import Decontaminator, build_completion_items
from matinee.llm.kernels.digests import crc32_of_ids
from matinee.llm.lines import LineDeduplicator
from matinee.llm.minhash import MinHash
from matinee.llm.quality import assess_quality
from matinee.llm.tables import read_corpus_table, tokenizer_file
from matinee.llm.token_counts import count_tokens
from matinee.llm.token_files import read_token_files, write_token_files
from matinee.llm.urls import UrlFilter, UrlRule, label_by_content
from matinee.sources.workspace import new_folder

# File names in the tokenizer directory.
MERGE_RANKS = "byte_bpe_multi_50k.tiktoken"
STREAM_TOKENIZER = "byte_bpe_50k.json"
SCORED_PIECES = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests for comparison with other tokenizers."""
    codec = BytePairCodec(spark, read_ranks(tokenizer_file(MERGE_RANKS)))
    return codec.round_trip(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, its probability of being good, and whether it is kept."""
    assessments = assess_quality(read_corpus_table(spark, data_dir, "documents"))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return assessments.select(
        *columns, "p_good", array_join("voted_against", ",").alias("voted_against")
    )


def packed_token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's stream offset, length and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_folder(spark, "tokens")
    write_token_files(documents, output_dir, tokenizer_file(STREAM_TOKENIZER), end_id=0)
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        size("ids").cast("bigint").alias("n_tokens"),
        apply_arrow_kernel(spark, lambda: crc32_of_ids, col("ids"), "bigint").alias(
            "ids_crc32"
        ),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file(SCORED_PIECES)
    )
    return token_counts.select("doc_id", "n_tokens", "lang", "source")


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-based model on an 80% split chosen by a hash of ``doc_id``, then score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    scored = ClassModelTrainer().fit(documents.filter(~held_out)).score(documents)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the quality of pages with the same path template."""
    return UrlFilter(URL_RULES).judge(
        label_by_content(read_corpus_table(spark, data_dir, "pages"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 85% Jaccard similarity over three-word shingles."""
    return MinHash(shingle_words=3, percent=85).components(
        read_corpus_table(spark, data_dir, "documents")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate lines removed, along with its exact and near-duplicate counts."""
    n_exact = size(F.filter("removed", lambda line: line["is_exact"])).cast("bigint")
    return (
        LineDeduplicator()
        .report(read_corpus_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            "n_lines",
            size("removed").cast("bigint").alias("n_removed"),
            n_exact.alias("n_exact"),
            (size("removed") - n_exact).alias("n_near"),
            "text",
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count, and the item with the most overlap."""
    items = build_completion_items(read_corpus_table(spark, data_dir, "benchmark"))
    leaks = Decontaminator().find_leaks(
        read_corpus_table(spark, data_dir, "documents"), items
    )
    fields = ("question_overlap", "answer_overlap", "item_id")
    top_leak = array_max(
        transform(
            "leaks", lambda leak: struct(*(leak[name].alias(name) for name in fields))
        )
    )
    return leaks.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("bigint").alias("n_items"),
        *(top_leak[name].alias(name) for name in reversed(fields)),
    )
