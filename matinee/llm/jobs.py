"""Parquet-to-Parquet jobs that run the text operators from the command line or a scheduler."""

from pyspark.sql import DataFrame, SparkSession

from matinee.llm import token_counts
from matinee.llm.bpe import BytePairCodec, read_ranks
from matinee.llm.chat import ChatTemplate, reconstruct_messages
from matinee.llm.class_model import ClassModelTrainer
from matinee.llm.decontamination import Decontaminator, build_completion_items
from matinee.llm.lines import LineDeduplicator
from matinee.llm.minhash import MinHash
from matinee.llm.quality import drop_low_quality
from matinee.llm.token_files import write_token_files
from matinee.llm.urls import UrlFilter, UrlRule, label_by_content
from matinee.sources.files import write_table
from matinee.sources.guard import guarded


@guarded
def filter_quality(
    spark: SparkSession, documents_path: str, output: str, min_probability: float = 0.5
) -> DataFrame:
    """Write the documents whose quality probability, estimated from rule votes, meets ``min_probability``."""
    return write_table(
        drop_low_quality(
            spark.read.parquet(documents_path), min_probability=min_probability
        ),
        output,
    )


@guarded
def dedup_lines(
    spark: SparkSession,
    documents_path: str,
    output: str,
    max_edits: int = 3,
    edit_percent: int = 3,
) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within a small edit distance, and write the documents."""
    dedup = LineDeduplicator(max_edits, edit_percent=edit_percent)
    return write_table(dedup.drop_repeats(spark.read.parquet(documents_path)), output)


@guarded
def dedup_documents(
    spark: SparkSession,
    documents_path: str,
    output: str,
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Write one document from each group of near duplicates."""
    return write_table(
        MinHash(shingle_words, percent).drop_duplicates(
            spark.read.parquet(documents_path)
        ),
        output,
    )


@guarded
def decontaminate(
    spark: SparkSession, documents_path: str, items_path: str, output: str
) -> DataFrame:
    """Write the documents with no leaked test items. Items need an item_id and either question and answer, or text."""
    items = spark.read.parquet(items_path)
    items = items if "question" in items.columns else build_completion_items(items)
    return write_table(
        Decontaminator().drop_leaks(spark.read.parquet(documents_path), items), output
    )


@guarded
def judge_urls(
    spark: SparkSession, pages_path: str, output: str, allow: str = "", block: str = ""
) -> DataFrame:
    """Write a verdict for each page's URL, training on is_bad or, if that column is missing, on labels from the html.

    Allow and block rules are comma-separated, each a host and a path such as example.com/ads/.
    """
    pages = spark.read.parquet(pages_path)
    raw_rules = [
        (verdict, rule)
        for verdict, spec in (("allow", allow), ("block", block))
        for rule in spec.split(",")
    ]
    rules = [UrlRule.parse(verdict, rule) for verdict, rule in raw_rules if rule]
    return write_table(
        UrlFilter(rules).judge(
            pages if "is_bad" in pages.columns else label_by_content(pages)
        ),
        output,
    )


@guarded
def score_documents(
    spark: SparkSession,
    training_path: str,
    documents_path: str,
    output: str,
    n_classes: int = 64,
) -> DataFrame:
    """Train a class-based language model on one table, and write the perplexity of each document in another."""
    model = ClassModelTrainer(n_classes).fit(spark.read.parquet(training_path))
    return write_table(model.score(spark.read.parquet(documents_path)), output)


@guarded
def format_chats(spark: SparkSession, events_path: str, output: str) -> DataFrame:
    """Reconstruct messages from a chat event log, and write each conversation as text with a loss mask."""
    events = spark.read.parquet(events_path)
    return write_table(
        ChatTemplate().render(reconstruct_messages(events), skewed_like=events), output
    )


@guarded
def count_tokens(
    spark: SparkSession,
    documents_path: str,
    model: str,
    output: str,
    by: str = "source",
) -> DataFrame:
    """Write document and unigram token counts, grouped by a column."""
    counts = token_counts.count_tokens(spark.read.parquet(documents_path), model)
    return write_table(token_counts.token_totals(counts, by), output)


@guarded
def encode_documents(
    spark: SparkSession, documents_path: str, ranks: str, output: str
) -> DataFrame:
    """Write the documents with their text replaced by byte-level BPE token ids, using a rank file."""
    encoded = BytePairCodec(spark, read_ranks(ranks)).encode(
        spark.read.parquet(documents_path)
    )
    return write_table(encoded.drop("text"), output)


@guarded
def pack_tokens(
    spark: SparkSession, documents_path: str, tokenizer: str, output: str, end_id: int
) -> None:
    """Write the documents as one packed stream of token ids. Special-token strings are encoded as ordinary text."""
    write_token_files(
        spark.read.parquet(documents_path),
        output,
        tokenizer,
        end_id,
        match_special=False,
    )


JOBS = (
    filter_quality,
    dedup_lines,
    dedup_documents,
    decontaminate,
    judge_urls,
    score_documents,
    format_chats,
    count_tokens,
    encode_documents,
    pack_tokens,
)
