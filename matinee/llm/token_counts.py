"""Unigram token counts for token budgets and mixing weights, computed without materializing the tokens."""

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from matinee.llm.columns import apply_arrow_kernel, sanitize_text
from matinee.llm.kernels.unigram import make_model_counter


def count_tokens(
    df: DataFrame, model_path: str, text_col: str = "text", output_col: str = "n_tokens"
) -> DataFrame:
    """Add or replace ``output_col`` with the token count of each text's best-scoring segmentation. Does not shuffle.

    The normalizer, pieces and scores come from the SentencePiece model file. Scores are summed in double precision and
    ties favour the longer last piece, so counts match the tokenizers library's unigram model on the same vocabulary.
    Other model types are also read as a unigram vocabulary, so their own tokenizers may give different counts.

    Null or empty text has 0 tokens, BOS and EOS tokens are not counted, and no rows are dropped.
    """
    model = df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    counts = apply_arrow_kernel(
        df.sparkSession,
        lambda: make_model_counter(model.value),
        sanitize_text(text_col),
        "bigint",
    )
    return df.withColumn(output_col, counts)


def token_totals(token_counts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate token counts by ``keys`` into ``n_documents``, ``n_tokens`` and ``longest``. Null keys form a group."""
    return token_counts.groupBy(*keys).agg(
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )
