"""Detect documents that leak test items, using BM25 retrieval and a question and answer overlap check.

Spark builds an inverted index of the items. Each document passage then queries the broadcast index map-side, so the
corpus is never shuffled. An index too large to broadcast is split into shards, and the corpus is scanned once per
shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    log1p,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from matinee.llm.columns import WORD, let, apply_arrow_kernel, sanitize_text
from matinee.llm.kernels.leaks import TERM_WORDS, LeakSearch, plain_words, terms_of
from matinee.operators.skew import lookup_join
from matinee.sources.workspace import materialize

LEAKS_TYPE = "array<struct<item_id: bigint, score: double, word_no: bigint, question_overlap: double, answer_overlap: double>>"

# BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Fraction of a completion item's words used as the question.
PROMPT_SHARE = 0.75


def build_completion_items(passages: DataFrame) -> DataFrame:
    """Build test items from ``item_id`` and ``text``: the first 75% of words are the question, the rest the answer."""

    def split_question_answer(words: Column) -> Column:
        prompt_length = ceil(size(words) * PROMPT_SHARE).cast("int")
        question = F.slice(words, 1, prompt_length)
        answer = F.slice(words, prompt_length + 1, size(words))
        return struct(
            concat_ws(" ", question).alias("question"),
            concat_ws(" ", answer).alias("answer"),
        )

    item = let(regexp_extract_all(sanitize_text(), lit(WORD), 0), split_question_answer)
    return passages.select("item_id", item.alias("item")).select("item_id", "item.*")


@dataclass(frozen=True)
class Decontaminator:
    """Searches documents for test items with an ``item_id``, a ``question`` and an ``answer``.

    Questions, and answers of at least ``telling_words`` words, are indexed as entries of up to ``stride`` words. Each
    full item is also indexed, with enough overlap between entries to cover every n-gram of length ``telling_words``.
    Passages are sliding windows of two strides, one stride apart, so a copied entry always fits within one passage.
    A passage retrieves an entry if it scores at least ``min_score`` times the entry's self-score, or at least as much
    as the entry's lowest-scoring n-gram of length ``telling_words``.

    A field's overlap is the fraction of its words covered by n-grams of length ``run_words`` found around the passage.
    A retrieved item has leaked if its question or an indexed answer reaches ``min_overlap``, or if ``telling_words``
    consecutive words match. Matching ignores case, punctuation and whitespace. Null fields are treated as empty,
    single-word questions are skipped, and items are deduplicated. Each index shard holds about ``shard_words`` words.
    """

    stride: int = 64
    min_score: float = 0.25
    run_words: int = 4
    min_overlap: float = 0.7
    telling_words: int = 13
    shard_words: int = 1_000_000

    def __post_init__(self):
        if not TERM_WORDS <= self.telling_words <= self.stride:
            raise ValueError(f"telling_words must lie between {TERM_WORDS} and stride")

    def find_leaks(self, documents: DataFrame, items: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``contaminated`` and ``leaks``: the best match per leaked item, sorted by id.

        Null or empty text has no leaks. Duplicate rows and null ids are checked normally, and extra columns are
        ignored. If there are no items, no document is contaminated.
        """
        df = documents.select("doc_id", "text", array().cast(LEAKS_TYPE).alias("leaks"))
        for shard, leaks in enumerate(self._searches(items)):
            df = (materialize(df) if shard else df).withColumn(
                "leaks", concat("leaks", leaks)
            )
        return df.select(
            "doc_id",
            (size("leaks") > 0).alias("contaminated"),
            sort_array("leaks").alias("leaks"),
        )

    def drop_leaks(self, documents: DataFrame, items: DataFrame) -> DataFrame:
        """Drop contaminated rows, preserving all columns."""
        for shard, leaks in enumerate(self._searches(items)):
            documents = (materialize(documents) if shard else documents).filter(
                size(leaks) == 0
            )
        return documents

    def build_index(self, items: DataFrame) -> DataFrame:
        """Build one row per searchable item, with its id, tokenized fields, and per-entry postings and thresholds."""
        spark = items.sparkSession
        words = {
            field: apply_arrow_kernel(
                spark, lambda: plain_words, sanitize_text(field), "array<bigint>"
            )
            for field in ("question", "answer")
        }
        items = (
            items.select(col("item_id").cast("bigint"), *words)
            .withColumns(words)
            .distinct()
        )
        items = materialize(items.withColumn("item", monotonically_increasing_id()))

        long_answer = when(size("answer") >= self.telling_words, col("answer"))
        fields = items.select(
            "item", explode(array("question", long_answer)).alias("words")
        )
        fields = fields.filter(size("words") >= TERM_WORDS)
        full_items = items.select("item", concat("question", "answer").alias("words"))
        full_items = full_items.filter(size("words") >= self.telling_words)
        entries = self._cut(fields, self.stride).union(
            self._cut(full_items, self.stride - self.telling_words + 1)
        )
        terms = apply_arrow_kernel(
            spark, lambda: terms_of, col("words"), "array<bigint>"
        )
        entries = entries.distinct().select("item", terms.alias("terms"))
        entries = materialize(
            entries.withColumn("entry", monotonically_increasing_id())
        )

        entries = entries.join(_build_postings(entries), ["item", "entry"]).withColumn(
            "threshold", self._threshold()
        )
        index = entries.groupBy("item").agg(
            collect_list(struct("postings", "threshold")).alias("own")
        )
        index = index.select(
            "item",
            col("own.postings").alias("entries"),
            col("own.threshold").alias("thresholds"),
        )
        return materialize(items.join(index, "item"))

    def _cut(self, texts: DataFrame, step: int) -> DataFrame:
        """Split ``words`` into entries starting every ``step`` words. The last is shifted back to keep equal length."""
        last_start = greatest(size("words") - self.stride, lit(0))
        starts = sequence(lit(0), last_start + step - 1, lit(step))
        chunks = transform(
            starts,
            lambda start: F.slice("words", least(start, last_start) + 1, self.stride),
        )
        return texts.select("item", explode(chunks).alias("words"))

    def _threshold(self) -> Column:
        """Return an entry's minimum retrieval score. As in a passage, a term repeated in an n-gram counts once."""
        ngram_terms = self.telling_words - TERM_WORDS + 1
        impacts = map_from_entries("postings")
        starts = sequence(lit(1), greatest(size("terms") - ngram_terms + 1, lit(1)))
        ngrams = transform(
            starts, lambda start: array_distinct(F.slice("terms", start, ngram_terms))
        )

        def score_ngrams(impact: Column) -> Column:
            return transform(
                ngrams,
                lambda ngram: aggregate(
                    ngram, lit(0.0), lambda acc, term: acc + impact[term]
                ),
            )

        return least(array_min(let(impacts, score_ngrams)), lit(self.min_score))

    def _searches(self, items: DataFrame) -> Iterator[Column]:
        """Yield one column expression per index shard that searches ``text`` for leaks of the shard's items."""
        spark = items.sparkSession
        index = self.build_index(items)
        n_shards = (
            index.agg(
                ceil(F.sum(size("question") + size("answer")) / self.shard_words)
            ).first()[0]
            or 0
        )
        make_search = partial(
            LeakSearch,
            stride=self.stride,
            run_words=self.run_words,
            min_overlap=self.min_overlap,
            telling_words=self.telling_words,
        )
        for shard_id in range(n_shards):
            if len(
                shard_table := index.filter(
                    pmod(xxhash64("item"), lit(n_shards)) == shard_id
                ).toArrow()
            ):
                shard = spark.sparkContext.broadcast(shard_table)
                yield apply_arrow_kernel(
                    spark,
                    lambda shard=shard: make_search(shard.value),
                    sanitize_text(),
                    LEAKS_TYPE,
                )


def _build_postings(entries: DataFrame) -> DataFrame:
    """Return each entry's terms with their BM25 weights, normalised to sum to 1."""
    n_entries, mean_length = entries.agg(count("*"), avg(size("terms"))).first()
    occurrences = entries.select(
        "item", "entry", size("terms").alias("length"), explode("terms").alias("term")
    )
    counts = occurrences.groupBy("item", "entry", "length", "term").agg(
        count("*").alias("tf")
    )
    counts = lookup_join(
        counts, counts.groupBy("term").agg(count("*").alias("df")), "term"
    )
    idf = log1p((n_entries - col("df") + 0.5) / (col("df") + 0.5))
    weight = (
        idf
        * col("tf")
        * (K1 + 1)
        / (col("tf") + K1 * (1 - B + B * col("length") / (mean_length or 1)))
    )
    impacts = counts.withColumn(
        "impact", weight / F.sum(weight).over(Window.partitionBy("item", "entry"))
    )
    return impacts.groupBy("item", "entry").agg(
        collect_list(struct("term", "impact")).alias("postings")
    )
