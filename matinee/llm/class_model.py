"""Perplexity under a class-based bigram model (Brown et al., 1992) trained on the corpus itself.

    P(word | previous) = P(class of word | class of previous) * P(word | class of word)

Tokens are ASCII-lowercased words, plus one end token per text. Exact word counts are stored in a table that grows with
the corpus. Each frequent word is its own clustering unit, while other words are pooled into units by suffix, which
also gives unseen words a class. The frequency threshold is a fraction of all tokens, so the class mapping has a
bounded size and can be broadcast.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from matinee import settings
from matinee.llm.columns import map_batches, apply_arrow_kernel, sanitize_text
from matinee.llm.kernels import class_model as kernels
from matinee.llm.kernels import exchange
from matinee.llm.kernels.class_model import END, Lexicon
from matinee.operators.skew import cluster_by, lookup_join
from matinee.sources.workspace import materialize

logger = logging.getLogger(__name__)

COUNTS_SCHEMA = "key bigint, count bigint"
NEIGHBOURS_SCHEMA = "unit int, after binary, before binary"
MOVES_SCHEMA = "unit int, target int"
SUMS_TYPE = "struct<n_tokens: bigint, n_known: bigint, log_counts: double, log_steps: double, rare: array<string>>"

# Additive smoothing for every word in a class, plus one placeholder representing all of the class's unseen words.
SMOOTHING_PSEUDOCOUNT = 0.5


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    ``vocabulary`` has ``word`` and ``count`` columns. ``classes`` is indexed by unit, ``transitions`` by class pair,
    and ``class_words`` by class.
    """

    vocabulary: DataFrame
    lexicon: Lexicon
    classes: np.ndarray
    transitions: np.ndarray
    class_words: np.ndarray

    def word_classes(self) -> DataFrame:
        """Return every training word with its ``count`` and ``class``."""
        kernel_factory = partial(kernels.classifier, self.lexicon, self.classes)
        words = self.vocabulary.filter(col("word") != END)
        return words.withColumn(
            "class",
            apply_arrow_kernel(words.sparkSession, kernel_factory, col("word"), "int"),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, log10 probability as ``score``, and ``perplexity``.

        ``n_known`` counts how many of its ``n_tokens`` occur among the ``train_tokens``. ``base_score`` is the score
        under a unigram model with the same smoothing. Null or empty text is scored as just the end token. Duplicate
        rows and null ids are scored normally, extra columns are ignored, and empty input yields no rows. Only a text's
        rare words are shuffled.
        """
        kernel_factory = partial(
            kernels.scorer,
            self.lexicon,
            self.classes,
            self._log_steps(),
            SMOOTHING_PSEUDOCOUNT,
        )
        sums = apply_arrow_kernel(
            documents.sparkSession, kernel_factory, sanitize_text(), SUMS_TYPE
        )
        doc_stats = documents.select("doc_id", sums.alias("sums"))
        doc_stats = materialize(
            doc_stats.select(
                "doc_id", "sums.*", monotonically_increasing_id().alias("row")
            )
        )

        rare_words = doc_stats.select("row", explode("rare").alias("word"))
        rare_counts = lookup_join(
            rare_words,
            self.vocabulary.hint("shuffle_hash"),
            "word",
            how="inner",
            skewed_like=rare_words,
        )
        rare_counts = rare_counts.groupBy("row").agg(
            count("*").alias("n_seen"),
            F.sum(log10(col("count") / SMOOTHING_PSEUDOCOUNT + 1)).alias("log_seen"),
        )
        train_tokens = int(self.transitions.sum())
        vocab_size = int(self.class_words.sum()) + (train_tokens > 0)
        log_counts = col("log_counts") + coalesce("log_seen", lit(0.0))
        log_total = math.log10(train_tokens + SMOOTHING_PSEUDOCOUNT * (vocab_size + 1))
        scored = (
            doc_stats.drop("rare")
            .join(rare_counts, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (col("n_known") + coalesce("n_seen", lit(0))).alias("n_known"),
                lit(train_tokens).cast("bigint").alias("train_tokens"),
                (log_counts - col("n_tokens") * log_total).alias("base_score"),
                (log_counts + col("log_steps")).alias("score"),
            )
        )
        return scored.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def _log_steps(self) -> np.ndarray:
        """Return the log10 token probability for each class pair, excluding the token's smoothed count factor.

        Transitions are interpolated with class frequencies using Witten-Bell smoothing.
        """
        class_tokens = self.transitions.sum(axis=0)
        masses = class_tokens + SMOOTHING_PSEUDOCOUNT * (self.class_words + 1)
        n_successors = np.maximum(np.count_nonzero(self.transitions, axis=1), 1)[
            :, None
        ]
        probs = (self.transitions + n_successors * masses / masses.sum()) / (
            class_tokens[:, None] + n_successors
        )
        return np.log10(probs / masses)


@dataclass(frozen=True)
class ClassModelTrainer:
    """Fits ``n_classes`` classes in up to ``sweeps`` iterations of distributed exchange (Uszkoreit and Brants, 2008).

    Words with at least ``min_count`` occurrences and ``min_share`` of all tokens are clustered individually; the rest
    are pooled into ``n_endings`` suffix buckets. Counts are broadcast for words with at least ``broadcast_share`` of
    all tokens and joined for the rest. That threshold bounds the broadcast size and does not affect scores.
    """

    n_classes: int = 64
    sweeps: int = 12
    min_count: int = 10
    min_share: float = 1e-5
    n_endings: int = 4_096
    broadcast_share: float = 1e-6

    def fit(self, documents: DataFrame) -> ClassModel:
        """Fit on the ``text`` of all rows, including duplicates. With empty input, every token is unseen."""
        texts = documents.select(sanitize_text().alias("text"))
        partial_counts = map_batches(
            texts, kernels.count_words, "word string, count bigint"
        )
        vocabulary = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        lexicon = self._lexicon(vocabulary)
        classes, transitions = self._cluster(
            self._neighbours(texts, lexicon), lexicon.n_units
        )
        count_members = partial(kernels.count_members, lexicon=lexicon, classes=classes)
        member_counts = (
            vocabulary.select("word")
            .filter(col("word") != END)
            .mapInArrow(count_members, COUNTS_SCHEMA)
        )
        return ClassModel(
            vocabulary,
            lexicon,
            classes,
            transitions,
            _sum_counts_by_key(member_counts, len(transitions)),
        )

    def _lexicon(self, vocabulary: DataFrame) -> Lexicon:
        total = vocabulary.agg(F.sum("count")).first()[0] or 0
        is_frequent = (
            col("count") >= total * min(self.broadcast_share, self.min_share)
        ) | (col("word") == END)
        frequent = (
            vocabulary.filter(is_frequent)
            .toArrow()
            .sort_by([("count", "descending"), ("word", "ascending")])
        )
        n_word_units = np.count_nonzero(
            frequent["count"].to_numpy() >= max(self.min_count, total * self.min_share)
        )
        return Lexicon(
            vocabulary.sparkSession.sparkContext.broadcast(frequent),
            int(n_word_units),
            self.n_endings,
        )

    def _neighbours(self, texts: DataFrame, lexicon: Lexicon) -> DataFrame:
        """Count the units ``after`` and ``before`` each ``unit``, with at most one record for each."""
        grid_size = math.isqrt(settings.task_count(texts.sparkSession) - 1) + 1
        adjacency = (
            map_batches(
                texts,
                partial(kernels.count_pairs, lexicon=lexicon, side=grid_size),
                "cell int, pairs binary",
            )
            .repartitionById(grid_size * grid_size, "cell")
            .mapInArrow(
                partial(exchange.neighbour_lists, n_units=lexicon.n_units),
                NEIGHBOURS_SCHEMA,
            )
        )
        aggregations = (collect_list(name).alias(name) for name in ("after", "before"))
        return materialize(
            cluster_by(adjacency, "unit").groupBy("unit").agg(*aggregations)
        )

    def _cluster(
        self, neighbours: DataFrame, n_units: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit's class and the class transition counts.

        Each sweep moves a fraction of the units to their best class in parallel. If conflicting moves lower the
        likelihood, they are rolled back and the fraction is halved.
        """
        sc = neighbours.sparkSession.sparkContext
        size = self.n_classes + 1

        def evaluate(assignment: np.ndarray) -> tuple:
            broadcast_classes = sc.broadcast(assignment)
            count_transitions = partial(
                exchange.transition_counts, classes=broadcast_classes, size=size
            )
            counts = neighbours.select("unit", "after").mapInArrow(
                count_transitions, COUNTS_SCHEMA
            )
            return broadcast_classes, _sum_counts_by_key(counts, size * size).reshape(
                size, size
            )

        classes, transitions = evaluate(
            np.append(0, 1 + np.arange(n_units - 1) % self.n_classes).astype(np.int32)
        )
        n_groups = 2
        for sweep in range(self.sweeps):
            is_active = (
                pmod(xxhash64("unit", lit(sweep // n_groups)), lit(n_groups))
                == sweep % n_groups
            )
            find_moves = partial(
                exchange.best_moves, classes=classes, transitions=transitions
            )
            moves = (
                neighbours.filter(is_active & (col("unit") > 0))
                .mapInArrow(find_moves, MOVES_SCHEMA)
                .toArrow()
            )
            if not len(moves):
                continue
            proposed = classes.value.copy()
            proposed[moves["unit"].to_numpy()] = moves["target"].to_numpy()
            proposed, counts = evaluate(proposed)
            gain = exchange.mutual_information(counts) - exchange.mutual_information(
                transitions
            )
            logger.info(
                "sweep %d: %d moves gain %.4f nats per token",
                sweep + 1,
                len(moves),
                gain,
            )
            if gain > 0:
                classes, transitions = proposed, counts
            else:
                n_groups *= 2
        return classes.value, transitions


def _sum_counts_by_key(counts: DataFrame, size: int) -> np.ndarray:
    """Sum ``count`` by ``key`` into a dense array of length ``size``."""
    totals = np.zeros(size)
    aggregated = counts.groupBy("key").agg(F.sum("count").alias("count")).toArrow()
    totals[aggregated["key"].to_numpy()] = aggregated["count"].to_numpy()
    return totals
