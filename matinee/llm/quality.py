"""Quality filtering by weak supervision, using only Spark SQL expressions.

Each rule is a labelling function that votes good or bad, or abstains. Rule accuracies are estimated by expectation-
maximisation (EM) from the agreement between rules across the corpus (Dawid and Skene, 1979). A text is kept if its
posterior probability of being good is high enough, so one noisy rule can't reject what the others accept.

The estimate depends only on the number of texts per vote pattern. There are at most ``3 ** len(rules)`` patterns, so
fitting takes one small aggregation and scoring needs no shuffle.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    exp,
    get,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from matinee.llm.columns import WORD, let, sanitize_text
from matinee.sources.workspace import materialize

BAD, ABSTAIN, GOOD = VOTES = range(3)

# Hard filters: the minimum word count, and the maximum percentage of words in repeated n-grams of REPEAT_WINDOW words.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Maximum rules per model, which bounds the number of vote patterns.
MAX_RULES = 12

# Priors: the probabilities that a rule is correct, abstains or is wrong; the probability that a text is good; and the
# prior strength, as a pseudo-count of texts per class.
PRIOR_VOTES = (0.49, 0.49, 0.02)
PRIOR_GOOD = 0.5
PRIOR_TEXTS = 4.0

MAX_ITERATIONS = 500
CONVERGENCE_TOLERANCE = 1e-9

# Number of low bits in an n-gram's sort key that hold its position. The remaining bits hold its hash.
POSITION_BITS = 32

SHORT_WORD = r" \p{Ll}{1,3}+(?= )"

# Each run of lowercase words collapses to one letter in a text's outline. Listing the letters is faster than a range.
LOWERCASE_SPAN = f"[a-z][{ascii_lowercase} ]*[a-z]"

# Signals computed as regex match counts. Each count is the same for a text and its much shorter outline.
SIGNAL_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_symbol_runs": r"[!?#*$%&|<>=~^]{2,}",
    "n_capital_runs": r"\p{Lu}{2,}",
    "n_letterless_words": r"(?<!\S)[^\s\p{L}]++(?!\S)",
    "n_sentence_ends": r"""[.!?。](?<![.!?]{2})["')”’]?+(?!\S)""",
}


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes good if ``measure`` is within ``typical`` and bad if outside ``tolerated``.

    The rule abstains for values in between and for nulls.
    """

    name: str
    measure: Callable[[Column], Column]
    typical: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self, signals: Column) -> Column:
        value = self.measure(signals)
        return (
            when(value.between(*self.typical), GOOD)
            .when(~value.between(*self.tolerated), BAD)
            .otherwise(ABSTAIN)
        )


def ratio(numerator: str, denominator: str = "n_words") -> Callable[[Column], Column]:
    """Build a measure that divides one signal by another, giving null if the denominator is 0."""
    return lambda signals: try_divide(signals[numerator], signals[denominator])


def richness(signals: Column) -> Column:
    """Compute Herdan's C, a measure of lexical richness that is largely independent of text length."""
    return try_divide(log(signals["n_distinct_words"]), log(signals["n_words"]))


RULES = (
    Rule("symbols", ratio("n_symbols"), typical=(0, 0.02), tolerated=(0, 0.1)),
    Rule("symbol_runs", ratio("n_symbol_runs"), typical=(0, 0.02), tolerated=(0, 0.1)),
    Rule("capitals", ratio("n_capital_runs"), typical=(0, 0.1), tolerated=(0, 0.3)),
    Rule(
        "letterless_words",
        ratio("n_letterless_words"),
        typical=(0, 0.05),
        tolerated=(0, 0.2),
    ),
    Rule("word_length", ratio("word_chars"), typical=(4, 7), tolerated=(3, 10)),
    Rule(
        "function_words",
        ratio("n_short_words"),
        typical=(0.15, 0.6),
        tolerated=(0.08, 0.8),
    ),
    Rule(
        "sentences",
        ratio("n_sentence_ends"),
        typical=(0.03, 0.25),
        tolerated=(0.01, 0.5),
    ),
    Rule("vocabulary", richness, typical=(0.85, 1), tolerated=(0.75, 1)),
    Rule(
        "repeated_lines",
        ratio("n_dup_lines", "n_lines"),
        typical=(0, 0.1),
        tolerated=(0, 0.3),
    ),
    Rule(
        "repeated_phrases",
        ratio("n_repeat_words"),
        typical=(0, 0.1),
        tolerated=(0, 0.2),
    ),
)


def text_signals(text: Column) -> Column:
    """Compute a struct of quality signals for a text: the ``SIGNAL_PATTERNS`` match counts, plus

    - ``n_words``, ``n_distinct_words``, ``n_short_words`` and ``word_chars`` (total code points in words);
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (non-blank lines that duplicate an earlier one);
    - ``n_repeat_words`` (words covered by any 5-gram that occurs more than once).
    """

    def compute_signals(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        signals = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": length(concat_ws("", words)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_short_words": regexp_count(parts["text"], lit(SHORT_WORD)),
            **{
                name: regexp_count(parts["outline"], lit(pattern))
                for name, pattern in SIGNAL_PATTERNS.items()
            },
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in signals.items())
        )

    def parse_text(full_text: Column) -> Column:
        words = array_remove(split(regexp_replace(full_text, r"[\t-\r]", " "), " "), "")
        lines = F.filter(split(full_text, "\n"), lambda line: line.rlike(WORD))
        outline = regexp_replace(full_text, LOWERCASE_SPAN, "a")
        return struct(
            full_text.alias("text"),
            words.alias("words"),
            lines.alias("lines"),
            outline.alias("outline"),
        )

    return let(let(text, parse_text), compute_signals)


def fails_hard_filters(signals: Column) -> Column:
    """Check if a text is too short or too repetitive to keep, regardless of rule votes."""
    n_words = signals["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model: the fraction of good texts and each rule's class-conditional vote probabilities."""

    rules: Sequence[Rule]
    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, signals: Column, rules: Sequence[Rule] = RULES
    ) -> "LabelModel":
        """Fit the model to the votes on all rows using EM. Empty input returns the prior."""
        if len(rules) > MAX_RULES:
            raise ValueError(f"a label model takes at most {MAX_RULES} rules")
        votes = let(signals, lambda s: array(*(rule.vote(s) for rule in rules)))
        pattern_counts = sorted(
            df.select(votes.alias("votes")).groupBy("votes").count().collect()
        )
        counts = np.array([count for _, count in pattern_counts])
        # One-hot encoded votes, indexed by (pattern, rule, vote).
        patterns = (
            np.array([pattern for pattern, _ in pattern_counts]).reshape(
                -1, len(rules), 1
            )
            == VOTES
        )

        def m_step(
            weights: np.ndarray, prior: Sequence[float]
        ) -> tuple[float, np.ndarray]:
            total = PRIOR_TEXTS + counts @ weights
            return (
                total,
                (
                    PRIOR_TEXTS * np.array(prior)
                    + np.tensordot(counts * weights, patterns, 1)
                )
                / total,
            )

        # Initialise by labelling a pattern good if no rule votes bad.
        posterior = 1.0 - patterns[:, :, BAD].any(axis=1)
        for _ in range(MAX_ITERATIONS):
            (n_good, on_good), (n_bad, on_bad) = m_step(
                posterior, PRIOR_VOTES[::-1]
            ), m_step(1 - posterior, PRIOR_VOTES)
            log_odds = math.log(n_good / n_bad) + np.tensordot(
                patterns, np.log(on_good / on_bad), 2
            )
            prev_posterior = posterior
            posterior = 1 / (1 + np.exp(-log_odds))
            if np.linalg.norm(posterior - prev_posterior) < CONVERGENCE_TOLERANCE:
                break
        return cls(rules, n_good / (n_good + n_bad), on_good, on_bad)

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        good = self.good_share * self.on_good
        bad = (1 - self.good_share) * self.on_bad
        correct = good[:, GOOD] + bad[:, BAD]
        incorrect = good[:, BAD] + bad[:, GOOD]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + incorrect)).tolist(),
            )
        )

    def probability(self, signals: Column) -> Column:
        """Return the posterior probability that a text with these signals is good."""
        log_ratios = np.log(self.on_good / self.on_bad).tolist()
        evidence = (
            get(lit(weights), rule.vote(signals))
            for rule, weights in zip(self.rules, log_ratios)
        )
        return 1 / (
            1
            + exp(
                -sum(evidence, lit(math.log(self.good_share / (1 - self.good_share))))
            )
        )

    def keeps(self, signals: Column, min_probability: float) -> Column:
        """Check if a text passes the hard filters and its probability of being good is at least ``min_probability``."""
        return let(
            signals,
            lambda s: ~fails_hard_filters(s) & (self.probability(s) >= min_probability),
        )


def assess_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the signals, ``base_failed``, ``kept``, ``p_good`` and the ``voted_against`` rules per row.

    Null or empty text has no words and fails the hard filters. Duplicate rows are each counted and returned, null ids
    stay null, other columns are ignored, and empty input returns no rows. The texts are scanned once.
    """
    signals_df = materialize(
        documents.select("doc_id", text_signals(sanitize_text()).alias("signals"))
    )
    signals = col("signals")
    model = LabelModel.fit(signals_df, signals, rules)
    failed_rules = array(
        *(when(rule.vote(signals) == BAD, rule.name) for rule in rules)
    )
    return signals_df.select(
        "doc_id",
        "signals.*",
        fails_hard_filters(signals).alias("base_failed"),
        model.keeps(signals, min_probability).alias("kept"),
        model.probability(signals).alias("p_good"),
        array_compact(failed_rules).alias("voted_against"),
    )


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, with all their columns.

    Rows are materialized once with their signals, which is much cheaper than recomputing them and needs no shuffle.
    """
    signals_df = materialize(
        documents.select(
            struct("*").alias("row"), text_signals(sanitize_text()).alias("signals")
        )
    )
    signals = col("signals")
    return signals_df.filter(
        LabelModel.fit(signals_df, signals, rules).keeps(signals, min_probability)
    ).select("row.*")


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Candidates are found by hash, then sorted and compared by text."""
    n_ngrams = size(words) - REPEAT_WINDOW + 1

    def build_ngram(start: Column) -> Column:
        # Inside a lambda, ``slice`` would copy the whole array for every n-gram.
        text = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = let(
        transform(words, lambda word: xxhash64(word)),
        lambda arr: _window_hashes(arr, n_ngrams),
    )
    repeated = _filter_duplicate_keys(
        transform(_duplicate_hash_positions(hashes), build_ngram),
        lambda ngram: ngram["text"],
    )
    return when(
        n_ngrams > 1, let(sort_array(repeated["start"]), count_covered_words)
    ).otherwise(0)


def _window_hashes(word_hashes: Column, count: Column) -> Column:
    """Hash each n-gram's longest power-of-two prefix. Doubling the span each time keeps the number of passes low."""

    def double_span(hashes: Column, span: int) -> Column:
        def combine_hashes(left: Column, right: Column) -> Column:
            return shiftleft(left, span).bitwiseXOR(right)

        return let(
            hashes,
            lambda arr: zip_with(
                arr, F.slice(arr, span + 1, size(arr)), combine_hashes
            ),
        )

    spans = (2**step for step in range(REPEAT_WINDOW.bit_length() - 1))
    return F.slice(reduce(double_span, spans, word_hashes), 1, count)


def _duplicate_hash_positions(hashes: Column) -> Column:
    """Return the positions of all duplicate hashes. Hashes are truncated, so a few false positives are possible."""
    keys = transform(
        hashes, lambda hash_value, i: shiftleft(hash_value, POSITION_BITS).bitwiseOR(i)
    )
    duplicate_keys = _filter_duplicate_keys(
        keys, lambda key: shiftright(key, POSITION_BITS)
    )
    return transform(
        duplicate_keys, lambda key: key.bitwiseAND(2**POSITION_BITS - 1).cast("int")
    )


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose key occurs more than once. The items' natural ordering must sort by key first."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, i + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, has_duplicate_key)

    return let(sort_array(items), filter_sorted)
