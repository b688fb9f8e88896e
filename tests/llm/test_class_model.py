"""Tests for the class-based language model, using reference counts and synthetic data with known classes."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from matinee.llm import queries
from matinee.llm.class_model import ClassModelTrainer
from matinee.llm.kernels.exchange import best_class, mutual_information
from tests.llm.corpus import (
    create_df_with_extra_columns,
    in_order,
    split_lowercase_words,
    build_edge_case_rows,
    read_table_rows,
)
from tests.support import collect_sorted_rows

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def assert_base_scores(scored, rows, training_texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    total, expected = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), np.count_nonzero(token_counts), total, score)
        )
    expected = [
        (*exact_fields, pytest.approx(score, rel=1e-9))
        for *exact_fields, score in in_order(expected)
    ]
    assert collect_sorted_rows(scored.select(*BASE_COLUMNS)) == expected


def test_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    scored = queries.class_model_scores(spark, small_dir)
    rows = read_table_rows(small_dir)
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    assert_base_scores(
        scored, rows, [text for doc_id, text in rows if doc_id not in held_out]
    )
    unseen = scored.where("held_out").toPandas()
    assert (
        set(unseen.doc_id) == held_out
        and (unseen.score - unseen.base_score).sum() > 0.1 * unseen.n_tokens.sum()
    )


@pytest.mark.parametrize(
    "training", [build_edge_case_rows()[::2], []], ids=["odd rows", "no rows"]
)
def test_scores_edge_case_rows_with_low_broadcast_share(spark, training):
    trainer = ClassModelTrainer(
        n_classes=3, sweeps=1, min_share=0.01, broadcast_share=0.01
    )
    model = trainer.fit(create_df_with_extra_columns(spark, training))
    scored = model.score(create_df_with_extra_columns(spark, build_edge_case_rows()))
    assert_base_scores(scored, build_edge_case_rows(), [text for _, text in training])
    assert (
        all(-math.inf < row.score < 0 for row in scored.collect())
        and model.score(create_df_with_extra_columns(spark, [])).isEmpty()
    )


def test_recovers_known_classes_and_matches_reference_probabilities(spark):
    rng = random.Random(0)
    pos_tags = ("det", "noun", "verb")
    texts = [
        [f"{tag}{rng.randrange(8)}" for tag in pos_tags * rng.randint(1, 6)]
        for _ in range(200)
    ]
    documents = create_df_with_extra_columns(
        spark, list(enumerate(map(" ".join, texts)))
    )
    model = ClassModelTrainer(n_classes=3, n_endings=1).fit(documents)
    classes = {row.word: row["class"] for row in model.word_classes().collect()} | {
        "": 0
    }
    assert (
        len({(word[:3], class_id) for word, class_id in classes.items()})
        == len(set(classes.values()))
        == 4
    )

    counts = Counter(word for text in texts for word in [*text, ""])
    bigrams = Counter(
        (classes[a], classes[b]) for text in texts for a, b in pairwise(["", *text, ""])
    )
    # Every class except the end-of-document class reserves a pseudocount of 0.5 for unseen words.
    masses = np.bincount(
        [classes[word] for word in counts], np.array(list(counts.values())) + 0.5
    ) + [0, 0.5, 0.5, 0.5]

    def probability(previous, word):
        src, dst = classes[previous], classes[word]
        outgoing = [
            count for (class_id, _), count in bigrams.items() if class_id == src
        ]
        transition = (bigrams[src, dst] + len(outgoing) * masses[dst] / sum(masses)) / (
            sum(outgoing) + len(outgoing)
        )
        return transition * (counts[word] + 0.5) / masses[dst]

    assert 0.99 < sum(probability("verb1", word) for word in counts) < 1
    expected = [
        sum(math.log10(probability(*pair)) for pair in pairwise(["", *text, ""]))
        for text in texts
    ]
    assert [
        score
        for _, score in collect_sorted_rows(
            model.score(documents).select("doc_id", "score")
        )
    ] == pytest.approx(expected)


def test_best_class_matches_brute_force():
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 12, 400).repeat(rng.integers(1, 3, 400))
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    classes = np.append(0, rng.integers(1, 5, 11))
    for unit in range(1, 12):
        candidates = [
            np.eye(5)[np.where(np.arange(12) == unit, target, classes)]
            for target in range(1, 5)
        ]
        best = 1 + np.argmax(
            [mutual_information(m.T @ bigrams @ m) for m in candidates]
        )
        one_hot = np.eye(5)[classes]
        context = (
            bigrams[unit] @ one_hot,
            bigrams[:, unit] @ one_hot,
            bigrams[unit, unit],
        )
        assert (
            best_class(one_hot.T @ bigrams @ one_hot, classes[unit], *context) == best
        )
