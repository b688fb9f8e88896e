"""Tests for quality rules, URL templates and decontamination. Spam, sites and benchmark items are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, regexp_count

from matinee.llm import quality, queries
from matinee.llm.decontamination import Decontaminator
from matinee.llm.kernels import wand
from matinee.llm.quality import (
    SIGNAL_PATTERNS,
    LabelModel,
    Rule,
    assess_quality,
    drop_low_quality,
    text_signals,
)
from matinee.llm.urls import UrlFilter, label_by_content
from tests.llm.corpus import (
    create_df_with_extra_columns,
    in_order,
    build_edge_case_rows,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import (
    LARGE_DATA_OPTIONS,
    get_executed_plan,
    create_df,
    options,
    collect_sorted_rows,
)

PAGES_SCHEMA = "page_id bigint, url string, is_bad boolean"
ITEMS_SCHEMA = "item_id bigint, question string, answer string"


def compute_base_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_quality_signals_match_python_reference(spark, small_dir):
    threshold_text = "a b c d e " * 2 + generate_text(9, 40)
    texts = [
        "x " * 5,
        "x " * 6,
        threshold_text,
        threshold_text.rsplit(" ", 1)[0],
        "line\n \nline\n \nline\r\n#*$%&|<>\nline",
    ]
    rows = [*build_edge_case_rows(), *enumerate(texts), *read_table_rows(small_dir)]
    assessed_df = assess_quality(create_df_with_extra_columns(spark, rows))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_sorted_rows(assessed_df.select(*columns)) == in_order(
        (doc_id, *compute_base_signals(text)) for doc_id, text in rows
    )
    assert assessed_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()

    filtered_df = drop_low_quality(create_df_with_extra_columns(spark, rows))
    assert collect_sorted_rows(filtered_df.select("doc_id")) == collect_sorted_rows(
        assessed_df.filter("kept").select("doc_id")
    )
    assert (
        "Python" not in get_executed_plan(filtered_df)
        and assess_quality(create_df_with_extra_columns(spark, [])).isEmpty()
    )


def test_pattern_signals_match_regex_counts_on_raw_text(spark):
    rng, fragments = np.random.default_rng(0), [
        *'abzABÉé7.!?#$")。,\n\t    ',
        "some plain words",
        "of a",
    ]
    texts = [
        "".join(rng.choice(fragments, size)) for size in rng.integers(0, 40, 3_000)
    ]
    signals_df = create_df_with_extra_columns(spark, list(enumerate(texts))).select(
        "text", text_signals(col("text")).alias("own")
    )
    regex_counts = array(
        *(regexp_count("text", lit(pattern)) for pattern in SIGNAL_PATTERNS.values())
    )
    counts = signals_df.select(
        regex_counts, array(*(col("own")[name] for name in SIGNAL_PATTERNS))
    ).collect()
    assert all(expected == actual for expected, actual in counts)
    assert np.array([expected for expected, _ in counts]).any(axis=0).all()


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "_window_hashes", lambda words, count: F.slice(words, 1, count)
    )
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice([*"abc"], size)) for size in range(80)]
    actual_df = create_df_with_extra_columns(spark, list(enumerate(texts))).select(
        "doc_id", text_signals(col("text"))["n_repeat_words"]
    )
    assert collect_sorted_rows(actual_df) == [
        (doc_id, compute_base_signals(text)[4]) for doc_id, text in enumerate(texts)
    ]


def test_quality_predictions_match_held_out_labels(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels"))
    predictions = (
        queries.quality_assessments(spark, medium_dir)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    confusion_matrix = Counter(
        (labels[doc_id], kept) for doc_id, kept in predictions if doc_id in labels
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )


def test_label_model_recovers_accuracies_and_tolerates_noisy_rule(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.9, 0.85, 0.8, 0.6]
    labels = np.where(rng.random(20_000) < 0.7, 1, -1)[:, None]
    votes = np.where(rng.random((20_000, 5)) < accuracies, labels, -labels) * (
        rng.random((20_000, 5)) < 0.8
    )
    rules = [
        Rule(str(n), lambda signals, n=n: signals[n], typical=(1, 1), tolerated=(0, 1))
        for n in range(5)
    ]
    df = create_df(
        spark,
        list(zip(votes.tolist(), (labels[:, 0] > 0).tolist())),
        "signals array<int>, good boolean",
    )
    model = LabelModel.fit(df, col("signals"), rules)
    assert [model.good_share, *model.accuracies().values()] == pytest.approx(
        [0.7, *accuracies], abs=0.015
    )
    is_correct = (model.probability(col("signals")) >= 0.5) == col("good")
    assert (
        df.filter(is_correct).count()
        > 0.94 * 20_000
        > np.sum((votes.min(axis=1) >= 0) == (labels[:, 0] > 0))
    )


def test_longest_matching_url_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.com/en/a?x=/#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        (
            "x://É.net/fr/http://a.com/\n",
            "É.net",
            "/fr/http://a.com/\n",
            "net/fr/",
            "block",
        ),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("http://a.org" + "/x" * 50_000, "a.org", "/x" * 50_000, None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = create_df_with_extra_columns(
        spark, [(page_id, case[0], None) for page_id, case in rows], PAGES_SCHEMA
    )
    verdicts_df = UrlFilter(queries.URL_RULES, depth=2).judge(pages_df)
    assert [row[:5] for row in collect_sorted_rows(verdicts_df)] == in_order(
        (page_id, *case[1:]) for page_id, case in rows
    )
    assert (
        UrlFilter()
        .judge(create_df_with_extra_columns(spark, [], PAGES_SCHEMA))
        .isEmpty()
    )


def test_templates_propagate_labels_to_unseen_urls(spark):
    slugs = [word for word in generate_text(0, 900).split() if len(word) > 4]
    rows = [
        (f"http://a.org/{language}/post/{slug}", False)
        for language in ("en", "de", "fr")
        for slug in slugs[:60]
    ]
    rows += [
        (f"http://a.org/{language}/ad/{n}", True)
        for language in ("en", "de")
        for n in range(4)
    ]
    rows += [
        (f"http://a.org/deals/{slug}", n % 10 > 0) for n, slug in enumerate(slugs[:50])
    ]
    rows += [
        (f"http://b.org/deals/{slug}", n == 0) for n, slug in enumerate(slugs[:50])
    ] + [("http://c.org/x", True)]
    expected = {
        "a.org/de/post/new": ("/{~en}/post/{*}", "allow"),
        "a.org/fr/ad/77": ("/{~en}/ad/{n}", "block"),
        "a.org/deals/new": ("/deals/{*}", "block"),
        "b.org/deals/new": ("/deals/{*}", "allow"),
        "c.org/x": ("/{*}", "allow"),
    }
    pages = [(None, *row) for row in rows] + [
        (1, f"http://{url}", None) for url in expected
    ]
    with options(spark, LARGE_DATA_OPTIONS):
        verdicts = (
            UrlFilter()
            .judge(create_df(spark, pages, PAGES_SCHEMA))
            .filter("page_id = 1")
            .collect()
        )
    assert {
        row.host + row.path: (row.template, row.verdict) for row in verdicts
    } == expected


def test_pages_are_labelled_by_their_visible_text(spark):
    bodies = [
        f"<script>{'$$$ ' * 300}</script><p>{generate_text(0, 80)}</p>",
        f"<p>{'WIN!!! $$$ ' * 40}",
        "<!-- cut",
        None,
    ]
    pages_df = create_df(
        spark,
        [(n, "", body) for n, body in enumerate(bodies)],
        "page_id bigint, url string, html string",
    )
    assert [row[2] for row in collect_sorted_rows(label_by_content(pages_df))] == [
        False,
        True,
        None,
        None,
    ]


@pytest.mark.parametrize("threshold", [0.05, 0.5, 1.2])
def test_block_max_pruning_keeps_all_hits_above_threshold(threshold, monkeypatch):
    monkeypatch.setattr(wand, "BOUNDS_AT_ONCE", 300)
    rng = np.random.default_rng(0)
    impacts = (
        rng.random((80, 100)) ** 2 * (rng.random((80, 100)) < rng.random((80, 1)) / 4)
        + np.eye(80, 100) / 9
    )
    query_terms = rng.random((50, 80)) < rng.random((50, 1)) / 3
    index = wand.BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0])
    scores = query_terms @ impacts
    hits = sorted(index.search(*np.nonzero(query_terms), threshold))
    assert (
        [list(hit[:2]) for hit in hits]
        == np.argwhere(scores >= threshold).tolist()
        != []
    )
    assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= threshold])


def test_impacts_are_normalized_bm25_weights(spark):
    index_df = Decontaminator().build_index(
        create_df(spark, [(1, "a b a b c", None), (2, "b c", None)], ITEMS_SCHEMA)
    )
    length_norm = 1.2 * (0.25 + 0.75 * 4 / 2.5)
    weights = np.array(
        [
            math.log(1.2) / (1 + length_norm),
            math.log(2) / (1 + length_norm),
            2 * math.log(2) / (2 + length_norm),
        ]
    )
    (entry,) = index_df.filter("item_id = 1").first().entries
    assert sorted(posting.impact for posting in entry) == pytest.approx(
        weights / weights.sum()
    )


@pytest.mark.parametrize(
    "search",
    [Decontaminator(), Decontaminator(shard_words=200)],
    ids=["whole", "sharded"],
)
def test_detects_leaks_regardless_of_position_and_formatting(spark, search):
    question = f"Où {generate_text(20, 29)}"
    essay = generate_text(21, 300)
    solution = generate_text(22, 20)
    items = [
        (1, question, "forty two"),
        (1, question, "forty two"),
        (2, essay, None),
        (3, "Why is that so?", solution),
    ]
    items = create_df_with_extra_columns(
        spark, [*items, (4, None, None), (5, "the", "a"), (None, "", "")], ITEMS_SCHEMA
    )
    words = question.split()
    cases = [
        *(
            (
                f"{generate_text(n, n)} {question} Forty-two! {generate_text(0, 200)}",
                [(1, 1.0, 1.0)],
            )
            for n in (0, 50, 63, 120, 9_000)
        ),
        ("«" + "»,\n«".join(words).upper(), [(1, 1.0, 0.0)]),
        (" ".join([*words[:10], "changed", *words[11:]]), [(1, 29 / 30, 0.0)]),
        (f"{generate_text(6, 70)} {essay} {solution}", [(2, 1.0, 0.0), (3, 0.0, 1.0)]),
        (" ".join(words[5:18]), [(1, 13 / 30, 0.0)]),
        (" ".join(words[:12]) + " forty two", []),
        (" ".join(sorted(words)), []),
    ]
    documents_df = create_df_with_extra_columns(
        spark,
        build_edge_case_rows() + [(100 + n, text) for n, (text, _) in enumerate(cases)],
    )
    expected = [(doc_id, False, []) for doc_id, _ in build_edge_case_rows()]
    expected += [(100 + n, bool(leaks), leaks) for n, (_, leaks) in enumerate(cases)]
    actual = search.find_leaks(documents_df, items).collect()
    assert in_order(
        (*row[:2], [(leak[0], *leak[3:]) for leak in row.leaks]) for row in actual
    ) == in_order(expected)
    clean_df = search.drop_leaks(documents_df, items)
    assert (
        clean_df.dtypes == documents_df.dtypes
        and clean_df.count() == len(build_edge_case_rows()) + 2
    )


def test_excerpt_at_any_offset_is_flagged_iff_it_shares_a_13_gram(spark):
    def extract_13_grams(words):
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    sizes = [(30, 10), (39, 12), (60, 20), (150, 70), (200, 0)]
    items = [
        (n, generate_text(40 + n, question_len), generate_text(50 + n, answer_len))
        for n, (question_len, answer_len) in enumerate(sizes)
    ]
    items.append(
        (
            5,
            f"{generate_text(45, 40)} {'tick tock ' * 7}{generate_text(46, 40)}",
            generate_text(55, 5),
        )
    )
    item_words = [f"{question} {answer}".split() for _, question, answer in items]
    excerpts = [
        words[start : start + size]
        for words in item_words
        for size in (12, 13)
        for start in range(len(words) - 11)
    ]
    texts = [
        ["before"] * (n % 131) + excerpt + ["after"] * (n % 3)
        for n, excerpt in enumerate(excerpts)
    ]
    item_ngrams = list(map(extract_13_grams, item_words))
    expected = [
        [n for n, ngrams in enumerate(item_ngrams) if ngrams & extract_13_grams(words)]
        for words in texts
    ]

    documents_df = create_df_with_extra_columns(
        spark, list(enumerate(map(" ".join, texts)))
    )
    actual = (
        Decontaminator()
        .find_leaks(documents_df, create_df(spark, items, ITEMS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [[leak.item_id for leak in row.leaks] for row in actual] == expected
    assert Decontaminator().drop_leaks(
        documents_df, create_df(spark, items, ITEMS_SCHEMA)
    ).count() == expected.count([])


def test_finds_no_leaks_when_items_or_documents_are_empty(spark):
    decontaminator = Decontaminator()
    items_df = create_df(spark, [(1, "a b c", "d")], ITEMS_SCHEMA)
    assert (
        decontaminator.find_leaks(
            create_df_with_extra_columns(spark, build_edge_case_rows()),
            items_df.limit(0),
        )
        .filter("contaminated")
        .isEmpty()
    )
    assert decontaminator.find_leaks(
        create_df_with_extra_columns(spark, []), items_df
    ).isEmpty()


def test_benchmark_leaks_match_substring_search(spark, medium_dir):
    items = [text for _, text in read_table_rows(medium_dir, "benchmark")]
    expected = [
        (doc_id, sum(item in text for item in items))
        for doc_id, text in read_table_rows(medium_dir)
    ]
    assert collect_sorted_rows(
        queries.benchmark_leaks(spark, medium_dir).select("doc_id", "n_items")
    ) == sorted(expected)
    assert any(count for _, count in expected)
