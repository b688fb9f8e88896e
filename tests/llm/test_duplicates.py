"""Tests for near-duplicate document and line detection, checked against brute-force implementations."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import queries
from matinee.llm.components import connected_components
from matinee.llm.kernels.diagonals import LineSet
from matinee.llm.kernels.edits import within_edits
from matinee.llm.lines import LineDeduplicator
from matinee.llm.minhash import MinHash
from matinee.llm.tiles import on_tiles
from tests.llm.corpus import (
    create_df_with_extra_columns,
    in_order,
    split_lowercase_words,
    build_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import LARGE_DATA_OPTIONS, create_df, options, collect_sorted_rows


def brute_force_components(rows, size, percent):
    def get_shingles(text):
        words = split_lowercase_words(text)
        return {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, bool(words)))
        }

    shingle_sets = [(key, get_shingles(text)) for key, text in rows]
    component = {key: key for key, _ in rows}
    for (left, a), (right, b) in combinations(
        [(key, s) for key, s in shingle_sets if s and key is not None], 2
    ):
        if 100 * (overlap := len(a & b)) >= percent * (len(a) + len(b) - overlap):
            low, high = sorted((component[left], component[right]))
            component = {
                key: low if label == high else label for key, label in component.items()
            }
    return in_order(
        (key, len(shingles), component[key], key == component[key])
        for key, shingles in shingle_sets
    )


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, left in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(second):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def apply_random_edits(rng, sequence, edit_count, alphabet):
    sequence = list(sequence)
    for _ in range(edit_count):
        position = rng.randrange(len(sequence) + 1)
        sequence[position : position + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return sequence


def test_connected_components_handles_chains_cycles_and_hubs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 500)),
        (-1, -2),
        (-2, -1),
        (7, 7),
        (None, 3),
    ]
    with options(spark, LARGE_DATA_OPTIONS):
        actual = collect_sorted_rows(
            connected_components(create_df(spark, edges, "a bigint, b bigint"))
        )
    assert actual == [
        (-1, -2),
        *((n, 0) for n in range(1, 100)),
        *((n, 200) for n in [*range(201, 500), 999]),
    ]


def test_near_duplicate_groups_match_brute_force(spark, small_dir):
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, small_dir)
    ) == brute_force_components(read_table_rows(small_dir), 3, 85)


@pytest.mark.parametrize(
    "blocks",
    [{}, {"block_signatures": 8, "block_shingles": 3_000}],
    ids=["whole", "divided"],
)
def test_clusters_near_similarity_threshold_match_brute_force(spark, blocks):
    rng = random.Random(1)
    base = generate_text(10, 90).split()
    passage = generate_text(11, 60)
    words = generate_text(12, 300).split()
    variants = [
        " ".join(apply_random_edits(rng, base, rng.randint(1, 5), "xyz"))
        for _ in range(80)
    ]
    prefixed = [
        f"{passage} {generate_text(100 + n // 2, 6 + n // 2)} end{n}" for n in range(60)
    ]
    windows = [" ".join(words[start : start + 100]) for start in range(0, 200, 9)]
    # A Jaccard similarity of 8/10 is exactly at the threshold, and 7/9 is just below it.
    boundary = [
        " ".join(f"{name}{n}" for n in range(size))
        for name, size in (("p", 14), ("p", 12), ("q", 13), ("q", 11))
    ]
    texts = [
        *variants,
        *prefixed,
        *windows,
        *boundary,
        *["Two WORDS", "two\nwords"] * 20,
        "É",
        "é",
    ]
    rows = [
        *build_edge_case_rows(),
        *zip(rng.sample(range(100, 900), len(texts)), texts),
        (51, variants[0]),
    ]
    assert collect_sorted_rows(
        MinHash(**blocks).components(create_df_with_extra_columns(spark, rows))
    ) == brute_force_components(rows, 5, 80)


def test_drop_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(0, 100)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (5, None),
        (6, ""),
        (None, text),
        (None, text),
        (7, generate_text(1, 9)),
    ]
    documents = create_df_with_extra_columns(spark, rows)
    deduped = MinHash().drop_duplicates(documents)
    assert deduped.dtypes == documents.dtypes and [
        row[0] for row in collect_sorted_rows(deduped)
    ] == [None, None, 3, 5, 6, 7]


def test_empty_input_produces_empty_output(spark):
    assert MinHash().drop_duplicates(create_df_with_extra_columns(spark, [])).isEmpty()
    assert LineDeduplicator().report(create_df_with_extra_columns(spark, [])).isEmpty()


@settings(max_examples=3_000, deadline=None, database=None, derandomize=True)
@given(
    st.text("ab🎉", max_size=25), st.integers(0, 9), st.integers(0, 5), st.integers()
)
def test_banded_edit_distance_matches_full_matrix(text, edits, limit, seed):
    other = "".join(apply_random_edits(random.Random(seed), text, edits, "ab🎉"))
    assert within_edits(text, other, limit) == (edit_distance(text, other) <= limit)


def test_batched_edit_distance_matches_full_matrix():
    rng = random.Random(4)
    bases = [
        "",
        "a" * 130,
        *("".join(rng.choices("ab🎉", k=size)) for size in (2, 9, 40, 140)),
    ]
    lines = [
        "".join(apply_random_edits(rng, base, edits, "ab🎉"))
        for base in bases
        for edits in range(6)
    ]
    first, second = np.indices((len(lines), len(lines))).reshape(2, -1)
    distances = np.array(
        [edit_distance(lines[i], lines[j]) for i, j in zip(first, second)]
    )
    line_set = LineSet(lines, np.array([len(line) for line in lines]))
    for limits in (
        distances,
        np.maximum(distances - 1, 0),
        np.full_like(first, 4),
        np.full_like(first, 500),
    ):
        assert (
            line_set.within_edits(first, second, limits) == (distances <= limits)
        ).all()


@pytest.mark.parametrize(
    "dedup",
    [
        LineDeduplicator(),
        LineDeduplicator(max_edits=2, near_chars=20, block_chars=4_000),
    ],
    ids=str,
)
def test_removes_line_iff_near_duplicate_of_earlier_line(spark, dedup):
    rng = random.Random(2)
    bases = [generate_text(size, 60)[:size] for size in (10, 21, 33, 37, 65, 73, 129)]
    texts = [
        [
            "".join(
                apply_random_edits(rng, rng.choice(bases), rng.randint(0, 6), "aé🎉 ")
            )
            for _ in range(5)
        ]
        for _ in range(50)
    ]

    def is_duplicate(line, earlier):
        min_length = min(len(line), len(earlier))
        limit = max(dedup.max_edits, min_length * dedup.edit_percent // 100)
        is_comparable = (
            min_length >= dedup.near_chars and abs(len(line) - len(earlier)) <= limit
        )
        return line == earlier or (
            is_comparable and edit_distance(line, earlier) <= limit
        )

    actual = (
        dedup.report(
            create_df_with_extra_columns(spark, list(enumerate(map("\n".join, texts))))
        )
        .orderBy("doc_id")
        .collect()
    )
    seen = []
    for row, lines in zip(actual, texts, strict=True):
        expected_lines = []
        for line in lines:
            is_rare = (
                sum(doc_lines.count(line) for doc_lines in texts) <= dedup.chance_copies
            )
            if (len(line.strip()) < dedup.min_chars and is_rare) or not any(
                is_duplicate(line, prev) for prev in seen
            ):
                expected_lines.append(line)
            seen.append(line)
        assert (row.text, row.n_lines, len(row.removed)) == (
            "\n".join(expected_lines),
            5,
            5 - len(expected_lines),
        )
        for line_no, is_exact, *source_position in row.removed:
            source = texts[source_position[0]][source_position[1]]
            assert source_position < [row.doc_id, line_no] and is_duplicate(
                lines[line_no], source
            )
            assert is_exact == (source == lines[line_no])
    assert sum(not line.is_exact for row in actual for line in row.removed) > 20


@pytest.mark.parametrize(
    "dedup",
    [LineDeduplicator(), LineDeduplicator(block_chars=3_000)],
    ids=["whole", "divided"],
)
def test_edit_limit_scales_with_line_length(spark, dedup):
    # Synthetic data: copies with evenly spaced edits, which leaves the fewest segments intact.
    rng, lines = random.Random(3), []
    for seed, size in enumerate(
        [131, 134, 137, 143, 167, 198, 255, 258, 553, 2_040] * 6
    ):
        lines.append(base := generate_text(seed, 500)[:size])
        for edits in (size * 3 // 100, size * 3 // 100 + 1):
            chars = list(base)
            for position in ((2 * i + 1) * size // (2 * edits) for i in range(edits)):
                chars[position] = ["", "🎉", f"é{chars[position]}"][seed % 3]
            lines.append("".join(chars))
    lines += ["ab" * 150, "ab" * 154, "ab" * 160]
    rng.shuffle(lines)

    def is_duplicate(line, earlier):
        return within_edits(
            line, earlier, max(3, min(len(line), len(earlier)) * 3 // 100)
        )

    expected = [
        (key,)
        for key, line in enumerate(lines)
        if any(is_duplicate(line, earlier) for earlier in lines[:key])
    ]
    report = dedup.report(create_df_with_extra_columns(spark, list(enumerate(lines))))
    assert (
        collect_sorted_rows(report.filter("text = ''").select("doc_id")) == expected
        and len(expected) > 50
    )


def test_lines_with_shared_prefix_avoid_all_pairs_comparison(spark):
    lines = [
        f"{generate_text(0, 30)[:70]}{generate_text(n, 30)[:73]}"
        for n in range(1, 1_001)
    ]
    # The near-duplicates are long enough to cross into the next segment width.
    near_duplicates = [f"{line[:80]}++{line[80:]}!" for line in lines[:5]]
    documents = create_df_with_extra_columns(
        spark, list(enumerate(lines + near_duplicates))
    )
    with patch("matinee.llm.lines.on_tiles", wraps=on_tiles) as on_tiles_spy:
        report = LineDeduplicator(block_chars=20_000).report(documents)
    assert collect_sorted_rows(report.filter("text = ''").select("doc_id")) == [
        (key,) for key in range(1_000, 1_005)
    ]
    assert on_tiles_spy.call_count == 2 and on_tiles_spy.call_args.args[0].count() < 200


def test_near_duplicate_line_cluster_is_verified_once(spark):
    # Synthetic data: randomly edited copies of one line, which share many of their blocking keys but not all.
    rng = random.Random(5)
    base = generate_text(0, 200)[:600]
    lines = [
        "".join(apply_random_edits(rng, base, rng.randint(4, 24), "xyz"))
        for _ in range(80)
    ]
    with patch("matinee.llm.lines.on_tiles", wraps=on_tiles) as on_tiles_spy:
        report = LineDeduplicator().report(
            create_df_with_extra_columns(spark, list(enumerate(lines)))
        )

    def find_source_ids(key):
        limits = (
            min(len(lines[key]), len(earlier)) * 3 // 100 for earlier in lines[:key]
        )
        return (
            source
            for source, limit in enumerate(limits)
            if within_edits(lines[key], lines[source], limit)
        )

    actual = [
        row.removed[0].source_doc_id if row.removed else None
        for row in report.orderBy("doc_id").collect()
    ]
    assert (
        actual == [next(find_source_ids(key), None) for key in range(80)]
        and 1 < actual.count(None) < 60
    )
    assert on_tiles_spy.call_args.args[0].count() < 1.5 * len(lines)


def test_removes_short_lines_only_when_frequent(spark):
    rows = (
        [(key, "Share\n\n \t\nYes.") for key in range(3)]
        + [(3, "Share")]
        + [(4, "No.\nNo.")] * 5
    )
    report = (
        LineDeduplicator()
        .report(create_df_with_extra_columns(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in report] == [
        rows[0][1],
        *["\n \t\nYes."] * 2,
        "",
        *["No.\nNo."] * 5,
    ]
    assert [row.removed for row in report] == [[], *[[(0, True, 0, 0)]] * 3, *[[]] * 5]


def test_line_deduplication_handles_edge_case_rows(spark):
    footer = "A footer that every page repeats, word for word."
    pages = [(key, f"page {key}\n\n{footer}\n") for key in range(100, 500)]
    rows = [*build_edge_case_rows(), *pages, (600, "a" * 15_000 + "b" + "a" * 15_000)]
    documents = create_df_with_extra_columns(spark, rows)
    with options(spark, LARGE_DATA_OPTIONS):
        cleaned = LineDeduplicator().drop_repeats(documents)
        expected = [
            *build_edge_case_rows()[:-1],
            pages[0],
            *((key, f"page {key}\n\n") for key, _ in pages[1:]),
        ]
        assert cleaned.dtypes == documents.dtypes and collect_sorted_rows(
            cleaned.select("doc_id", "text")
        ) == in_order(expected)
