"""Edge-case tests for column expressions."""

import math
import statistics

import pytest
from pyspark.sql.functions import col, lit

from matinee.functions.aggregates import distinct_by_frequency, stddev_from_totals
from matinee.functions.formats import csv_fields, payload_pairs
from matinee.functions.movies import bare_title, genre_list, release_year
from matinee.functions.text import (
    format_fixed_point,
    parse_digits,
    parse_number,
    star_text,
    trimmed,
)
from matinee.functions.vectors import cosine, parse_vector
from tests.support import create_df


def assert_maps(spark, column_fn, cases, input_type="string"):
    df = create_df(spark, [(value,) for value in cases], f"value {input_type}")
    assert dict(df.select("value", column_fn(col("value"))).collect()) == cases


def test_trimming_removes_control_characters_but_not_a_no_break_space(spark):
    assert_maps(
        spark, trimmed, {"\t\0 a b\n": "a b", "\u00a0a": "\u00a0a", " ": "", None: None}
    )


def test_release_year_requires_four_ascii_digits_in_trailing_parentheses(spark):
    titles_without_year = [
        "Room 12345",
        "A (1976-2001)",
        "A (1987) B",
        "A (１９９９)",
        "A (1999)\u0085",
        None,
    ]
    assert_maps(
        spark,
        release_year,
        {" A (1995)\t": 1995, "(0042)": 42, **dict.fromkeys(titles_without_year)},
    )
    assert_maps(
        spark,
        bare_title,
        {
            " A (1) (1995) ": "A (1)",
            "(2001)": "",
            **{title: title for title in titles_without_year},
        },
    )


def test_genre_list_preserves_values_and_drops_blanks(spark):
    assert_maps(spark, genre_list, {"A| b||\t|A|": ["A", " b", "A"], "": [], None: []})


def test_parse_digits(spark):
    invalid = ["", "-1", "+1", "12.0", "1 2", "１", "1" * 19, "1\x7f", None]
    assert_maps(
        spark,
        parse_digits,
        {"\0\t007\x1f ": 7, "9" * 18: 10**18 - 1, **dict.fromkeys(invalid)},
    )


def test_parse_number(spark):
    invalid = ["", "NaN", "Infinity", ".5", "5.", "3f", "0x1p3", "1e39", "1e", None]
    assert_maps(
        spark,
        parse_number,
        {"\0 -1.5E-4\t": -0.00015, "+3": 3.0, **dict.fromkeys(invalid)},
    )


def test_parse_vector(spark):
    long_text = " ".join(["0.5"] * 20_000)
    invalid = ["", "1  2", "1\t2", "1,2", "1 NaN", "1 1e39", None]
    assert_maps(
        spark,
        parse_vector,
        {" 1 -2E0 ": [1.0, -2.0], long_text: [0.5] * 20_000, **dict.fromkeys(invalid)},
    )


def test_format_fixed_point_rounds_binary_value_half_to_even(spark):
    cases = {
        0.125: "0.12",
        0.375: "0.38",
        2.675: "2.67",
        0.005: "0.01",
        1234.5: "1234.50",
        0.0: "0.00",
    }
    assert_maps(spark, lambda value: format_fixed_point(value, 2), cases, "double")


@pytest.mark.parametrize(
    "ratings, expected", [([0.5, *[4.0] * 15], 0.875), ([3.7] * 3, 0), ([0.1] * 7, 0)]
)
def test_stddev_is_exact_when_representable_in_binary(spark, ratings, expected):
    totals = (
        lit(total)
        for total in (len(ratings), sum(ratings), sum(rating**2 for rating in ratings))
    )
    assert (
        spark.range(1).select(stddev_from_totals(*totals)).first()[0]
        == statistics.stdev(ratings)
        == expected
    )


def test_star_text_rounds_binary_value_half_up_to_two_significant_digits(spark):
    cases = {
        3.25: "3.3",
        3.15: "3.1",
        0.5: "0.50",
        0.625: "0.63",
        0.995: "0.99",
        0.997: "1.0",
        5.0: "5.0",
        0.0: "0.0",
    }
    assert_maps(spark, star_text, cases, "double")


def test_csv_quoting(spark):
    valid = {
        '1,"a, ""b""",': ["1", 'a, "b"', ""],
        r"a\,b": ["a\\", "b"],
        '"",""""': ["", '"'],
        "": [""],
    }
    assert_maps(
        spark,
        csv_fields,
        {**valid, **dict.fromkeys(['1,"a', '1,a"b', '1,"a"b', '1, "a"'])},
    )


def test_rejects_partially_valid_payloads(spark):
    # Synthetic payloads, most of them deliberately malformed.
    pair = '{"movieId":2,"userId":-1}'
    with_trailing_data = [f"[{pair}] x", f"[{pair}]]", f'[{pair}],[{{"userId":1}}]]']
    invalid = [*with_trailing_data, pair, f"[{pair},null]", f"[{pair},]", "", None]
    assert_maps(
        spark,
        payload_pairs,
        {f" [{pair}]\n": [(-1, 2)], "[]": [], **dict.fromkeys(invalid)},
    )


def test_cosine_returns_minus_one_when_undefined(spark):
    unit_vector = [1.0] + [0.0] * 9
    pairs = [
        ([1.0, 0.0], [3.0, 3.0]),
        (unit_vector, [1.0] * 10),
        (unit_vector, [1.0]),
        (unit_vector, None),
        (unit_vector, [0.0] * 10),
        ([], []),
    ]
    result_df = create_df(spark, pairs, "a array<float>, b array<float>").select(
        cosine(col("a"), col("b"))
    )
    assert [value for (value,) in result_df.collect()] == pytest.approx(
        [math.sqrt(0.5), math.sqrt(0.1), -1, -1, -1, -1]
    )


def test_distinct_by_frequency_breaks_ties_by_code_point(spark):
    values = lit(["🎬", "b", "￮", "Z", "b", "a"])
    assert spark.range(1).select(distinct_by_frequency(values)).first()[0] == [
        "b",
        "Z",
        "a",
        "￮",
        "🎬",
    ]
