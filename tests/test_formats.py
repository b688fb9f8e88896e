"""Compare the strict CSV and JSON parsers with the standard library on synthetic, deliberately corrupted inputs."""

import csv
import itertools
import json
import random

from pyspark.sql.functions import col

from matinee.functions.formats import csv_fields, payload_pairs
from tests.support import create_df


def find_mismatches(spark, parser, reference_parser, texts):
    parsed_df = create_df(spark, [(text,) for text in texts], "text string").select(
        "text", parser(col("text"))
    )
    return [
        (text, actual)
        for text, actual in parsed_df.collect()
        if actual != reference_parser(text)
    ]


def fields_of(line):
    """Parse a CSV line into fields, or return None if no valid quoting of those fields reproduces the line."""

    def get_quoting_variants(field):
        quoted = '"' + field.replace('"', '""') + '"'
        return [quoted] if set(field) & set(',"') else [quoted, field]

    fields = next(csv.reader([line])) or [""]
    return (
        fields
        if line in map(",".join, itertools.product(*map(get_quoting_variants, fields)))
        else None
    )


def pairs_of(payload):
    def is_int64(value):
        return type(value) is int and -(2**63) <= value < 2**63

    try:
        elements = json.loads(payload, parse_constant=int)
        pairs = [(element["userId"], element["movieId"]) for element in elements]
    except (ValueError, TypeError, KeyError):
        return None
    return (
        pairs
        if isinstance(elements, list) and all(map(is_int64, itertools.chain(*pairs)))
        else None
    )


def test_csv_fields_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('\\ ,"', repeat=length)
    ]
    assert find_mismatches(spark, csv_fields, fields_of, lines) == []


def test_payload_pairs_matches_reference_on_fuzzed_json(spark):
    rng = random.Random(0)
    original = '[{"userId":1,"movieId":-20,"x":[true,{"y":"z"}]}, {"movieId":922337203685477580,"userId":0}]'
    insertions = [
        *"[]{},:\"'\\ \t\n\0-+.e09é",
        "",
        "",
        "null",
        "NaN",
        "/**/",
        "\ufeff",
        "\xa0",
        '"x":1,',
    ]
    payloads = set()
    for _ in range(20_000):
        payload = original.replace(
            "-20", str(rng.choice([-1, 1]) * 2 ** rng.randrange(65))
        )
        for _ in range(rng.choice([1, 1, 2, 3])):
            offset = rng.randrange(len(payload) + 1)
            payload = (
                payload[:offset]
                + rng.choice(insertions)
                + payload[offset + rng.choice([0, 0, 1, 12]) :]
            )
        payloads.add(payload)
    assert sum(pairs_of(payload) is not None for payload in payloads) > 500
    assert find_mismatches(spark, payload_pairs, pairs_of, payloads) == []
