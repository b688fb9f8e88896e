"""Strict parsers for CSV lines and scoring payloads.

Spark's built-in CSV and JSON parsers tolerate malformed quoting, skip blank lines and ignore trailing text. Malformed
input files and requests must be reported to the sender, so these expressions return null for them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    to_json,
    transform,
    when,
    xxhash64,
)

from matinee.functions.text import matches_fully

# An RFC 4180 field: either quoted with inner quotes doubled, or containing no quotes or commas.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

PAIRS_SCHEMA = "array<struct<userId: bigint, movieId: bigint>>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving empty ones. Return null if the quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({CSV_FIELD}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        matches_fully(line, f"{CSV_FIELD}(?:,{CSV_FIELD})*+"),
        transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def payload_pairs(payload: Column) -> Column:
    """Parse a JSON array of ``userId`` and ``movieId`` pairs. Return null unless every element has both fields."""
    # Append a sentinel that the parser only reaches if the array has no trailing text. The sentinel contains the
    # payload's own hash so that the payload cannot spoof it.
    payload_hash = xxhash64(payload)
    wrapped_payload = concat(
        lit("["), payload, lit(',[{"userId":'), payload_hash.cast("string"), lit("}]]")
    )

    def validate_pairs(parsed: Column) -> Column:
        pairs = get(parsed, 0)
        sentinel = get(get(parsed, 1), 0)
        has_required_fields = forall(
            pairs, lambda pair: pair["userId"].isNotNull() & pair["movieId"].isNotNull()
        )
        return when((sentinel["userId"] == payload_hash) & has_required_fields, pairs)

    parsed_once = array(
        from_json(wrapped_payload, f"array<{PAIRS_SCHEMA}>", STRICT_JSON)
    )
    return get(transform(parsed_once, validate_pairs), 0)


def to_compact_json(value: Column) -> Column:
    """Serialize a value as compact JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})
