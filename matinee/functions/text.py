"""String helpers for parsing numbers from untrusted input and formatting them for output."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, call_function, lit, regexp_replace, when

# Padding is any character up to U+0020, so tabs are trimmed but non-breaking spaces are not.
PADDING = r"[\x00-\x20]"

# Possessive quantifiers keep the regex engine from recursing on very long lines.
NUMBER = r"[+-]?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trimmed(text: Column) -> Column:
    """Strip leading and trailing padding. Matching only at the start of each padding run keeps this linear-time."""
    return regexp_replace(
        text, rf"\A{PADDING}++|{PADDING}(?<!{PADDING}{{2}}){PADDING}*+\z", ""
    )


def is_filled(text: Column) -> Column:
    """Check whether the string contains a non-padding character. Return null for null input."""
    return text.rlike(r"[^\x00-\x20]")


def trim_to_null(text: Column) -> Column:
    """Trim the string, returning null if the result is empty."""
    return when(is_filled(text), trimmed(text))


def blank_to_null(text: Column) -> Column:
    """Replace empty or padding-only strings with null, leaving other values unchanged."""
    return when(is_filled(text), text)


def parse_digits(text: Column, max_digits: int = 18) -> Column:
    """Parse up to ``max_digits`` ASCII digits as a bigint, ignoring padding. Return null for any other input."""
    return when(
        matches_fully(text, _allow_padding(f"[0-9]{{1,{max_digits}}}")),
        text.try_cast("bigint"),
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a double, ignoring padding. Return null if malformed or outside the float32 range."""
    return when(
        matches_fully(text, _allow_padding(NUMBER)) & is_finite(text.try_cast("float")),
        text.try_cast("double"),
    )


def is_finite(number: Column) -> Column:
    """Check whether the number is neither infinite nor NaN."""
    return F.abs(number) < float("inf")


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a number without thousands separators, rounding its exact binary value half to even."""
    return call_function("format_number", number, lit("0." + "0" * decimals))


def star_text(stars: Column) -> Column:
    """Format a star rating below 10 to two significant digits, rounding its exact binary value half up."""
    # Only multiples of 1/8 can be exact ties at one or two decimals, so only they need an epsilon to round up.
    adjusted = stars + when((stars * 8) % 1 == 0, 1e-9).otherwise(0.0)
    return when(
        (stars > 0) & (stars <= 0.995), format_fixed_point(adjusted, 2)
    ).otherwise(format_fixed_point(adjusted, 1))


def join_with_spaces(values: Column) -> Column:
    """Join array elements with single spaces. Floats and doubles round-trip without loss of precision."""
    return array_join(values.cast("array<string>"), " ")


def to_camel_case(name: str) -> str:
    """Convert a snake_case column name to the camelCase used in exported files and the key-value store."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def _allow_padding(pattern: str) -> str:
    """Extend a pattern to allow surrounding padding. Spark's casts ignore padding, so matches need no trimming."""
    return f"{PADDING}*+{pattern}{PADDING}*+"
