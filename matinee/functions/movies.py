"""Expressions for parsing a movie's raw ``title`` and ``genres`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    split,
)

from matinee.functions.text import PADDING, is_filled, trimmed

YEAR_SUFFIX = rf"\(([0-9]{{4}})\){PADDING}*+\z"


def release_year(title: Column) -> Column:
    """Extract the parenthesized year at the end of the title, or return null if there is none."""
    return regexp_extract(title, YEAR_SUFFIX, 1).try_cast("int")


def bare_title(title: Column) -> Column:
    """Strip the year suffix and surrounding padding from the title."""
    return trimmed(regexp_replace(title, YEAR_SUFFIX, ""))


def genre_list(genres: Column) -> Column:
    """Split pipe-delimited genres and drop blank entries, without trimming or deduplicating. Never returns null."""
    return F.filter(split(coalesce(genres, lit("")), r"\|"), is_filled)


def explode_genres(genres: Column) -> Column:
    """Explode a genre array into a ``genre`` column with one row per distinct genre."""
    return explode(array_distinct(genres)).alias("genre")
