"""Key-value serving store records, represented as a table of ``store_key``, ``field_name`` and ``field_value``.

A feature record has one entry per feature. A vector record is a single entry with an empty field name.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    lit,
    substr,
    when,
)

from matinee.functions.barriers import evaluated_once
from matinee.functions.text import (
    to_camel_case,
    format_fixed_point,
    parse_digits,
    parse_number,
    join_with_spaces,
)
from matinee.functions.vectors import norm, parse_vector

ENTRY_KEY = ["store_key", "field_name"]
ENTRY_COLUMNS = [*ENTRY_KEY, "field_value"]


@dataclass(frozen=True)
class Namespace:
    """A namespace of keys that exactly match ``<prefix>:<id>``, with the id in canonical decimal form."""

    prefix: str
    id_column: str

    def key(self) -> Column:
        """Build the store key from the id column."""
        return concat(lit(f"{self.prefix}:"), col(self.id_column).cast("string"))

    def has_prefix(self) -> Column:
        """Check whether ``store_key`` starts with this namespace's prefix."""
        return col("store_key").startswith(f"{self.prefix}:")

    def entries(self, store: DataFrame) -> DataFrame:
        """Return this namespace's entries with their ids, excluding malformed keys like ``mf:07`` and ``mf:7:bak``."""
        return store.filter(self.has_prefix() & self.holds()).withColumn(
            self.id_column, self._entity_id()
        )

    def holds(self) -> Column:
        """Check whether ``store_key`` is a valid key in this namespace."""
        return concat(
            lit(f"{self.prefix}:"), self._entity_id().cast("string")
        ).eqNullSafe(col("store_key"))

    def _entity_id(self) -> Column:
        return substr("store_key", lit(len(self.prefix) + 2)).try_cast("bigint")


# Key prefixes expected by the serving layer.
MOVIE_FEATURE_KEYS = Namespace("mf", "movie_id")
USER_FEATURE_KEYS = Namespace("uf", "user_id")
MOVIE_VECTOR_KEYS = Namespace("i2vEmb", "movie_id")
USER_VECTOR_KEYS = Namespace("uEmb", "user_id")


def to_feature_entries(
    df: DataFrame, namespace: Namespace, feature_types: Mapping[str, str]
) -> DataFrame:
    """Unpivot features into store entries, formatting doubles to two decimal places and nulls as empty strings."""
    formatted_columns = [
        _format_feature(col(name), dtype).alias(to_camel_case(name))
        for name, dtype in feature_types.items()
    ]
    wide_df = df.select(namespace.key().alias("store_key"), *formatted_columns)
    return wide_df.unpivot("store_key", None, "field_name", "field_value")


def to_vector_entries(vectors: DataFrame, namespace: Namespace) -> DataFrame:
    """Serialize each vector to one entry of space-separated elements, without loss of precision."""
    return vectors.select(namespace.key(), lit(""), join_with_spaces(col("emb"))).toDF(
        *ENTRY_COLUMNS
    )


def read_features(
    store: DataFrame, namespace: Namespace, feature_types: Mapping[str, str]
) -> DataFrame:
    """Pivot entries to one typed row per record, with ``field_count``. Missing, empty or malformed fields are null."""
    field_name = col("field_name")
    field_value = col("field_value")
    feature_columns = [
        F.max(
            when(
                field_name == to_camel_case(feature), _parse_feature(field_value, dtype)
            )
        ).alias(feature)
        for feature, dtype in feature_types.items()
    ]
    records = namespace.entries(store).groupBy(namespace.id_column)
    return records.agg(count("*").cast("int").alias("field_count"), *feature_columns)


def read_vectors(
    store: DataFrame, namespace: Namespace, element_type: str = "float"
) -> DataFrame:
    """Return the namespace's vector entries with their id and ``emb``, which is null if the value can't be parsed."""
    vector_entries = namespace.entries(store).filter(col("field_name") == "")
    return vector_entries.select(
        "*", evaluated_once({"emb": parse_vector(col("field_value"), element_type)})
    )


def with_vector_measures(entries: DataFrame) -> DataFrame:
    """Add the ``vector_length`` and ``vector_norm`` of each parsed value. Both are null if it is not a valid vector."""
    parsed = entries.select(
        "*", evaluated_once({"emb": parse_vector(col("field_value"))})
    )
    return parsed.withColumns(
        {"vector_length": array_size("emb"), "vector_norm": norm(col("emb"))}
    ).drop("emb")


def without_vectors(store: DataFrame) -> DataFrame:
    """Filter out the store's movie and user vector records."""
    return store.filter(
        ~(
            (MOVIE_VECTOR_KEYS.holds() | USER_VECTOR_KEYS.holds())
            & (col("field_name") == "")
        )
    )


def upsert(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert entries into the store. ``refreshed`` is true for upserted entries and false for the rest."""
    unchanged_df = store.join(updates.select(ENTRY_KEY), ENTRY_KEY, "left_anti")
    return unchanged_df.withColumn("refreshed", lit(False)).unionByName(
        updates.withColumn("refreshed", lit(True))
    )


def _format_feature(value: Column, dtype: str) -> Column:
    return coalesce(
        format_fixed_point(value, 2) if dtype == "double" else value.cast("string"),
        lit(""),
    )


def _parse_feature(text: Column, dtype: str) -> Column:
    if dtype == "string":
        return when(text != "", text)
    return (
        parse_number(text)
        if dtype == "double"
        else parse_digits(text, max_digits=9).cast(dtype)
    )
