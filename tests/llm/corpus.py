"""Small test corpora for the text operators. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "item",
    "label",
    "count",
    "line",
    "ids",
    "words",
    "signals",
    "removed",
    "tie",
    "kept",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "It's  I'LL don't,we've.. 3.14, 1,000 x.'s\n\n  indented \n tail  ",
    "no\u00a0break\u00a0  wide\u2003 \u3000 next\u0085 \x1c \x1f sep\u2028 \nline \x00 nul",
    "ÀB Straße İ ﬁ 漢字 かな, Привет. e\u0301 🎉🎉 ▁mark 𐍈𐍈 𐍈",
    "before  <|endoftext|> after<|endoftext|>. <s> </s> <0x41> back\\slash",
    "a" * 30_001,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(seed: int, word_count: int) -> str:
    """Generate sentences that mix random words with common stop words."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        stop_word = rng.choice(["the", "of", "and", "to", "in", "a", "is"])
        random_word = "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(4, 9)))
        return (stop_word if rng.random() < 0.3 else random_word) + "." * (
            position % 9 == 8
        )

    return " ".join(map(generate_word, range(word_count)))


def build_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a very long text, a duplicate row, a shared ID, and null and extreme IDs."""
    duplicate = (50, generate_text(1, 40))
    others = [
        (51, generate_text(2, 30)),
        (51, generate_text(3, 30)),
        (None, generate_text(4, 20)),
        (None, None),
        (-(2**63), generate_text(5, 20_000)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate,
        duplicate,
        *others,
        (2**63 - 1, duplicate[1]),
    ]


def read_table_rows(
    data_dir: str, table: str = "documents", column_count: int = 2
) -> list[tuple]:
    return [
        tuple(row.values())[:column_count]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def create_df_with_extra_columns(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns chosen to expose column name collisions."""
    return (
        create_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def in_order(rows) -> list[tuple]:
    """Sort rows with nulls first, matching ``collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
