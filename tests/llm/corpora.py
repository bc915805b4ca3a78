"""Small synthetic corpora for tests."""

import os
from collections import Counter
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, when

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "  Leading and trailing  ",
    "tab\tand\r\nline ends;\r\n\n\n  indented \n",
    "no break   em  space　   next\x85 line \x1c sep\x00 nul",
    "ÉCOLE İstanbul ΟΔΥΣΣΕΥΣ straße é ́alone ﬁ",
    "日本語の テキスト 中文 한국어 привет мир 😀 👩‍👩‍👧 ok",
    "it's DON'T we'll 'quoted' 12345 3.14 a1b2",
    "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x0A> word</w> ▁ ▁▁ under▁ score",
    "same words twice",
    "same words twice",
]

# Column names used internally by the operators, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key shard bucket block bitmap place stays copies serial fingerprint component text_sha256 words shingles "
    "start seed number label position length open count a.b"
).split() + ["with space"]


def generate_text(word_count: int, seed: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(word_count))


def make_word(word_id: int) -> str:
    syllables = ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu")
    return "".join(syllables[int(digit)] for digit in str(word_id))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a map column, plus a nullable string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    value = when(col(df.columns[0]) % 2 == 0, "theirs")
    return df.select(
        "*",
        create_map(lit(1), value).alias("tags"),
        *map(value.alias, CONFLICTING_COLUMN_NAMES)
    )


def to_row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(
        repr(tuple(row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
