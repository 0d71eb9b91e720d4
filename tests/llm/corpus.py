"""Synthetic texts for the corpus tests, and edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉCOLE École école",
    "\x00 a\xa0b \x1c 😀",
    "x" * 300_000,
    "!?" * 9,
]

# Column names that the operators use internally, plus some that need quoting.
COLLIDING_COLUMNS = """
    _piece __piece _draw _fields _overlap _identity _copy _counts _cutoffs _origin _block _size _match _scan id key node
    root digest size count tokens quota weight visits good quality stratum payload pair a.b `odd
""".split()


def prose(seed: int, num_words: int) -> str:
    """Generate a text of random words with almost no repeated word trigrams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts, with sequential ids starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts)).repartition(3)


def with_colliding_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("theirs").alias(name) for name in (*COLLIDING_COLUMNS, *extra_cols)),
    )


def assert_colliding_columns_preserved(rows: Iterable, *extra_cols: str) -> None:
    assert {
        row[name] for row in rows for name in (*COLLIDING_COLUMNS, *extra_cols)
    } == {"theirs"}
