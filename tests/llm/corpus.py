"""Synthetic texts and documents for testing the corpus operators."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators also use internally.
CONFLICTING_NAMES = (
    "doc",
    "version",
    "key",
    "Facts",
    "node",
    "words",
    "start",
    "spans",
    "nearest",
    "due",
)

_LETTERS = "abcdefghilmnoprstué"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_random_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_LETTERS, k=rng.randint(3, 12))) for _ in range(count)]


def generate_text(word_count: int, seed: object) -> str:
    return " ".join(generate_random_words(word_count, seed))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with random words."""
    words = text.split()
    for position in positions:
        [words[position]] = generate_random_words(1, (position, positions))
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)
    return df.withColumns(
        {name: F.lit("untouched") for name in CONFLICTING_NAMES}
    ).checkpoint()


def documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def assert_extra_columns_unchanged(rows) -> None:
    assert all(row[name] == "untouched" for row in rows for name in CONFLICTING_NAMES)
