"""Synthetic documents and pure-Python reference versions of the vectorized text operations."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
WORDS = [
    "".join(syllables)
    for syllables in product("ba de fi go ku lé mo nu ßa zi".split(), repeat=3)
]

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = """bucket class_id count digest file first high index is_emptied keep length licenses
    log_weight n_tokens payload piece place position rank row score size version a.b c`d""".split()


def generate_text(
    seed: int, num_words: int, vocabulary: list[str] = WORDS, sentence_length: int = 8
) -> str:
    """Generate random sentences, deterministically for a given seed."""
    words = random.Random(seed).choices(vocabulary, k=num_words)
    sentences = (
        words[i : i + sentence_length] for i in range(0, num_words, sentence_length)
    )
    return " ".join(" ".join(sentence) + "." for sentence in sentences)


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` random words with placeholders unique to the seed and position."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def tokens_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+|(?:[^\w\s]|_)+", text or "")


def count_shingles(text: str | None, width: int = 5) -> Counter:
    words = words_of(text)
    return Counter(zip(*(words[offset:] for offset in range(width))))
