"""Column expressions for free text."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_words(text: Column | str) -> Column:
    """Normalize text to lowercase words (runs of a-z) separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z]+", " "))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)


def distinct_words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words."""
    return F.array_distinct(words(text))


def normalize_alphanumeric(text: Column | str) -> Column:
    """Lowercase the text and keep only a-z and 0-9. Return null if the result is empty."""
    return F.nullif(F.regexp_replace(F.lower(text), "[^a-z0-9]+", ""), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return ~F.coalesce(F.regexp_like(text, F.lit(r"(?U)\S")), F.lit(False))


def contains_any_term(text: Column | str, terms: Iterable[str]) -> Column:
    """Check whether ``normalize_words(text)`` would contain any of the terms as a substring.

    This works on raw text, so rows can be filtered before paying the cost of normalization.
    """
    tokenized_terms = [
        tokens for term in terms if (tokens := re.findall("[a-z]+", term.lower()))
    ]
    if not tokenized_terms:
        return F.when(F.isnotnull(text), False)
    # A prefix lookahead rejects a position several times faster than trying every term there.
    letters_by_position = zip(*(tokens[0][:3] for tokens in tokenized_terms))
    prefix_pattern = "".join(
        f"[{''.join(sorted(set(letters)))}]" for letters in letters_by_position
    )
    alternatives = "|".join("[^a-z]+".join(tokens) for tokens in tokenized_terms)
    return F.lower(text).rlike(f"(?={prefix_pattern})(?:{alternatives})")


def split_part(text: Column | str, separator: str, index: int) -> Column:
    """Split the text and return the part at a 1-based index, or '' if it is out of range."""
    return F.split_part(text, F.lit(separator), F.lit(index))


def extract_in_parentheses(text: Column | str) -> Column:
    """Extract the text between the first '(' and the next ')', or '' if there is no such pair."""
    return F.regexp_extract(text, r"\A[^(]*+\(([^)]*+)\)", 1)


def extract_before_parentheses(text: Column | str) -> Column:
    """Extract the text before the first '(', or all of it if there is none, and trim spaces."""
    return F.trim(F.substring_index(text, "(", 1))


def digits_as_int(digits: Column) -> Column:
    """Cast a digit string to an int. Return null if it is empty or overflows 32 bits."""
    # A failed cast throws a costly exception inside Spark, so null out clearly invalid values first.
    candidate_digits = F.regexp_extract(digits, r"\A0*([0-9]{1,10})\z", 1)
    return F.nullif(candidate_digits, F.lit("")).try_cast("int")
