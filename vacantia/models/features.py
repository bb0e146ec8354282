"""Feature extraction and the holdout split shared by the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacantia.functions.text import distinct_words


def is_held_out() -> Column:
    """Return whether a posting is in the holdout set (day of month divisible by 5)."""
    return (F.dayofmonth("posting_date") % 5).eqNullSafe(0)


def word_features(column: str) -> Column:
    """Encode a text column's distinct words as 'column=word'. Null gives an empty array."""
    words = distinct_words(F.coalesce(column, F.lit("")))
    return F.transform(words, lambda word: F.concat(F.lit(f"{column}="), word))


def categorical_features(*columns: str) -> Column:
    """Encode the given columns as 'column=value', treating null as a separate category."""
    return F.array(*(F.concat_ws("=", F.lit(column), column) for column in columns))
