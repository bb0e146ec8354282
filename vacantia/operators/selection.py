"""Dashboard filters that select the postings included in reports."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.operators.clean import normalize_missing
from vacantia.operators.relational import add_row_numbers, filter_not_null


@dataclass(frozen=True)
class Selection:
    """Dashboard filter state. ``None`` disables a filter; an empty collection selects nothing."""

    provinces: Collection[str] | None = None
    classes: Collection[str] | None = None
    salary_low: float | None = None
    salary_high: float | None = None


SELECT_ALL = Selection()


def select_postings(
    postings: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Apply the dashboard filters and convert missing-value placeholders to null.

    Postings without a province, classification or salary midpoint are always excluded.
    """
    # Filter before normalizing so that the predicates are pushed down to the scan.
    filtered = (
        filter_provinces(postings, selection.provinces)
        .transform(filter_classifications, selection.classes)
        .transform(filter_salary_range, selection.salary_low, selection.salary_high)
    )
    return filter_not_null(normalize_missing(filtered), "prov", "classification")


def filter_provinces(
    postings: DataFrame, provinces: Collection[str] | None = None
) -> DataFrame:
    """Keep postings in the given provinces, or in any non-null province by default."""
    return postings.filter(is_among("prov", provinces))


def filter_classifications(
    postings: DataFrame, classes: Collection[str] | None = None
) -> DataFrame:
    """Keep postings in the given classifications, or in any non-null classification by default."""
    return postings.filter(is_among("classification", classes))


def filter_salary_range(
    postings: DataFrame, low: float | None = None, high: float | None = None
) -> DataFrame:
    """Keep postings whose salary midpoint (0 if undisclosed) is within the inclusive bounds."""
    return postings.filter(salary_between(low, high))


def is_among(column: str, values: Collection[str] | None) -> Column:
    """Check that a column is in ``values``, or is non-null if ``values`` is ``None``."""
    return F.isnotnull(column) if values is None else F.col(column).isin(list(values))


def salary_between(low: float | None, high: float | None) -> Column:
    """Check that the salary midpoint is non-null and within any given bounds."""
    in_range = F.isnotnull("avg_salary")
    if low is not None:
        in_range &= F.col("avg_salary") >= low
    if high is not None:
        in_range &= F.col("avg_salary") <= high
    return in_range


def has_rows(postings: DataFrame) -> DataFrame:
    """Return a single row indicating whether any postings are selected."""
    return postings.limit(1).agg((F.count("*") > 0).alias("has_rows"))


def salary_bounds(postings: DataFrame, *group_keys: str) -> DataFrame:
    """Return the minimum and maximum salary midpoint, used as the salary slider's bounds."""
    return postings.groupBy(*group_keys).agg(
        F.min("avg_salary").alias("low"), F.max("avg_salary").alias("high")
    )


def filter_options(postings: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct filter options for each column, numbered in ascending order."""
    values = normalize_missing(postings.select(*columns))
    options = filter_not_null(
        values.unpivot([], list(columns), "dimension", "choice"), "choice"
    )
    return add_row_numbers(options.distinct(), ["choice"], within=["dimension"])
