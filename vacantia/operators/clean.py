"""Row-by-row rules that turn a sighting's free text into typed columns.

Each operator adds or replaces the columns it names and keeps the others, so they chain with
``DataFrame.transform``. All of them are native expressions and none shuffles.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.board import (
    MISSING_MARKERS,
    UNKNOWN_PROVINCE,
    BOARD_VOCABULARY,
    BoardVocabulary,
)
from vacantia.functions import dates, money, text
from vacantia.schemas import CURATED


def normalize_missing(
    rows: DataFrame,
    columns: Iterable[str] | None = None,
    markers: Iterable[str] = MISSING_MARKERS,
) -> DataFrame:
    """Turn missing markers such as '' or 'N/A' into null, by default in every text column."""
    if columns is None:
        columns = [name for name, kind in rows.dtypes if kind == "string"]
    missing = F.lit(list(markers))
    texts = {name: F.col(name) for name in columns}
    return rows.withColumns(
        {
            name: F.when(~F.array_contains(missing, value), value)
            for name, value in texts.items()
        }
    )


def parse_age_value(sightings: DataFrame) -> DataFrame:
    """Add ``time_value``, the number in the age text."""
    return sightings.withColumn("time_value", dates.extract_age_value("dates"))


def parse_age_unit(sightings: DataFrame) -> DataFrame:
    """Add ``time_unit``, the word after the number in the age text."""
    return sightings.withColumn("time_unit", dates.extract_age_unit("dates"))


def resolve_posting_date(
    sightings: DataFrame, wording: BoardVocabulary = BOARD_VOCABULARY
) -> DataFrame:
    """Parse the age text and add ``posting_date``, the UTC date that long before the scrape."""
    posting_date = dates.date_before(
        "scraped_at",
        F.col("time_value"),
        F.col("time_unit"),
        wording.age_units,
        wording.default_age_days,
    )
    return parse_age_unit(parse_age_value(sightings)).withColumn(
        "posting_date", posting_date
    )


def split_location(sightings: DataFrame) -> DataFrame:
    """Add ``city`` and ``prov``, the first two comma-separated pieces of the location."""
    return sightings.withColumns(
        {
            "city": text.split_part("location", ",", 1),
            "prov": text.split_part("location", ",", 2),
        }
    )


def normalize_locations(sightings: DataFrame) -> DataFrame:
    """Trim ``city`` and ``prov`` of plain spaces and put them in upper case."""
    return sightings.withColumns(
        {name: F.upper(F.trim(name)) for name in ("city", "prov")}
    )


def alias_province(
    sightings: DataFrame, wording: BoardVocabulary = BOARD_VOCABULARY
) -> DataFrame:
    """Give ``prov`` the geography table's name where the board has its own name for it.

    The city is tested too, since a location that names only the province has it in first place.
    """
    places = F.col("city"), F.col("prov")
    renamed = [
        F.when(F.lit(alias).isin(*places), name)
        for alias, name in wording.province_aliases.items()
    ]
    return sightings.withColumn("prov", F.coalesce(*renamed, "prov"))


def resolve_places(
    sightings: DataFrame, wording: BoardVocabulary = BOARD_VOCABULARY
) -> DataFrame:
    """Add ``city`` and ``prov``, spelled as the geography table spells them."""
    return alias_province(normalize_locations(split_location(sightings)), wording)


def default_province(postings: DataFrame) -> DataFrame:
    """Label an empty or null ``prov`` as unknown."""
    named = F.nullif("prov", F.lit(""))
    return postings.withColumn("prov", F.coalesce(named, F.lit(UNKNOWN_PROVINCE)))


def default_coordinates(postings: DataFrame) -> DataFrame:
    """Make ``lat`` and ``long`` 32-bit floats, with 0 for a missing value."""
    zero = F.lit(0).cast("float")
    return postings.withColumns(
        {
            name: F.coalesce(F.col(name).try_cast("float"), zero)
            for name in ("lat", "long")
        }
    )


def extract_classification(sightings: DataFrame) -> DataFrame:
    """Reduce ``classification`` from 'subclass (class)' to the class; '' if it names none."""
    return sightings.withColumn(
        "classification", text.extract_in_parentheses("classification")
    )


def parse_salary_range(
    sightings: DataFrame, wording: BoardVocabulary = BOARD_VOCABULARY
) -> DataFrame:
    """Add ``min_salary`` and ``max_salary``. An end that is missing or unreadable is 0."""
    low, high = (
        text.split_part("salary", wording.salary_separator, end) for end in (1, 2)
    )
    return sightings.withColumns(
        {"min_salary": money.parse_amount(low), "max_salary": money.parse_amount(high)}
    )


def salary_midpoint(sightings: DataFrame) -> DataFrame:
    """Add ``avg_salary``, halfway between the two ends even if one of them is 0."""
    return sightings.withColumn(
        "avg_salary", money.midpoint(F.col("min_salary"), F.col("max_salary"))
    )


def coerce_number(postings: DataFrame, column: str = "avg_salary") -> DataFrame:
    """Make a column of amounts a double, accepting thousands commas. Other text is an error."""
    return postings.withColumn(
        column, money.strip_thousands_separators(F.col(column)).cast("double")
    )


def clean_text(sightings: DataFrame) -> DataFrame:
    """Reduce ``qualifications`` to words of a-z, one space apart: 'C++; Go' becomes 'c go'."""
    return sightings.withColumn(
        "qualifications", text.normalize_words("qualifications")
    )


def normalize_whitespace(sightings: DataFrame) -> DataFrame:
    """Make every run of white space in ``qualifications`` one space, keeping all else.

    This is the mild alternative to ``clean_text``, whose output needs no more collapsing.
    """
    collapsed = F.trim(F.regexp_replace("qualifications", r"\s+", " "))
    return sightings.withColumn("qualifications", collapsed)


def passes_screening(wording: BoardVocabulary = BOARD_VOCABULARY) -> Column:
    """Whether ``qualifications`` is present and doesn't read like questions to the applicant."""
    questioning = text.contains_any_term("qualifications", wording.screening_terms)
    return F.isnotnull("qualifications") & ~questioning


def drop_screening_text(
    sightings: DataFrame, wording: BoardVocabulary = BOARD_VOCABULARY
) -> DataFrame:
    """Keep the sightings that pass the screen. Their text may be raw or cleaned."""
    return sightings.filter(passes_screening(wording))


def parse_fields(
    sightings: DataFrame, wording: BoardVocabulary = BOARD_VOCABULARY
) -> DataFrame:
    """Apply the rules for places, classes and salaries."""
    return (
        resolve_places(sightings, wording)
        .transform(extract_classification)
        .transform(parse_salary_range, wording)
        .transform(salary_midpoint)
    )


def project_curated(postings: DataFrame) -> DataFrame:
    """Keep the curated table's columns, in its order."""
    return postings.select(*CURATED.names)
