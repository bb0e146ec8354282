"""Queries that apply the cleaning rules to staged rows, individually and in combination."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators import clean, curation
from vacantia.queries import inputs
from vacantia.queries.shared_sql import PARSED_SQL, null_if_missing_sql


def posting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's posting age (value and unit) and derived posting date."""
    with_dates = clean.resolve_posting_date(inputs.staged(spark, data_dir))
    return with_dates.select("ingest_id", "time_value", "time_unit", "posting_date")


POSTING_DATES_SQL = (
    f"SELECT ingest_id, time_value, time_unit, posting_date FROM {PARSED_SQL}"
)


def posting_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's city, province and coordinates."""
    locations = clean.resolve_places(inputs.staged(spark, data_dir))
    geocoded = curation.locate(locations, inputs.geography(spark, data_dir))
    return geocoded.select("ingest_id", "city", "prov", "lat", "long")


POSTING_PLACES_SQL = f"SELECT ingest_id, city, prov, lat, long FROM {PARSED_SQL}"


def salary_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's minimum, maximum and midpoint salary."""
    salaries = clean.salary_midpoint(
        clean.parse_salary_range(inputs.staged(spark, data_dir))
    )
    return salaries.select("ingest_id", "min_salary", "max_salary", "avg_salary")


SALARY_RANGES_SQL = (
    f"SELECT ingest_id, min_salary, max_salary, avg_salary FROM {PARSED_SQL}"
)


def screen_qualifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned qualifications of observations that pass the screening text filter."""
    filtered = clean.drop_screening_text(inputs.staged(spark, data_dir))
    return clean.clean_text(filtered).select("ingest_id", "qualifications")


SCREEN_QUALIFICATIONS_SQL = (
    f"SELECT ingest_id, qualifications FROM {PARSED_SQL} WHERE pass"
)


def location_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two comma-separated parts of each location, without normalization."""
    return clean.split_location(inputs.staged(spark, data_dir)).select(
        "ingest_id", "city", "prov"
    )


LOCATION_PIECES_SQL = """
SELECT ingest_id, string_split(location, ',')[1] AS city,
    string_split(location || ',', ',')[2] AS prov
FROM staged_postings"""


def place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's trimmed, uppercased city and province, before alias mapping."""
    return clean.normalize_locations(location_parts(spark, data_dir))


PLACE_NAMES_SQL = f"""
SELECT ingest_id, upper(trim(city, ' ')) AS city, upper(trim(prov, ' ')) AS prov
FROM ({LOCATION_PIECES_SQL})"""


def aliased_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's city and the canonical province name used as the join key."""
    return clean.alias_province(place_names(spark, data_dir))


ALIASED_PLACES_SQL = f"SELECT ingest_id, city, named_prov AS prov FROM {PARSED_SQL}"


def matched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's coordinates from the geography table, before nulls are filled."""
    locations = aliased_places(spark, data_dir)
    enriched = curation.enrich_geography(locations, inputs.geography(spark, data_dir))
    return enriched.select("ingest_id", "prov", "lat", "long")


MATCHED_PLACES_SQL = f"""
SELECT ingest_id, prov, lat, long FROM ({ALIASED_PLACES_SQL}) LEFT JOIN provinces ON name = prov"""


def posting_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's job classification."""
    classified = clean.extract_classification(inputs.staged(spark, data_dir))
    return classified.select("ingest_id", "classification")


POSTING_CLASSES_SQL = f"SELECT ingest_id, classification FROM {PARSED_SQL}"


def requirement_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's cleaned qualifications, without the screening text filter."""
    return clean.clean_text(inputs.staged(spark, data_dir)).select(
        "ingest_id", "qualifications"
    )


REQUIREMENT_WORDS_SQL = f"SELECT ingest_id, qualifications FROM {PARSED_SQL}"


def one_line_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualifications with whitespace collapsed, preserving case and punctuation."""
    normalized = clean.normalize_whitespace(inputs.staged(spark, data_dir))
    return normalized.select("ingest_id", "qualifications")


ONE_LINE_REQUIREMENTS_SQL = r"""
SELECT ingest_id, trim(regexp_replace(qualifications, '[\s\v]+', ' ', 'g'), ' ') AS qualifications
FROM staged_postings"""


def posting_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored posting's location and classification, with null markers set to null."""
    categories = inputs.stored(spark, data_dir).select("city", "prov", "classification")
    return clean.normalize_missing(categories)


POSTING_CATEGORIES_SQL = f"""
SELECT {null_if_missing_sql("city")} AS city, {null_if_missing_sql("prov")} AS prov,
    {null_if_missing_sql("classification")} AS classification
FROM stored_postings"""


def decimal_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored posting's salary midpoint cast to double."""
    coerced = clean.coerce_number(inputs.stored(spark, data_dir))
    return coerced.select("job_titles", "company", "avg_salary")


DECIMAL_MIDPOINTS_SQL = """
SELECT job_titles, company, avg_salary::DOUBLE AS avg_salary FROM stored_postings"""
