"""Queries for individual dashboard filters and saved filter combinations."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators import saved_filters, selection
from vacantia.queries import inputs
from vacantia.queries.shared_sql import HEADLINE_FIGURES_SQL, MARKERS_SQL, SHOWN_SQL
from vacantia.sources.tables import read_table

_CHOSEN_SQL = """(chosen_provinces IS NULL OR list_contains(chosen_provinces, prov))
    AND (chosen_classes IS NULL OR list_contains(chosen_classes, classification))"""

_PASSES_SQL = f"""{_CHOSEN_SQL} AND (salary_low IS NULL OR avg_salary >= salary_low)
    AND (salary_high IS NULL OR avg_salary <= salary_high)"""


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the province and classification filter options with their sort positions."""
    return selection.filter_options(
        inputs.stored(spark, data_dir), "prov", "classification"
    )


FILTER_OPTIONS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY choice) AS position
FROM (
    SELECT 'prov' AS dimension, prov AS choice FROM stored_postings
    UNION SELECT 'classification', classification FROM stored_postings
)
WHERE choice NOT IN {MARKERS_SQL}"""


def postings_in_provinces(
    spark: SparkSession, data_dir: str, provinces: Collection[str] = ("DKI JAKARTA",)
) -> DataFrame:
    """Filter curated postings by province, defaulting to DKI Jakarta."""
    return selection.filter_provinces(inputs.stored(spark, data_dir), provinces)


POSTINGS_IN_PROVINCES_SQL = "SELECT * FROM stored_postings WHERE prov = 'DKI JAKARTA'"


def postings_of_classes(
    spark: SparkSession,
    data_dir: str,
    classes: Collection[str] = ("Teknologi & Komputasi",),
) -> DataFrame:
    """Filter curated postings by classification, defaulting to information technology."""
    return selection.filter_classifications(inputs.stored(spark, data_dir), classes)


POSTINGS_OF_CLASSES_SQL = """
SELECT * FROM stored_postings WHERE classification = 'Teknologi & Komputasi'"""


def postings_in_salary_range(
    spark: SparkSession, data_dir: str, low: int | None = 1, high: int | None = None
) -> DataFrame:
    """Filter curated postings by salary range, defaulting to any disclosed salary."""
    return selection.filter_salary_range(inputs.stored(spark, data_dir), low, high)


POSTINGS_IN_SALARY_RANGE_SQL = "SELECT * FROM stored_postings WHERE avg_salary >= 1"


def has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether any postings match the default dashboard filters."""
    return selection.has_rows(inputs.default_dashboard_postings(spark, data_dir))


HAS_ROWS_SQL = f"SELECT count(*) > 0 AS has_rows FROM {SHOWN_SQL}"


def filtered_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that match each saved filter."""
    return saved_filters.filtered_postings(
        *_postings_and_filters(spark, data_dir)
    ).select(
        "filter_id",
        "job_titles",
        "company",
        "prov",
        "classification",
        "avg_salary",
        "posting_date",
    )


FILTERED_POSTINGS_SQL = f"""
SELECT filter_id, job_titles, company, prov, classification, avg_salary, posting_date
FROM dashboard_filters JOIN {SHOWN_SQL} ON {_PASSES_SQL}"""


def filter_salary_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a match flag and salary bounds per saved filter, ignoring its own salary range."""
    return saved_filters.filter_salary_bounds(*_postings_and_filters(spark, data_dir))


FILTER_SALARY_BOUNDS_SQL = f"""
SELECT filter_id, count(prov) > 0 AS has_rows, min(avg_salary) AS low, max(avg_salary) AS high
FROM dashboard_filters LEFT JOIN {SHOWN_SQL} ON {_CHOSEN_SQL} GROUP BY filter_id"""


def filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each saved filter."""
    return saved_filters.filter_kpis(*_postings_and_filters(spark, data_dir))


FILTER_KPIS_SQL = f"""
SELECT filter_id, {HEADLINE_FIGURES_SQL}
FROM dashboard_filters LEFT JOIN {SHOWN_SQL} ON {_PASSES_SQL} GROUP BY filter_id"""


def filter_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by average salary for each saved filter."""
    return saved_filters.filter_top_companies(*_postings_and_filters(spark, data_dir))


FILTER_TOP_COMPANIES_SQL = f"""
WITH means AS (
    SELECT filter_id, company, avg(avg_salary) AS avg_salary
    FROM ({FILTERED_POSTINGS_SQL}) WHERE company IS NOT NULL GROUP BY filter_id, company
)
SELECT filter_id,
    row_number() OVER (PARTITION BY filter_id ORDER BY avg_salary DESC, company)::INT AS rank,
    company, avg_salary
FROM means QUALIFY rank <= 5"""


def _postings_and_filters(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.default_dashboard_postings(spark, data_dir), read_table(
        spark, data_dir, "dashboard_filters"
    )
