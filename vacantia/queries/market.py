"""Job market reports on the postings that match the default dashboard filters."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators import reports, sketches, trends
from vacantia.queries import inputs
from vacantia.queries.dashboard import TOP_PAYING_GROUPS_SQL
from vacantia.queries.shared_sql import HEADLINE_FIGURES_SQL, SHOWN_SQL


def count_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by province."""
    return reports.count_by_province(inputs.default_dashboard_postings(spark, data_dir))


COUNT_BY_PROVINCE_SQL = (
    f"SELECT prov, count(*) AS job_count FROM {SHOWN_SQL} GROUP BY prov"
)


def province_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct coordinate pairs for each province."""
    return reports.province_coordinates(
        inputs.default_dashboard_postings(spark, data_dir)
    )


PROVINCE_COORDINATES_SQL = f"SELECT DISTINCT prov, lat, long FROM {SHOWN_SQL}"


def daily_by_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings for each (date, classification) pair present in the data."""
    return trends.daily_by_classification(
        inputs.default_dashboard_postings(spark, data_dir)
    )


DAILY_BY_CLASSIFICATION_SQL = f"""
SELECT posting_date, classification, count(*) AS count
FROM {SHOWN_SQL} WHERE posting_date IS NOT NULL GROUP BY posting_date, classification"""


def top_paying_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by average salary."""
    return reports.top_paying_companies(
        inputs.default_dashboard_postings(spark, data_dir)
    )


TOP_PAYING_COMPANIES_SQL = f"""
SELECT rank, group_name AS company, avg_salary
FROM ({TOP_PAYING_GROUPS_SQL}) WHERE dimension = 'company'"""


def top_paying_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five provinces by average salary."""
    return reports.top_paying_provinces(
        inputs.default_dashboard_postings(spark, data_dir)
    )


TOP_PAYING_PROVINCES_SQL = f"""
SELECT rank, group_name AS prov, avg_salary
FROM ({TOP_PAYING_GROUPS_SQL}) WHERE dimension = 'prov'"""


def top_paying_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five classifications by average salary."""
    return reports.top_paying_classifications(
        inputs.default_dashboard_postings(spark, data_dir)
    )


TOP_PAYING_CLASSIFICATIONS_SQL = f"""
SELECT rank, group_name AS classification, avg_salary
FROM ({TOP_PAYING_GROUPS_SQL}) WHERE dimension = 'classification'"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI cube over province, classification and work type."""
    return reports.kpi_cube(inputs.default_dashboard_postings(spark, data_dir))


DASHBOARD_CUBE_SQL = f"""
SELECT ['prov,classification,type_work', 'prov,classification', 'prov,type_work', 'prov',
        'classification,type_work', 'classification', 'type_work', 'all'
    ][grouping(prov, classification, type_work) + 1] AS grouped_by,
    prov, classification, type_work, {HEADLINE_FIGURES_SQL}
FROM {SHOWN_SQL} GROUP BY CUBE (prov, classification, type_work) HAVING count(*) > 0"""


def weekly_class_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week posting growth for each classification."""
    return trends.weekly_class_growth(
        inputs.default_dashboard_postings(spark, data_dir)
    )


WEEKLY_CLASS_GROWTH_SQL = f"""
WITH weekly AS (
    SELECT classification, date_trunc('week', posting_date)::DATE AS week_start, count(*) AS n
    FROM {SHOWN_SQL} WHERE posting_date IS NOT NULL GROUP BY 1, 2
)
SELECT w.classification, w.week_start, w.n AS postings, coalesce(p.n, 0) AS previous_postings,
    (w.n - p.n) / p.n AS growth, w.n / sum(w.n) OVER (PARTITION BY w.week_start) AS share
FROM weekly w
LEFT JOIN weekly p ON p.classification = w.classification AND p.week_start = w.week_start - 7"""


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of disclosed salaries by province and classification."""
    return sketches.salary_quantiles(inputs.default_dashboard_postings(spark, data_dir))
