"""Queries for the dashboard panels, using the default filters."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators import reports, trends
from vacantia.operators.selection import SELECT_ALL, Selection
from vacantia.plans.dashboard import (
    UNUSED_COLUMNS,
    publish_class_trend,
    publish_controls,
    refresh_dashboard,
)
from vacantia.plans.load import load_snapshot
from vacantia.queries import inputs
from vacantia.queries.files import LOAD_SNAPSHOT_SQL
from vacantia.queries.shared_sql import (
    HEADLINE_FIGURES_SQL,
    SHOWN_SQL,
    dashboard_postings_sql,
)
from vacantia.runtime.scratch import create_scratch_folder


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vacancy and company counts and the minimum, maximum and average salary."""
    return reports.kpi_summary(inputs.default_dashboard_postings(spark, data_dir))


KPI_SUMMARY_SQL = f"""
SELECT *, format('Rp {{:,}}', min_salary) AS min_salary_label,
    format('Rp {{:,}}', max_salary) AS max_salary_label,
    format('Rp {{:,}}', round_even(avg_salary, 0)::BIGINT) AS avg_salary_label
FROM (SELECT {HEADLINE_FIGURES_SQL} FROM {SHOWN_SQL})"""


def province_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the province markers for the vacancy map."""
    return reports.province_map(inputs.default_dashboard_postings(spark, data_dir))


PROVINCE_MAP_SQL = f"""
SELECT DISTINCT prov, count(*) OVER (PARTITION BY prov) AS job_count, lat, long,
    job_count * 2000 AS radius
FROM {SHOWN_SQL}"""


def map_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the center coordinates of the vacancy map."""
    return reports.map_center(inputs.default_dashboard_postings(spark, data_dir))


MAP_CENTER_SQL = f"SELECT avg(lat) AS lat, avg(long) AS long FROM ({PROVINCE_MAP_SQL})"


def daily_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by posting date."""
    return trends.daily_postings(inputs.default_dashboard_postings(spark, data_dir))


DAILY_POSTINGS_SQL = f"""
SELECT posting_date, count(*) AS total_postings,
    strftime(posting_date, '%d-%m-%Y') AS posting_date_str
FROM {SHOWN_SQL} WHERE posting_date IS NOT NULL GROUP BY posting_date"""


def peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date with the most postings."""
    return trends.peak_day(inputs.default_dashboard_postings(spark, data_dir))


PEAK_DAY_SQL = (
    f"{DAILY_POSTINGS_SQL} ORDER BY total_postings DESC, posting_date LIMIT 1"
)


def classification_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily posting counts per classification and write a pivoted copy."""
    return publish_class_trend(
        inputs.default_dashboard_postings(spark, data_dir),
        create_scratch_folder(spark, "class-trend"),
    )


CLASSIFICATION_TREND_SQL = f"""
WITH dated AS (FROM {SHOWN_SQL} WHERE posting_date IS NOT NULL),
grid AS (
    SELECT unnest((SELECT list(DISTINCT posting_date) FROM dated)) AS posting_date, classification
    FROM (SELECT DISTINCT classification FROM dated)
)
SELECT posting_date, classification, count(prov) AS count
FROM grid LEFT JOIN dated USING (posting_date, classification)
GROUP BY posting_date, classification"""


def work_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of postings for each work type."""
    return reports.work_type_share(inputs.default_dashboard_postings(spark, data_dir))


WORK_TYPE_SHARE_SQL = f"""
SELECT type_work, count(*) AS count,
    round_even(count(*) / sum(count(*)) OVER () * 100 * 100, 0) / 100 AS "percent",
    row_number() OVER (ORDER BY count(*) DESC, type_work) AS position
FROM {SHOWN_SQL} WHERE type_work IS NOT NULL GROUP BY type_work"""


def vacancies_by_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all classifications by vacancy count."""
    return reports.vacancies_by_classification(
        inputs.default_dashboard_postings(spark, data_dir)
    )


VACANCIES_BY_CLASSIFICATION_SQL = f"""
SELECT classification, count(job_titles) AS job_count,
    row_number() OVER (ORDER BY job_count DESC, classification) AS position
FROM {SHOWN_SQL} GROUP BY classification"""


def vacancies_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies by vacancy count."""
    return reports.vacancies_by_company(
        inputs.default_dashboard_postings(spark, data_dir)
    )


VACANCIES_BY_COMPANY_SQL = f"""
SELECT company, count(*) AS job_count,
    row_number() OVER (ORDER BY job_count DESC, company) AS position
FROM {SHOWN_SQL} WHERE company IS NOT NULL GROUP BY company"""


def vacancies_by_province_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacancies for each (province, classification) pair present in the data."""
    return reports.count_by_province_classification(
        inputs.default_dashboard_postings(spark, data_dir)
    )


VACANCIES_BY_PROVINCE_CLASS_SQL = f"""
SELECT prov, classification, count(job_titles) AS job_count
FROM {SHOWN_SQL} GROUP BY prov, classification"""


def salary_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average salary and vacancy count for each company, province and classification."""
    return reports.salary_by_group(inputs.default_dashboard_postings(spark, data_dir))


SALARY_BY_GROUP_SQL = f"""
SELECT CASE WHEN company IS NOT NULL THEN 'company' WHEN prov IS NOT NULL THEN 'prov'
        ELSE 'classification' END AS dimension,
    coalesce(company, prov, classification) AS group_name,
    avg(avg_salary) AS avg_salary, count(job_titles) AS job_count
FROM {SHOWN_SQL}
GROUP BY GROUPING SETS (company, prov, classification) HAVING group_name IS NOT NULL"""


def top_paying_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies, provinces and classifications by average salary."""
    return reports.top_paying_groups(inputs.default_dashboard_postings(spark, data_dir))


TOP_PAYING_GROUPS_SQL = f"""
SELECT dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY avg_salary DESC, group_name)::INT AS rank,
    group_name, avg_salary
FROM ({SALARY_BY_GROUP_SQL}) QUALIFY rank <= 5"""


def dashboard_refresh(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute the metrics for every panel from the archived snapshot."""
    snapshot = _snapshot(spark, data_dir)
    return refresh_dashboard(
        snapshot, create_scratch_folder(spark, "dashboard"), selection
    ).figures()


_FIGURES_SQL = f"""
SELECT 'kpi_summary' AS panel, label, '' AS sublabel, figure::DOUBLE AS figure
FROM (SELECT {HEADLINE_FIGURES_SQL} FROM {SHOWN_SQL})
    UNPIVOT INCLUDE NULLS (figure FOR label IN (COLUMNS(*)))
UNION ALL SELECT 'map_center', unnest(['lat', 'long']), '', unnest([lat, long])
    FROM ({MAP_CENTER_SQL})
UNION ALL SELECT DISTINCT 'province_map', prov, '', job_count FROM ({PROVINCE_MAP_SQL})
UNION ALL SELECT 'daily_postings', posting_date::VARCHAR, '', total_postings
    FROM ({DAILY_POSTINGS_SQL})
UNION ALL SELECT 'peak_day', posting_date::VARCHAR, '', total_postings FROM ({PEAK_DAY_SQL})
UNION ALL SELECT 'classification_trend', posting_date::VARCHAR, classification, count
    FROM ({CLASSIFICATION_TREND_SQL})
UNION ALL SELECT 'work_type_share', type_work, '', "percent" FROM ({WORK_TYPE_SHARE_SQL})
UNION ALL SELECT 'vacancies_by_classification', classification, '', job_count
    FROM ({VACANCIES_BY_CLASSIFICATION_SQL})
UNION ALL SELECT 'vacancies_by_company', company, '', job_count FROM ({VACANCIES_BY_COMPANY_SQL})
UNION ALL SELECT 'vacancies_by_province_class', prov, classification, job_count
    FROM ({VACANCIES_BY_PROVINCE_CLASS_SQL})
UNION ALL SELECT 'top_paying_groups', dimension, group_name, avg_salary
    FROM ({TOP_PAYING_GROUPS_SQL})"""

DASHBOARD_REFRESH_SQL = f"""
WITH selection AS MATERIALIZED {dashboard_postings_sql(f"({LOAD_SNAPSHOT_SQL})")}
SELECT * FROM ({_FIGURES_SQL.replace(SHOWN_SQL, "selection")}) WHERE EXISTS (FROM selection)"""


def dashboard_controls(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(salary_low=1_000_000),
) -> DataFrame:
    """Compute filter options, salary slider bounds and classification trend from the snapshot."""
    snapshot = _snapshot(spark, data_dir)
    return publish_controls(
        snapshot, create_scratch_folder(spark, "controls"), selection
    ).figures()


_TREND_FROM_A_MILLION_SQL = CLASSIFICATION_TREND_SQL.replace(
    SHOWN_SQL, "(FROM chosen WHERE avg_salary >= 1000000)"
)

DASHBOARD_CONTROLS_SQL = f"""
WITH archived AS MATERIALIZED ({LOAD_SNAPSHOT_SQL}), chosen AS {dashboard_postings_sql("archived")},
choices AS (
    SELECT 'prov' AS label, prov AS sublabel FROM archived
    UNION SELECT 'classification', classification FROM archived
)
SELECT 'choices' AS part, label, sublabel,
    (row_number() OVER (PARTITION BY label ORDER BY sublabel))::DOUBLE AS figure
FROM choices WHERE sublabel IS NOT NULL
UNION ALL SELECT 'slider', 'low', '', trunc(min(avg_salary)) FROM chosen HAVING count(*) > 0
UNION ALL SELECT 'slider', 'high', '', trunc(max(avg_salary)) FROM chosen HAVING count(*) > 0
UNION ALL SELECT 'trend', posting_date::VARCHAR, classification, count
    FROM ({_TREND_FROM_A_MILLION_SQL})"""


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    quarantine_path = f"{create_scratch_folder(spark, 'snapshot')}/quarantine"
    return load_snapshot(
        inputs.snapshot_files(spark, data_dir), quarantine_path, UNUSED_COLUMNS
    )
