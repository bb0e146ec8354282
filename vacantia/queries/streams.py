"""Streaming queries, each run over its entire source table from a fresh checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.queries import inputs
from vacantia.queries.shared_sql import (
    BATCH_RECORDS_SQL,
    CURATED_COLUMNS_SQL,
    HEADLINE_FIGURES_SQL,
    IS_STORED_SQL,
    MARKERS_SQL,
    NEWEST_FIRST_SQL,
    PARSED_SQL,
    SHOWN_SQL,
    STAGED_SQL,
    deduplicated_sql,
    words_sql,
)
from vacantia.runtime.scratch import create_scratch_folder
from vacantia.schemas import RAW
from vacantia.sources.curated import read_curated
from vacantia.sources.staging import read_staging
from vacantia.sources.tables import read_table, read_table_stream
from vacantia.streaming import alerts, ingest, metrics


def ingest_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the batch files into a copy of the curated table and return the result."""
    curated_path = inputs.copy_curated_table(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "ingest")
    ingest.ingest_incrementally(
        read_table_stream(spark, data_dir, "batch_files"),
        inputs.geography(spark, data_dir),
        curated_path,
        f"{scratch_dir}/quarantine",
        f"{scratch_dir}/checkpoint",
    )
    return read_curated(spark, curated_path)


_FIRST_RECORDS_SQL = deduplicated_sql(
    f"(FROM {BATCH_RECORDS_SQL} WHERE good)",
    f"load_date, {NEWEST_FIRST_SQL}, file_id, record_no",
)

INGEST_INCREMENTALLY_SQL = f"""
SELECT * FROM stored_postings
UNION ALL
SELECT {CURATED_COLUMNS_SQL} FROM {_FIRST_RECORDS_SQL} s WHERE NOT {IS_STORED_SQL}"""


def stream_pages_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the vacancy detail pages into an empty staging table and return the result."""
    scratch_dir = create_scratch_folder(spark, "page-stream")
    ingest.stream_pages_to_staging(
        read_table_stream(spark, data_dir, "detail_pages"),
        inputs.runs(spark, data_dir),
        f"{scratch_dir}/staging",
        f"{scratch_dir}/quarantine",
        f"{scratch_dir}/checkpoint",
    )
    return read_staging(spark, f"{scratch_dir}/staging").select(
        "ingest_id", *RAW.names, "load_date"
    )


def stream_class_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings by posting date and classification."""
    return metrics.stream_class_trend(
        _stream_staged_postings(spark, data_dir), *_table_and_checkpoint(spark)
    )


STREAM_CLASS_TREND_SQL = f"""
SELECT posting_date, classification, count(DISTINCT ingest_id) AS sightings
FROM {PARSED_SQL} WHERE posting_date IS NOT NULL AND classification NOT IN {MARKERS_SQL}
GROUP BY posting_date, classification"""


def stream_vacancy_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each vacancy."""
    return metrics.stream_vacancy_state(
        _stream_staged_postings(spark, data_dir), *_table_and_checkpoint(spark)
    )


STREAM_VACANCY_STATE_SQL = f"""
SELECT job_titles, company, min(scraped_at) OVER vacancy AS first_seen, scraped_at AS last_seen,
    ingest_id, location, salary
FROM {STAGED_SQL} WHERE job_titles IS NOT NULL AND company IS NOT NULL
WINDOW vacancy AS (PARTITION BY job_titles, company)
QUALIFY row_number() OVER (vacancy ORDER BY scraped_at DESC, ingest_id) = 1"""


def stream_province_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each province."""
    postings = read_table_stream(spark, data_dir, "stored_postings")
    return metrics.stream_province_kpis(postings, *_table_and_checkpoint(spark))


STREAM_PROVINCE_KPIS_SQL = (
    f"SELECT prov, {HEADLINE_FIGURES_SQL} FROM {SHOWN_SQL} GROUP BY prov"
)


def stream_skill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per saved search and vacancy that matches all of the search's skills."""
    sightings = _stream_staged_postings(spark, data_dir)
    searches = read_table(spark, data_dir, "skill_searches")
    return alerts.stream_skill_alerts(
        sightings, searches, *_table_and_checkpoint(spark)
    )


STREAM_SKILL_ALERTS_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT DISTINCT job_titles, company, {words_sql("qualifications")} AS asked
    FROM {PARSED_SQL} WHERE pass AND job_titles IS NOT NULL AND company IS NOT NULL
), searches AS MATERIALIZED (SELECT search_id, {words_sql("skills")} AS wanted FROM skill_searches)
SELECT DISTINCT search_id, job_titles, company
FROM searches JOIN texts ON list_has_all(asked, wanted) WHERE len(wanted) > 0"""


def stream_company_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings per company over seven-day sliding windows."""
    sightings = _stream_staged_postings(spark, data_dir)
    return metrics.stream_company_activity(sightings, *_table_and_checkpoint(spark))


STREAM_COMPANY_ACTIVITY_SQL = f"""
SELECT company, scraped_at::DATE - days_back::INT AS window_start,
    count(DISTINCT ingest_id) AS sightings,
    count(DISTINCT ingest_id) FILTER (salary IS NOT NULL) AS with_salary
FROM (SELECT *, unnest(range(7)) AS days_back FROM {STAGED_SQL} WHERE company IS NOT NULL)
GROUP BY company, window_start"""


def _stream_staged_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "staged_postings")


def _table_and_checkpoint(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = create_scratch_folder(spark, "stream")
    return f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
