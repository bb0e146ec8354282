"""Queries that load, audit and export files."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators import quality
from vacantia.plans import load
from vacantia.queries import inputs
from vacantia.queries.shared_sql import (
    BATCH_RECORDS_SQL,
    CURATED_COLUMNS_SQL,
    RAW_COLUMNS_SQL,
    normalized_sql,
    records_sql,
)
from vacantia.runtime.partitioning import ensure_parallelism
from vacantia.runtime.scratch import create_scratch_folder
from vacantia.schemas import RAW
from vacantia.sources import snapshots
from vacantia.sources.curated import read_curated
from vacantia.sources.staging import read_staging
from vacantia.sources.tables import read_table


def load_batches_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from all batch files into a new staging table and return it."""
    scratch_dir = create_scratch_folder(spark, "load")
    files = ensure_parallelism(read_table(spark, data_dir, "batch_files"))
    load.load_batches_to_staging(
        files, f"{scratch_dir}/staging", f"{scratch_dir}/quarantine"
    )
    return read_staging(spark, f"{scratch_dir}/staging").select(
        "file_id", *RAW.names, "load_date"
    )


LOAD_BATCHES_TO_STAGING_SQL = f"""
SELECT file_id, {RAW_COLUMNS_SQL}, load_date FROM {BATCH_RECORDS_SQL} WHERE good"""


def batch_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, invalid and duplicate records per batch file, and identify duplicate files."""
    return quality.batch_file_audit(
        ensure_parallelism(read_table(spark, data_dir, "batch_files"))
    )


BATCH_FILE_AUDIT_SQL = f"""
WITH files AS (
    SELECT file_id, load_date, min(file_id) OVER (PARTITION BY csv_text) AS original
    FROM batch_files
)
SELECT file_id, files.load_date, count(good) AS records,
    count(*) FILTER (NOT good) AS bad_records,
    count(*) FILTER (good) - count(DISTINCT f) FILTER (good) AS repeated_records,
    CASE WHEN count(good) > 0 THEN nullif(original, file_id) END AS copy_of
FROM files LEFT JOIN {BATCH_RECORDS_SQL} USING (file_id)
GROUP BY file_id, files.load_date, original"""


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived snapshot into typed columns and return the valid records."""
    files = inputs.snapshot_files(spark, data_dir)
    return load.load_snapshot(
        files, f"{create_scratch_folder(spark, 'snapshot')}/quarantine"
    )


_SNAPSHOT_RECORDS_SQL = rf"""
WITH typed AS (
    SELECT file_id, record_no, f, f[1] AS job_titles, f[2] AS type_work, f[3] AS city, f[4] AS prov,
        try_cast(f[5] AS FLOAT) AS lat, try_cast(f[6] AS FLOAT) AS long,
        f[7] AS classification, f[8] AS company,
        try_cast(regexp_extract(f[9], '^[+-]?\d+$') AS INT) AS min_salary,
        try_cast(regexp_extract(f[10], '^[+-]?\d+$') AS INT) AS max_salary,
        try_cast(replace(f[11], ',', '') AS DOUBLE) AS avg_salary, f[12] AS qualifications,
        try_cast(regexp_extract(f[13], '^\d{{4}}-\d\d-\d\d$') AS DATE) AS posting_date
    FROM {records_sql("snapshot_files")}
)
SELECT * EXCLUDE (f) FROM typed
WHERE len(f) = 13
  AND list_count([f[5], f[6], f[9], f[10], f[11], f[13]])
    = list_count([lat, long, min_salary, max_salary, avg_salary, year(posting_date)])
  AND isfinite(coalesce(lat, 0)) AND isfinite(coalesce(long, 0))
  AND isfinite(coalesce(avg_salary, 0))"""

LOAD_SNAPSHOT_SQL = f"SELECT * EXCLUDE (record_no) FROM ({_SNAPSHOT_RECORDS_SQL})"


def import_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archived snapshot's new vacancies to a copy of the curated table and return it."""
    path = inputs.copy_curated_table(spark, data_dir)
    quarantine_path = f"{create_scratch_folder(spark, 'import')}/quarantine"
    load.import_snapshot(inputs.snapshot_files(spark, data_dir), path, quarantine_path)
    return read_curated(spark, path)


IMPORT_SNAPSHOT_SQL = f"""
WITH added AS (
    SELECT * REPLACE (
        coalesce(prov, 'UNKNOWN') AS prov, coalesce(qualifications, '') AS qualifications,
        coalesce(lat, 0) AS lat, coalesce(long, 0) AS long,
        coalesce(min_salary, 0) AS min_salary, coalesce(max_salary, 0) AS max_salary,
        ((coalesce(min_salary, 0)::BIGINT + coalesce(max_salary, 0)) // 2)::INT AS avg_salary)
    FROM ({_SNAPSHOT_RECORDS_SQL}) s
    WHERE NOT EXISTS (FROM {normalized_sql("stored_postings")} k
        WHERE k.job_titles IS NOT DISTINCT FROM s.job_titles
          AND k.company IS NOT DISTINCT FROM s.company)
    QUALIFY row_number() OVER (PARTITION BY job_titles, company
        ORDER BY posting_date DESC NULLS FIRST, file_id, record_no) = 1
)
FROM stored_postings UNION ALL SELECT {CURATED_COLUMNS_SQL} FROM added"""


def export_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated table as a CSV snapshot and read it back."""
    path = f"{create_scratch_folder(spark, 'export')}/snapshot"
    snapshots.export_snapshot(inputs.stored(spark, data_dir), path)
    return snapshots.read_snapshot(spark, path)


EXPORT_SNAPSHOT_SQL = f"SELECT * FROM {normalized_sql('stored_postings')}"
