"""Snapshots: full CSV exports of the curated table for consumers without Spark."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators.clean import normalize_missing, project_curated
from vacantia.schemas import ARCHIVED_SNAPSHOT, CURATED
from vacantia.sources import csv_format


def export_snapshot(curated: DataFrame, path: str) -> None:
    """Overwrite the snapshot at ``path``. Each task writes its own files."""
    csv_format.write_csv(project_curated(curated), path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot written by ``export_snapshot``, converting missing-value markers to null."""
    return normalize_missing(csv_format.read_csv(spark, path, CURATED))


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file in an archived snapshot, with its ``file_id`` and ``csv_path``."""
    return csv_format.list_files(spark.read, path)


def parse_snapshot(files: DataFrame) -> DataFrame:
    """Parse all records in an archived snapshot, which may have been re-saved by a spreadsheet."""
    return csv_format.parse_records(
        files, ARCHIVED_SNAPSHOT, thousands_commas=["avg_salary"]
    )
