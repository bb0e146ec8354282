"""Load jobs that parse incoming CSV files into typed tables and quarantine invalid records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators.curation import restore_postings
from vacantia.runtime.outputs import append_writer, save_table
from vacantia.runtime.scratch import materialize, releasing_scratch
from vacantia.sources import csv_format
from vacantia.sources.batches import parse_batches
from vacantia.sources.curated import read_curated_for_update, write_curated
from vacantia.sources.geography import read_geography
from vacantia.sources.snapshots import parse_snapshot
from vacantia.sources.staging import append_staging


@releasing_scratch()
def load_batches_to_staging(
    files: DataFrame, staging_path: str, quarantine_path: str
) -> None:
    """Append valid raw batch records to staging, under the load date of their source file."""
    append_staging(
        _quarantine_invalid(parse_batches(files), quarantine_path), staging_path
    )


def load_snapshot(
    files: DataFrame, quarantine_path: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return the valid records of an archived snapshot, each with its ``file_id``.

    Columns in ``exclude`` are still validated, but never stored.
    """
    records = parse_snapshot(files).drop(*exclude)
    return _quarantine_invalid(records, quarantine_path).drop("record_no")


@releasing_scratch()
def import_snapshot(files: DataFrame, curated_path: str, quarantine_path: str) -> None:
    """Insert an archived snapshot's new vacancies into the curated table, creating it if needed.

    The table itself tracks progress, so a rerun or restart inserts only the missing rows.
    """
    archived = _quarantine_invalid(parse_snapshot(files), quarantine_path)
    existing = read_curated_for_update(files.sparkSession, curated_path)
    write_curated(restore_postings(archived, existing), curated_path)


@releasing_scratch()
def load_province_file(
    spark: SparkSession, csv_path: str, geography_path: str
) -> DataFrame:
    """Overwrite the geography table from a CSV file and return it.

    The whole file is validated first, so an invalid file leaves the table unchanged. Duplicate
    names are rejected because the join would duplicate every posting in that province.
    """
    provinces = materialize(read_geography(spark, csv_path), "provinces")
    duplicate = provinces.groupBy("name").count().filter(F.col("count") > 1).first()
    if duplicate:
        raise ValueError(f"{csv_path} lists {duplicate['name']!r} more than once.")
    return save_table(provinces, geography_path)


def _quarantine_invalid(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Append invalid records to the quarantine and return the valid ones, parsing only once."""
    records = materialize(records, "records")
    append_writer(csv_format.bad_records(records)).parquet(quarantine_path)
    return csv_format.filter_valid_records(records)
