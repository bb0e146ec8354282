"""Input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vacantia import schemas

TABLES: dict[str, StructType] = {
    "scrape_runs": schemas.SCRAPE_RUNS,
    "listing_pages": schemas.PAGES,
    "detail_pages": schemas.PAGES,
    "batch_files": schemas.BATCH_FILES,
    "staged_postings": schemas.STAGING,
    "stored_postings": schemas.CURATED,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "provinces": schemas.GEOGRAPHY,
    "dashboard_filters": schemas.SAVED_FILTERS,
    "skill_searches": schemas.SKILL_SEARCHES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table stored as either a single Parquet file or a directory of Parquet files."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_arrival: int | None = None
) -> DataFrame:
    """Read a table as a file stream. ``files_per_arrival`` caps the files per micro-batch."""
    reader = spark.readStream.schema(TABLES[name])
    if files_per_arrival:
        reader = reader.option("maxFilesPerTrigger", files_per_arrival)
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
