"""Raw batches: CSV files of scraped postings, partitioned by delivery date (``load_date``)."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.dates import utc_date
from vacantia.runtime.outputs import replace_load_days
from vacantia.runtime.partitioning import rebalance
from vacantia.schemas import RAW
from vacantia.sources import csv_format


def write_raw_csv(raw: DataFrame, path: str) -> None:
    """Overwrite the batches at ``path``, partitioning by ``load_date`` if that column exists."""
    partition_cols = [name for name in raw.columns if name == "load_date"]
    csv_format.write_csv(
        rebalance(raw.select(*RAW.names, *partition_cols), *partition_cols),
        path,
        partition_cols,
    )


def replace_raw_days(
    raw: DataFrame, path: str, start_date: date | None, end_date: date | None
) -> None:
    """Overwrite the batches in a range of load dates, leaving other partitions unchanged."""
    rows = raw.select(*RAW.names, "load_date")
    replace_load_days(rows, path, start_date, end_date, csv_format.save_csv)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read batches written by ``write_raw_csv``, adding each source file's ``load_date``."""
    return csv_format.read_csv(spark, path, RAW).select(*RAW.names, _infer_load_date())


def read_batch_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per batch file, with its ``file_id``, ``load_date`` and ``csv_path``."""
    return csv_format.list_files(spark.read, path, _infer_load_date())


def stream_batch_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream new batch files, with the same columns as ``read_batch_files``."""
    return csv_format.list_files(spark.readStream, path, _infer_load_date())


def parse_batches(files: DataFrame) -> DataFrame:
    """Parse all records in batch files. A valid record has nine fields and a valid scrape time."""
    missing_timestamp_error = F.when(F.isnull("scraped_at"), "no scraped_at")
    records = csv_format.parse_records(files, RAW)
    return records.withColumn("problem", F.coalesce("problem", missing_timestamp_error))


def _infer_load_date() -> Column:
    """Infer the load date from the partition path, falling back to the file's modification date."""
    path_date = F.regexp_extract(
        "_metadata.file_path", "/load_date=([0-9-]+)/", 1
    ).try_cast("date")
    return F.coalesce(path_date, utc_date("_metadata.file_modification_time")).alias(
        "load_date"
    )
