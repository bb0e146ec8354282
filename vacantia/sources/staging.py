"""The staging table: all ingested raw records, append-only and partitioned by ``load_date``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.keys import fingerprint
from vacantia.runtime import folders
from vacantia.schemas import RAW, STAGING
from vacantia.sources.partitioned import read_partitioned, write_partitioned


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Read all partitions. The table is empty before the first load."""
    return read_partitioned(spark, path, STAGING)


def read_staging_day(
    spark: SparkSession, path: str, load_date: date | None = None
) -> DataFrame:
    """Read one load date. Defaults to the latest, determined from directory names alone."""
    if load_date is None:
        partition_values = (
            name.partition("load_date=")[2] for name in folders.children(spark, path)
        )
        load_date = max(
            (date.fromisoformat(day) for day in partition_values if day), default=None
        )
    return filter_load_day(read_staging(spark, path), load_date)


def filter_load_day(staged: DataFrame, load_date: date | None = None) -> DataFrame:
    """Filter to one load date (the latest by default) so that other partitions are pruned."""
    if load_date is None:
        load_date = staged.agg(F.max("load_date")).first()[0]
    return staged.filter(F.col("load_date") == F.lit(load_date))


def append_staging(
    records: DataFrame, path: str, load_date: date | None = None
) -> None:
    """Append records to the ``load_date`` partition, or to their own load date if none is given.

    Loading a batch twice creates duplicates. If there is no ``ingest_id`` column, it is derived
    from a content hash, so the second load's rows can be identified as duplicates.
    """
    if load_date is not None:
        records = records.withColumn("load_date", F.lit(load_date))
    if "ingest_id" not in records.columns:
        content_hash = fingerprint(*RAW.names, "load_date")
        records = records.withColumn("ingest_id", F.xxhash64(content_hash))
    write_partitioned(records.to(STAGING), path, "load_date", "append")


def append_staging_once(records: DataFrame, path: str) -> None:
    """Append only the records whose ``(load_date, ingest_id)`` is not already in the table.

    Retries neither lose nor duplicate rows, even after a partial write. ``records`` is evaluated
    twice, so it should be cheap to recompute.
    """
    spark = records.sparkSession
    if folders.exists(spark, path):
        load_dates = [
            day for (day,) in records.select("load_date").distinct().collect()
        ]
        staged = read_staging(spark, path).filter(F.col("load_date").isin(load_dates))
        join_keys = ["load_date", "ingest_id"]
        records = records.join(
            staged.select(join_keys).distinct(), join_keys, "left_anti"
        )
    append_staging(records, path)
