"""Writers that safely append to or overwrite the output of previous runs."""

import re
import secrets
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from vacantia.runtime import folders
from vacantia.runtime.partitioning import rebalance

# Matches Spark output: data files, partition folders, and hidden metadata or staging entries.
_WRITTEN_BY_SPARK = re.compile(r"part-.*|\w+=.*|_.*|\..*\.crc|\.spark-staging-.*")


def append_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that appends ``rows`` without committing files left by killed jobs.

    A killed job leaves the output of its completed tasks under its attempt ID. Spark always uses
    ID 0, so the next append would otherwise commit those files along with its own.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def replacing(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites any existing output at ``path``.

    Raises ``FileExistsError`` if the folder contains non-Spark files, which guards against a
    mistyped path, and ``ValueError`` if ``rows`` reads from the folder.
    """
    spark = rows.sparkSession
    if _list_existing_output(spark, path):
        prefix = f"{folders.qualified_uri(spark, path)}/"
        if any(uri.startswith(prefix) for uri in rows.inputFiles()):
            raise ValueError(f"{path} can't be replaced by rows that are read from it.")
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def partition_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that dynamically overwrites only the partitions present in ``rows``."""
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def replace_load_days(
    rows: DataFrame,
    path: str,
    first_day: date | None,
    last_day: date | None,
    save: Callable[[DataFrameWriter, str], None] = DataFrameWriter.parquet,
) -> None:
    """Overwrite a range of ``load_date`` partitions with ``rows``, leaving the others unchanged.

    Existing partitions in the range that receive no rows are truncated. Nothing is written if any
    partition in the range contains a non-Spark file. ``rows`` should be cheap to evaluate twice.
    """
    spark, prefix = rows.sparkSession, "load_date="
    partition_names = (
        name for name in folders.children(spark, path) if name.startswith(prefix)
    )
    existing_days = {
        date.fromisoformat(name.removeprefix(prefix)) for name in partition_names
    }
    stale_days = {
        day for day in existing_days if (first_day or day) <= day <= (last_day or day)
    }
    for day in stale_days:
        _list_existing_output(spark, f"{path}/{prefix}{day}")
    save(
        partition_overwrite_writer(rebalance(rows, "load_date")).partitionBy(
            "load_date"
        ),
        path,
    )
    if stale_days:
        stale_days.difference_update(
            day for (day,) in rows.select("load_date").distinct().collect()
        )
    for day in stale_days:
        partition_path = f"{path}/{prefix}{day}"
        save(replacing(rows.drop("load_date").limit(0), partition_path), partition_path)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    replacing(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _list_existing_output(spark: SparkSession, path: str) -> list[str]:
    """List a folder's entries, raising ``FileExistsError`` if any is not named like Spark output."""
    entries = folders.children(spark, path)
    if unexpected := [
        name for name in entries if not _WRITTEN_BY_SPARK.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{path} can't be replaced: no job wrote its {unexpected[0]!r}."
        )
    return entries
