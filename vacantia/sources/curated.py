"""The curated table: Parquet, partitioned by ``posting_date``, with one writer at a time.

Partition overwrites are not atomic, so a job that updates stored rows first stages the full new
contents of the affected partitions under ``_rewrites``. If the overwrite is interrupted, readers
use the staged copy for those partitions and the next writer completes it. An interrupted job leaves
its staged copy behind; it can be deleted manually once its directory has an ``APPLIED`` marker.
"""

import json
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.runtime import folders
from vacantia.runtime.outputs import save_table
from vacantia.schemas import CURATED
from vacantia.sources.partitioned import (
    WriteMode,
    empty_table,
    read_partitioned,
    write_partitioned,
)

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read the full table, including pending rewrites. It is empty before the first write."""
    table = read_partitioned(spark, path, CURATED)
    for rewrite in _list_pending_rewrites(spark, path):
        unchanged = table.filter(~_partition_name().isin(rewrite.partitions()))
        table = unchanged.unionByName(rewrite.rows())
    return table


def read_curated_for_update(spark: SparkSession, path: str) -> DataFrame:
    """Complete any interrupted rewrites, then read the table for an update."""
    _apply_pending_rewrites(spark, path)
    return read_partitioned(spark, path, CURATED)


def write_curated(postings: DataFrame, path: str, mode: WriteMode = "append") -> None:
    """Write postings to the table, appending by default.

    ``overwrite_partitions`` replaces every date partition present in ``postings``.
    ``overwrite`` replaces the entire table.
    """
    if mode == "overwrite_partitions":
        rewrite_curated(postings, postings, path)
    else:
        _apply_pending_rewrites(postings.sparkSession, path)
        write_partitioned(postings.select(*CURATED.names), path, "posting_date", mode)


def rewrite_curated(target: DataFrame, changed_rows: DataFrame, path: str) -> None:
    """Update the table to match ``target``, rewriting only the partitions in ``changed_rows``.

    Both inputs may be derived from the table itself. No data is lost if the job is interrupted.
    """
    spark = target.sparkSession
    _apply_pending_rewrites(spark, path)
    partitions = _collect_partitions(changed_rows)
    if not partitions:
        return
    rewrite = _PartitionRewrite(spark, path, uuid4().hex)
    staged_copy = folders.ManagedFolder(spark, rewrite.file("rows"))
    replacement_rows = target.filter(_partition_name().isin(partitions)).select(
        *CURATED.names
    )
    replacement_rows.write.mode("append").parquet(staged_copy.path)
    folders.write_text(spark, rewrite.file("partitions.json"), json.dumps(partitions))
    folders.write_text(spark, rewrite.file("READY"))
    rewrite.apply()
    staged_copy.remove()


@dataclass(frozen=True)
class _PartitionRewrite:
    """A staged overwrite of a set of partitions. Applying it is idempotent."""

    spark: SparkSession
    table: str
    name: str

    def file(self, name: str) -> str:
        return f"{self.table}/_rewrites/{self.name}/{name}"

    def rows(self) -> DataFrame:
        return self.spark.read.schema(CURATED).parquet(self.file("rows"))

    def partitions(self) -> list[str]:
        return json.loads(folders.read_text(self.spark, self.file("partitions.json")))

    def apply(self) -> None:
        rows = self.rows()
        write_partitioned(rows, self.table, "posting_date", "overwrite_partitions")
        # Dynamic partition overwrite skips partitions with no rows, so clear those explicitly.
        for partition in set(self.partitions()).difference(_collect_partitions(rows)):
            empty_df = empty_table(self.spark, CURATED).drop("posting_date")
            save_table(empty_df, f"{self.table}/posting_date={partition}")
        folders.write_text(self.spark, self.file("APPLIED"))


def _list_pending_rewrites(spark: SparkSession, path: str) -> list[_PartitionRewrite]:
    ready = folders.list_subfolders_containing(spark, f"{path}/_rewrites", "READY")
    applied = folders.list_subfolders_containing(spark, f"{path}/_rewrites", "APPLIED")
    return [_PartitionRewrite(spark, path, name) for name in ready - applied]


def _apply_pending_rewrites(spark: SparkSession, path: str) -> None:
    for rewrite in _list_pending_rewrites(spark, path):
        rewrite.apply()


def _partition_name() -> Column:
    return F.coalesce(F.col("posting_date").cast("string"), F.lit(_NULL_PARTITION))


def _collect_partitions(rows: DataFrame) -> list[str]:
    """Collect the distinct partition values in ``rows``, at most one per calendar day."""
    return sorted(
        name for (name,) in rows.select(_partition_name()).distinct().collect()
    )
