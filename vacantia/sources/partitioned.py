"""Date-partitioned Parquet tables."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vacantia.runtime import folders, outputs
from vacantia.runtime.partitioning import rebalance
from vacantia.runtime.session import preferred_settings

WriteMode = Literal["append", "overwrite", "overwrite_partitions"]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can eliminate joins with it."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table in schema column order, or return an empty DataFrame if it doesn't exist."""
    if not folders.exists(spark, path):
        return empty_table(spark, schema)
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    with preferred_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
        },
    ):
        return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an append-only table as a file stream."""
    return spark.readStream.schema(schema).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    mode: WriteMode,
    *,
    clustered: bool = False,
) -> None:
    """Write ``df`` by ``partition_col``: one file per small partition, several tasks per large one.

    Set ``clustered`` if each task already holds only a few dates. This skips the rebalance and
    writes one file per task and date.
    """
    output_df = df if clustered else rebalance(df, partition_col)
    if mode == "append":
        writer = outputs.append_writer(output_df)
    elif mode == "overwrite":
        writer = outputs.replacing(output_df, path)
    elif mode == "overwrite_partitions":
        writer = outputs.partition_overwrite_writer(output_df)
    else:
        raise ValueError(f"Unknown write mode {mode!r}.")
    # File open overhead dominates for small partitions, so keep even small writes parallel.
    with preferred_settings(
        df.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"},
    ):
        writer.parquet(path, partitionBy=partition_col)
