"""Partitioning helpers for workloads where Spark's byte-based partition sizing is a poor fit."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Number of rows, at a few hundred bytes each, that a task can sort and aggregate in memory.
_ROWS_PER_TASK = 500_000


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core for expensive rows, such as whole pages or files.

    Inputs that already have enough partitions are unchanged, so large ones are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partitions needed to process ``rows`` rows on all cores without disk spill."""
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism * max(1, math.ceil(rows / _ROWS_PER_TASK / parallelism))


def rebalance(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns``, splitting skewed keys across multiple partitions."""
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return rows.hint("rebalance", *columns)
    # The hint is a no-op without AQE. Range partitioning with a row hash also splits skewed keys.
    return (
        rows.repartitionByRange(*columns, F.xxhash64(*rows.columns))
        if columns
        else rows
    )
