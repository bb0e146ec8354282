"""Exact medians for groups of any size.

Spark's ``median`` collects all of a group's distinct values in one task. This module counts the
32-bit values in buckets of width 2^16 and sorts values only in the buckets that contain the median.
No window partition can exceed 65,536 rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.operators.relational import filter_not_null
from vacantia.runtime.scratch import materialize


def mean_and_median(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute the ``count``, ``mean`` and ``median`` of an int column for each non-null key."""
    histogram = (
        filter_not_null(df, key_col, value_col)
        .groupBy(
            key_col,
            F.shiftright(value_col, 16).alias("band"),
            F.col(value_col).alias("value"),
        )
        .agg(F.count("*").alias("size"))
    )
    histogram = materialize(histogram, "histogram")

    key_window = Window.partitionBy(key_col)
    buckets = histogram.groupBy(key_col, "band").agg(
        F.sum("size").alias("size"),
        F.sum(F.col("size").cast("double") * F.col("value")).alias("amount"),
    )
    median_buckets = (
        buckets.withColumns(
            {
                "count": F.sum("size").over(key_window),
                "mean": F.sum("amount").over(key_window)
                / F.sum("size").over(key_window),
                "before": F.sum("size").over(key_window.orderBy("band"))
                - F.col("size"),
            }
        )
        .filter(_contains_median())
        .drop("size", "amount")
    )

    cumulative_count = F.sum("size").over(
        Window.partitionBy(key_col, "band").orderBy("value")
    )
    return (
        histogram.join(median_buckets.hint("merge"), [key_col, "band"])
        .withColumn("before", F.col("before") + cumulative_count - F.col("size"))
        .filter(_contains_median())
        .groupBy(key_col, "count", "mean")
        .agg(F.avg("value").alias("median"))
    )


def _contains_median() -> Column:
    """Check if the ``size`` values at offset ``before`` cover a median rank of ``count`` values."""
    offset = F.col("before")
    return F.col("count").between(2 * offset, 2 * (offset + F.col("size")))
