"""Single-pass approximate aggregations that shuffle only small sketches."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.functions.money import has_salary_range
from vacantia.operators.relational import filter_not_null
from vacantia.schemas import VACANCY_KEY

# Sketches of 2^14 hashes are exact up to that many values and have a 0.8% standard error beyond.
_LOG2_SKETCH_SIZE = 14

_PERCENTILES = (25, 50, 75, 90)

# Partial sketches are first merged per salt bucket, so that no single task merges all of them.
_NUM_SALT_BUCKETS = 256


def market_size(staged: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of companies and vacancies by load date."""
    hashes = {
        "companies": _hash_or_null("company"),
        "vacancies": _hash_or_null(*VACANCY_KEY),
    }
    daily_sketches = (
        _add_salt(staged.withColumns(hashes).select("load_date", *hashes))
        .groupBy("load_date", "lane")
        .agg(
            *(
                F.theta_sketch_agg(name, _LOG2_SKETCH_SIZE).alias(name)
                for name in hashes
            )
        )
        .groupBy("load_date")
        .agg(
            *(F.theta_union_agg(name, _LOG2_SKETCH_SIZE).alias(name) for name in hashes)
        )
    )
    # This unpartitioned window holds only one row per load date.
    window = Window.orderBy("load_date")
    cumulative = {
        name: F.theta_union_agg(name, _LOG2_SKETCH_SIZE).over(window) for name in hashes
    }
    return daily_sketches.select(
        "load_date",
        *(F.theta_sketch_estimate(name).alias(name) for name in hashes),
        *(
            F.theta_sketch_estimate(cumulative[name]).alias(f"{name}_to_date")
            for name in hashes
        ),
    )


def salary_quantiles(postings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate percentiles of fully disclosed salaries per province and classification.

    Each percentile is an observed value, with no interpolation.
    """
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    groups = (
        postings.filter(has_salary_range())
        .groupBy("prov", "classification")
        .agg(
            F.count("*").alias("postings"),
            F.percentile_approx(
                "avg_salary", probabilities, math.ceil(1 / rank_error)
            ).alias("pay"),
        )
    )
    columns = {
        f"p{percentile}": F.col("pay")[i] for i, percentile in enumerate(_PERCENTILES)
    }
    return groups.withColumns(columns).drop("pay")


def frequent_titles(staged: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return titles that account for about ``min_share`` or more of the records with a title.

    The error in each count is less than ``min_share / 10`` of those records.
    """
    max_titles = 2 * math.ceil(1 / min_share)
    max_tracked = F.lit(20 * max_titles)
    sketch = F.call_function("approx_top_k_accumulate", "job_titles", max_tracked)
    merged = F.call_function("approx_top_k_combine", "sketch", max_tracked)
    top_titles = F.call_function("approx_top_k_estimate", merged, F.lit(max_titles))
    return (
        _add_salt(filter_not_null(staged, "job_titles").select("job_titles"))
        .groupBy("lane")
        .agg(F.count("*").alias("titled"), sketch.alias("sketch"))
        .groupBy(F.lit(True))
        .agg(F.sum("titled").alias("titled"), top_titles.alias("heaviest"))
        .select("titled", F.inline("heaviest").alias("job_titles", "sightings"))
        .filter(F.col("sightings") >= min_share * F.col("titled"))
        .drop("titled")
    )


def _add_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", F.spark_partition_id() % _NUM_SALT_BUCKETS)


def _hash_or_null(*columns: str) -> Column:
    return F.when(F.concat(*columns).isNotNull(), F.xxhash64(*columns))
