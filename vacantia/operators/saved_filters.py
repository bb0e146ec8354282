"""Batch reports for a table of saved dashboard filters.

Testing every posting against every filter would require a cross join. Instead, each filter is
exploded into the (province, classification) join keys it selects, with null as a wildcard, and each
posting into the four keys that can match it. A posting matches a filter on at most one key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.operators.relational import join_lookup, filter_not_null, top_k_rows
from vacantia.operators.selection import salary_bounds

_FILTER_KEYS = ("_prov", "_classification")

# Maximum number of filters whose bounds are inlined in the query plan. Above this limit, each
# salary midpoint gets its own bucket.
_MAX_FILTERS = 256


def filtered_postings(postings: DataFrame, filters: DataFrame) -> DataFrame:
    """Return one row per filter and selected posting that matches it."""
    salary = F.col("avg_salary")
    in_range = salary.between(
        F.coalesce("salary_low", salary), F.coalesce("salary_high", salary)
    )
    return (
        _join_matching_filters(postings, filters)
        .filter(in_range)
        .select("filter_id", *postings.columns)
    )


def filter_salary_bounds(postings: DataFrame, filters: DataFrame) -> DataFrame:
    """Return ``has_rows`` and the salary range for each filter's provinces and classifications."""
    group_bounds = salary_bounds(postings, "prov", "classification")
    bounds = (
        _join_matching_filters(group_bounds, filters)
        .groupBy("filter_id")
        .agg(
            F.lit(True).alias("has_rows"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    return _include_all_filters(bounds, filters).fillna({"has_rows": False})


def filter_kpis(postings: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the KPIs for each filter. If nothing matches, counts are 0 and amounts are null."""
    kpis = (
        _aggregate_and_match_filters(postings, filters)
        .groupBy("filter_id")
        .agg(
            F.sum("titled").alias("total_job_titles"),
            F.count_distinct("company").alias("total_companies"),
            F.min("min_salary").alias("min_salary"),
            F.max("max_salary").alias("max_salary"),
            _mean_salary(),
        )
    )
    return _include_all_filters(kpis, filters).fillna(
        0, ["total_job_titles", "total_companies"]
    )


def filter_top_companies(
    postings: DataFrame, filters: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` companies by mean salary for each filter."""
    matched = _aggregate_and_match_filters(
        filter_not_null(postings, "company"), filters
    )
    mean_salaries = matched.groupBy("filter_id", "company").agg(_mean_salary())
    top_k = top_k_rows(
        mean_salaries, k, [F.desc("avg_salary"), "company"], within=["filter_id"]
    )
    return top_k.select("filter_id", "rank", "company", "avg_salary")


def _aggregate_and_match_filters(postings: DataFrame, filters: DataFrame) -> DataFrame:
    """Pre-aggregate by province, classification, company and salary bucket, then apply filters."""
    groups = postings.groupBy(
        "prov", "classification", "company", _salary_bucket(filters)
    ).agg(
        F.count("job_titles").alias("titled"),
        F.count("avg_salary").alias("paid"),
        F.sum("avg_salary").alias("total_pay"),
        F.min("min_salary").alias("min_salary"),
        F.max("max_salary").alias("max_salary"),
        F.min("avg_salary").alias("avg_salary"),
    )
    return filtered_postings(groups.drop("band"), filters)


def _salary_bucket(filters: DataFrame) -> Column:
    """Return a bucket ID that two midpoints share only if no filter bound separates them."""
    salary = F.col("avg_salary")
    ranges = filters.select("salary_low", "salary_high").take(_MAX_FILTERS + 1)
    if len(ranges) > _MAX_FILTERS:
        return salary.alias("band")
    comparisons = {f"int(avg_salary >= {low})" for low, _ in ranges if low is not None}
    comparisons |= {
        f"int(avg_salary > {high})" for _, high in ranges if high is not None
    }
    flags = F.expr(f"array({', '.join(['0', *sorted(comparisons)])})")
    return F.when(salary.isNotNull(), F.size(F.array_remove(flags, 0))).alias("band")


def _mean_salary() -> Column:
    return (F.sum("total_pay") / F.sum("paid")).alias("avg_salary")


def _join_matching_filters(df: DataFrame, filters: DataFrame) -> DataFrame:
    """Join rows to the filters matching their province and classification (both non-null)."""
    exploded_filters = (
        filters.withColumn("_prov", _explode_choices("chosen_provinces"))
        .withColumn("_classification", _explode_choices("chosen_classes"))
        .drop("chosen_provinces", "chosen_classes")
    )
    for column in ("prov", "classification"):
        df = df.withColumn(f"_{column}", F.explode(F.array(column, F.lit(None))))
    return join_lookup(df, exploded_filters, _FILTER_KEYS, "inner").drop(*_FILTER_KEYS)


def _explode_choices(column: str) -> Column:
    """Explode an array into its distinct non-null values, or a single null if the array is null."""
    return F.explode(
        F.coalesce(F.array_distinct(F.array_compact(column)), F.array(F.lit(None)))
    )


def _include_all_filters(metrics: DataFrame, filters: DataFrame) -> DataFrame:
    return filters.select("filter_id").join(metrics, "filter_id", "left")
