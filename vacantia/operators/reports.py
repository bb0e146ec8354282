"""Labour-market reports for the dashboard panels.

Each takes selected postings (see ``selection.select_postings``). Groups with a null key are
excluded, and undisclosed salaries count as 0 in every minimum and mean.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions import money
from vacantia.operators.relational import (
    join_lookup,
    add_row_numbers,
    filter_not_null,
    top_k_rows,
    total,
)

# Metres of marker radius per posting on the map.
MARKER_METRES_PER_POSTING = 2000

# Grouping dimensions for the salary rankings.
SALARY_DIMENSIONS = ("company", "prov", "classification")

SALARY_COLUMNS = ("min_salary", "max_salary", "avg_salary")


def kpi_aggregates() -> list[Column]:
    """Return the aggregate expressions for the dashboard KPIs. Titles are not deduplicated."""
    return [
        F.count("job_titles").alias("total_job_titles"),
        F.count_distinct("company").alias("total_companies"),
        F.min("min_salary").alias("min_salary"),
        F.max("max_salary").alias("max_salary"),
        F.avg("avg_salary").alias("avg_salary"),
    ]


def format_rupiah(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add ``<column>_label``, such as 'Rp 1,234,568', for each amount column."""
    return df.withColumns(
        {f"{name}_label": money.rupiah_label(name) for name in columns}
    )


def kpi_summary(postings: DataFrame) -> DataFrame:
    """Return a single row of KPIs, with a rupiah label for each amount."""
    return format_rupiah(postings.agg(*kpi_aggregates()), SALARY_COLUMNS)


def kpi_cube(
    postings: DataFrame,
    dimensions: Sequence[str] = ("prov", "classification", "type_work"),
) -> DataFrame:
    """Compute the KPIs for every subset of the dimensions, identified by ``grouped_by``."""
    label = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    cube = postings.cube(*dimensions).agg(label.alias("grouped_by"), *kpi_aggregates())
    other_columns = [name for name in cube.columns if name != "grouped_by"]
    return cube.replace("", "all", "grouped_by").select("grouped_by", *other_columns)


def count_by_province(postings: DataFrame) -> DataFrame:
    """Count postings per province."""
    return _aggregate_by(postings, ["prov"], F.count("*").alias("job_count"))


def province_coordinates(postings: DataFrame) -> DataFrame:
    """Return the distinct coordinate pairs for each province."""
    return filter_not_null(postings, "prov").select("prov", "lat", "long").distinct()


def province_map(postings: DataFrame) -> DataFrame:
    """Return one marker per province and coordinate pair, sized by the province's posting count."""
    return map_markers(province_coordinates(postings), count_by_province(postings))


def map_markers(coordinates: DataFrame, counts: DataFrame) -> DataFrame:
    """Build map markers from the output of ``province_coordinates`` and ``count_by_province``."""
    markers = join_lookup(coordinates, counts, ["prov"])
    radius = F.col("job_count") * MARKER_METRES_PER_POSTING
    return markers.select("prov", "job_count", "lat", "long", radius.alias("radius"))


def map_center(postings: DataFrame) -> DataFrame:
    """Return the unweighted mean position of the map markers."""
    return province_coordinates(postings).agg(
        F.avg("lat").alias("lat"), F.avg("long").alias("long")
    )


def order_by_count(counts: DataFrame, key: str, count_column: str) -> DataFrame:
    """Add each group's ``position`` by descending count, breaking ties by key."""
    return add_row_numbers(counts, [F.desc(count_column), key])


def count_by_work_type(postings: DataFrame) -> DataFrame:
    """Count postings per employment type."""
    return _aggregate_by(postings, ["type_work"], F.count("*").alias("count"))


def work_type_share(postings: DataFrame) -> DataFrame:
    """Return each employment type's posting count, position and percentage to two decimals."""
    counts = order_by_count(count_by_work_type(postings), "type_work", "count")
    return with_percent(counts, total(counts, F.sum("count")))


def with_percent(counts: DataFrame, total_count: Column) -> DataFrame:
    """Add each employment type's percentage of ``total_count`` to the ranked counts."""
    percent = F.col("count") / total_count * 100
    return counts.select(
        "type_work", "count", (F.rint(percent * 100) / 100).alias("percent"), "position"
    )


def count_by_classification(postings: DataFrame) -> DataFrame:
    """Count postings with a non-null title per classification."""
    return _aggregate_by(postings, ["classification"], _job_count())


def count_by_company(postings: DataFrame) -> DataFrame:
    """Count postings per company, including those with a null title."""
    return _aggregate_by(postings, ["company"], F.count("*").alias("job_count"))


def vacancies_by_classification(postings: DataFrame) -> DataFrame:
    """Rank all classifications by job count."""
    return order_by_count(
        count_by_classification(postings), "classification", "job_count"
    )


def vacancies_by_company(postings: DataFrame) -> DataFrame:
    """Rank all companies by job count."""
    return order_by_count(count_by_company(postings), "company", "job_count")


def count_by_province_classification(postings: DataFrame) -> DataFrame:
    """Count postings with a non-null title per observed province and classification pair."""
    return _aggregate_by(postings, ["prov", "classification"], _job_count())


def salary_by_group(
    postings: DataFrame, dimensions: Sequence[str] = SALARY_DIMENSIONS
) -> DataFrame:
    """Compute the mean salary and non-null title count per value of each dimension, in one pass."""
    by_dimension = postings.unpivot(
        ["job_titles", "avg_salary"], list(dimensions), "dimension", "group_name"
    )
    return _aggregate_by(
        by_dimension, ["dimension", "group_name"], _mean_salary(), _job_count()
    )


def top_paying_groups(
    postings: DataFrame, k: int = 5, dimensions: Sequence[str] = SALARY_DIMENSIONS
) -> DataFrame:
    """Return the top ``k`` values per dimension by mean salary, with no minimum posting count."""
    return top_salary_groups(salary_by_group(postings, dimensions), k)


def top_salary_groups(mean_salaries: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` rows per dimension from the output of ``salary_by_group``."""
    top_k = top_k_rows(
        mean_salaries, k, [F.desc("avg_salary"), "group_name"], within=["dimension"]
    )
    return top_k.select("dimension", "rank", "group_name", "avg_salary")


def top_paying(
    postings: DataFrame, key: str, k: int = 5, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` values of ``key`` by mean salary, overall or per group."""
    mean_salaries = _aggregate_by(postings, [*within, key], _mean_salary())
    top_k = top_k_rows(mean_salaries, k, [F.desc("avg_salary"), key], within)
    return top_k.select(*within, "rank", key, "avg_salary")


def top_paying_companies(postings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` companies by mean salary."""
    return top_paying(postings, "company", k)


def top_paying_provinces(postings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` provinces by mean salary. The unknown province is ranked too."""
    return top_paying(postings, "prov", k)


def top_paying_classifications(postings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` classifications by mean salary."""
    return top_paying(postings, "classification", k)


def _aggregate_by(
    postings: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    return filter_not_null(postings, *keys).groupBy(*keys).agg(*aggregates)


def _job_count() -> Column:
    return F.count("job_titles").alias("job_count")


def _mean_salary() -> Column:
    return F.avg("avg_salary").alias("avg_salary")
