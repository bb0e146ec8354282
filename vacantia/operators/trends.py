"""Time series reports. Each takes selected postings and excludes those with a null date."""

import json
from collections.abc import Iterator, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.functions.dates import format_day_first
from vacantia.operators.relational import filter_not_null, total


def add_date_labels(df: DataFrame) -> DataFrame:
    """Cast ``posting_date`` to a date if it is an ISO string, and add ``posting_date_str``."""
    day = F.to_date("posting_date")
    return df.withColumns(
        {"posting_date": day, "posting_date_str": format_day_first(day)}
    )


def daily_postings(postings: DataFrame) -> DataFrame:
    """Count postings per date, omitting dates with no postings."""
    by_date = filter_not_null(postings, "posting_date").groupBy("posting_date")
    return add_date_labels(by_date.agg(F.count("*").alias("total_postings")))


def peak_day(postings: DataFrame) -> DataFrame:
    """Return the date with the most postings, breaking ties by earliest date."""
    return get_busiest_day(daily_postings(postings))


def get_busiest_day(daily_counts: DataFrame) -> DataFrame:
    """Return the ``daily_postings`` row with the highest count, breaking ties by earliest date."""
    return daily_counts.orderBy(F.desc("total_postings"), "posting_date").limit(1)


def daily_by_classification(postings: DataFrame) -> DataFrame:
    """Count postings per observed date and classification pair."""
    group_keys = ["posting_date", "classification"]
    return filter_not_null(postings, *group_keys).groupBy(*group_keys).count()


def classification_grid(postings: DataFrame) -> DataFrame:
    """Count postings for every classification on every observed date, filling gaps with 0."""
    counts = daily_by_classification(postings)
    # The date list has at most one entry per day, regardless of data volume.
    return fill_grid(counts, total(counts, F.collect_set("posting_date")))


def fill_grid(counts: DataFrame, all_dates: Column) -> DataFrame:
    """Add a zero-count row for each date in ``all_dates`` that a classification is missing."""
    by_class = counts.groupBy("classification").agg(
        F.collect_list(F.struct("posting_date", "count")).alias("cells")
    )
    zero_counts = F.transform(
        "missing_dates",
        lambda day: F.struct(
            day.alias("posting_date"), F.lit(0).cast("bigint").alias("count")
        ),
    )
    return (
        by_class.withColumn(
            "missing_dates", F.array_except(all_dates, "cells.posting_date")
        )
        .select("classification", F.inline(F.concat("cells", zero_counts)))
        .select(*counts.columns)
    )


def classification_trend(
    postings: DataFrame, classes: Sequence[str] | None = None
) -> DataFrame:
    """Return daily counts in date order, with one column per classification (all by default)."""
    counts = daily_by_classification(postings)
    names = (
        chain.from_iterable(iter_class_blocks(counts)) if classes is None else classes
    )
    return pivot_classes(counts, list(dict.fromkeys(names)))


def iter_class_blocks(counts: DataFrame, batch_size: int = 1000) -> Iterator[list[str]]:
    """Yield batches of classifications in ascending order. Always yields at least one batch."""
    remaining = names = counts.select("classification").distinct()
    while True:
        batch = [
            name for (name,) in remaining.orderBy("classification").take(batch_size + 1)
        ]
        yield batch[:batch_size]
        if len(batch) <= batch_size:
            return
        remaining = names.filter(F.col("classification") >= batch[batch_size])


def pivot_classes(counts: DataFrame, classes: list[str]) -> DataFrame:
    """Pivot counts to one row per date, in ascending order, and one column per classification.

    Spark column names are case-insensitive. A column renamed to avoid a collision keeps its
    original classification in its metadata.
    """
    is_requested = F.array_contains(_array_literal(classes), F.col("classification"))
    map_entry = F.when(is_requested, F.struct("classification", "count"))
    values = F.transform(
        _array_literal(classes), lambda name: F.zeroifnull(F.col("cells")[name])
    )
    # Use positional column names until the end, since classifications may contain dots or quotes.
    pivoted = (
        counts.groupBy("posting_date")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("cells"))
        .select("posting_date", values.alias("counts"))
        # There is only one row per calendar day, so it is safe to sort in a single partition.
        .repartition(1)
        .sortWithinPartitions("posting_date")
        .selectExpr(
            "posting_date", *(f"counts[{i}] AS c{i}" for i in range(len(classes)))
        )
    )
    names = _distinct_column_names(["posting_date", *classes])
    for i, (name, original_name) in enumerate(zip(names[1:], classes, strict=True)):
        if name != original_name:
            pivoted = pivoted.withMetadata(f"c{i}", {"classification": original_name})
    return pivoted.toDF(*names)


def unpivot_classes(pivoted: DataFrame) -> DataFrame:
    """Unpivot the output of ``pivot_classes`` into counts by date and classification."""
    classes = [
        field.metadata.get("classification", field.name)
        for field in pivoted.schema.fields[1:]
    ]
    aliases = [f"c{i}" for i in range(len(classes))]
    counts = F.expr(f"array({', '.join(aliases)})").cast("array<bigint>")
    entries = F.inline(F.arrays_zip(_array_literal(classes), counts)).alias(
        "classification", "count"
    )
    return pivoted.toDF("posting_date", *aliases).select("posting_date", entries)


def weekly_class_growth(postings: DataFrame) -> DataFrame:
    """Compute weekly posting count, growth and share per classification. Weeks start on Monday."""
    weekly = (
        filter_not_null(postings, "posting_date", "classification")
        .groupBy("classification", F.trunc("posting_date", "week").alias("week_start"))
        .agg(F.count("*").alias("postings"))
    )
    previous_week = (
        Window.partitionBy("classification")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    current = F.col("postings")
    previous = F.col("previous_postings")
    return (
        weekly.withColumn(
            "previous_postings", F.zeroifnull(F.sum(current).over(previous_week))
        )
        .withColumn("growth", F.try_divide(current - previous, previous))
        .withColumn(
            "share", current / F.sum(current).over(Window.partitionBy("week_start"))
        )
    )


def _array_literal(names: list[str]) -> Column:
    """Build an array literal with one JVM call instead of several per element."""
    return F.from_json(F.lit(json.dumps(names)), "array<string>")


def _distinct_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to any name that collides case-insensitively with an earlier one."""
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())
