"""Track vacancy state and history. Records with a null title or company are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from vacantia.board import BOARD_VOCABULARY, BoardVocabulary
from vacantia.functions.dates import utc_date
from vacantia.operators.clean import (
    extract_classification,
    normalize_missing,
    parse_salary_range,
)
from vacantia.operators.relational import (
    first_per_key,
    has_hot_key,
    filter_not_null,
    total,
)
from vacantia.runtime.scratch import materialize
from vacantia.schemas import VACANCY_KEY


def vacancy_state(staged: DataFrame) -> DataFrame:
    """Return each vacancy's first and last scrape times and its latest location and salary.

    Supports both batch and streaming DataFrames.
    """
    records = filter_not_null(staged, *VACANCY_KEY).select(
        *VACANCY_KEY,
        F.col("scraped_at").alias("last_seen"),
        "ingest_id",
        "location",
        "salary",
    )
    latest = first_per_key(
        records,
        VACANCY_KEY,
        [-F.unix_micros("last_seen"), "ingest_id"],
        F.min("last_seen").alias("first_seen"),
    )
    return latest.select(
        *VACANCY_KEY, "first_seen", "last_seen", "ingest_id", "location", "salary"
    )


def posting_spells(staged: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Sessionize each vacancy's records into spells: continuous periods in which it was listed."""
    record_count = F.count_distinct("ingest_id").alias("sightings")
    return _group_days_by_spell(staged, max_gap_days, record_count).agg(
        F.min("day").alias("first_seen"),
        F.max("day").alias("last_seen"),
        F.count("*").alias("days_seen"),
        F.sum("sightings").alias("sightings"),
    )


def open_vacancies_by_day(staged: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Count the open, ``opened`` and ``closed`` spells per classification and day.

    A spell takes the classification of its earliest record, or '' if that is missing. ``closed``
    is null for days so recent that a spell ending on them could still continue.
    """
    earliest = F.min(F.struct("scraped_at", "ingest_id", "classification")).alias(
        "earliest"
    )
    spells = _group_days_by_spell(staged, max_gap_days, earliest).agg(
        F.min("earliest")["classification"].alias("classification"),
        F.array(F.min("day"), F.max("day")).alias("ends"),
    )
    changes = (
        normalize_missing(extract_classification(spells), ["classification"])
        .fillna("", "classification")
        .select("classification", F.posexplode("ends").alias("is_end", "day"))
        .groupBy("classification", "day")
        .agg(
            F.sum(1 - F.col("is_end")).alias("opened"), F.sum("is_end").alias("closed")
        )
    )
    # Window partitions hold at most one row per day. Counts are forward-filled to the next change.
    window = Window.partitionBy("classification").orderBy("day")
    forward_filled = changes.withColumns(
        {
            "left_open": F.sum(F.col("opened") - F.col("closed")).over(window),
            "days": F.coalesce(F.datediff(F.lead("day").over(window), "day"), F.lit(1)),
        }
    ).withColumn("later", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
    day = F.date_add("day", "later")
    is_change_day = (F.col("later") == 0).cast("int")
    closed = F.col("closed") * is_change_day
    is_final = (
        F.datediff(total(staged, F.max(utc_date("scraped_at"))), day) >= max_gap_days
    )
    return forward_filled.select(
        day.alias("day"),
        "classification",
        (F.col("left_open") + closed).alias("open_vacancies"),
        (F.col("opened") * is_change_day).alias("opened"),
        F.when(is_final, closed).alias("closed"),
    ).filter(F.col("open_vacancies") > 0)


def _group_days_by_spell(
    staged: DataFrame, max_gap_days: int, daily_agg: Column
) -> GroupedData:
    """Aggregate each vacancy's records by day, then group the days into spells.

    Aggregating first limits each window partition to one row per calendar day, even for hot
    keys.
    """
    days = filter_not_null(staged, *VACANCY_KEY).groupBy(
        *VACANCY_KEY, utc_date("scraped_at").alias("day")
    )
    window = Window.partitionBy(*VACANCY_KEY).orderBy("day")
    gap = F.datediff("day", F.lag("day").over(window))
    cumulative_breaks = F.count_if(F.col("gap") > max_gap_days).over(window)
    return (
        days.agg(daily_agg)
        .withColumn("gap", gap)
        .withColumn("spell_no", (cumulative_breaks + 1).cast("int"))
        .groupBy(*VACANCY_KEY, "spell_no")
    )


def salary_history(
    staged: DataFrame, wording: BoardVocabulary = BOARD_VOCABULARY
) -> DataFrame:
    """Build an SCD Type 2 history of each vacancy's advertised salary.

    Each version is valid from its first scrape until the next change. All steps share one shuffle
    by vacancy key. Only hot keys, which have too many records for one task, are processed by day.
    """
    records = parse_salary_range(filter_not_null(staged, *VACANCY_KEY), wording).select(
        *VACANCY_KEY, "scraped_at", "ingest_id", "min_salary", "max_salary"
    )
    is_hot = has_hot_key(records, VACANCY_KEY)
    # Sorting makes equal titles and companies adjacent, which improves shuffle compression.
    non_skewed = (
        records.filter(~is_hot)
        .sortWithinPartitions(*VACANCY_KEY)
        .repartition(*VACANCY_KEY)
    )
    versions = filter_not_null(
        _salary_runs(non_skewed, VACANCY_KEY), "valid_from"
    ).select(
        *VACANCY_KEY,
        F.col("stretch_no").alias("version_no"),
        "pay.*",
        "valid_from",
        F.col("stretch_end").alias("valid_to"),
    )
    return versions.union(_build_salary_versions_by_day(records.filter(is_hot)))


def _salary_runs(sightings: DataFrame, within: Sequence[str]) -> DataFrame:
    """Number the runs of consecutive equal salaries, per vacancy or per vacancy and ``day``."""
    scrapes = first_per_key(
        sightings, [*VACANCY_KEY, "scraped_at"], ["ingest_id"]
    ).select(
        *VACANCY_KEY,
        utc_date("scraped_at").alias("day"),
        F.col("scraped_at").alias("valid_from"),
        F.struct("min_salary", "max_salary").alias("pay"),
    )
    window = Window.partitionBy(*within).orderBy("valid_from")
    return (
        scrapes.withColumn("pay_before", F.lag("pay").over(window))
        .filter(~F.equal_null("pay", "pay_before"))
        .select(
            *scrapes.columns,
            F.row_number().over(window).alias("stretch_no"),
            F.lead("valid_from").over(window).alias("stretch_end"),
        )
    )


def _build_salary_versions_by_day(sightings: DataFrame) -> DataFrame:
    """Build salary versions for vacancies with any number of scrapes and changes.

    No window partition holds all of a vacancy's scrapes. Changes are detected within each day, and
    only daily summaries are compared across days.
    """
    day_keys = [*VACANCY_KEY, "day"]
    salary_runs = materialize(_salary_runs(sightings, day_keys), "pay-stretches")
    version_no = F.col("versions_before") + F.col("stretch_no") - F.col("carried_over")
    return (
        salary_runs.join(_summarize_daily_runs(salary_runs).hint("merge"), day_keys)
        .filter(F.col("stretch_no") > F.col("carried_over"))
        .select(
            *VACANCY_KEY,
            version_no.cast("int").alias("version_no"),
            "pay.*",
            "valid_from",
            F.coalesce("stretch_end", "change_later").alias("valid_to"),
        )
    )


def _summarize_daily_runs(salary_runs: DataFrame) -> DataFrame:
    """For each vacancy and day, count earlier versions and find the next change on a later day.

    ``carried_over`` is 1 if the day's first run continues the previous observed day's version.
    """
    days = salary_runs.groupBy(*VACANCY_KEY, "day").agg(
        F.count("*").alias("stretches"),
        F.min_by("pay", "stretch_no").alias("first_pay"),
        F.max_by("pay", "stretch_no").alias("last_pay"),
        F.min("valid_from").alias("first_start"),
        F.min("stretch_end").alias("second_start"),
    )
    window = Window.partitionBy(*VACANCY_KEY).orderBy("day")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(F.desc("day"))
    carried_over = F.col("carried_over")
    is_continuation = F.equal_null("first_pay", F.lag("last_pay").over(window))
    new_version_count = F.col("stretches") - carried_over
    first_change = F.when(carried_over == 1, F.col("second_start")).otherwise(
        F.col("first_start")
    )
    return days.withColumn("carried_over", is_continuation.cast("int")).select(
        *VACANCY_KEY,
        "day",
        "carried_over",
        F.zeroifnull(F.sum(new_version_count).over(preceding_window)).alias(
            "versions_before"
        ),
        F.min(first_change).over(following_window).alias("change_later"),
    )
