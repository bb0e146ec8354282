"""Validate stored postings against the curation rules and infer unmatched provinces."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.board import (
    MISSING_MARKERS,
    UNKNOWN_PROVINCE,
    BOARD_VOCABULARY,
    BoardVocabulary,
)
from vacantia.functions.money import midpoint
from vacantia.functions.text import normalize_words
from vacantia.operators import clean
from vacantia.operators.curation import enrich_geography
from vacantia.operators.relational import join_lookup
from vacantia.schemas import CURATED, VACANCY_KEY

VALIDATION_RULES = (
    "no_key",
    "repeated_key",
    "no_date",
    "midpoint",
    "coordinates",
    "text",
)


def find_violations(
    curated: DataFrame,
    geography: DataFrame,
    vocabulary: BoardVocabulary = BOARD_VOCABULARY,
) -> DataFrame:
    """Return rows that fail validation, with the failed rules comma-separated in ``faults``."""
    duplicate_keys = curated.groupBy(*VACANCY_KEY).count().filter(F.col("count") > 1)
    stored = join_lookup(curated, duplicate_keys, VACANCY_KEY).withColumn(
        "stored", F.struct(*CURATED.names)
    )
    failure_conditions = (
        _is_missing("job_titles") | _is_missing("company"),
        F.isnotnull("count"),
        F.isnull("posting_date"),
        ~F.equal_null("avg_salary", midpoint(F.col("min_salary"), F.col("max_salary"))),
        ~(F.equal_null("lat", "stored.lat") & F.equal_null("long", "stored.long")),
        ~clean.passes_screening(vocabulary)
        | (normalize_words("qualifications") != F.col("qualifications")),
    )
    failed_rules = F.concat_ws(",", *map(F.when, failure_conditions, VALIDATION_RULES))
    return (
        clean.default_coordinates(enrich_geography(stored, geography))
        # The explode blocks predicate pushdown, so the filter doesn't re-evaluate the rules.
        .select("stored.*", F.explode(F.array(failed_rules)).alias("faults")).filter(
            F.col("faults") != ""
        )
    )


def count_violations(violations: DataFrame, rows_checked: int) -> DataFrame:
    """Return one row per rule with its violation count (``faulty_rows``) and ``rows_checked``."""
    counts = violations.agg(
        *(
            F.count_if(F.array_contains(F.split("faults", ","), rule)).alias(rule)
            for rule in VALIDATION_RULES
        )
    )
    counts_by_rule = counts.unpivot([], list(VALIDATION_RULES), "fault", "faulty_rows")
    return counts_by_rule.withColumn("rows_checked", F.lit(rows_checked).cast("bigint"))


def infer_unmatched_provinces(curated: DataFrame, geography: DataFrame) -> DataFrame:
    """Return postings with no match in ``geography``, with an inferred province and its ``basis``.

    A province-only location is parsed into ``city``, and the city of a three-part address into
    ``prov``, so both columns are checked. A city maps to the province named by the majority of its
    matched postings.
    """
    provinces = geography.select(F.col("name").alias("prov"))
    province_by_city = _majority_province_by_city(
        curated.join(provinces, "prov", "left_semi")
    )
    lookups = {
        "city_is_province": ("city", provinces.select("prov", "prov")),
        "prov_is_city": ("prov", province_by_city),
        "known_city": ("city", province_by_city),
    }
    unmatched = curated.join(provinces, "prov", "left_anti")
    base_columns = [*VACANCY_KEY, "posting_date", "city", "prov"]
    candidates = unmatched.select(*base_columns)
    for basis, (join_key, lookup) in lookups.items():
        candidates = join_lookup(candidates, lookup.toDF(join_key, basis), [join_key])
    first_match = F.coalesce(
        *(F.when(F.isnotnull(name), name) for name in lookups), F.lit("unresolved")
    )
    inferred = candidates.select(
        *base_columns,
        first_match.alias("basis"),
        F.coalesce(*lookups).alias("found_prov")
    )
    coordinates = geography.select(F.col("name").alias("found_prov"), "lat", "long")
    return clean.default_coordinates(join_lookup(inferred, coordinates, ["found_prov"]))


def _majority_province_by_city(matched: DataFrame) -> DataFrame:
    """Map each ``city`` to the ``prov`` that appears in more than half of its postings."""
    with_city = matched.filter(
        ~_is_missing("city") & (F.col("city") != UNKNOWN_PROVINCE)
    )
    # Each window partition has at most one row per province.
    city_total = F.sum("count").over(Window.partitionBy("city"))
    counts = with_city.groupBy("city", "prov").count().withColumn("in_city", city_total)
    return counts.filter(2 * F.col("count") > F.col("in_city")).select("city", "prov")


def _is_missing(column: str) -> Column:
    return F.isnull(column) | F.col(column).isin(*MISSING_MARKERS)
