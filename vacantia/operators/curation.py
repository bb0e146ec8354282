"""Curate scraped records into postings: filter, deduplicate, exclude existing keys and geocode."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.board import BOARD_VOCABULARY, BoardVocabulary
from vacantia.operators import clean
from vacantia.operators.relational import first_per_key, join_lookup, filter_not_null
from vacantia.schemas import RAW, VACANCY_KEY


def enrich_geography(postings: DataFrame, geography: DataFrame) -> DataFrame:
    """Look up ``lat`` and ``long`` by exact province name. Unmatched rows get nulls."""
    coordinates = geography.select(F.col("name").alias("prov"), "lat", "long")
    return postings.drop("lat", "long").join(coordinates, "prov", "left")


def locate(postings: DataFrame, geography: DataFrame) -> DataFrame:
    """Add province coordinates, then fill missing coordinates and provinces with defaults."""
    return clean.default_province(
        clean.default_coordinates(enrich_geography(postings, geography))
    )


def distinct_vacancy_keys(curated: DataFrame) -> DataFrame:
    """Return the distinct (title, company) keys in the curated table."""
    return curated.select(*VACANCY_KEY).distinct()


def exclude_existing(
    records: DataFrame, curated: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Return the records whose (title, company) key is not in ``curated``.

    A null title or company matches a stored null only if ``null_safe`` is set.
    """
    return join_lookup(
        records,
        distinct_vacancy_keys(_filter_joinable(curated, null_safe)),
        VACANCY_KEY,
        "left_anti",
    )


def latest_per_key(
    records: DataFrame,
    within: Sequence[str] = (),
    tie_breakers: Sequence[str] = ("ingest_id",),
) -> DataFrame:
    """Return each vacancy's latest record by ``posting_date``, with a ``group_rows`` count.

    A null date ranks as the latest, and null keys group together. ``within`` lists additional
    grouping columns, such as the load date.
    """
    group_rows = F.count("*").alias("group_rows")
    return first_per_key(
        records, [*within, *VACANCY_KEY], _newest_first(tie_breakers), group_rows
    )


def deduplicate_staged(staged: DataFrame) -> DataFrame:
    """Deduplicate staged records, keeping the earliest load and the row count as ``copies``."""
    records = staged.select("ingest_id", *RAW.names, "load_date", "file_id")
    load_order = ["load_date", "ingest_id", "file_id"]
    return first_per_key(records, RAW.names, load_order, F.count("*").alias("copies"))


def select_new_vacancies(
    records: DataFrame,
    existing: DataFrame | None = None,
    *,
    null_safe: bool = False,
    day_by_day: bool = False,
    tie_breakers: Sequence[str] = ("ingest_id",),
    wording: BoardVocabulary = BOARD_VOCABULARY,
) -> DataFrame:
    """Return the latest record for each vacancy that is not in ``existing``.

    With ``day_by_day``, only the vacancy's earliest load date is considered, which reproduces
    daily incremental curation in a single pass. A null title or company matches a stored null
    only if ``null_safe`` is set.
    """
    # A struct join key is never null, so the anti join reuses the aggregation's partitioning.
    vacancy_key = F.struct(*VACANCY_KEY).alias("_vacancy")
    dated = clean.resolve_posting_date(records, wording)
    order = _newest_first(tie_breakers)
    latest = first_per_key(
        dated.select(vacancy_key, "*").drop(
            *VACANCY_KEY, "dates", "time_value", "time_unit"
        ),
        ["_vacancy"],
        ["load_date", *order] if day_by_day else order,
    )
    if existing is not None:
        existing_keys = (
            _filter_joinable(existing, null_safe).select(vacancy_key).distinct()
        )
        latest = latest.join(existing_keys, "_vacancy", "left_anti")
    return latest.select("_vacancy.*", "*").drop("_vacancy")


def curate(
    records: DataFrame,
    geography: DataFrame,
    existing: DataFrame | None = None,
    *,
    null_safe: bool = False,
    day_by_day: bool = False,
    tie_breakers: Sequence[str] = ("ingest_id",),
    wording: BoardVocabulary = BOARD_VOCABULARY,
) -> DataFrame:
    """Build one curated posting for each vacancy in ``records`` that is not in ``existing``.

    Records containing screening questions are dropped before deduplication, so an older valid
    record is used instead. Options are passed to ``select_new_vacancies``, and only the selected
    records are fully parsed.
    """
    new_vacancies = select_new_vacancies(
        clean.drop_screening_text(records, wording),
        existing,
        null_safe=null_safe,
        day_by_day=day_by_day,
        tie_breakers=tie_breakers,
        wording=wording,
    )
    return (
        clean.parse_fields(new_vacancies, wording)
        .transform(clean.clean_text)
        .transform(locate, geography)
        .transform(clean.project_curated)
    )


def restore_postings(archived: DataFrame, curated: DataFrame) -> DataFrame:
    """Restore vacancies missing from ``curated`` using their latest record in a parsed snapshot.

    CSV cannot distinguish a missing-value marker from a null, so the two match in join keys.
    Defaults lost in the CSV are reapplied, and the screening-question filter is not applied.
    """
    order = [-F.unix_date("posting_date"), "file_id", "record_no"]
    latest = first_per_key(archived, VACANCY_KEY, order)
    return (
        exclude_existing(
            latest, clean.normalize_missing(curated, VACANCY_KEY), null_safe=True
        )
        .fillna({"qualifications": "", "min_salary": 0, "max_salary": 0})
        .transform(clean.default_province)
        .transform(clean.default_coordinates)
        .transform(clean.salary_midpoint)
        .transform(clean.project_curated)
    )


def classify_upserts(candidates: DataFrame, curated: DataFrame) -> DataFrame:
    """Return the candidates to upsert, with ``outcome`` set to 'inserted' or 'updated'.

    A candidate updates an existing vacancy if its date is non-null and later than every date
    stored for that vacancy.
    """
    existing_dates = curated.groupBy(*VACANCY_KEY).agg(
        F.max("posting_date").alias("_stored_date"), F.lit(True).alias("_stored")
    )
    is_newer = F.coalesce(
        F.col("posting_date") > F.col("_stored_date"), F.isnotnull("posting_date")
    )
    outcome = F.when(F.isnull("_stored"), "inserted").when(is_newer, "updated")
    return (
        join_lookup(candidates, existing_dates, VACANCY_KEY)
        .select(*candidates.columns, outcome.alias("outcome"))
        .filter(F.isnotnull("outcome"))
    )


def _newest_first(tie_breakers: Sequence[str]) -> list[Column | str]:
    """Return ascending sort keys: latest posting date (nulls first), latest scrape, lowest IDs."""
    return [-F.unix_date("posting_date"), -F.unix_micros("scraped_at"), *tie_breakers]


def _filter_joinable(curated: DataFrame, null_safe: bool) -> DataFrame:
    return curated if null_safe else filter_not_null(curated, *VACANCY_KEY)
