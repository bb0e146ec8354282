"""Queries that deduplicate staged observations and load them into a copy of the curated table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators import audit, clean, curation, quality, reports
from vacantia.operators.relational import join_lookup
from vacantia.operators.selection import select_postings
from vacantia.plans import maintain, transform
from vacantia.queries import inputs
from vacantia.queries.shared_sql import (
    CURATED_COLUMNS_SQL,
    IS_STORED_SQL,
    MARKERS_SQL,
    NEWEST_FIRST_SQL,
    PARSED_SQL,
    RAW_COLUMNS_SQL,
    SCREEN_SQL,
    STAGED_SQL,
    deduplicated_sql,
    dashboard_postings_sql,
)
from vacantia.runtime.scratch import create_scratch_folder
from vacantia.schemas import CURATED, VACANCY_KEY
from vacantia.sources.curated import read_curated
from vacantia.sources.staging import filter_load_day


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each vacancy and load date."""
    columns = ["ingest_id", "load_date", *VACANCY_KEY, "posting_date", "scraped_at"]
    with_dates = clean.resolve_posting_date(inputs.staged(spark, data_dir))
    return curation.latest_per_key(
        with_dates.select(*columns, "location", "salary"), within=["load_date"]
    )


LATEST_SIGHTINGS_SQL = f"""
SELECT ingest_id, load_date, job_titles, company, posting_date, scraped_at, location, salary,
    count(*) OVER vacancy AS group_rows
FROM {PARSED_SQL}
WINDOW vacancy AS (PARTITION BY load_date, job_titles, company)
QUALIFY row_number() OVER (vacancy ORDER BY {NEWEST_FIRST_SQL}, ingest_id) = 1"""


def known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (title, company) keys in the curated table."""
    return curation.distinct_vacancy_keys(inputs.stored(spark, data_dir))


KNOWN_KEYS_SQL = "SELECT DISTINCT job_titles, company FROM stored_postings"


def unseen_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged observations whose (title, company) key is not in the curated table."""
    new_postings = curation.exclude_existing(
        inputs.staged(spark, data_dir), inputs.stored(spark, data_dir)
    )
    return new_postings.select("ingest_id", "load_date", *VACANCY_KEY)


UNSEEN_POSTINGS_SQL = """
SELECT ingest_id, load_date, job_titles, company
FROM staged_postings ANTI JOIN stored_postings USING (job_titles, company)"""


def curated_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all staged rows as a single batch, ignoring existing postings."""
    return curation.curate(
        inputs.staged(spark, data_dir), inputs.geography(spark, data_dir)
    )


CURATED_STAGING_SQL = f"""
SELECT {CURATED_COLUMNS_SQL} FROM {deduplicated_sql(STAGED_SQL, f"{NEWEST_FIRST_SQL}, ingest_id")}"""


def top_provinces_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five provinces by average salary, computed directly from staging."""
    filtered = clean.drop_screening_text(inputs.staged(spark, data_dir))
    deduplicated = curation.select_new_vacancies(
        filtered.drop("qualifications", "type_work")
    )
    postings = clean.default_province(clean.parse_fields(deduplicated))
    return reports.top_paying_provinces(select_postings(postings))


TOP_PROVINCES_FROM_STAGING_SQL = f"""
WITH means AS (
    SELECT prov, avg(avg_salary) AS avg_salary FROM {dashboard_postings_sql(f"({CURATED_STAGING_SQL})")}
    GROUP BY prov
)
SELECT row_number() OVER (ORDER BY avg_salary DESC, prov)::INT AS rank, prov, avg_salary
FROM means QUALIFY rank <= 5"""


def curate_load_day(
    spark: SparkSession, data_dir: str, load_date: date | None = None
) -> DataFrame:
    """Return the postings added to the curated table for one load date (default: the latest)."""
    return transform.curate_load_day(*_job_inputs(spark, data_dir), load_date)


_LATEST_DAY_SQL = f"""(FROM {STAGED_SQL}
    WHERE load_date = (SELECT max(load_date) FROM staged_postings))"""

CURATE_LOAD_DAY_SQL = f"""
SELECT {CURATED_COLUMNS_SQL} FROM {deduplicated_sql(_LATEST_DAY_SQL, f"{NEWEST_FIRST_SQL}, ingest_id")}
ANTI JOIN stored_postings USING (job_titles, company)"""


def curate_overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated table after the latest load overwrites its posting date partitions."""
    staged, geography, path = _job_inputs(spark, data_dir)
    transform.curate_load_day(staged, geography, path, replace_dates=True)
    return read_curated(spark, path)


CURATE_OVERWRITE_PARTITIONS_SQL = f"""
WITH added AS ({CURATE_LOAD_DAY_SQL})
SELECT * FROM added
UNION ALL
SELECT * FROM stored_postings s
WHERE NOT EXISTS (FROM added WHERE added.posting_date IS NOT DISTINCT FROM s.posting_date)"""


def overwrite_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each date partition would gain and lose if the latest load overwrote it."""
    existing = inputs.stored(spark, data_dir)
    geography = inputs.geography(spark, data_dir)
    new_postings = curation.curate(
        filter_load_day(inputs.staged(spark, data_dir)), geography, existing
    )
    return quality.count_overwrite_losses(new_postings, existing)


OVERWRITE_LOSSES_SQL = f"""
SELECT posting_date, count(*) AS added,
    (SELECT count(*) FROM stored_postings k
        WHERE k.posting_date IS NOT DISTINCT FROM a.posting_date) AS lost
FROM ({CURATE_LOAD_DAY_SQL}) a GROUP BY posting_date"""


def backfill_curated(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return the curated table after backfilling a load date range (default: all)."""
    staged, geography, path = _job_inputs(spark, data_dir)
    transform.backfill_curated(staged, geography, path, first_day, last_day)
    return read_curated(spark, path)


BACKFILL_CURATED_SQL = f"""
SELECT * FROM stored_postings
UNION ALL
SELECT {CURATED_COLUMNS_SQL}
FROM {deduplicated_sql(STAGED_SQL, f"load_date, {NEWEST_FIRST_SQL}, ingest_id")} s
WHERE NOT {IS_STORED_SQL}"""


def upsert_latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated table after upserting staged rows, with each row's ``outcome``."""
    staged, geography, path = _job_inputs(spark, data_dir)
    changes = transform.upsert_latest_postings(staged, geography, path)
    outcomes = changes.select(*VACANCY_KEY, "outcome")
    merged = join_lookup(read_curated(spark, path), outcomes, VACANCY_KEY)
    return merged.select(*CURATED.names, "outcome").fillna({"outcome": "kept"})


UPSERT_LATEST_POSTINGS_SQL = f"""
WITH judged AS (
    SELECT s.*, CASE
        WHEN NOT {IS_STORED_SQL} THEN 'inserted'
        WHEN s.posting_date IS NOT NULL AND NOT EXISTS (
            FROM stored_postings k
            WHERE k.job_titles IS NOT DISTINCT FROM s.job_titles
              AND k.company IS NOT DISTINCT FROM s.company AND k.posting_date >= s.posting_date
        ) THEN 'updated' END AS outcome
    FROM ({CURATED_STAGING_SQL}) s
), changes AS (FROM judged WHERE outcome IS NOT NULL)
SELECT * FROM changes
UNION ALL
SELECT *, 'kept' FROM stored_postings k ANTI JOIN changes c
    ON k.job_titles IS NOT DISTINCT FROM c.job_titles
    AND k.company IS NOT DISTINCT FROM c.company"""


def refresh_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated table with coordinates refreshed from the geography table."""
    path = inputs.copy_curated_table(spark, data_dir)
    maintain.refresh_coordinates(inputs.geography(spark, data_dir), path)
    return read_curated(spark, path)


REFRESH_COORDINATES_SQL = """
SELECT s.* REPLACE (coalesce(p.lat, 0)::FLOAT AS lat, coalesce(p.long, 0)::FLOAT AS long)
FROM stored_postings s LEFT JOIN provinces p ON p.name = s.prov"""


def compact_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table without the duplicates from repeated and stale loads."""
    path = f"{create_scratch_folder(spark, 'compact')}/staging"
    return maintain.compact_staging(inputs.staged(spark, data_dir), path).drop(
        "file_id"
    )


COMPACT_STAGING_SQL = f"""
SELECT ingest_id, {RAW_COLUMNS_SQL}, load_date, count(*) OVER sighting AS copies
FROM {STAGED_SQL}
WINDOW sighting AS (PARTITION BY {RAW_COLUMNS_SQL})
QUALIFY row_number() OVER (sighting ORDER BY load_date, ingest_id) = 1"""


def _job_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, str]:
    staged = inputs.staged(spark, data_dir)
    geography = inputs.geography(spark, data_dir)
    return staged, geography, inputs.copy_curated_table(spark, data_dir)


def audit_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored postings that fail a curation rule, each with its violations."""
    tables = inputs.stored(spark, data_dir), inputs.geography(spark, data_dir)
    return maintain.audit_curated(*tables, create_scratch_folder(spark, "audit"))[0]


AUDIT_CURATED_SQL = f"""
SELECT s.*, concat_ws(',',
    if(coalesce(job_titles, '') IN {MARKERS_SQL} OR coalesce(company, '') IN {MARKERS_SQL},
        'no_key', NULL),
    if(count(*) OVER (PARTITION BY job_titles, company) > 1, 'repeated_key', NULL),
    if(posting_date IS NULL, 'no_date', NULL),
    if(avg_salary != (min_salary::BIGINT + max_salary) // 2, 'midpoint', NULL),
    if(s.lat != coalesce(p.lat, 0)::FLOAT OR s.long != coalesce(p.long, 0)::FLOAT,
        'coordinates', NULL),
    if(regexp_matches(qualifications, '{SCREEN_SQL}|[^a-z ]|^ |  | $'), 'text', NULL)) AS faults
FROM stored_postings s LEFT JOIN provinces p ON p.name = s.prov QUALIFY faults != ''"""


def impute_missing_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored postings with no geography match, inferring provinces from matched rows."""
    return audit.infer_unmatched_provinces(
        inputs.stored(spark, data_dir), inputs.geography(spark, data_dir)
    )


LOCATE_UNPLACED_POSTINGS_SQL = f"""
WITH homes AS (
    SELECT city, prov FROM stored_postings JOIN provinces ON name = prov
    WHERE city != 'UNKNOWN' AND city NOT IN {MARKERS_SQL}
    GROUP BY city, prov QUALIFY count(*) > sum(count(*)) OVER (PARTITION BY city) / 2
), found AS (
    SELECT job_titles, company, posting_date, s.city, s.prov,
        CASE WHEN p.name IS NOT NULL THEN 'city_is_province'
            WHEN a.prov IS NOT NULL THEN 'prov_is_city'
            WHEN b.prov IS NOT NULL THEN 'known_city' ELSE 'unresolved' END AS basis,
        coalesce(p.name, a.prov, b.prov) AS found_prov
    FROM stored_postings s LEFT JOIN provinces p ON p.name = s.city
    LEFT JOIN homes a ON a.city = s.prov LEFT JOIN homes b ON b.city = s.city
    WHERE s.prov NOT IN (SELECT name FROM provinces)
)
SELECT found.*, coalesce(lat, 0)::FLOAT AS lat, coalesce(long, 0)::FLOAT AS long
FROM found LEFT JOIN provinces ON name = found_prov"""
