"""Data quality, history and cardinality queries over the staged postings."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators import entities, history, quality, sketches
from vacantia.queries import inputs
from vacantia.queries.shared_sql import (
    IS_STORED_SQL,
    PARSED_SQL,
    SCREEN_SQL,
    STAGED_SQL,
    null_if_missing_sql,
)


def classification_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged postings and distinct vacancies by classification and subclass."""
    return quality.classification_catalog(inputs.staged(spark, data_dir))


CLASSIFICATION_CATALOG_SQL = r"""
SELECT regexp_extract(s.classification, '(?s)\((.*?)\)', 1) AS classification,
    trim(split_part(s.classification, '(', 1), ' ') AS subclass,
    count(DISTINCT ingest_id) AS sightings, count(DISTINCT [job_titles, company]) AS vacancies
FROM staged_postings s WHERE s.classification IS NOT NULL
GROUP BY 1, 2"""


def curation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged, screened-out, duplicate, existing and added rows per load date."""
    return quality.curation_funnel(
        inputs.staged(spark, data_dir), inputs.stored(spark, data_dir)
    )


CURATION_FUNNEL_SQL = f"""
WITH judged AS (
    SELECT load_date, pass, [job_titles, company] AS vacancy,
        {IS_STORED_SQL}
            OR load_date > min(load_date) FILTER (pass) OVER (PARTITION BY job_titles, company)
            AS is_known
    FROM {PARSED_SQL} s
)
SELECT load_date, count(*) AS staged, count(*) FILTER (NOT pass) AS screened_out,
    count(*) FILTER (pass) - count(DISTINCT vacancy) FILTER (pass) AS duplicates,
    count(DISTINCT vacancy) FILTER (pass AND is_known) AS known,
    count(DISTINCT vacancy) FILTER (pass AND NOT is_known) AS added
FROM judged GROUP BY load_date"""


def parse_fallbacks_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fallbacks to default values per load date. A rise indicates a source format change."""
    return quality.parse_fallbacks_by_day(inputs.staged(spark, data_dir))


PARSE_FALLBACKS_BY_DAY_SQL = f"""
SELECT load_date, count(*) AS staged,
    count(*) FILTER (time_unit IN ('detik', 'menit', 'jam', 'hari') IS NOT TRUE) AS default_age,
    count(*) FILTER (prov = 'UNKNOWN') AS unknown_province,
    count(*) FILTER (coalesce(classification, '') = '') AS no_class,
    count(*) FILTER (salary IS NULL) AS no_salary,
    count(*) FILTER (salary IS NOT NULL AND min_salary = 0 AND max_salary = 0) AS unread_salary,
    count(*) FILTER ((min_salary = 0) <> (max_salary = 0)) AS one_sided_salary
FROM {PARSED_SQL} GROUP BY load_date"""


def salary_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw salary formats, to help extend the parser."""
    return quality.salary_formats(inputs.staged(spark, data_dir))


SALARY_FORMATS_SQL = f"""
SELECT regexp_replace(salary, '[0-9]+', '9', 'g') AS format, count(*) AS staged,
    count(*) FILTER (min_salary = 0 AND max_salary = 0) AS unread_salary,
    count(*) FILTER ((min_salary = 0) <> (max_salary = 0)) AS one_sided_salary,
    min(salary) AS example
FROM {PARSED_SQL} WHERE salary IS NOT NULL GROUP BY format"""


def screened_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count screened-out postings by matched word, to help tune the screening terms."""
    return quality.screened_words(inputs.staged(spark, data_dir))


SCREENED_WORDS_SQL = f"""
WITH failing AS (
    SELECT list_distinct(regexp_extract_all(lower(qualifications), '[a-z]*({SCREEN_SQL})[a-z]*'))
        AS culprits
    FROM staged_postings
)
SELECT word, regexp_full_match(word, '{SCREEN_SQL}') AS is_term, count(*) AS staged,
    count(*) FILTER (len(culprits) = 1) AS sole_cause
FROM (SELECT *, unnest(culprits) AS word FROM failing) GROUP BY word"""


def unmatched_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """List province names without coordinates, to help find missing aliases and dimension rows."""
    staged = inputs.staged(spark, data_dir)
    geography = inputs.geography(spark, data_dir)
    return quality.unmatched_provinces(staged, geography)


UNMATCHED_PROVINCES_SQL = f"""
WITH locations AS (
    SELECT prov, location, count(DISTINCT ingest_id) AS seen FROM {PARSED_SQL}
    WHERE prov NOT IN (SELECT name FROM provinces WHERE lat IS NOT NULL AND long IS NOT NULL)
    GROUP BY prov, location
)
SELECT prov,
    CASE WHEN prov IN (SELECT name FROM provinces) THEN 'no_coordinates'
        WHEN prov = 'UNKNOWN' THEN 'blank' ELSE 'unlisted' END AS reason,
    sum(seen)::BIGINT AS sightings,
    first(location ORDER BY seen DESC, location) FILTER (location IS NOT NULL) AS top_location
FROM locations GROUP BY prov"""


def posting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vacancy's scrape dates into active periods, split on gaps over seven days."""
    return history.posting_spells(inputs.staged(spark, data_dir))


POSTING_SPELLS_SQL = f"""
WITH days AS (
    SELECT job_titles, company, scraped_at::DATE AS day, count(DISTINCT ingest_id) AS seen,
        day - lag(day) OVER (PARTITION BY job_titles, company ORDER BY day) AS gap
    FROM {STAGED_SQL} WHERE job_titles IS NOT NULL AND company IS NOT NULL
    GROUP BY job_titles, company, day
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 7)
        OVER (PARTITION BY job_titles, company ORDER BY day)::INT AS spell_no
    FROM days
)
SELECT job_titles, company, spell_no, min(day) AS first_seen, max(day) AS last_seen,
    count(*) AS days_seen, sum(seen)::BIGINT AS sightings
FROM numbered GROUP BY job_titles, company, spell_no"""


def open_vacancies_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, newly opened and closed vacancies by day and classification."""
    return history.open_vacancies_by_day(inputs.staged(spark, data_dir))


OPEN_VACANCIES_BY_DAY_SQL = rf"""
WITH spells AS (
    SELECT first_seen, last_seen, regexp_extract(classification, '(?s)\((.*?)\)', 1) AS named
    FROM ({POSTING_SPELLS_SQL}) JOIN {STAGED_SQL} USING (job_titles, company)
    WHERE scraped_at::DATE = first_seen
    QUALIFY row_number()
        OVER (PARTITION BY job_titles, company, spell_no ORDER BY scraped_at, ingest_id) = 1
), days AS (
    SELECT *, first_seen + unnest(range(last_seen - first_seen + 1))::INT AS day FROM spells
)
SELECT day, coalesce({null_if_missing_sql("named")}, '') AS classification,
    count(*) AS open_vacancies, count(*) FILTER (day = first_seen) AS opened,
    CASE WHEN day + 7 <= (SELECT max(scraped_at)::DATE FROM {STAGED_SQL})
        THEN count(*) FILTER (day = last_seen) END AS closed
FROM days GROUP BY 1, 2"""


def salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vacancy's advertised salary history with validity intervals (SCD Type 2)."""
    return history.salary_history(inputs.staged(spark, data_dir))


SALARY_HISTORY_SQL = f"""
WITH scrapes AS (
    SELECT job_titles, company, scraped_at, min_salary, max_salary
    FROM {PARSED_SQL} WHERE job_titles IS NOT NULL AND company IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_titles, company, scraped_at ORDER BY ingest_id) = 1
), changes AS (
    FROM scrapes
    QUALIFY [min_salary, max_salary] IS DISTINCT FROM
        lag([min_salary, max_salary]) OVER (PARTITION BY job_titles, company ORDER BY scraped_at)
)
SELECT job_titles, company, row_number() OVER in_order::INT AS version_no, min_salary, max_salary,
    scraped_at AS valid_from, lead(scraped_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY job_titles, company ORDER BY scraped_at)"""


def approx_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct company and vacancy counts by load date."""
    return sketches.market_size(inputs.staged(spark, data_dir))


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent job titles in the staged postings, with approximate counts."""
    return sketches.frequent_titles(inputs.staged(spark, data_dir))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the keys of postings that are reposts of the same vacancy."""
    return entities.group_reposts(inputs.staged(spark, data_dir))


def company_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company name to its canonical form, the most frequent spelling variant."""
    return entities.group_company_names(inputs.staged(spark, data_dir))
