"""SQL fragments shared by the DuckDB reference queries.

These deliberately reimplement the business rules without reusing any of the Spark code.
"""

MARKERS_SQL = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""

SCREEN_SQL = "what|how|berapa|which|kamu|expected|gaji|salary|senin"

CURATED_COLUMNS_SQL = """job_titles, type_work, city, prov, lat, long, classification, company,
    min_salary, max_salary, avg_salary, qualifications, posting_date"""

RAW_COLUMNS_SQL = """job_titles, dates, location, type_work, classification, company, salary,
    scraped_at, qualifications"""

NEWEST_FIRST_SQL = "posting_date DESC NULLS FIRST, scraped_at DESC"

HEADLINE_FIGURES_SQL = """count(job_titles) AS total_job_titles,
    count(DISTINCT company) AS total_companies, min(min_salary) AS min_salary,
    max(max_salary) AS max_salary, avg(avg_salary) AS avg_salary"""

# True if the vacancy key of staged row ``s`` exists in the curated table (null-safe comparison).
IS_STORED_SQL = """EXISTS (FROM stored_postings k
    WHERE k.job_titles IS NOT DISTINCT FROM s.job_titles
      AND k.company IS NOT DISTINCT FROM s.company)"""

# Staged rows with ``scraped_at`` converted to a timezone-naive UTC timestamp.
STAGED_SQL = """(SELECT * REPLACE (make_timestamp(epoch_us(scraped_at)) AS scraped_at)
    FROM staged_postings)"""


def words_sql(expr: str) -> str:
    """Build an expression that tokenizes a string into a list of lowercase words."""
    return f"regexp_extract_all(lower({expr}), '[a-z]+')"


def null_if_missing_sql(expr: str) -> str:
    """Build an expression that replaces missing-value markers with null."""
    return f"CASE WHEN {expr} NOT IN {MARKERS_SQL} THEN {expr} END"


def normalized_sql(postings: str) -> str:
    """Build a subquery that replaces missing-value markers in curated postings with nulls."""
    string_cols = (
        "job_titles type_work city prov classification company qualifications".split()
    )
    replacements = ", ".join(
        f"{null_if_missing_sql(name)} AS {name}" for name in string_cols
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {postings})"


def dashboard_postings_sql(postings: str) -> str:
    """Build a subquery that applies the default dashboard filters."""
    return f"""(FROM {normalized_sql(postings)}
        WHERE prov IS NOT NULL AND classification IS NOT NULL AND avg_salary IS NOT NULL)"""


def parsed_sql(staged: str) -> str:
    """Build a subquery deriving curated and intermediate columns and a screening flag, ``pass``."""
    return rf"""(
    WITH pieces AS (
        SELECT * EXCLUDE (classification, qualifications),
            try_cast(regexp_extract(dates, 'Posted (\d+)', 1) AS INT) AS time_value,
            lower(regexp_extract(dates, 'Posted \d+[\s\v]+(\w+)', 1)) AS time_unit,
            upper(trim(split_part(location, ',', 1), ' ')) AS first_place,
            upper(trim(split_part(location, ',', 2), ' ')) AS second_place,
            regexp_extract(classification, '(?s)\((.*?)\)', 1) AS classification,
            string_split(regexp_replace(salary, '[^0-9–]', '', 'g'), '–') AS amounts,
            trim(regexp_replace(lower(qualifications), '[^a-z]+', ' ', 'g')) AS qualifications
        FROM {staged}
    ), typed AS (
        SELECT *,
            CASE time_unit
                WHEN 'detik' THEN time_value::BIGINT
                WHEN 'menit' THEN time_value::BIGINT * 60
                WHEN 'jam' THEN time_value::BIGINT * 3600
                WHEN 'hari' THEN time_value::BIGINT * 86400
                ELSE 31 * 86400
            END AS age,
            floor((epoch(scraped_at) - age) / 86400) AS epoch_day,
            CASE WHEN location IS NOT NULL THEN first_place END AS city,
            CASE WHEN 'JAKARTA RAYA' IN (first_place, second_place) THEN 'DKI JAKARTA'
                WHEN location IS NOT NULL THEN second_place END AS named_prov,
            coalesce(try_cast(amounts[1] AS INT), 0) AS min_salary,
            coalesce(try_cast(amounts[2] AS INT), 0) AS max_salary
        FROM pieces
    )
    SELECT typed.*,
        CASE WHEN epoch_day >= DATE '1900-01-01' - DATE '1970-01-01'
            THEN DATE '1970-01-01' + epoch_day::INT END AS posting_date,
        coalesce(nullif(named_prov, ''), 'UNKNOWN') AS prov,
        coalesce(lat, 0)::FLOAT AS lat,
        coalesce(long, 0)::FLOAT AS long,
        ((min_salary::BIGINT + max_salary) // 2)::INT AS avg_salary,
        regexp_matches(qualifications, '{SCREEN_SQL}') IS FALSE AS pass
    FROM typed LEFT JOIN provinces ON name = named_prov)"""


def deduplicated_sql(staged: str, order_by: str) -> str:
    """Build a subquery that parses and screens staged rows, keeping the first per vacancy."""
    return f"""(FROM {parsed_sql(staged)} WHERE pass
        QUALIFY row_number() OVER (PARTITION BY job_titles, company ORDER BY {order_by}) = 1)"""


def records_sql(files: str) -> str:
    """Build a subquery that parses each CSV record into a field list ``f``, skipping headers."""
    unquote_expr = """if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)"""
    return rf"""(
    WITH split AS (
        SELECT * EXCLUDE (csv_text),
            regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+')[2:] AS records
        FROM {files}
    ), numbered AS (
        SELECT * EXCLUDE (records), unnest(records) AS record,
            generate_subscripts(records, 1) AS record_no
        FROM split
    )
    SELECT *, regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        .list_transform(lambda x: {unquote_expr})
        .list_transform(lambda x: {null_if_missing_sql("x")}) AS f
    FROM numbered)"""


PARSED_SQL = parsed_sql(STAGED_SQL)

SHOWN_SQL = dashboard_postings_sql("stored_postings")

# Records parsed from the raw batch files, with the validity flag ``good``.
BATCH_RECORDS_SQL = f"""(
    SELECT file_id, load_date, record_no, f, f[1] AS job_titles, f[2] AS dates, f[3] AS location,
        f[4] AS type_work, f[5] AS classification, f[6] AS company, f[7] AS salary,
        try_strptime(f[8], '%Y-%m-%d %H:%M:%S') AS scraped_at, f[9] AS qualifications,
        (len(f) = 9 AND scraped_at::VARCHAR = f[8]) IS TRUE AS good
    FROM {records_sql("batch_files")})"""
