"""Schemas for all tables that the jobs read or write."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Natural key of a vacancy. Comparisons are case- and whitespace-sensitive.
VACANCY_KEY = ("job_titles", "company")

# One sighting (scraped record) of a vacancy, with values as they appear on the source page.
RAW = build_schema(
    job_titles=StringType(),
    dates=StringType(),
    location=StringType(),
    type_work=StringType(),
    classification=StringType(),
    company=StringType(),
    salary=StringType(),
    scraped_at=TimestampType(),
    qualifications=StringType(),
)

# Rows with the same ingest_id are duplicates. file_id is null unless the row came from a CSV batch.
STAGING = build_schema(
    RAW, ingest_id=LongType(), file_id=LongType(), load_date=DateType()
)

CURATED = build_schema(
    job_titles=StringType(),
    type_work=StringType(),
    city=StringType(),
    prov=StringType(),
    lat=FloatType(),
    long=FloatType(),
    classification=StringType(),
    company=StringType(),
    min_salary=IntegerType(),
    max_salary=IntegerType(),
    avg_salary=IntegerType(),
    qualifications=StringType(),
    posting_date=DateType(),
)

# Spreadsheets reformat avg_salary, so archived snapshots store it as a double.
ARCHIVED_SNAPSHOT = build_schema(
    **{field.name: field.dataType for field in CURATED} | {"avg_salary": DoubleType()}
)

GEOGRAPHY = build_schema(name=StringType(), lat=DoubleType(), long=DoubleType())

SCRAPE_RUNS = build_schema(
    run_id=LongType(),
    job_filter=StringType(),
    scraped_at=TimestampType(),
    load_date=DateType(),
)

PAGES = build_schema(
    page_id=LongType(), run_id=LongType(), url=StringType(), html=StringType()
)

BATCH_FILES = build_schema(
    file_id=LongType(), load_date=DateType(), csv_text=StringType()
)

SNAPSHOT_FILES = build_schema(file_id=LongType(), csv_text=StringType())

SAVED_FILTERS = build_schema(
    filter_id=LongType(),
    chosen_provinces=ArrayType(StringType()),
    chosen_classes=ArrayType(StringType()),
    salary_low=IntegerType(),
    salary_high=IntegerType(),
)

SKILL_SEARCHES = build_schema(search_id=LongType(), skills=StringType())

# Links that produced no scraped record. ``reason`` is 'unfetched' or 'rejected'.
SKIPPED_LINKS = build_schema(
    run_id=LongType(),
    listing_page_id=LongType(),
    pos=IntegerType(),
    job_url=StringType(),
    reason=StringType(),
    missing=StringType(),
    problem=StringType(),
    load_date=DateType(),
)

ALERTS = build_schema(
    search_id=LongType(), job_titles=StringType(), company=StringType()
)
