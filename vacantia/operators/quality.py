"""Data quality checks for dropped or misparsed records and for changes in the job board."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.board import UNKNOWN_PROVINCE, BOARD_VOCABULARY, BoardVocabulary
from vacantia.functions import text
from vacantia.functions.keys import fingerprint
from vacantia.operators import clean
from vacantia.operators.relational import join_lookup, filter_not_null
from vacantia.schemas import RAW, VACANCY_KEY
from vacantia.sources.batches import parse_batches


def batch_file_audit(files: DataFrame) -> DataFrame:
    """Count total, invalid and duplicate records per file, and flag copies of earlier files."""
    is_valid = F.isnull("problem")
    distinct_valid = F.count_distinct(F.when(is_valid, fingerprint(*RAW.names)))
    counts = (
        parse_batches(files)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(~is_valid).alias("bad_records"),
            (F.count_if(is_valid) - distinct_valid).alias("repeated_records"),
        )
    )
    file_hashes = files.select(
        "file_id", "load_date", fingerprint("csv_text").alias("content")
    )
    originals = file_hashes.groupBy("content").agg(F.min("file_id").alias("original"))
    is_copy = (F.col("records") > 0) & (F.col("original") != F.col("file_id"))
    return (
        join_lookup(file_hashes, originals, ["content"])
        .join(counts, "file_id", "left")
        .fillna(0)
        .withColumn("copy_of", F.when(is_copy, F.col("original")))
        .drop("content", "original")
    )


def classification_catalog(staged: DataFrame) -> DataFrame:
    """Count distinct ingested records and vacancies per classification and subclass."""
    return (
        filter_not_null(staged, "classification")
        .withColumn("subclass", text.extract_before_parentheses("classification"))
        .transform(clean.extract_classification)
        .groupBy("classification", "subclass")
        .agg(
            F.count_distinct("ingest_id").alias("sightings"),
            F.count_distinct(F.struct(*VACANCY_KEY)).alias("vacancies"),
        )
    )


def curation_funnel(
    staged: DataFrame,
    curated: DataFrame,
    vocabulary: BoardVocabulary = BOARD_VOCABULARY,
) -> DataFrame:
    """Count the screened-out, duplicate, already known and added rows per load date.

    Dates are evaluated in order, so a vacancy added on one date counts as known on later dates.
    """
    vacancy_key = F.struct(*VACANCY_KEY)
    # Screened-out rows get a null key and curated rows a null load date, so a single aggregation
    # handles both.
    key_if_passed = F.when(clean.passes_screening(vocabulary), vacancy_key)
    staged_keys = staged.select("load_date", key_if_passed.alias("key"))
    curated_keys = curated.select(vacancy_key.alias("key"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("load_date"))
    daily_counts = (
        staged_keys.unionByName(curated_keys, allowMissingColumns=True)
        .groupBy("key", "load_date")
        .agg(F.count("*").alias("rows"))
        .withColumn("is_new", row_number == 1)
    )
    passed = F.isnotnull("key")
    row_count = F.col("rows")
    is_new = F.col("is_new")
    return (
        filter_not_null(daily_counts, "load_date")
        .groupBy("load_date")
        .agg(
            F.sum(row_count).alias("staged"),
            F.sum(F.when(passed, 0).otherwise(row_count)).alias("screened_out"),
            F.sum(F.when(passed, row_count - 1).otherwise(0)).alias("duplicates"),
            F.count_if(passed & ~is_new).alias("known"),
            F.count_if(passed & is_new).alias("added"),
        )
    )


def count_overwrite_losses(added: DataFrame, curated: DataFrame) -> DataFrame:
    """Count the curated postings each date would lose if ``added`` overwrote its partition."""
    added_counts = added.groupBy("posting_date").agg(F.count("*").alias("added"))
    curated_counts = curated.groupBy("posting_date").agg(F.count("*").alias("lost"))
    return join_lookup(added_counts, curated_counts, ["posting_date"]).fillna(0)


def parse_fallbacks_by_day(
    staged: DataFrame, vocabulary: BoardVocabulary = BOARD_VOCABULARY
) -> DataFrame:
    """Count defaulted posting ages, locations, classifications and salaries per load date."""
    parsed = (
        clean.parse_age_unit(staged)
        .transform(clean.resolve_places, vocabulary)
        .transform(clean.default_province)
        .transform(clean.extract_classification)
        .transform(clean.parse_salary_range, vocabulary)
    )
    row_count = F.count("*")
    return parsed.groupBy("load_date").agg(
        row_count.alias("staged"),
        (row_count - F.count_if(F.col("time_unit").isin(*vocabulary.age_units))).alias(
            "default_age"
        ),
        F.count_if(F.col("prov") == UNKNOWN_PROVINCE).alias("unknown_province"),
        (row_count - F.count_if(F.col("classification") != "")).alias("no_class"),
        F.count_if(F.isnull("salary")).alias("no_salary"),
        *_salary_parse_error_counts(),
    )


def salary_formats(
    staged: DataFrame, vocabulary: BoardVocabulary = BOARD_VOCABULARY
) -> DataFrame:
    """Count rows and parse errors per salary format, with each number masked as 9."""
    salaries = clean.parse_salary_range(filter_not_null(staged, "salary"), vocabulary)
    return salaries.groupBy(
        F.regexp_replace("salary", "[0-9]+", "9").alias("format")
    ).agg(
        F.count("*").alias("staged"),
        *_salary_parse_error_counts(),
        F.min("salary").alias("example"),
    )


def screened_words(
    staged: DataFrame, vocabulary: BoardVocabulary = BOARD_VOCABULARY
) -> DataFrame:
    """Count screened-out rows per matched word, and how often that word is the ``sole_cause``.

    A word that only contains a screening term, such as 'showroom', causes false positives. Rows
    that match only a multi-word term are counted under a null word.
    """
    terms = vocabulary.screening_terms
    matched_words = F.filter(
        text.distinct_words("qualifications"),
        lambda word: text.contains_any_term(word, terms),
    )
    return (
        staged.filter(text.contains_any_term("qualifications", terms))
        .groupBy(matched_words.alias("culprits"))
        .count()
        .withColumn("word", F.explode_outer("culprits"))
        .groupBy("word", F.col("word").isin(*terms).alias("is_term"))
        .agg(
            F.sum("count").alias("staged"),
            F.sum(F.when(F.size("culprits") == 1, F.col("count")).otherwise(0)).alias(
                "sole_cause"
            ),
        )
    )


def unmatched_provinces(
    staged: DataFrame,
    geography: DataFrame,
    vocabulary: BoardVocabulary = BOARD_VOCABULARY,
) -> DataFrame:
    """Return provinces without coordinates, with the reason and most frequent location string."""
    resolved = clean.default_province(clean.resolve_places(staged, vocabulary))
    province_lookup = geography.select(
        F.col("name").alias("prov"),
        (F.isnotnull("lat") & F.isnotnull("long")).alias("located"),
    )
    unmatched = (
        resolved.join(province_lookup, "prov", "left")
        .filter(~F.col("located").eqNullSafe(True))
        .groupBy("prov", "located", "location")
        .agg(F.count_distinct("ingest_id").alias("seen"))
    )
    reason = (
        F.when(F.isnotnull("located"), "no_coordinates")
        .when(F.col("prov") == UNKNOWN_PROVINCE, "blank")
        .otherwise("unlisted")
    )
    sort_key = F.struct(F.isnull("location"), -F.col("seen"), "location")
    return unmatched.groupBy("prov", reason.alias("reason")).agg(
        F.sum("seen").alias("sightings"),
        F.min_by("location", sort_key).alias("top_location"),
    )


def _salary_parse_error_counts() -> list[Column]:
    missing_min = F.col("min_salary") == 0
    missing_max = F.col("max_salary") == 0
    return [
        F.count_if(F.isnotnull("salary") & missing_min & missing_max).alias(
            "unread_salary"
        ),
        F.count_if(missing_min != missing_max).alias("one_sided_salary"),
    ]
