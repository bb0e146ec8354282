"""Streaming metrics that tolerate out-of-order data.

Each job processes the available data, updates its table at ``path``, and returns the current rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from vacantia.board import BOARD_VOCABULARY, BoardVocabulary
from vacantia.functions.dates import utc_date
from vacantia.operators import clean
from vacantia.operators.history import vacancy_state
from vacantia.operators.relational import filter_not_null
from vacantia.operators.selection import select_postings
from vacantia.schemas import VACANCY_KEY, build_schema
from vacantia.streaming.arrivals import (
    MicroBatchLog,
    MergeOnReadTable,
    deduplicate_stream,
    is_first_seen_in_batch,
    process_available,
    with_batch_timestamp,
)

CLASS_TREND = build_schema(
    posting_date=DateType(), classification=StringType(), sightings=LongType()
)

COMPANY_ACTIVITY = build_schema(
    company=StringType(),
    window_start=DateType(),
    sightings=LongType(),
    with_salary=LongType(),
)

PROVINCE_KPIS = build_schema(
    prov=StringType(),
    total_job_titles=LongType(),
    total_companies=LongType(),
    min_salary=IntegerType(),
    max_salary=IntegerType(),
    avg_salary=DoubleType(),
)


def stream_vacancy_state(staged: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Maintain one row per vacancy. A late-arriving sighting never overwrites a newer one."""
    state = vacancy_state(staged)
    table = MergeOnReadTable(
        MicroBatchLog(staged.sparkSession, path, state.schema), VACANCY_KEY
    )
    process_available(state, checkpoint, table.upsert)
    return table.read()


def stream_class_trend(
    staged: DataFrame,
    path: str,
    checkpoint: str,
    wording: BoardVocabulary = BOARD_VOCABULARY,
) -> DataFrame:
    """Count sightings per posting date and classification, ignoring duplicate deliveries."""
    group_keys = ["posting_date", "classification"]
    table = MergeOnReadTable(
        MicroBatchLog(staged.sparkSession, path, CLASS_TREND), group_keys
    )
    parsed = (
        clean.resolve_posting_date(staged, wording)
        .transform(clean.extract_classification)
        .transform(clean.normalize_missing, ["classification"])
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            filter_not_null(batch_df, *group_keys)
            .groupBy(*group_keys)
            .agg(F.count("*").alias("sightings"))
        )
        table.upsert(counts, batch_id, add=["sightings"])

    process_available(
        deduplicate_stream(parsed.select("ingest_id", *group_keys)),
        checkpoint,
        upsert_counts,
    )
    return table.read()


def stream_company_activity(
    staged: DataFrame, path: str, checkpoint: str, window_days: int = 7
) -> DataFrame:
    """Count sightings per company in sliding scrape-time windows starting at each UTC midnight."""
    group_keys = ["company", "window_start"]
    count_cols = ["sightings", "with_salary"]
    table = MergeOnReadTable(
        MicroBatchLog(staged.sparkSession, path, COMPANY_ACTIVITY), group_keys
    )
    sightings = filter_not_null(staged, "company").select(
        "ingest_id",
        "company",
        utc_date("scraped_at").alias("day"),
        F.isnotnull("salary").alias("has_salary"),
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by day so that at most one row per company and day is exploded into windows.
        # Repartitioning by company first avoids shuffling the exploded rows.
        window_counts = (
            batch_df.groupBy("company", "day")
            .agg(
                F.count("*").alias("sightings"),
                F.count_if("has_salary").alias("with_salary"),
            )
            .repartition("company")
            .withColumn(
                "window_start",
                F.explode(F.sequence(F.date_sub("day", window_days - 1), "day")),
            )
            .groupBy(*group_keys)
            .agg(*(F.sum(name).alias(name) for name in count_cols))
        )
        table.upsert(window_counts, batch_id, add=count_cols)

    process_available(deduplicate_stream(sightings), checkpoint, upsert_counts)
    return table.read()


def stream_province_kpis(postings: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Update each province's KPIs as postings are appended to the curated table.

    The state has one row of running aggregates per province and one row per province-company pair.
    A company is counted when its row first appears, giving an exact distinct count without storing
    an unbounded set in a single row.
    """
    running_agg_cols = ["total_job_titles", "min_salary", "max_salary", "avg_salary"]
    table = MergeOnReadTable(
        MicroBatchLog(postings.sparkSession, path, PROVINCE_KPIS), ["prov"]
    )
    state = (
        with_batch_timestamp(select_postings(postings))
        .groupingSets([["prov"], ["prov", "company"]], "prov", "company")
        .agg(
            (F.grouping("company") == 1).alias("is_total"),
            is_first_seen_in_batch().alias("is_new"),
            F.count("job_titles").alias("total_job_titles"),
            F.min("min_salary").alias("min_salary"),
            F.max("max_salary").alias("max_salary"),
            F.avg("avg_salary").alias("avg_salary"),
        )
    )

    def upsert_kpis(batch_df: DataFrame, batch_id: int) -> None:
        kpis = batch_df.groupBy("prov").agg(
            F.count_if(F.col("is_new") & F.isnotnull("company")).alias(
                "total_companies"
            ),
            *(F.max_by(name, "is_total").alias(name) for name in running_agg_cols),
        )
        table.upsert(kpis, batch_id, add=["total_companies"])

    process_available(state, checkpoint, upsert_kpis)
    return table.read()
