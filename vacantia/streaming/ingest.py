"""Streaming ingestion into the staging and curated tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.board import LAYOUT, BOARD_VOCABULARY, PageLayout, BoardVocabulary
from vacantia.operators.curation import curate
from vacantia.operators.extraction import to_staging_rows, extract_postings
from vacantia.runtime.partitioning import ensure_parallelism
from vacantia.sources.batches import parse_batches
from vacantia.sources.csv_format import bad_records, filter_valid_records
from vacantia.sources.curated import read_curated_for_update, write_curated
from vacantia.sources.staging import append_staging_once
from vacantia.streaming.arrivals import MicroBatchLog, cached, process_available


def ingest_incrementally(
    files: DataFrame,
    geography: DataFrame,
    curated_path: str,
    quarantine_path: str,
    checkpoint: str,
    wording: BoardVocabulary = BOARD_VOCABULARY,
) -> None:
    """Curate the raw batch files received since the last run.

    Load days must arrive complete and in order; a micro-batch may contain several. The curated
    table is the only state, so deduplication covers the full history and replays are idempotent.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_batches(ensure_parallelism(batch_df))) as records:
            _write_quarantine(bad_records(records), quarantine_path, batch_id)
            new_postings = curate(
                filter_valid_records(records),
                geography,
                read_curated_for_update(records.sparkSession, curated_path),
                null_safe=True,
                day_by_day=True,
                tie_breakers=["file_id", "record_no"],
                wording=wording,
            )
            write_curated(new_postings, curated_path)

    process_available(files, checkpoint, ingest_batch)


def stream_pages_to_staging(
    pages: DataFrame,
    runs: DataFrame,
    staging_path: str,
    quarantine_path: str,
    checkpoint: str,
    layout: PageLayout = LAYOUT,
) -> None:
    """Stage each complete page of a finished run as it arrives, and quarantine the others."""
    finished_runs = runs.select("run_id", "scraped_at", "load_date")
    rejection_reason = F.when(F.isnull("load_date"), "unfinished run").when(
        F.isnotnull("missing"), F.coalesce("problem", F.lit("incomplete page"))
    )

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        postings = extract_postings(ensure_parallelism(batch_df), layout).join(
            finished_runs, "run_id", "left"
        )
        with cached(postings.withColumn("reason", rejection_reason)) as validated:
            rejected = validated.filter(F.isnotnull("reason"))
            report = rejected.select("page_id", "run_id", "url", "reason", "missing")
            _write_quarantine(report, quarantine_path, batch_id)
            append_staging_once(
                to_staging_rows(validated.filter(F.isnull("reason"))), staging_path
            )

    process_available(pages, checkpoint, stage_batch)


def _write_quarantine(rows: DataFrame, path: str, batch_id: int) -> None:
    MicroBatchLog(rows.sparkSession, path, rows.schema).write(rows, batch_id)
