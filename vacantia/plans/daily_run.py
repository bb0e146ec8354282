"""Scheduled batch pipeline from saved pages to the CSV snapshot."""

import logging
from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import DataFrame

from vacantia.board import LAYOUT, BOARD_VOCABULARY, PageLayout, BoardVocabulary
from vacantia.operators.extraction import to_staging_rows
from vacantia.plans.extract import extract_runs
from vacantia.plans.transform import backfill_curated
from vacantia.runtime.scratch import releasing_scratch
from vacantia.sources.curated import read_curated
from vacantia.sources.snapshots import export_snapshot
from vacantia.sources.staging import append_staging_once, read_staging

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunFolders:
    """Paths of the tables written by the pipeline."""

    staging: str
    curated: str
    snapshot: str
    skipped_links: str

    @classmethod
    def under(cls, root: str) -> "RunFolders":
        """Build a ``<root>/<table name>`` path for each table."""
        return cls(*(f"{root}/{field.name}" for field in fields(cls)))


@releasing_scratch()
def run_batch(
    runs: DataFrame,
    listing_pages: DataFrame,
    detail_pages: DataFrame,
    geography: DataFrame,
    folders: RunFolders,
    first_day: date | None = None,
    last_day: date | None = None,
    *,
    layout: PageLayout = LAYOUT,
    wording: BoardVocabulary = BOARD_VOCABULARY,
) -> None:
    """Extract, stage, curate and export the scrape runs in a load date range (default: all).

    A failing stage raises, so downstream stages do not run. Every stage is idempotent, so call
    this again to recover from a failure.
    """
    spark = runs.sparkSession

    logger.info("Extracting pages; skipped links go to %s", folders.skipped_links)
    accepted = extract_runs(
        runs,
        listing_pages,
        detail_pages,
        folders.skipped_links,
        first_day,
        last_day,
        layout,
    )

    logger.info("Appending sightings to %s", folders.staging)
    append_staging_once(to_staging_rows(accepted), folders.staging)

    logger.info("Adding new postings to %s", folders.curated)
    staged = read_staging(spark, folders.staging)
    backfill_curated(staged, geography, folders.curated, first_day, last_day, wording)

    logger.info("Replacing the snapshot in %s", folders.snapshot)
    export_snapshot(read_curated(spark, folders.curated), folders.snapshot)
