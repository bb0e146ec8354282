"""Extract jobs that parse saved pages into raw observations and report skipped links."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.board import LAYOUT, PageLayout
from vacantia.functions.dates import in_date_range
from vacantia.operators import extraction
from vacantia.runtime.outputs import replace_load_days, save_table
from vacantia.runtime.scratch import materialize, releasing_scratch
from vacantia.schemas import RAW, SKIPPED_LINKS
from vacantia.sources.batches import replace_raw_days
from vacantia.sources.partitioned import read_partitioned


def extract_runs(
    runs: DataFrame,
    listing_pages: DataFrame,
    detail_pages: DataFrame,
    skipped_path: str,
    first_day: date | None = None,
    last_day: date | None = None,
    layout: PageLayout = LAYOUT,
) -> DataFrame:
    """Return the links with a complete detail page for a load date range (default: all).

    Other links are written to ``skipped_path`` with a reason, overwriting those load dates.
    """
    if first_day or last_day:
        runs = runs.filter(in_date_range("load_date", first_day, last_day))
        # The run_id range is pushed down to the scans; the semi join avoids parsing other runs.
        in_run_range = F.col("run_id").between(
            *runs.agg(F.min("run_id"), F.max("run_id")).first()
        )
        listing_pages, detail_pages = (
            pages.filter(in_run_range).join(runs, "run_id", "left_semi")
            for pages in (listing_pages, detail_pages)
        )
    links = materialize(
        extraction.join_links_to_details(runs, listing_pages, detail_pages, layout),
        "links",
    )
    is_accepted = F.col("outcome") == "accepted"
    skipped = links.filter(~is_accepted).withColumnRenamed("outcome", "reason")
    replace_load_days(
        skipped.select(*SKIPPED_LINKS.names), skipped_path, first_day, last_day
    )
    return links.filter(is_accepted)


def read_skipped_links(spark: SparkSession, path: str) -> DataFrame:
    """Read the skipped links for all extracted load dates."""
    return read_partitioned(spark, path, SKIPPED_LINKS)


def scrape_to_raw_batches(
    runs: DataFrame,
    listing_pages: DataFrame,
    detail_pages: DataFrame,
    raw_path: str,
    skipped_path: str,
    first_day: date | None = None,
    last_day: date | None = None,
    layout: PageLayout = LAYOUT,
) -> DataFrame:
    """Overwrite the raw CSV batches for a load date range (default: all) and return their rows.

    Files for other dates are untouched, so a streaming reader sees only the rewritten ones as new.
    """
    date_range = first_day, last_day
    accepted = extract_runs(
        runs, listing_pages, detail_pages, skipped_path, *date_range, layout
    )
    replace_raw_days(accepted, raw_path, *date_range)
    return accepted.select("listing_page_id", "pos", "run_id", *RAW.names)


@releasing_scratch()
def sort_out_pages(
    detail_pages: DataFrame,
    accepted_path: str,
    quarantine_path: str,
    layout: PageLayout = LAYOUT,
) -> tuple[DataFrame, DataFrame]:
    """Write the fields of complete pages, quarantine incomplete pages, and return both tables."""
    postings = materialize(
        extraction.extract_postings(detail_pages, layout), "postings"
    )
    accepted, rejected = extraction.split_incomplete_pages(postings)
    quarantined = rejected.select("page_id", "run_id", "url", "missing", "problem")
    return save_table(accepted, accepted_path), save_table(quarantined, quarantine_path)
