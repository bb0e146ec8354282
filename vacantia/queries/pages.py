"""Queries over scraped listing and detail pages."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators import extraction, keywords
from vacantia.operators.clean import normalize_missing
from vacantia.plans import extract
from vacantia.plans.daily_run import RunFolders, run_batch
from vacantia.queries import inputs
from vacantia.runtime.scratch import create_scratch_folder, releasing_scratch
from vacantia.schemas import RAW
from vacantia.sources.batches import read_raw_csv
from vacantia.sources.curated import read_curated, write_curated
from vacantia.sources.snapshots import read_snapshot


def card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the vacancy URL from each job card on the listing pages."""
    links = extraction.extract_card_links(inputs.listing_pages(spark, data_dir))
    return links.select("page_id", "pos", "job_url")


def detail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw title, posting age, location, work type, classification, company and salary."""
    fields = extraction.extract_detail_fields(inputs.detail_pages(spark, data_dir))
    return fields.drop("run_id", "url")


def posted_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the posting age text from each detail page."""
    texts = extraction.extract_posted_text(inputs.detail_pages(spark, data_dir))
    return texts.select("page_id", "dates")


def salary_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the salary text from each detail page, or null if it is absent."""
    texts = extraction.extract_salary_text(inputs.detail_pages(spark, data_dir))
    return texts.select("page_id", "salary")


def requirement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each page's qualification list into one row per item."""
    pages = extraction.extract_qualification_items(inputs.detail_pages(spark, data_dir))
    return pages.select("page_id", F.posexplode("items").alias("pos", "item"))


def qualification_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and concatenated text of each page's qualification items."""
    pages = extraction.extract_qualification_items(inputs.detail_pages(spark, data_dir))
    return extraction.join_qualification_items(pages).select(
        "page_id", F.array_size("items").alias("item_count"), "qualifications"
    )


def accepted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted values for pages that have all required fields."""
    return _split_pages(spark, data_dir)[0]


def rejected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined pages and the required fields missing from each."""
    return _split_pages(spark, data_dir)[1].drop("problem")


def timestamped_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted pages from completed runs as raw rows with the run's scrape timestamp."""
    postings = extraction.extract_postings(inputs.detail_pages(spark, data_dir))
    accepted, _ = extraction.split_incomplete_pages(postings)
    pages_with_runs = accepted.join(inputs.runs(spark, data_dir), "run_id")
    return extraction.add_batch_timestamp(pages_with_runs, F.col("scraped_at"))


def links_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job links for which no complete detail page was ever fetched."""
    return extraction.links_to_refetch(
        inputs.listing_pages(spark, data_dir), inputs.detail_pages(spark, data_dir)
    )


def scrape_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's links that produced raw rows. A drop indicates a page layout change."""
    runs, *pages = inputs.crawl_tables(spark, data_dir)
    return extraction.scrape_yield(
        runs, extraction.join_links_to_details(runs, *pages, with_texts=False)
    )


def scrape_to_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job and return the raw rows it writes, one per link with a complete page."""
    scratch_dir = create_scratch_folder(spark, "extract")
    return extract.scrape_to_raw_batches(
        *inputs.crawl_tables(spark, data_dir),
        f"{scratch_dir}/raw",
        f"{scratch_dir}/skipped_links",
    )


def extract_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill earlier load dates, extract the latest, and return raw rows and skipped links."""
    scratch_dir = create_scratch_folder(spark, "extract-days")
    raw_path = f"{scratch_dir}/raw"
    skipped_path = f"{scratch_dir}/skipped_links"
    runs, *pages = inputs.crawl_tables(spark, data_dir)
    latest_date = runs.agg(F.max("load_date")).first()[0] or date.max
    for date_range in ((None, latest_date - timedelta(1)), (latest_date, latest_date)):
        with releasing_scratch():
            extract.scrape_to_raw_batches(
                runs, *pages, raw_path, skipped_path, *date_range
            )
    accepted = normalize_missing(read_raw_csv(spark, raw_path))
    return (
        accepted.withColumn("reason", F.lit("accepted"))
        .unionByName(
            extract.read_skipped_links(spark, skipped_path), allowMissingColumns=True
        )
        .withColumnRenamed("reason", "outcome")
        .select("load_date", "outcome", "run_id", "job_url", "missing", *RAW.names)
    )


def keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacancies each search keyword finds first or exclusively, to decide what to crawl."""
    links = extraction.extract_card_links(inputs.listing_pages(spark, data_dir))
    return keywords.keyword_coverage(inputs.runs(spark, data_dir), links)


def first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline as an initial load and return the resulting curated table."""
    folders = RunFolders.under(create_scratch_folder(spark, "first-run"))
    run_batch(
        *inputs.crawl_tables(spark, data_dir),
        inputs.geography(spark, data_dir),
        folders,
    )
    return read_curated(spark, folders.curated)


def run_pages_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline for all load dates on top of existing data and return the snapshot."""
    folders = RunFolders.under(create_scratch_folder(spark, "daily-run"))
    write_curated(inputs.stored(spark, data_dir), folders.curated)
    run_batch(
        *inputs.crawl_tables(spark, data_dir),
        inputs.geography(spark, data_dir),
        folders,
    )
    return read_snapshot(spark, folders.snapshot)


def _split_pages(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    scratch_dir = create_scratch_folder(spark, "pages")
    pages = inputs.detail_pages(spark, data_dir)
    return extract.sort_out_pages(
        pages, f"{scratch_dir}/accepted", f"{scratch_dir}/quarantine"
    )
