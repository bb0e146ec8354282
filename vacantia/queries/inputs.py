"""Input table readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators.selection import select_postings
from vacantia.runtime.partitioning import ensure_parallelism
from vacantia.runtime.scratch import create_scratch_folder
from vacantia.sources.curated import write_curated
from vacantia.sources.tables import read_table


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all staged postings."""
    return read_table(spark, data_dir, "staged_postings")


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all curated postings."""
    return read_table(spark, data_dir, "stored_postings")


def default_dashboard_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the curated postings that match the default dashboard filters."""
    return select_postings(stored(spark, data_dir))


def geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the province dimension table."""
    return read_table(spark, data_dir, "provinces")


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the completed scrape runs."""
    return read_table(spark, data_dir, "scrape_runs")


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scraped search result pages."""
    return ensure_parallelism(read_table(spark, data_dir, "listing_pages"))


def detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scraped vacancy detail pages."""
    return ensure_parallelism(read_table(spark, data_dir, "detail_pages"))


def snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived snapshot files."""
    return ensure_parallelism(read_table(spark, data_dir, "snapshot_files"))


def crawl_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the scrape runs, listing pages and detail pages."""
    return (
        runs(spark, data_dir),
        listing_pages(spark, data_dir),
        detail_pages(spark, data_dir),
    )


def copy_curated_table(spark: SparkSession, data_dir: str) -> str:
    """Copy the curated table to a new scratch folder and return the copy's path."""
    path = f"{create_scratch_folder(spark, 'working-copy')}/curated"
    write_curated(stored(spark, data_dir), path)
    return path
