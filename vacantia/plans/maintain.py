"""Table maintenance jobs: coordinate refresh, staging compaction and data quality audit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.board import BOARD_VOCABULARY, BoardVocabulary
from vacantia.operators.audit import count_violations, find_violations
from vacantia.operators.clean import default_coordinates
from vacantia.operators.curation import deduplicate_staged, enrich_geography
from vacantia.operators.relational import has_hot_key
from vacantia.runtime.outputs import save_table
from vacantia.runtime.partitioning import rebalance
from vacantia.schemas import VACANCY_KEY
from vacantia.sources.curated import read_curated_for_update, rewrite_curated
from vacantia.sources.partitioned import read_partitioned, write_partitioned


def refresh_coordinates(geography: DataFrame, curated_path: str) -> None:
    """Update posting coordinates from the geography table, rewriting only stale date partitions."""
    point = F.struct("lat", "long")
    existing = read_curated_for_update(geography.sparkSession, curated_path).withColumn(
        "stored_point", point
    )
    refreshed = default_coordinates(enrich_geography(existing, geography))
    rewrite_curated(
        refreshed, refreshed.filter(~F.equal_null(point, "stored_point")), curated_path
    )


def compact_staging(staged: DataFrame, compacted_path: str) -> DataFrame:
    """Rewrite staging without the duplicates from repeated loads, and return the new table.

    ``compacted_path`` must differ from the source path, so an interrupted run leaves the source
    intact. ``staged`` should be a table scan because it is read more than once.

    Duplicates share a scrape time, and a narrow range of scrape times spans few load dates. One
    range repartition therefore serves both deduplication and the partitioned write. Only hot keys
    from bulk loads are shuffled twice, since their duplicates must be aggregated first.
    """
    scrape_key = ["scraped_at", *VACANCY_KEY]
    is_hot_key = has_hot_key(staged, scrape_key)
    # Each task sorts twice (to deduplicate, then by load date), so give it less than one input split.
    num_partitions = 3 * max(staged.rdd.getNumPartitions(), 1)
    non_skewed = deduplicate_staged(
        staged.filter(~is_hot_key).repartitionByRange(num_partitions, *scrape_key)
    )
    compacted = non_skewed.union(
        rebalance(deduplicate_staged(staged.filter(is_hot_key)), "load_date")
    )
    write_partitioned(
        compacted, compacted_path, "load_date", "overwrite", clustered=True
    )
    return read_partitioned(staged.sparkSession, compacted_path, compacted.schema)


def audit_curated(
    curated: DataFrame,
    geography: DataFrame,
    report_path: str,
    vocabulary: BoardVocabulary = BOARD_VOCABULARY,
) -> tuple[DataFrame, DataFrame]:
    """Write and return ``faulty_rows`` and per-rule ``totals``. The curated table is unchanged."""
    violations = save_table(
        find_violations(curated, geography, vocabulary), f"{report_path}/faulty_rows"
    )
    return violations, save_table(
        count_violations(violations, curated.count()), f"{report_path}/totals"
    )
