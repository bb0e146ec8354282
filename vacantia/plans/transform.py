"""Transform jobs that load staged observations into the curated table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.board import BOARD_VOCABULARY, BoardVocabulary
from vacantia.functions.dates import in_date_range
from vacantia.operators import curation
from vacantia.operators.relational import join_lookup
from vacantia.runtime.scratch import materialize
from vacantia.schemas import VACANCY_KEY
from vacantia.sources.curated import (
    read_curated_for_update,
    rewrite_curated,
    write_curated,
)
from vacantia.sources.staging import filter_load_day


def curate_load_day(
    staged: DataFrame,
    geography: DataFrame,
    curated_path: str,
    load_date: date | None = None,
    *,
    replace_dates: bool = False,
    null_safe: bool = False,
    vocabulary: BoardVocabulary = BOARD_VOCABULARY,
) -> DataFrame:
    """Insert and return the new vacancies for one load date (default: the latest).

    With ``replace_dates``, each posting date partition that receives new rows is overwritten and
    loses its existing rows. Unless ``null_safe`` is set, a posting with a null title or company is
    treated as new on every run.
    """
    existing = read_curated_for_update(staged.sparkSession, curated_path)
    observations = filter_load_day(staged, load_date)
    new_postings = curation.curate(
        observations, geography, existing, null_safe=null_safe, wording=vocabulary
    )
    new_postings = materialize(new_postings, "added")
    write_curated(
        new_postings,
        curated_path,
        "overwrite_partitions" if replace_dates else "append",
    )
    return new_postings


def backfill_curated(
    staged: DataFrame,
    geography: DataFrame,
    curated_path: str,
    first_day: date | None = None,
    last_day: date | None = None,
    vocabulary: BoardVocabulary = BOARD_VOCABULARY,
) -> None:
    """Backfill a load date range (default: all), as if each date had been processed in order.

    All dates are processed in a single pass. The table itself tracks progress, so a rerun is
    idempotent and a restart inserts only the missing rows.
    """
    existing = read_curated_for_update(staged.sparkSession, curated_path)
    observations = staged.filter(in_date_range("load_date", first_day, last_day))
    new_postings = curation.curate(
        observations,
        geography,
        existing,
        null_safe=True,
        day_by_day=True,
        wording=vocabulary,
    )
    write_curated(new_postings, curated_path)


def upsert_latest_postings(
    staged: DataFrame,
    geography: DataFrame,
    curated_path: str,
    vocabulary: BoardVocabulary = BOARD_VOCABULARY,
) -> DataFrame:
    """Insert new vacancies and update existing ones that were reposted on a later date.

    Only posting date partitions that gain or lose a row are rewritten. Returns the upserted
    postings, each with its ``outcome``.
    """
    existing = read_curated_for_update(staged.sparkSession, curated_path)
    candidates = curation.curate(staged, geography, wording=vocabulary)
    changes = materialize(curation.classify_upserts(candidates, existing), "changes")
    updated_keys = changes.filter(F.col("outcome") == "updated").select(*VACANCY_KEY)
    superseded = join_lookup(existing, updated_keys, VACANCY_KEY, "left_semi")
    unchanged = join_lookup(existing, updated_keys, VACANCY_KEY, "left_anti")
    upserts = changes.drop("outcome")
    rewrite_curated(
        unchanged.unionByName(upserts), superseded.unionByName(upserts), curated_path
    )
    return changes
