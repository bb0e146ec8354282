"""Tests for curation of a hand-crafted batch and for the jobs that write the curated table."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.support import (
    LOAD_DATE,
    SCRAPED_AT,
    Stopped,
    assert_same_rows,
    posting,
    collect_sorted_rows,
    sighting,
    table,
)
from vacantia.operators.curation import curate, exclude_existing
from vacantia.plans import maintain, transform
from vacantia.queries import inputs
from vacantia.schemas import CURATED, STAGING, VACANCY_KEY
from vacantia.sources import curated
from vacantia.sources.curated import read_curated, write_curated
from vacantia.sources.staging import append_staging, read_staging

BATCH = [
    sighting(
        1,
        location="Jakarta Selatan, Jakarta Raya",
        qualifications="Python, SQL; 3+ years",
    ),
    sighting(2, dates="Posted 5 hari yang lalu"),
    sighting(3, dates="Posted 1 jam yang lalu"),
    sighting(
        4, job_titles="Analyst", dates="Posted 4 jam yang lalu", salary="Rp 7.000.001"
    ),
    sighting(
        5,
        job_titles="Backend",
        dates="Posted 2 hari",
        salary=None,
        classification="Web",
    ),
    sighting(
        6,
        job_titles="Sales",
        dates="Posted 30 detik",
        qualifications="Can show results",
    ),
    sighting(7, job_titles="Sales", dates="Posted 30+ hari", location="Bali"),
    sighting(8, job_titles="Admin", qualifications=None),
    sighting(9, job_titles="Tester"),
    sighting(10, job_titles="Intern", load_date=date(2025, 7, 9)),
]

STORED = [
    posting(job_titles="Tester", posting_date=date(2025, 7, 8)),
    posting(job_titles="DBA", posting_date=date(2025, 7, 1)),
]


@pytest.fixture
def staged(spark):
    return table(spark, STAGING, BATCH)


@pytest.fixture
def path(spark, tmp_path):
    """Return the path to a curated table seeded with ``STORED``."""
    write_curated(table(spark, CURATED, STORED), str(tmp_path / "curated"))
    return str(tmp_path / "curated")


def collect_titles(df):
    return [title for (title,) in collect_sorted_rows(df, "job_titles")]


def list_partition_files(path, posting_date="*"):
    return set(Path(path).glob(f"posting_date={posting_date}/*.parquet"))


def test_appends_new_vacancies_from_latest_load_date(spark, staged, geography, path):
    inserted_df = transform.curate_load_day(staged, geography, path)
    columns = [
        "job_titles",
        "prov",
        "lat",
        "classification",
        "avg_salary",
        "posting_date",
    ]
    assert collect_sorted_rows(inserted_df, *columns) == [
        ("Analyst", "JAWA BARAT", -7.0, "Teknologi", 3_500_000, date(2025, 7, 9)),
        ("Backend", "JAWA BARAT", -7.0, "", 0, date(2025, 7, 8)),
        (
            "Data Engineer",
            "DKI JAKARTA",
            -6.25,
            "Teknologi",
            10_000_000,
            date(2025, 7, 10),
        ),
        ("Sales", "UNKNOWN", 0.0, "Teknologi", 10_000_000, date(2025, 6, 9)),
    ]
    existing_rows = collect_sorted_rows(table(spark, CURATED, STORED))
    assert_same_rows(
        read_curated(spark, path), existing_rows + collect_sorted_rows(inserted_df)
    )


def test_initial_run_creates_table_for_given_load_date(
    spark, staged, geography, tmp_path
):
    path = str(tmp_path / "new")
    assert read_curated(spark, path).dtypes == table(spark, CURATED, []).dtypes
    transform.curate_load_day(staged, geography, path, date(2025, 7, 9))
    assert collect_titles(read_curated(spark, path)) == ["Intern"]


@pytest.mark.parametrize("replace_dates", [False, True])
def test_load_without_new_postings_is_noop(staged, geography, path, replace_dates):
    files_before = list_partition_files(path)
    existing_df = staged.filter("job_titles = 'Tester'")
    assert transform.curate_load_day(
        existing_df, geography, path, replace_dates=replace_dates
    ).isEmpty()
    assert list_partition_files(path) == files_before


def test_replace_dates_overwrites_only_affected_partitions(
    spark, staged, geography, path
):
    unaffected_files = list_partition_files(path, "2025-07-01")
    transform.curate_load_day(staged, geography, path, replace_dates=True)
    expected = ["Analyst", "Backend", "DBA", "Data Engineer", "Sales"]
    assert collect_titles(read_curated(spark, path)) == expected
    assert list_partition_files(path, "2025-07-01") == unaffected_files


def test_deduplication_orders_by_null_date_then_date_then_scrape_time_then_id(
    spark, geography
):
    duplicates = [
        sighting(4, type_work="no date", dates="Posted 99999 hari"),
        sighting(
            3, type_work="later scrape", scraped_at=SCRAPED_AT + timedelta(seconds=1)
        ),
        sighting(-1, type_work="lower id"),
        sighting(2, type_work="higher id", dates="Posted 1 detik"),
        sighting(
            -9,
            type_work="old",
            dates="Posted 9 hari",
            scraped_at=SCRAPED_AT + timedelta(1),
        ),
    ]
    for start, expected in enumerate(duplicates):
        remaining_df = table(spark, STAGING, reversed(duplicates[start:]))
        assert collect_sorted_rows(curate(remaining_df, geography), "type_work") == [
            (expected["type_work"],)
        ]


@pytest.mark.parametrize(("null_safe", "new"), [(False, [None, ""]), (True, [""])])
def test_null_join_keys_match_only_when_null_safe(spark, geography, null_safe, new):
    staged_df = table(
        spark, STAGING, [sighting(1, job_titles=None), sighting(2, job_titles="")]
    )
    existing_df = table(spark, CURATED, [posting(job_titles=None)] * 2)
    assert collect_titles(exclude_existing(staged_df, existing_df, null_safe)) == new
    assert (
        collect_titles(curate(staged_df, geography, existing_df, null_safe=null_safe))
        == new
    )


def test_backfill_matches_daily_runs_when_resumed_or_repartitioned(
    spark, odd_dir, geography, tmp_path
):
    staged_df = inputs.staged(spark, odd_dir)
    daily_path = str(tmp_path / "daily")
    backfill_path = str(tmp_path / "backfilled")
    load_dates = [
        load_date
        for (load_date,) in collect_sorted_rows(
            staged_df.select("load_date").distinct()
        )
    ]
    for load_date in load_dates:
        transform.curate_load_day(
            staged_df, geography, daily_path, load_date, null_safe=True
        )
    expected = collect_sorted_rows(read_curated(spark, daily_path))

    transform.backfill_curated(
        staged_df, geography, backfill_path, last_day=load_dates[1]
    )
    assert 0 < read_curated(spark, backfill_path).count() < len(expected)
    # Simulate an interrupted commit, which leaves only some of the output files.
    list_partition_files(backfill_path).pop().unlink()
    for _ in range(2):
        transform.backfill_curated(staged_df.repartition(5), geography, backfill_path)
        assert_same_rows(read_curated(spark, backfill_path), expected)
    assert read_curated(spark, backfill_path).select(
        *VACANCY_KEY
    ).distinct().count() == len(expected)


def test_append_ignores_uncommitted_files_from_killed_job(
    spark, staged, geography, path
):
    orphaned_task_path = f"{path}/_temporary/0/task_202507100300_0001_m_000000"
    write_curated(
        table(spark, CURATED, [posting(job_titles="Intern")]), orphaned_task_path
    )
    transform.curate_load_day(staged, geography, path, date(2025, 7, 9))
    assert collect_titles(read_curated(spark, path)) == ["DBA", "Intern", "Tester"]


def test_upsert_moves_updated_row_to_new_partition_and_is_idempotent(
    spark, staged, geography, path
):
    unaffected_files = list_partition_files(path, "2025-07-01")
    changes_df = transform.upsert_latest_postings(staged, geography, path)
    assert collect_titles(changes_df.filter("outcome = 'updated'")) == ["Tester"]
    updated_df = spark.read.parquet(path).filter("job_titles = 'Tester'")
    assert collect_sorted_rows(updated_df, "posting_date") == [(LOAD_DATE,)]
    assert list_partition_files(path, "2025-07-01") == unaffected_files

    files_after_upsert = list_partition_files(path)
    assert transform.upsert_latest_postings(staged, geography, path).isEmpty()
    assert list_partition_files(path) == files_after_upsert


def test_interrupted_partition_overwrite_loses_no_data(
    spark, staged, geography, path, monkeypatch
):
    write_curated(table(spark, CURATED, [STORED[0] | {"job_titles": "Cook"}]), path)
    expected = [
        "Analyst",
        "Backend",
        "Cook",
        "DBA",
        "Data Engineer",
        "Intern",
        "Sales",
        "Tester",
    ]

    def clear_partition_and_fail(*_):
        for file in list_partition_files(path, "2025-07-08"):
            file.unlink()
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(curated, "write_partitioned", clear_partition_and_fail)
        transform.upsert_latest_postings(staged, geography, path)
    assert collect_titles(read_curated(spark, path)) == expected

    assert transform.upsert_latest_postings(staged, geography, path).isEmpty()
    assert collect_titles(spark.read.parquet(path)) == expected


def test_failure_before_new_rows_are_committed_leaves_table_unchanged(
    spark, staged, geography, path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(curated.folders, "write_text", Stopped.now)
        transform.upsert_latest_postings(staged, geography, path)
    assert collect_titles(read_curated(spark, path)) == ["DBA", "Tester"]


def test_refresh_coordinates_rewrites_only_stale_partitions(spark, geography, path):
    up_to_date_files = list_partition_files(path)
    write_curated(
        table(spark, CURATED, [posting(lat=1.0, posting_date=None)] * 2), path
    )
    maintain.refresh_coordinates(geography, path)
    assert (
        collect_sorted_rows(read_curated(spark, path), "lat", "long")
        == [(-7.0, 107.5)] * 4
    )
    files_after_refresh = list_partition_files(path)
    assert up_to_date_files < files_after_refresh
    maintain.refresh_coordinates(geography, path)
    assert list_partition_files(path) == files_after_refresh


def test_compaction_overwrites_output_but_never_input(spark, staged, tmp_path):
    staging_path = str(tmp_path / "my staging")
    compacted_path = str(tmp_path / "compacted")
    append_staging(staged, staging_path)
    append_staging(staged.drop("ingest_id"), staging_path, date(2025, 7, 20))
    for _ in range(2):
        compacted_df = maintain.compact_staging(
            read_staging(spark, staging_path), compacted_path
        )
        assert collect_sorted_rows(compacted_df, "ingest_id", "copies") == [
            (i, 2) for i in range(1, 11)
        ]
    with pytest.raises(ValueError, match="can't be replaced"):
        maintain.compact_staging(read_staging(spark, staging_path), staging_path)


@pytest.mark.parametrize("copies", [2, 1500], ids=["few", "in_bulk"])
def test_compaction_keeps_earliest_load_of_edge_case_and_duplicate_rows(
    spark, as_if_large, tmp_path, copies
):
    days = [LOAD_DATE + timedelta(offset) for offset in range(40)]
    rows = [
        *[sighting(1, load_date=days[9]), sighting(3), sighting(2)] * copies,
        *[{"ingest_id": 4, "load_date": LOAD_DATE}, {"ingest_id": 5}] * copies,
        *[
            sighting(6, company=None),
            sighting(7, company=""),
            sighting(8, scraped_at=None),
        ]
        * 2,
        sighting(8, qualifications=None),
        *(sighting(9, job_titles=None, dates=str(day), load_date=day) for day in days),
    ]
    compacted_df = maintain.compact_staging(table(spark, STAGING, rows), str(tmp_path))
    assert_same_rows(
        compacted_df.select("ingest_id", "load_date", "copies"),
        [
            (2, LOAD_DATE, 3 * copies),
            (5, None, 2 * copies),
            *((ingest_id, LOAD_DATE, 2) for ingest_id in (6, 7, 8)),
            (8, LOAD_DATE, 1),
            *((9, day, 1) for day in days),
        ],
    )


def test_write_curated_rejects_unknown_write_mode(spark, path):
    with pytest.raises(ValueError, match="Unknown write mode"):
        write_curated(table(spark, CURATED, STORED), path, "merge")
