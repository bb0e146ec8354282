"""Tests that the scheduled job can be restarted after a failure at any stage."""

from datetime import date
from pathlib import Path

import pytest

from tests import page_model
from tests.support import Stopped, assert_same_rows, collect_sorted_rows
from vacantia.plans import daily_run, extract
from vacantia.plans.daily_run import RunFolders
from vacantia.queries import inputs
from vacantia.sources.batches import read_raw_csv
from vacantia.sources.snapshots import read_snapshot
from vacantia.sources.staging import read_staging


@pytest.fixture(scope="module")
def run(spark, odd_dir, geography):
    """Return a function that runs the job and collects the staging and snapshot rows."""

    def run_and_collect(root, *date_range):
        folders = RunFolders.under(str(root))
        daily_run.run_batch(
            *inputs.crawl_tables(spark, odd_dir), geography, folders, *date_range
        )
        tables = read_staging(spark, folders.staging), read_snapshot(
            spark, folders.snapshot
        )
        return [collect_sorted_rows(df) for df in tables]

    return run_and_collect


@pytest.fixture(scope="module")
def uninterrupted(run, tmp_path_factory):
    staging_rows, snapshot_rows = run(tmp_path_factory.mktemp("whole"))
    assert staging_rows and snapshot_rows
    return [staging_rows, snapshot_rows]


@pytest.mark.parametrize(
    "stage",
    ["extract_runs", "append_staging_once", "backfill_curated", "export_snapshot"],
)
def test_stage_failure_aborts_run_and_restart_recovers(
    run, uninterrupted, tmp_path, monkeypatch, stage
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(daily_run, stage, Stopped.now)
        run(tmp_path)
    assert not Path(RunFolders.under(str(tmp_path)).snapshot).exists()
    assert run(tmp_path) == uninterrupted


def test_incremental_runs_and_replay_match_full_run(run, uninterrupted, tmp_path):
    empty_day, first_day, second_day = (date(2025, 7, day) for day in (1, 10, 11))
    assert run(tmp_path, empty_day, empty_day) == [[], []]
    assert run(tmp_path, first_day, first_day) != uninterrupted
    assert run(tmp_path, second_day, second_day) == uninterrupted
    assert run(tmp_path) == uninterrupted


def test_extraction_overwrites_output_and_reports_skipped_links(
    spark, odd_dir, tmp_path
):
    raw_path = str(tmp_path / "raw")
    skipped_path = str(tmp_path / "skipped")
    for _ in range(2):
        raw_df = extract.scrape_to_raw_batches(
            *inputs.crawl_tables(spark, odd_dir), raw_path, skipped_path
        )
    assert read_raw_csv(spark, raw_path).count() == raw_df.count()
    expected = [
        (
            link["listing_page_id"],
            link["pos"],
            "rejected" if missing_fields else "unfetched",
            missing_fields,
        )
        for link in page_model.followed_links(odd_dir)
        if (missing_fields := link.get("missing")) != ""
    ]
    skipped_df = spark.read.parquet(skipped_path).select(
        "listing_page_id", "pos", "reason", "missing"
    )
    assert_same_rows(skipped_df, expected)


def test_extraction_rerun_overwrites_only_target_partition_even_when_empty(
    spark, sample_dir, tmp_path
):
    runs_df, *page_dfs = inputs.crawl_tables(spark, sample_dir)
    raw_path = str(tmp_path / "raw")
    skipped_path = str(tmp_path / "skipped")

    def collect_load_dates():
        tables = read_raw_csv(spark, raw_path), extract.read_skipped_links(
            spark, skipped_path
        )
        return [
            {load_date for (load_date,) in collect_sorted_rows(df, "load_date")}
            for df in tables
        ]

    extract.scrape_to_raw_batches(runs_df, *page_dfs, raw_path, skipped_path)
    dates_per_table = collect_load_dates()
    target_date = max(set.intersection(*dates_per_table))
    unaffected_files = {
        file for file in tmp_path.rglob("part-*") if str(target_date) not in str(file)
    }
    extract.scrape_to_raw_batches(
        runs_df.limit(0), *page_dfs, raw_path, skipped_path, target_date, target_date
    )
    assert collect_load_dates() == [dates - {target_date} for dates in dates_per_table]
    extract.scrape_to_raw_batches(
        runs_df, *page_dfs, raw_path, skipped_path, target_date, target_date
    )
    assert collect_load_dates() == dates_per_table
    assert unaffected_files and all(file.exists() for file in unaffected_files)


def test_extraction_does_not_overwrite_external_batch(spark, odd_dir, tmp_path):
    external_file = tmp_path / "raw" / "load_date=2025-07-10" / "delivered.csv"
    external_file.parent.mkdir(parents=True)
    external_file.write_text("keep me")
    output_paths = f"{tmp_path}/raw", f"{tmp_path}/skipped"
    with pytest.raises(FileExistsError, match="delivered.csv"):
        extract.scrape_to_raw_batches(
            *inputs.crawl_tables(spark, odd_dir), *output_paths
        )
    assert external_file.read_text() == "keep me"
