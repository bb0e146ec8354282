"""End-to-end tests that run sequences of CLI commands against a single warehouse."""

import pytest

from tests.support import assert_same_rows, collect_sorted_rows
from vacantia import cli
from vacantia.queries.pages import first_run
from vacantia.schemas import VACANCY_KEY


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Seed a warehouse with a geography table and provide a CLI runner that returns stdout."""

    def run(*args):
        cli.main([*args, "--warehouse", str(tmp_path)], spark)
        return capsys.readouterr().out

    (tmp_path / "provinces.csv").write_text("name,lat,long\nJAWA BARAT,-7,107.5\n")
    run("provinces", str(tmp_path / "provinces.csv"))
    return run


@pytest.fixture(scope="module")
def vacancies(spark, odd_dir):
    return collect_sorted_rows(first_run(spark, odd_dir), *VACANCY_KEY)


@pytest.mark.parametrize(
    "steps",
    [
        [
            "load --last-day 2025-07-10",
            "curate",
            "load --first-day 2025-07-11",
            "backfill",
        ],
        ["load", "compact --into small", "upsert --staging small", "relocate", "audit"],
        ["ingest", "ingest"],
    ],
)
def test_all_ingestion_paths_produce_same_vacancies(
    spark, command, odd_dir, tmp_path, vacancies, steps
):
    command("extract", "--data", odd_dir)
    for step in steps:
        command(*step.split())
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/curated").select(*VACANCY_KEY), vacancies
    )


def test_pipeline_run_feeds_dashboard_and_recommender(command, odd_dir, tmp_path):
    command("run", "--data", odd_dir)
    command("export")
    assert list(tmp_path.glob("snapshot/*.csv"))
    assert "Rp " in command(
        "dashboard", "--provinces", "JAWA BARAT", "DKI JAKARTA", "--low", "0"
    )
    assert command("dashboard", "--snapshot", f"{tmp_path}/snapshot") == command(
        "dashboard"
    )
    command("restore", f"{tmp_path}/snapshot")
    assert "JAWA BARAT" in command("follow", "province_kpis")
    command("index")
    assert "|1.0" in command("recommend", "SQL, Python")
    with pytest.raises(SystemExit):
        command("recommend", " ")


def test_streamed_pages_feed_running_aggregates_and_alerts(
    spark, command, odd_dir, tmp_path
):
    command("stage", "--data", odd_dir)
    assert "Teknologi" in command("follow", "class_trend")
    command("alert", "--data", odd_dir)
    assert spark.read.parquet(f"{tmp_path}/alerts").count() > 0


def test_query_command_prints_or_writes_results(spark, odd_dir, tmp_path, capsys):
    cli.main(["query", "peak_day", "--data", odd_dir], spark)
    assert "total_postings" in capsys.readouterr().out
    cli.main(
        ["query", "peak_day", "--data", odd_dir, "--output", f"{tmp_path}/peak"], spark
    )
    assert spark.read.parquet(f"{tmp_path}/peak").count() == 1
