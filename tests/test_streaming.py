"""Streaming results match the batch query regardless of arrival order, failures and restarts."""

import random
from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    LOAD_DATE,
    SCRAPED_AT,
    Stopped,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_csv_text,
    read_table_records,
    collect_sorted_rows,
    sighting,
    table,
)
from vacantia.queries import inputs, streams
from vacantia.schemas import RAW
from vacantia.sources.batches import parse_batches, stream_batch_files
from vacantia.sources.csv_format import bad_records
from vacantia.sources.curated import read_curated
from vacantia.sources.staging import read_staging
from vacantia.sources.tables import TABLES, read_table, read_table_stream
from vacantia.streaming import alerts, arrivals, ingest, metrics


class StreamHarness:
    """Runs a streaming job over a growing source table and injects one failure."""

    def __init__(self, spark, folder: Path, monkeypatch):
        self.spark = spark
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.output, self.quarantine, self.checkpoint = (
            str(folder / name) for name in ("output", "quarantine", "checkpoint")
        )

    def play(self, table_name, batches, module, job):
        """Process the first batch, fail before the second commits, then add the rest and rerun."""
        source_dir = self.folder / f"{table_name}.parquet"
        source_dir.mkdir()

        def run_job():
            return job(
                read_table_stream(
                    self.spark, str(self.folder), table_name, files_per_arrival=1
                )
            )

        for batch_id, batch in enumerate(batches):
            pq.write_table(
                make_arrow_table(TABLES[table_name], batch),
                source_dir / f"{batch_id}.parquet",
            )
            if batch_id == 0:
                run_job()
            elif batch_id == 1:
                with self.monkeypatch.context() as patch:
                    patch.setattr(module, "process_available", stop_before_commit)
                    with pytest.raises(StreamingQueryException, match="Stopped"):
                        run_job()
        return run_job()


def stop_before_commit(stream, checkpoint, process_batch):
    def process_and_fail(batch_df, batch_id):
        process_batch(batch_df, batch_id)
        raise Stopped

    arrivals.process_available(stream, checkpoint, process_and_fail)


def make_shuffled_batches(data_dir, table_name):
    rows = read_table_records(data_dir, table_name)
    random.Random(1).shuffle(rows)
    return [rows[start::3] for start in range(3)]


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    return StreamHarness(spark, tmp_path, monkeypatch)


@pytest.mark.parametrize(
    ("job", "source", "definition"),
    [
        (metrics.stream_class_trend, "staged_postings", streams.STREAM_CLASS_TREND_SQL),
        (
            metrics.stream_vacancy_state,
            "staged_postings",
            streams.STREAM_VACANCY_STATE_SQL,
        ),
        (
            metrics.stream_company_activity,
            "staged_postings",
            streams.STREAM_COMPANY_ACTIVITY_SQL,
        ),
        (
            metrics.stream_province_kpis,
            "stored_postings",
            streams.STREAM_PROVINCE_KPIS_SQL,
        ),
    ],
    ids=["class_trend", "vacancy_state", "company_activity", "province_kpis"],
)
def test_metrics_handle_late_data_duplicates_and_restart(
    feed, odd_dir, job, source, definition
):
    def run_job(stream):
        return job(stream, feed.output, feed.checkpoint)

    result_df = feed.play(
        source, make_shuffled_batches(odd_dir, source), metrics, run_job
    )
    assert_matches_sql(result_df, definition, odd_dir)


def test_company_activity_has_no_shuffle_after_explode(
    spark, odd_dir, monkeypatch, capsys
):
    original_write = arrivals.MicroBatchLog.write

    def explain_and_write(log, batch_df, batch_id):
        batch_df.explain()
        original_write(log, batch_df, batch_id)

    monkeypatch.setattr(arrivals.MicroBatchLog, "write", explain_and_write)
    streams.stream_company_activity(spark, odd_dir)
    plan_after_explode, plan_before_explode = capsys.readouterr().out.split(
        "Generate explode"
    )
    assert "Exchange" not in plan_after_explode
    assert "partial_count" in plan_before_explode.rpartition("Exchange")[2]


def test_incomplete_and_duplicate_sightings_count_at_most_once_per_window(feed):
    next_day = SCRAPED_AT + timedelta(days=1)
    batches = [
        [
            sighting(1),
            sighting(1),
            sighting(2, company=None),
            sighting(3, scraped_at=None),
        ],
        [sighting(1), sighting(4, scraped_at=next_day, salary=None)],
        [],
        [sighting(5, company="", salary="")],
    ]

    def run_job(stream):
        return metrics.stream_company_activity(
            stream, feed.output, feed.checkpoint, window_days=2
        )

    days = [SCRAPED_AT.date() + timedelta(offset) for offset in (-1, 0, 1)]
    assert collect_sorted_rows(
        feed.play("staged_postings", batches, metrics, run_job)
    ) == [
        ("", days[0], 1, 1),
        ("", days[1], 1, 1),
        ("PT Alfa", days[0], 1, 1),
        ("PT Alfa", days[1], 2, 1),
        ("PT Alfa", days[2], 1, 0),
    ]


def test_alerts_are_written_exactly_once(spark, feed, odd_dir):
    def run_job(stream):
        searches_df = read_table(spark, odd_dir, "skill_searches")
        alerts.stream_skill_alerts(stream, searches_df, feed.output, feed.checkpoint)

    feed.play(
        "staged_postings",
        make_shuffled_batches(odd_dir, "staged_postings"),
        alerts,
        run_job,
    )
    alerts_df = spark.read.parquet(feed.output)
    assert alerts_df.select("arrival").distinct().count() == 3
    assert_matches_sql(
        alerts_df.drop("arrival"), streams.STREAM_SKILL_ALERTS_SQL, odd_dir
    )


def test_alerts_are_unchanged_when_searches_exceed_broadcast_limit(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(alerts, "_MOST_BROADCAST_BYTES", 0)
    alerts_df = streams.stream_skill_alerts(spark, sample_dir)
    assert_matches_sql(alerts_df, streams.STREAM_SKILL_ALERTS_SQL, sample_dir)


def test_every_page_is_staged_or_quarantined_once(spark, feed, odd_dir):
    def run_job(stream):
        paths = feed.output, feed.quarantine, feed.checkpoint
        ingest.stream_pages_to_staging(stream, inputs.runs(spark, odd_dir), *paths)

    feed.play(
        "detail_pages", make_shuffled_batches(odd_dir, "detail_pages"), ingest, run_job
    )
    expected_df = streams.stream_pages_to_staging(spark, odd_dir)
    staged_df = read_staging(spark, feed.output)
    quarantined_df = spark.read.parquet(feed.quarantine)
    assert_same_rows(
        staged_df.select(expected_df.columns), collect_sorted_rows(expected_df)
    )
    page_ids = collect_sorted_rows(inputs.detail_pages(spark, odd_dir), "page_id")
    assert_same_rows(
        collect_sorted_rows(staged_df, "ingest_id")
        + collect_sorted_rows(quarantined_df, "page_id"),
        page_ids,
    )
    assert set(collect_sorted_rows(quarantined_df, "reason")) == {
        ("incomplete page",),
        ("unfinished run",),
    }


def test_daily_batches_are_curated_exactly_once(spark, feed, odd_dir):
    curated_path = inputs.copy_curated_table(spark, odd_dir)

    def run_job(stream):
        geography_df = inputs.geography(spark, odd_dir)
        ingest.ingest_incrementally(
            stream, geography_df, curated_path, feed.quarantine, feed.checkpoint
        )

    files_by_day = groupby(
        read_table_records(odd_dir, "batch_files"), lambda file: file["load_date"]
    )
    feed.play(
        "batch_files", [list(files) for _, files in files_by_day], ingest, run_job
    )
    assert_matches_sql(
        read_curated(spark, curated_path), streams.INGEST_INCREMENTALLY_SQL, odd_dir
    )
    malformed_df = bad_records(parse_batches(read_table(spark, odd_dir, "batch_files")))
    assert_same_rows(
        spark.read.parquet(feed.quarantine).drop("arrival"),
        collect_sorted_rows(malformed_df),
    )


def test_new_csv_files_are_ingested_incrementally(spark, feed, geography, tmp_path):
    partition_dir = tmp_path / "raw" / f"load_date={LOAD_DATE}"
    partition_dir.mkdir(parents=True)
    for title in ("Koki", "Kasir"):
        (partition_dir / f"{title}.csv").write_text(
            make_csv_text(RAW, [[title], sighting(job_titles=title)])
        )
        (partition_dir / f"{title}-commas.csv").write_text(
            make_csv_text(RAW, [[""] * 30_001])
        )
        stream = stream_batch_files(spark, str(partition_dir.parent))
        ingest.ingest_incrementally(
            stream, geography, feed.output, feed.quarantine, feed.checkpoint
        )
    assert collect_sorted_rows(read_curated(spark, feed.output), "job_titles") == [
        ("Kasir",),
        ("Koki",),
    ]
    quarantined = collect_sorted_rows(
        spark.read.parquet(feed.quarantine), "arrival", "record"
    )
    assert quarantined == [
        (0, "," * 30_000),
        (0, "Koki"),
        (1, "," * 30_000),
        (1, "Kasir"),
    ]


def test_merge_on_read_starts_from_latest_full_snapshot(spark, tmp_path, configure):
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    schema = "key STRING, last INT, total BIGINT"
    log = arrivals.MicroBatchLog(spark, str(tmp_path), table(spark, schema, []).schema)
    state_table = arrivals.MergeOnReadTable(log, ["key"], full_copy_every=3)
    assert state_table.read().isEmpty()
    for batch_id, key in [
        (0, "a"),
        (1, None),
        (2, "b"),
        (3, None),
        (3, None),
        (4, "b"),
    ]:
        state_table.upsert(
            table(spark, schema, [(key, batch_id, 1)]), batch_id, add=["total"]
        )
    assert collect_sorted_rows(state_table.read()) == [
        (None, 3, 2),
        ("a", 0, 1),
        ("b", 4, 2),
    ]
    partitions_read = {
        Path(file).parent.name for file in state_table.read().inputFiles()
    }
    assert partitions_read == {"arrival=3", "arrival=4"}
    with pytest.raises(ValueError, match="another checkpoint"):
        state_table.upsert(table(spark, schema, []), 0)
