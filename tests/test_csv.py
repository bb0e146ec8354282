"""Tests for reading and writing CSV. All malformed files are synthetic."""

import csv
import os
import random
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    LOAD_DATE,
    SCRAPED_AT,
    assert_same_rows,
    make_csv_text,
    posting,
    collect_sorted_rows,
    sighting,
    table,
    dicts_to_rows,
)
from vacantia.plans import load
from vacantia.schemas import BATCH_FILES, CURATED, RAW
from vacantia.sources import batches, csv_format, snapshots
from vacantia.sources.geography import read_geography_table
from vacantia.sources.staging import read_staging, read_staging_day


def make_edge_case_texts(count):
    rng = random.Random(5)
    tokens = [
        "a",
        " ",
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        "é",
        "🔥",
        "#",
        "\t",
        "'",
        "\0",
    ]
    return ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(count)]


def make_edge_case_rows(make_row):
    texts = make_edge_case_texts(300)
    rows = [
        make_row(job_titles=a, company=b, qualifications=a)
        for a, b in zip(texts, texts[1:])
    ]
    return [*rows, make_row(job_titles=None, qualifications='say "x",\n' * 20_000)]


def read_csv_records(directory):
    csv.field_size_limit(1_000_000)
    for file in sorted(Path(directory).rglob("*.csv")):
        with file.open(newline="", encoding="utf-8") as lines:
            yield from csv.DictReader(lines)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parse_batches_preserves_field_values(spark, line_end):
    rows = make_edge_case_rows(sighting)
    files_df = table(
        spark, BATCH_FILES, [(1, LOAD_DATE, make_csv_text(RAW, rows, line_end))]
    )
    parsed_df = batches.parse_batches(files_df).select(
        "record_no", "problem", *RAW.names
    )
    expected = [
        (i, None, *row) for i, row in enumerate(dicts_to_rows(rows, *RAW.names), 1)
    ]
    assert_same_rows(parsed_df, expected)


def test_raw_batches_round_trip_with_both_readers(spark, tmp_path):
    rows = make_edge_case_rows(sighting)
    schema = f"{RAW.toDDL()}, load_date DATE"
    batches.write_raw_csv(table(spark, schema, rows), str(tmp_path))
    expected = dicts_to_rows(rows, *RAW.names, "load_date")
    assert_same_rows(batches.read_raw_csv(spark, str(tmp_path)), expected)
    parsed_df = batches.parse_batches(batches.read_batch_files(spark, str(tmp_path)))
    assert_same_rows(parsed_df.select(*RAW.names, "load_date"), expected)
    first_record = next(read_csv_records(tmp_path))
    assert (
        list(first_record) == RAW.names
        and first_record["scraped_at"] == "2025-07-10 03:00:00"
    )


def test_unpartitioned_file_uses_modification_time_as_load_date(spark, tmp_path):
    assert batches.read_batch_files(spark, str(tmp_path)).isEmpty()
    file = tmp_path / "batch.csv"
    file.write_text(make_csv_text(RAW, [sighting()]))
    os.utime(file, (SCRAPED_AT.timestamp(),) * 2)
    assert collect_sorted_rows(
        batches.read_batch_files(spark, str(tmp_path)), "load_date"
    ) == [(LOAD_DATE,)]


def test_snapshot_overwrites_previous_export_and_round_trips_with_all_readers(
    spark, tmp_path
):
    rows = make_edge_case_rows(posting)
    snapshots.export_snapshot(
        table(spark, CURATED, [posting(company="Old")]), str(tmp_path)
    )
    snapshots.export_snapshot(table(spark, CURATED, rows), str(tmp_path))
    assert_same_rows(snapshots.read_snapshot(spark, str(tmp_path)), dicts_to_rows(rows))
    text_cols = ["company", "qualifications"]
    assert_same_rows(
        dicts_to_rows(read_csv_records(tmp_path), *text_cols),
        dicts_to_rows(rows, *text_cols),
    )
    parsed_df = snapshots.parse_snapshot(
        snapshots.read_snapshot_files(spark, str(tmp_path))
    )
    assert_same_rows(parsed_df.select(*CURATED.names), dicts_to_rows(rows))


def test_export_snapshot_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError, match="notes.txt"):
            snapshots.export_snapshot(table(spark, CURATED, []), str(path))
    assert unrelated_file.read_text() == "keep me"


def test_load_appends_valid_records_and_quarantines_invalid_records(spark, tmp_path):
    records = [
        sighting(company="NA"),
        ["short"],
        sighting(scraped_at="2025-02-30 00:00:00"),
    ]
    text = make_csv_text(RAW, [*records, sighting(scraped_at=None)])
    staging_path = str(tmp_path / "staging")
    quarantine_path = str(tmp_path / "quarantine")
    for file_id, load_date in ((1, LOAD_DATE), (2, LOAD_DATE), (3, date(2025, 7, 11))):
        files_df = table(spark, BATCH_FILES, [(file_id, load_date, text)])
        load.load_batches_to_staging(files_df, staging_path, quarantine_path)

    staged_df = read_staging(spark, staging_path)
    first_row, replayed_row, next_day_row = collect_sorted_rows(
        staged_df, "file_id", "company", "ingest_id"
    )
    assert first_row[1] is None and first_row[2] == replayed_row[2] != next_day_row[2]
    assert collect_sorted_rows(read_staging_day(spark, staging_path), "file_id") == [
        (3,)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(quarantine_path).filter("file_id = 1"),
        "record_no",
        "problem",
    ) == [
        (2, "not 9 fields"),
        (3, "invalid scraped_at"),
        (4, "no scraped_at"),
    ]


def test_special_characters_and_malformed_records_do_not_corrupt_other_records(spark):
    rows = [
        sighting(qualifications="x\uffffy"),
        sighting(job_titles="\ufeffTitle"),
        sighting(),
    ]
    text = make_csv_text(RAW, [*rows[:2], [""] * 30_001, rows[2]])
    parsed_df = batches.parse_batches(table(spark, BATCH_FILES, [(1, LOAD_DATE, text)]))
    assert_same_rows(
        csv_format.filter_valid_records(parsed_df).select(RAW.names),
        dicts_to_rows(rows, *RAW.names),
    )
    assert collect_sorted_rows(
        csv_format.bad_records(parsed_df), "record_no", "problem"
    ) == [(3, "not 9 fields")]


@pytest.mark.parametrize("characters", [1, 7, 1000])
def test_chunked_read_matches_whole_file_read(spark, tmp_path, monkeypatch, characters):
    monkeypatch.setattr(csv_format, "_CHARACTERS_AT_ONCE", characters)
    text = (
        make_csv_text(RAW, make_edge_case_rows(sighting), "\r\n\r\n")
        + 'a,5" disk\n"never closed\nlast'
    )
    (tmp_path / "a batch.csv").write_bytes(text.encode())
    chunked_df = batches.parse_batches(batches.read_batch_files(spark, str(tmp_path)))
    whole_file_df = batches.parse_batches(
        table(spark, BATCH_FILES, [(1, LOAD_DATE, text)])
    )
    columns = ["record_no", "record", "problem", *RAW.names]
    assert collect_sorted_rows(chunked_df, *columns) == collect_sorted_rows(
        whole_file_df, *columns
    )


def test_numeric_overflow_is_quarantined(spark, tmp_path):
    rows = [
        posting(lat="1e99"),
        posting(avg_salary="1e999"),
        posting(avg_salary="1e99"),
    ]
    files_df = table(
        spark, "file_id BIGINT, csv_text STRING", [(4, make_csv_text(CURATED, rows))]
    )
    assert collect_sorted_rows(
        load.load_snapshot(files_df, str(tmp_path)), "avg_salary"
    ) == [(1e99,)]
    problems = collect_sorted_rows(spark.read.parquet(str(tmp_path)), "problem")
    assert problems == [("invalid avg_salary",), ("invalid lat",)]


def test_literal_null_province_name_is_preserved(spark, tmp_path):
    (tmp_path / "provinces.csv").write_text("name,lat,long\nnull,null,1.5\n")
    loaded_df = load.load_province_file(
        spark, f"{tmp_path}/provinces.csv", f"{tmp_path}/geography"
    )
    assert collect_sorted_rows(loaded_df) == [("null", None, 1.5)]


def test_unescaped_quote_does_not_corrupt_other_records(spark):
    text = make_csv_text(
        RAW, [sighting(job_titles=title) for title in ("first", "second", "third")]
    )
    files_df = table(
        spark, BATCH_FILES, [(1, LOAD_DATE, text.replace("first", '5" disk'))]
    )
    assert collect_sorted_rows(
        batches.parse_batches(files_df), "record_no", "job_titles"
    )[1:] == [
        (2, "second"),
        (3, "third"),
    ]


def test_load_snapshot_quarantines_invalid_value_formats(spark, tmp_path):
    invalid_values = {
        "lat": "Infinity",
        "long": "1.5f",
        "min_salary": " 7",
        "posting_date": "2025-07",
    }
    rows = [
        posting(avg_salary="1,000"),
        *(posting(**{name: invalid_values[name]}) for name in invalid_values),
    ]
    files_df = table(
        spark, "file_id BIGINT, csv_text STRING", [(4, make_csv_text(CURATED, rows))]
    )
    assert collect_sorted_rows(
        load.load_snapshot(files_df, str(tmp_path)), "avg_salary"
    ) == [(1000.0,)]
    quarantined = collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "file_id", "problem"
    )
    assert quarantined == [(4, f"invalid {name}") for name in invalid_values]


@pytest.mark.parametrize(
    ("faulty", "error"),
    [("BALI,1,2\nBALI,3,4\n", ValueError), ("BALI,south,2\n", Py4JJavaError)],
)
def test_invalid_province_file_leaves_table_unchanged(spark, tmp_path, faulty, error):
    csv_file = tmp_path / "provinces.csv"
    table_path = str(tmp_path / "geography")
    csv_file.write_text("name,lat,long\r\nBALI,-8.5,115.25\r\nPULAU BARU,null,null\r\n")
    load.load_province_file(spark, str(csv_file), table_path)
    csv_file.write_text(f"name,lat,long\n{faulty}")
    with pytest.raises(error):
        load.load_province_file(spark, str(csv_file), table_path)
    expected = [("BALI", -8.5, 115.25), ("PULAU BARU", None, None)]
    assert collect_sorted_rows(read_geography_table(spark, table_path)) == expected
