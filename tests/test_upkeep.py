"""Tests for snapshot imports, curated table audits and scratch space cleanup."""

import pytest

from tests.support import (
    Stopped,
    assert_same_rows,
    make_csv_text,
    posting,
    collect_sorted_rows,
    table,
    dicts_to_rows,
)
from vacantia.operators.audit import VALIDATION_RULES, infer_unmatched_provinces
from vacantia.plans.load import import_snapshot
from vacantia.plans.maintain import audit_curated
from vacantia.runtime import folders
from vacantia.runtime.scratch import (
    materialize_and_cleanup,
    materialize,
    create_scratch_folder,
    releasing_scratch,
)
from vacantia.schemas import CURATED, SNAPSHOT_FILES
from vacantia.sources.curated import read_curated, write_curated
from vacantia.sources.snapshots import export_snapshot, read_snapshot_files


def test_snapshot_import_creates_table_and_is_idempotent(spark, tmp_path):
    curated_path, quarantine_path, export_path = (
        str(tmp_path / name) for name in ("table", "bad", "export")
    )
    null_fields = dict.fromkeys(
        ["company", "prov", "lat", "qualifications", "max_salary"]
    )
    # The last record is intentionally truncated.
    records = [
        posting(),
        posting(posting_date=None),
        posting(**null_fields, min_salary=-3),
        ["short"],
    ]
    files_df = table(spark, SNAPSHOT_FILES, [(7, make_csv_text(CURATED, records))])
    import_snapshot(files_df, curated_path, quarantine_path)
    assert collect_sorted_rows(
        spark.read.parquet(quarantine_path), "file_id", "record"
    ) == [(7, "short")]

    null_marker_posting = posting(job_titles="N/A")
    write_curated(table(spark, CURATED, [null_marker_posting]), curated_path)
    export_snapshot(read_curated(spark, curated_path), export_path)
    for reimport_df in (files_df, read_snapshot_files(spark, export_path)):
        import_snapshot(reimport_df, curated_path, quarantine_path)
    defaults = {"prov": "UNKNOWN", "lat": 0.0, "qualifications": "", "max_salary": 0}
    restored_posting = posting(**defaults, company=None, min_salary=-3, avg_salary=-1)
    assert_same_rows(
        read_curated(spark, curated_path),
        dicts_to_rows([records[1], restored_posting, null_marker_posting]),
    )


def test_audit_totals_include_rules_with_no_violations(spark, geography, tmp_path):
    rows = [
        posting(),
        *[posting(company=None)] * 2,
        posting(company="B", lat=1.0, avg_salary=1),
    ]
    invalid_df, totals_df = audit_curated(
        table(spark, CURATED, rows), geography, str(tmp_path)
    )
    assert collect_sorted_rows(invalid_df, "faults") == [
        ("midpoint,coordinates",),
        *[("no_key,repeated_key",)] * 2,
    ]
    assert_same_rows(totals_df, zip(VALIDATION_RULES, [2, 2, 0, 1, 1, 0], [4] * 6))


def test_province_inference_applies_each_rule_and_leaves_ties_unresolved(
    spark, geography
):
    matched = [("BANDUNG", "JAWA BARAT"), ("DUA", "JAWA BARAT"), ("DUA", "BALI")]
    unmatched = [
        ("BALI", "BANDUNG"),
        ("DAGO", "BANDUNG"),
        ("BANDUNG", "X"),
        ("DUA", "UNKNOWN"),
    ]
    postings = [posting(city=city, prov=prov) for city, prov in matched + unmatched]
    postings_df = table(spark, CURATED, postings)
    assert collect_sorted_rows(
        infer_unmatched_provinces(postings_df, geography),
        "city",
        "basis",
        "found_prov",
        "lat",
    ) == [
        ("BALI", "city_is_province", "BALI", -8.5),
        ("BANDUNG", "known_city", "JAWA BARAT", -7.0),
        ("DAGO", "prov_is_city", "JAWA BARAT", -7.0),
        ("DUA", "unresolved", None, 0.0),
    ]


def test_job_cleans_up_only_its_own_scratch_even_on_failure(spark):
    existing_dir = create_scratch_folder(spark, "earlier")
    with pytest.raises(Stopped), releasing_scratch():
        job_dir = create_scratch_folder(spark, "own")
        raise Stopped
    assert folders.exists(spark, existing_dir) and not folders.exists(spark, job_dir)
    assert (
        materialize_and_cleanup(
            spark, lambda: materialize(spark.range(3), "step"), "result"
        ).count()
        == 3
    )
