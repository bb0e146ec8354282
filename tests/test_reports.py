"""Tests for the dashboard reports, using hand-computed expected results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import posting, collect_sorted_rows, table
from vacantia.operators import reports, trends
from vacantia.operators.selection import Selection, salary_bounds, select_postings
from vacantia.plans.dashboard import (
    PANELS,
    publish_class_trend,
    publish_controls,
    read_wide_trend,
    refresh_dashboard,
)
from vacantia.runtime import folders
from vacantia.runtime.scratch import get_scratch_root
from vacantia.schemas import CURATED

FIRST, SECOND = date(2025, 7, 1), date(2025, 7, 2)

POSTINGS = [
    posting(company="A", avg_salary=0, min_salary=0, posting_date=SECOND),
    posting(
        company="A", avg_salary=3, job_titles="N/A", prov="BALI", posting_date=SECOND
    ),
    posting(
        company="B", avg_salary=3, classification="Niaga, dll.", posting_date=FIRST
    ),
    posting(
        company=None,
        avg_salary=4,
        classification="teknologi",
        lat=2.0,
        posting_date=FIRST,
    ),
    posting(company="Hidden", classification=""),
]


@pytest.fixture
def postings(spark):
    return table(spark, CURATED, POSTINGS)


@pytest.fixture
def shown(postings):
    return select_postings(postings)


@pytest.mark.parametrize(
    ("selection", "midpoints"),
    [
        (Selection(), [0, 3, 3, 4]),
        (Selection(provinces=[]), []),
        (Selection(provinces={"BALI", "bali"}), [3]),
        (Selection(classes=["Teknologi", ""]), [0, 3]),
        (Selection(salary_low=3, salary_high=3), [3, 3]),
        (Selection(salary_high=0), [0]),
    ],
)
def test_select_postings_applies_filters(postings, selection, midpoints):
    selected = select_postings(postings, selection)
    assert [
        salary for (salary,) in collect_sorted_rows(selected, "avg_salary")
    ] == midpoints


def test_kpis_include_zero_salaries_and_round_half_to_even(shown):
    assert collect_sorted_rows(reports.kpi_summary(shown)) == [
        (3, 2, 0, 12_000_000, 2.5, "Rp 0", "Rp 12,000,000", "Rp 2")
    ]
    assert collect_sorted_rows(salary_bounds(shown)) == [(0, 4)]


def test_province_with_two_coordinate_pairs_has_two_markers(shown):
    assert collect_sorted_rows(
        reports.province_map(shown), "prov", "radius", "lat"
    ) == [
        ("BALI", 2000, -7.0),
        ("JAWA BARAT", 6000, -7.0),
        ("JAWA BARAT", 6000, 2.0),
    ]
    assert collect_sorted_rows(reports.map_center(shown)) == [(-4.0, 107.5)]


def test_peak_day_breaks_ties_by_earliest_date(shown):
    assert collect_sorted_rows(trends.peak_day(shown)) == [(FIRST, 2, "01-07-2025")]


def test_add_date_labels_accepts_iso_strings(spark):
    labelled = trends.add_date_labels(
        table(spark, "posting_date STRING", [("2025-07-02",)])
    )
    assert collect_sorted_rows(labelled) == [(SECOND, "02-07-2025")]


def test_percentages_round_half_to_even(spark):
    rows = [posting(type_work="Magang")] + [posting()] * 31
    assert collect_sorted_rows(
        reports.work_type_share(table(spark, CURATED, rows))
    ) == [
        ("Full time", 31, 96.88, 1),
        ("Magang", 1, 3.12, 2),
    ]


def test_wide_trend_has_one_column_per_class_and_ascending_dates(
    spark, shown, tmp_path
):
    publish_class_trend(shown, str(tmp_path))
    expected = [(FIRST, 1, 0, 1), (SECOND, 0, 2, 0)]
    for wide_df in (
        trends.classification_trend(shown),
        *read_wide_trend(spark, f"{tmp_path}/wide"),
    ):
        assert wide_df.columns == [
            "posting_date",
            "Niaga, dll.",
            "Teknologi",
            "teknologi_",
        ]
        assert wide_df.collect() == expected
    subset_df = trends.classification_trend(shown, ["Teknologi", "Absent"])
    assert subset_df.collect() == [(FIRST, 0, 0), (SECOND, 2, 0)]


def test_wide_trend_covers_all_classes_and_rerun_removes_stale_blocks(
    spark, shown, tmp_path
):
    classes = [f"Kelas `{i}." for i in range(10_001)]
    rows = [posting(classification=name, posting_date=FIRST) for name in classes]
    rows.append(posting(classification=classes[0], posting_date=SECOND))
    grid = publish_class_trend(table(spark, CURATED, rows), str(tmp_path))
    blocks = [pq.read_table(tmp_path / "wide" / f"block={i}") for i in range(11)]
    assert all(block["posting_date"].to_pylist() == [FIRST, SECOND] for block in blocks)
    columns = {
        name: block[name].to_pylist()
        for block in blocks
        for name in block.column_names[1:]
    }
    assert columns == dict.fromkeys(classes, [1, 0]) | {classes[0]: [1, 1]}
    assert grid.count() == 20_002

    grid = publish_class_trend(shown, str(tmp_path))
    (block,) = read_wide_trend(spark, f"{tmp_path}/wide")
    assert collect_sorted_rows(trends.unpivot_classes(block)) == collect_sorted_rows(
        grid
    )


def test_controls_ignore_downstream_filters(postings, tmp_path):
    controls = publish_controls(
        postings, str(tmp_path), Selection(["JAWA BARAT"], salary_low=4)
    )
    assert collect_sorted_rows(
        controls.filter_options.filter("dimension = 'prov'")
    ) == [
        ("prov", "BALI", 1),
        ("prov", "JAWA BARAT", 2),
    ]
    assert collect_sorted_rows(controls.salary_bounds) == [(0, 4)]
    assert controls.wide_trend[0].columns == ["posting_date", "teknologi"]


def test_refresh_reads_postings_once_and_cleans_up_scratch(spark, postings, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    scratch_before = folders.children(spark, get_scratch_root(spark))
    refresh_dashboard(postings.mapInArrow(count_rows, CURATED), str(tmp_path))
    assert rows_read.value == len(POSTINGS)
    assert sorted(folders.children(spark, get_scratch_root(spark))) == sorted(
        scratch_before
    )


def test_every_panel_is_saved_from_the_same_selection(spark, postings, tmp_path):
    dashboard = refresh_dashboard(
        postings, str(tmp_path), Selection(["JAWA BARAT"], salary_low=1)
    )
    controls = {"selection", "filter_options", "salary_bounds", "wide_trend"}
    assert {folder.name for folder in tmp_path.iterdir()} == {*PANELS, *controls}
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/vacancies_by_company")
    ) == [("B", 1, 1)]
    metrics = {
        tuple(labels): value
        for *labels, value in collect_sorted_rows(dashboard.figures())
    }
    assert metrics["kpi_summary", "avg_salary", ""] == 3.5
    assert metrics["classification_trend", "2025-07-01", "teknologi"] == 1


def test_empty_selection_is_logged_and_clears_panels(spark, postings, tmp_path, caplog):
    refresh_dashboard(postings, str(tmp_path))
    dashboard = refresh_dashboard(
        postings, str(tmp_path), Selection(salary_low=5, salary_high=6)
    )
    assert not dashboard.has_rows and dashboard.figures().isEmpty()
    assert spark.read.parquet(f"{tmp_path}/province_map").isEmpty()
    assert "No postings match" in caplog.text
