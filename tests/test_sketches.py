"""Tests that sketch estimates stay within error bounds, even on inputs too large to be exact."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import read_table_records, collect_sorted_rows
from vacantia.board import MISSING_MARKERS
from vacantia.operators import sketches
from vacantia.queries import market, sightings


@pytest.fixture(scope="module")
def many_sightings(spark):
    """Return three days of synthetic staged rows with a few frequent titles and many rare ones."""
    return spark.range(300_000, numPartitions=6).selectExpr(
        "date_add(DATE '2025-07-01', int(id DIV 100000)) AS load_date",
        "concat('Company ', id DIV 2) AS company",
        "concat('Title ', if(id % 3 = 0, int(log2(id + 1)), id)) AS job_titles",
    )


def assert_market_size(estimates_df, staged):
    def count_distinct(rows):
        keys = {
            (row["job_titles"], row["company"])
            for row in rows
            if row["company"] is not None
        }
        return len({company for _, company in keys}), sum(
            title is not None for title, _ in keys
        )

    estimates = collect_sorted_rows(estimates_df)
    assert [day for day, *_ in estimates] == sorted(
        {row["load_date"] for row in staged}
    )
    for day, *estimated_counts in estimates:
        daily_counts = count_distinct(row for row in staged if row["load_date"] == day)
        cumulative_counts = count_distinct(
            row for row in staged if row["load_date"] <= day
        )
        assert estimated_counts == pytest.approx(
            [*daily_counts, *cumulative_counts], rel=0.05
        )


def assert_frequent_titles(estimates_df, staged):
    exact_counts = Counter(
        row["job_titles"] for row in staged if row["job_titles"] is not None
    )
    estimates = dict(collect_sorted_rows(estimates_df))
    total = exact_counts.total()
    assert {
        title for title in exact_counts if exact_counts[title] >= 0.005 * total
    } <= set(estimates)
    for title, estimate in estimates.items():
        assert (
            exact_counts[title] >= 0.003 * total
            and abs(estimate - exact_counts[title]) <= 0.001 * total
        )


def assert_quantiles(estimates_df, stored):
    salaries_by_group = defaultdict(list)
    for row in stored:
        group = row["prov"], row["classification"]
        if row["min_salary"] > 0 < row["max_salary"] and not {*group} & {
            None,
            *MISSING_MARKERS,
        }:
            salaries_by_group[group].append(row["avg_salary"])
    estimates = collect_sorted_rows(estimates_df)
    assert [row[:2] for row in estimates] == sorted(salaries_by_group)
    for prov, classification, size, *quantiles in estimates:
        salaries = sorted(salaries_by_group[prov, classification])
        assert size == len(salaries) and quantiles == sorted(quantiles)
        for probability, value in zip((0.25, 0.5, 0.75, 0.9), quantiles, strict=True):
            min_rank = bisect_left(salaries, value) + 1
            max_rank = bisect_right(salaries, value)
            tolerance = 0.01 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * size <= max_rank + tolerance
            )


def test_market_size(spark, data_dir):
    staged = read_table_records(data_dir, "staged_postings")
    assert_market_size(sightings.approx_market_size(spark, data_dir), staged)


def test_frequent_titles(spark, data_dir):
    staged = read_table_records(data_dir, "staged_postings")
    assert_frequent_titles(sightings.approx_frequent_titles(spark, data_dir), staged)


def test_salary_quantiles(spark, data_dir):
    stored = read_table_records(data_dir, "stored_postings")
    assert_quantiles(market.approx_salary_quantiles(spark, data_dir), stored)


def test_error_bounds_hold_at_high_cardinality(many_sightings):
    staged = many_sightings.toArrow().to_pylist()
    assert_market_size(sketches.market_size(many_sightings), staged)
    assert_frequent_titles(sketches.frequent_titles(many_sightings), staged)


def test_market_size_ignores_duplicates_and_row_order(many_sightings):
    duplicated = many_sightings.union(many_sightings).repartition(7)
    assert collect_sorted_rows(sketches.market_size(duplicated)) == collect_sorted_rows(
        sketches.market_size(many_sightings)
    )


def test_market_size_is_zero_when_all_companies_are_null(many_sightings):
    null_company_df = many_sightings.limit(3).selectExpr(
        "load_date", "job_titles", "string(NULL) company"
    )
    assert [
        row[1:] for row in collect_sorted_rows(sketches.market_size(null_company_df))
    ] == [(0, 0, 0, 0)]


def test_salary_quantiles_for_large_group(spark):
    postings = spark.range(200_000).selectExpr(
        "'BALI' AS prov",
        "'Niaga' AS classification",
        "1 AS min_salary",
        "1 AS max_salary",
        "abs(hash(id) % 1000000) AS avg_salary",
    )
    assert_quantiles(
        sketches.salary_quantiles(postings), postings.toArrow().to_pylist()
    )
