"""Tests that queries over saved pages match a plain Python reference model of extraction."""

from collections import Counter, defaultdict

import pytest

from tests import page_model
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_table_records,
    dicts_to_rows,
    write_data_folder,
)
from vacantia.board import MISSING_MARKERS
from vacantia.queries import pages as queries
from vacantia.queries.curation import BACKFILL_CURATED_SQL
from vacantia.queries.shared_sql import normalized_sql
from vacantia.queries.streams import stream_pages_to_staging


@pytest.fixture(scope="module")
def pages(data_dir):
    return page_model.extract_pages(data_dir)


@pytest.fixture(scope="module")
def followed(data_dir):
    return page_model.followed_links(data_dir)


@pytest.fixture(scope="module")
def of_finished_runs(data_dir, pages):
    runs_by_id = {
        run["run_id"]: run for run in read_table_records(data_dir, "scrape_runs")
    }
    return [
        page | runs_by_id[page["run_id"]]
        for page in pages
        if page["run_id"] in runs_by_id
    ]


def filter_complete_rows(rows):
    return [
        row | {"ingest_id": row["page_id"]} for row in rows if row.get("missing") == ""
    ]


def to_staging_rows(rows):
    return [
        {
            name: None if value in MISSING_MARKERS else value
            for name, value in row.items()
        }
        for row in filter_complete_rows(rows)
    ]


def assert_equal_to_model(result, expected_rows):
    assert_same_rows(result, dicts_to_rows(expected_rows, *result.columns))


def test_card_links(spark, data_dir):
    expected = dicts_to_rows(
        page_model.extract_links(data_dir), "listing_page_id", "pos", "job_url"
    )
    assert_same_rows(queries.card_links(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.detail_fields,
        queries.posted_texts,
        queries.salary_texts,
        queries.qualification_items,
    ],
)
def test_extracted_fields_match_model(spark, data_dir, pages, query):
    assert_equal_to_model(query(spark, data_dir), pages)


def test_requirement_lines(spark, data_dir, pages):
    lines = [
        (page["page_id"], *line)
        for page in pages
        for line in enumerate(page["items"] or [])
    ]
    assert_same_rows(queries.requirement_lines(spark, data_dir), lines)


def test_every_page_is_either_accepted_or_rejected(spark, data_dir, pages):
    incomplete = [page for page in pages if page["missing"]]
    assert_equal_to_model(queries.rejected_pages(spark, data_dir), incomplete)
    assert_equal_to_model(
        queries.accepted_pages(spark, data_dir), filter_complete_rows(pages)
    )


def test_timestamped_pages(spark, data_dir, of_finished_runs):
    assert_equal_to_model(
        queries.timestamped_pages(spark, data_dir),
        filter_complete_rows(of_finished_runs),
    )


def test_stream_pages_to_staging(spark, data_dir, of_finished_runs):
    assert_equal_to_model(
        stream_pages_to_staging(spark, data_dir), to_staging_rows(of_finished_runs)
    )


def test_links_to_refetch(spark, data_dir, pages):
    listed_urls = [link["job_url"] for link in page_model.extract_links(data_dir)]
    fetched_urls = [page["url"] for page in pages]
    urls_to_refetch = set(listed_urls) - {
        page["url"] for page in filter_complete_rows(pages)
    }
    expected = [
        (url, listed_urls.count(url), fetched_urls.count(url))
        for url in urls_to_refetch
    ]
    assert_same_rows(queries.links_to_refetch(spark, data_dir), expected)


def test_scrape_yield(spark, data_dir, followed):
    runs = read_table_records(data_dir, "scrape_runs")
    for run in runs:
        links = [link for link in followed if link["run_id"] == run["run_id"]]
        run["links"] = len(links)
        run["unfetched"] = sum("page_id" not in link for link in links)
        run["rejected"] = sum(bool(link.get("missing")) for link in links)
        run["accepted"] = len(filter_complete_rows(links))
        run["with_salary"] = sum(
            link["salary"] is not None for link in filter_complete_rows(links)
        )
    assert_equal_to_model(queries.scrape_yield(spark, data_dir), runs)


def test_scrape_to_raw_batches(spark, data_dir, followed):
    assert_equal_to_model(
        queries.scrape_to_raw_batches(spark, data_dir), filter_complete_rows(followed)
    )


def test_first_run_matches_backfill(spark, data_dir, followed, tmp_path):
    reference_dir = write_data_folder(
        tmp_path,
        staged_postings=to_staging_rows(followed),
        provinces=read_table_records(data_dir, "provinces"),
    )
    assert_matches_sql(
        queries.first_run(spark, data_dir), BACKFILL_CURATED_SQL, reference_dir
    )


def test_snapshot_matches_backfill(spark, data_dir, followed, tmp_path):
    reference_dir = write_data_folder(
        tmp_path,
        staged_postings=to_staging_rows(followed),
        stored_postings=read_table_records(data_dir, "stored_postings"),
        provinces=read_table_records(data_dir, "provinces"),
    )
    snapshot_sql = f"FROM {normalized_sql(f'({BACKFILL_CURATED_SQL})')}"
    assert_matches_sql(
        queries.run_pages_to_snapshot(spark, data_dir), snapshot_sql, reference_dir
    )


def test_per_day_extraction_reports_outcome_of_every_link(spark, data_dir, followed):
    result = queries.extract_load_days(spark, data_dir)
    null_row = dict.fromkeys(result.columns)
    accepted_overrides = {"outcome": "accepted", "run_id": None, "job_url": None}
    accepted = [row | accepted_overrides for row in to_staging_rows(followed)]
    skipped = [
        null_row
        | {
            name: link.get(name)
            for name in ("load_date", "run_id", "job_url", "missing")
        }
        | {"outcome": "rejected" if "missing" in link else "unfetched"}
        for link in followed
        if link.get("missing") != ""
    ]
    assert_equal_to_model(result, accepted + skipped)


def test_keyword_coverage(spark, data_dir, followed):
    run_counts = Counter(
        run["job_filter"] or "" for run in read_table_records(data_dir, "scrape_runs")
    )
    keywords_by_url = defaultdict(list)
    for link in sorted(followed, key=lambda link: (link["scraped_at"], link["run_id"])):
        keywords_by_url[link["job_url"]].append(link["job_filter"] or "")
    expected = [
        (
            keyword,
            run_count,
            sum(keywords.count(keyword) for keywords in keywords_by_url.values()),
            sum(keyword in keywords for keywords in keywords_by_url.values()),
            sum(set(keywords) == {keyword} for keywords in keywords_by_url.values()),
            sum(keywords[0] == keyword for keywords in keywords_by_url.values()),
        )
        for keyword, run_count in run_counts.items()
    ]
    assert_same_rows(queries.keyword_coverage(spark, data_dir), expected)
