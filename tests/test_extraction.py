"""Tests for extraction from synthetic HTML pages, many of them intentionally malformed."""

import time
from datetime import datetime
from itertools import chain

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    make_listing_page,
    collect_sorted_rows,
    sighting,
    table,
    vacancy_page,
)
from vacantia.board import PageLayout, Selector
from vacantia.functions.markup import Page
from vacantia.functions.urls import resolve_link
from vacantia.operators import extraction
from vacantia.plans.extract import sort_out_pages
from vacantia.schemas import PAGES, RAW

TITLE = '<h1 data-automation="job-detail-title">'
CARD = '<article data-testid="job-card">'


def make_pages(spark, html_docs):
    url = "https://jobs.example/id/search?sort=new"
    return table(
        spark,
        PAGES,
        [(page_id, 1, url, html) for page_id, html in enumerate(html_docs)],
    )


def read_field(spark, html_docs, field_name):
    """Extract one field from each page and return the values keyed by page HTML."""
    fields_df = extraction.extract_fields(make_pages(spark, html_docs), [field_name])
    return {
        html: value
        for html, (_, value) in zip(
            html_docs, collect_sorted_rows(fields_df, "page_id", field_name)
        )
    }


def test_extracts_field_text(spark):
    cases = {
        f"{TITLE} Data&nbsp;&amp;\n AI </h1>": "Data & AI",
        f"{TITLE}a<br>b<b>c</b><div>d</div>e</h1>": "a bc d e",
        f"{TITLE}a<!-- x --><script>'</h1>'</script><style>p{{}}</style>b</h1>": "ab",
        f"{TITLE}1 < 2 &#128293; &#x41; &am<i></i>p;</h1>": "1 < 2 🔥 A &amp;",
        f"{TITLE} wide </h1>": " wide ",
        f"{TITLE}</h1>{TITLE}second</h1>": "",
        f"{TITLE}cut off<spa": "cut off",
        f"<div>{TITLE}unclosed</div>after": "unclosed",
        "<H1 title='a > b' DATA-AUTOMATION=job-detail-title>Loud</H1>": "Loud",
        f"<!-- {TITLE}hidden</h1> --><script>'{TITLE}x</h1>'</script>": None,
        f"<!-- never closed {TITLE}x</h1>": None,
        "<h1 title=' data-automation=job-detail-title'>x</h1>": None,
        '<h1 data-automation="JOB-DETAIL-TITLE">x</h1>': None,
        '<div data-automation="job-detail-title">x</div>': None,
        "": None,
        None: None,
    }
    assert read_field(spark, list(cases), "job_titles") == cases


def test_posting_age_matches_first_direct_text_node_of_span(spark):
    cases = {
        "<span><span>Posted 4 hari</span><i> · ramai</i></span>": "Posted 4 hari",
        "<span><i>Baru</i> Posted <!-- -->4 hari</span>": "Baru Posted 4 hari",
        "<span>Baru<!-- -->Posted 4 hari</span>": None,
        "<span><b>Posted 4 hari</b></span>": None,
        "<span>posted 4 hari</span><p>Posted 4 hari</p>": None,
    }
    assert read_field(spark, list(cases), "dates") == cases


def test_extracts_requirement_list(spark):
    cases = {
        "<ul><li>nav</ul><h3>Persyaratan</h3><ul><li>a<li>b</ul><ul><li>perk</ul>": [
            "a",
            "b",
        ],
        "<p><strong>REQUIREMENTS</strong></p><ol><li>x</ol><ul><li>a</li><li></ul>": [
            "a",
            "",
        ],
        "<p>Kualifikasi:<ul><li><p>a<li><p>b<h4>c</h4></ul>": ["a", "b c"],
        "<h3>Kualifikasi</h3><ul><li>a<ul><li>b<li>c</ul><li>d</ul>": [
            "a b c",
            "b",
            "c",
            "d",
        ],
        "<span>Kualifikasi<ul><li>inside</ul></span><ul><li>after": ["after"],
        "<h3>Kualifikasi</h3><ul></ul><li>stray</li>": [],
        "<p>Requirements<button><ul><li>menu</li></ul></button></p><ul><li>real</ul>": [
            "real"
        ],
        "<span><h3>Requirements</h3><ul><li>a</span></li><li>b</li></ul>": ["a", "b"],
        "<span>Kualifikasi<ul><li>inside</ul>": None,
        "<h2>Requirements</h2><ul><li>a</ul>": None,
        "<p><b>Requirements</b></p><ul><li>a</ul>": None,
    }
    assert read_field(spark, list(cases), "items") == cases


def test_extracts_card_links(spark):
    html = (
        make_listing_page(
            "job/1?a=1&amp;copy=2&reg=3#top", "//other.example/./2", "job/1"
        )
        + f"{CARD}<a role='button'>save</a><a href='/ignored'></a></article>"
        + f"{CARD}no anchor</article><a href='/outside'></a>"
        + f"<!-- {CARD}<a href='/old'></a></article> -->"
        + "<div data-testid='job-card'><a href='/sponsor'></a></div>"
        + f"{CARD}<A HREF='../3'>unclosed"
    )
    links_df = extraction.extract_card_links(make_pages(spark, [html, None, ""]))
    assert collect_sorted_rows(links_df, "pos", "job_url") == [
        (0, "https://jobs.example/id/job/1?a=1&copy=2&reg=3#top"),
        (1, "https://other.example/2"),
        (2, "https://jobs.example/id/job/1"),
        (3, "https://jobs.example/3"),
    ]


@pytest.mark.parametrize(
    ("href", "expected"),
    [
        ("g:h", "g:h"),
        ("g", "http://a/b/c/g"),
        ("./g/", "http://a/b/c/g/"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        ("", "http://a/b/c/d;p?q"),
        ("..", "http://a/b/"),
        ("../../../../g", "http://a/g"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        ("g//h?#", "http://a/b/c/g//h?#"),
        (" //[broken/x\n", "http://[broken/x"),
    ],
)
def test_resolve_link_follows_rfc_3986(href, expected):
    assert resolve_link("http://a/b/c/d;p?q#f", href) == expected


def test_incomplete_pages_report_missing_fields(spark):
    rows = [
        sighting(salary=None, company=""),
        sighting(qualifications=None, location=None),
    ]
    postings_df = extraction.extract_postings(
        make_pages(spark, [*map(vacancy_page, rows), None])
    )
    accepted_df, rejected_df = extraction.split_incomplete_pages(postings_df)
    assert collect_sorted_rows(accepted_df, "page_id", "company", "salary") == [
        (0, "", None)
    ]
    assert collect_sorted_rows(rejected_df, "page_id", "missing") == [
        (1, "location,qualifications"),
        (2, ",".join(extraction.REQUIRED_FIELDS)),
    ]


def test_batch_timestamp_is_utc_and_truncated_to_seconds(spark):
    postings_df = extraction.extract_postings(
        make_pages(spark, [vacancy_page(sighting())])
    )
    raw_df = extraction.add_batch_timestamp(
        postings_df, datetime(2025, 7, 10, 3, 0, 0, 999)
    )
    assert raw_df.columns == ["ingest_id", *RAW.names]
    assert collect_sorted_rows(raw_df, "scraped_at") == [(datetime(2025, 7, 10, 3),)]


def test_supports_custom_page_layout(spark):
    layout = PageLayout(fields={"headline": Selector("h1")})
    fields_df = extraction.extract_detail_fields(
        make_pages(spark, ["<h1>Koki</h1>"]), layout
    )
    assert collect_sorted_rows(fields_df, "headline") == [("Koki",)]


def test_invalid_utf8_decodes_to_replacement_character(spark):
    invalid_html = F.concat(F.lit(f"{TITLE}a"), F.unhex(F.lit("FF")).cast("string"))
    fields_df = extraction.extract_detail_fields(
        make_pages(spark, [""]).withColumn("html", invalid_html)
    )
    assert collect_sorted_rows(fields_df, "job_titles") == [("a�",)]


FRAGMENTS = "< > </ <p> </p> <li> </li> <ul> </ul> <!-- --> <![ <script> <a = ' \" & &# &#x ; 9 x"


@given(st.lists(st.sampled_from(FRAGMENTS.split()) | st.text(max_size=3)).map("".join))
def test_parser_handles_arbitrary_input(html):
    page = Page("", html)
    for element in chain(*page.elements.values()):
        assert element.start < element.end
        assert page.text(element) == page.text(element).strip(" ")
        resolve_link(html, element.attribute("href") or "")


@pytest.mark.parametrize(
    "unit",
    [
        "<",
        "<a ",
        "<a b='",
        "<!--",
        "<script>",
        "<span>",
        "</p>",
        "&#9",
        "9",
        "<b></li>",
    ],
)
def test_pathological_html_is_parsed_in_linear_time(unit):
    start_time = time.perf_counter()
    page = Page("", "<li><ul>&#" + unit * 100_000)
    page.text(page.elements["li"][0])
    assert time.perf_counter() - start_time < 10


def test_oversized_list_is_rejected_without_affecting_other_pages(spark, tmp_path):
    def make_nested_page(depth, item):
        base_html = vacancy_page(sighting(qualifications=None))
        return f"{base_html}<h3>Requirements</h3>" + f"<ul><li>{item}" * depth

    html_docs = [
        make_nested_page(10_000, "x" * 50),
        make_nested_page(700, "x" * 50),
        make_nested_page(50_000, ""),
        make_nested_page(1, "SQL"),
    ]
    start_time = time.perf_counter()
    pages_df = make_pages(spark, html_docs).coalesce(1)
    accepted_df, rejected_df = sort_out_pages(
        pages_df, f"{tmp_path}/accepted", f"{tmp_path}/rejected"
    )
    assert time.perf_counter() - start_time < 60
    assert collect_sorted_rows(rejected_df, "page_id", "missing", "problem") == [
        (0, "qualifications", extraction.LIST_TOO_LONG)
    ]
    expected_length = sum(51 * depth + 1 for depth in range(1, 701)) - 2
    lengths_df = accepted_df.select("page_id", F.length("qualifications"))
    assert collect_sorted_rows(lengths_df) == [
        (1, expected_length),
        (2, 99_998),
        (3, 3),
    ]
