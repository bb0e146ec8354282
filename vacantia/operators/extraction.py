"""Extract raw records from saved HTML pages.

Pages are parsed in the scan stage, in one Arrow pass that replaces ``html`` with the extracted
fields. Only those fields are shuffled. Pages must have been saved after rendering.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from vacantia.board import LAYOUT, PageLayout
from vacantia.functions.markup import Page
from vacantia.functions.urls import resolve_link
from vacantia.operators.clean import normalize_missing
from vacantia.operators.relational import first_per_key, join_lookup
from vacantia.runtime.session import set_default_arrow_batch_size
from vacantia.schemas import RAW, build_schema

# Fields a detail page must have to be accepted. Only the salary is optional.
REQUIRED_FIELDS = (
    "job_titles",
    "dates",
    "location",
    "type_work",
    "classification",
    "company",
    "qualifications",
)

# The ``problem`` value for a page whose requirements list exceeds the size limit.
LIST_TOO_LONG = "requirements too long for one value"

_TEXT_LIST = ArrayType(StringType())
_CHARACTERS_PER_BATCH = 2**23

_FieldValue = str | list[str] | None


def extract_card_links(
    listing_pages: DataFrame, layout: PageLayout = LAYOUT
) -> DataFrame:
    """Return one row per linked job card, with its absolute ``job_url`` and ``pos`` on the page."""

    def parse_links(page: Page) -> list[_FieldValue]:
        anchors = (
            page.first("a", card.start + 1, card.end)
            for card in page.select(layout.card)
        )
        hrefs = (anchor.attribute("href") for anchor in anchors if anchor)
        return [[resolve_link(page.url, href) for href in hrefs if href is not None]]

    pages = _parse_pages(listing_pages, build_schema(links=_TEXT_LIST), parse_links)
    return pages.select("*", F.posexplode("links").alias("pos", "job_url")).drop(
        "links"
    )


def extract_fields(
    pages: DataFrame, field_names: Sequence[str], layout: PageLayout = LAYOUT
) -> DataFrame:
    """Extract the given layout fields, and ``items`` if requested. Missing elements are null.

    A list that exceeds the size limit is also null; ``extract_postings`` reports this case.
    """
    text_fields = [name for name in field_names if name != "items"]
    extracted = _read_fields(
        pages, text_fields, layout, with_items="items" in field_names
    )
    return extracted.select(*pages.drop("html").columns, *field_names)


def extract_detail_fields(pages: DataFrame, layout: PageLayout = LAYOUT) -> DataFrame:
    """Extract title, posting age, location, work type, classification, company and salary text."""
    return extract_fields(pages, list(layout.fields), layout)


def extract_posted_text(pages: DataFrame, layout: PageLayout = LAYOUT) -> DataFrame:
    """Extract only ``dates``, the text that says how long ago the vacancy was posted."""
    return extract_fields(pages, ["dates"], layout)


def extract_salary_text(pages: DataFrame, layout: PageLayout = LAYOUT) -> DataFrame:
    """Extract only ``salary``, which is null if no salary is advertised."""
    return extract_fields(pages, ["salary"], layout)


def extract_qualification_items(
    pages: DataFrame, layout: PageLayout = LAYOUT
) -> DataFrame:
    """Extract only ``items``, the entries of the first list after a requirements heading."""
    return extract_fields(pages, ["items"], layout)


def join_qualification_items(pages: DataFrame) -> DataFrame:
    """Add ``qualifications``, the items joined with '; '. An empty list gives ''."""
    return pages.withColumn("qualifications", F.array_join("items", "; "))


def extract_postings(
    pages: DataFrame, layout: PageLayout = LAYOUT, with_texts: bool = True
) -> DataFrame:
    """Extract all fields in one pass. ``missing`` lists any missing required fields, or is null.

    ``problem`` gives the reason when a field is present but unreadable. If ``with_texts`` is false,
    the requirements are only validated and their text is returned empty.
    """
    fields = _read_fields(pages, list(layout.fields), layout, True, with_texts)
    missing = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in REQUIRED_FIELDS)
    )
    return (
        join_qualification_items(fields)
        .drop("items")
        .withColumn("missing", F.nullif(missing, F.lit("")))
    )


def split_incomplete_pages(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``extract_postings`` into accepted and rejected pages."""
    is_complete = F.isnull("missing")
    return postings.where(is_complete).drop("missing", "problem"), postings.where(
        ~is_complete
    )


def add_batch_timestamp(
    accepted: DataFrame, scraped_at: datetime | Column
) -> DataFrame:
    """Add the batch timestamp and select the raw columns. A naive datetime is treated as UTC."""
    if isinstance(scraped_at, datetime):
        scraped_at = F.lit(
            scraped_at.replace(microsecond=0, tzinfo=scraped_at.tzinfo or UTC)
        )
    timestamped = accepted.withColumn("scraped_at", scraped_at)
    return timestamped.select(F.col("page_id").alias("ingest_id"), *RAW.names)


def to_staging_rows(accepted: DataFrame) -> DataFrame:
    """Convert accepted pages that have ``scraped_at`` and ``load_date`` to staging rows."""
    ingest_id = F.col("page_id").alias("ingest_id")
    return normalize_missing(accepted.select(ingest_id, *RAW.names, "load_date"))


def join_links_to_details(
    runs: DataFrame,
    listing_pages: DataFrame,
    detail_pages: DataFrame,
    layout: PageLayout = LAYOUT,
    with_texts: bool = True,
) -> DataFrame:
    """Join each card link in the given runs to its latest detail page from the same run.

    ``outcome`` is 'accepted', 'rejected' if that page lacks a required field, or 'unfetched'.
    """
    join_keys = ["run_id", "job_url"]
    links = extract_card_links(listing_pages, layout).select(
        F.col("page_id").alias("listing_page_id"), "pos", *join_keys
    )
    fetches = extract_postings(detail_pages, layout, with_texts).withColumnRenamed(
        "url", "job_url"
    )
    latest_fetches = first_per_key(fetches, join_keys, [-F.col("page_id")])
    outcome = (
        F.when(F.isnull("page_id"), "unfetched")
        .when(F.isnotnull("missing"), "rejected")
        .otherwise("accepted")
    )
    run_links = links.join(runs.select("run_id", "scraped_at", "load_date"), "run_id")
    return join_lookup(run_links, latest_fetches, join_keys).withColumn(
        "outcome", outcome
    )


def scrape_yield(runs: DataFrame, links: DataFrame) -> DataFrame:
    """Count each run's links by outcome, given the output of ``join_links_to_details``."""
    outcome = F.col("outcome")
    counts = links.groupBy("run_id").agg(
        F.count("*").alias("links"),
        *(
            F.count_if(outcome == status).alias(status)
            for status in ("unfetched", "rejected", "accepted")
        ),
        F.count_if((outcome == "accepted") & F.isnotnull("salary")).alias(
            "with_salary"
        ),
    )
    return runs.select("run_id", "load_date").join(counts, "run_id", "left").fillna(0)


def links_to_refetch(
    listing_pages: DataFrame, detail_pages: DataFrame, layout: PageLayout = LAYOUT
) -> DataFrame:
    """Return the listed URLs that have no complete detail page in any run."""
    listings = extract_card_links(listing_pages, layout).select("job_url")
    fetches = extract_postings(detail_pages, layout, with_texts=False).select(
        F.col("url").alias("job_url"), F.isnull("missing").alias("complete")
    )
    return (
        listings.unionByName(fetches, allowMissingColumns=True)
        .groupBy("job_url")
        .agg(
            F.count_if(F.isnull("complete")).alias("times_listed"),
            F.count("complete").alias("times_fetched"),
            F.count_if("complete").alias("times_complete"),
        )
        .where((F.col("times_listed") > 0) & (F.col("times_complete") == 0))
        .drop("times_complete")
    )


def _read_fields(
    pages: DataFrame,
    field_names: Sequence[str],
    layout: PageLayout,
    with_items: bool,
    with_texts: bool = True,
) -> DataFrame:
    """Extract the text of each field's first match and, optionally, ``items`` and ``problem``."""
    selectors = [layout.fields[name] for name in field_names]
    # Match on bytes so that lowercasing affects only ASCII letters.
    heading_re = re.compile(
        "|".join(map(re.escape, layout.heading_words)).encode().lower()
    )

    def parse_items(page: Page) -> list[_FieldValue]:
        """Parse the first list after a requirements heading, including nested items."""
        headings = (
            element for tag in layout.heading_tags for element in page.elements[tag]
        )
        heading_ends = [
            h.end for h in headings if heading_re.search(h.own_text.encode().lower())
        ]
        if not (list_element := page.first("ul", min(heading_ends, default=math.inf))):
            return [None, None]
        text, spans = page.text_spans(page.descendants(list_element, "li"))
        if sum(end - start for start, end in spans) > layout.most_list_characters:
            return [None, LIST_TOO_LONG]
        return [
            [text[start:end].strip(" ") for start, end in spans] if with_texts else [],
            None,
        ]

    def parse_page(page: Page) -> list[_FieldValue]:
        texts = [
            next(map(page.text, page.select(selector)), None) for selector in selectors
        ]
        return texts + parse_items(page) if with_items else texts

    item_fields = {"items": _TEXT_LIST, "problem": StringType()} if with_items else {}
    return _parse_pages(
        pages,
        build_schema(**dict.fromkeys(field_names, StringType()), **item_fields),
        parse_page,
    )


def _parse_pages(
    pages: DataFrame,
    parsed_schema: StructType,
    parse_page: Callable[[Page], list[_FieldValue]],
) -> DataFrame:
    """Replace ``html`` with the ``parsed_schema`` columns, bounding input and output batch size."""
    set_default_arrow_batch_size(pages.sparkSession)
    base_schema = pages.drop("html").schema
    arrow_types = [to_arrow_type(field.dataType) for field in parsed_schema]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Decode one page at a time, as a Python string can be four times its UTF-8 size.
            raw_pages = zip(batch["url"], batch["html"], strict=True)
            parsed_pages = (Page(url.as_py(), html.as_py()) for url, html in raw_pages)
            rows, num_chars = [], 0
            for processed, page in enumerate(parsed_pages, 1):
                rows.append(row := parse_page(page))
                num_chars += sum(map(_count_characters, row))
                if num_chars >= _CHARACTERS_PER_BATCH or processed == len(batch):
                    columns = batch.select(base_schema.names)[
                        processed - len(rows) : processed
                    ].columns
                    columns += [
                        pa.array(values, dtype)
                        for values, dtype in zip(zip(*rows), arrow_types)
                    ]
                    yield pa.record_batch(
                        columns, names=base_schema.names + parsed_schema.names
                    )
                    rows, num_chars = [], 0

    sanitized = pages.withColumns(
        {name: F.make_valid_utf8(name) for name in ("url", "html")}
    )
    return sanitized.mapInArrow(parse_batches, build_schema(base_schema, parsed_schema))


def _count_characters(value: _FieldValue) -> int:
    return sum(map(len, value)) if isinstance(value, list) else len(value or "")
