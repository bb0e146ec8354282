"""A slow, simple reference implementation of page extraction using the stdlib HTML parser."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urljoin

from tests.support import read_table_records

REQUIRED = (
    "job_titles dates location type_work classification company qualifications".split()
)
_HEADING_WORDS = "qualification|requirement|kualifikasi|persyaratan"
_FIELD_SELECTORS = {
    "job_titles": ("h1", "job-detail-title"),
    "location": ("span", "job-detail-location"),
    "type_work": ("span", "job-detail-work-type"),
    "classification": ("span", "job-detail-classifications"),
    "company": ("span", "advertiser-name"),
    "salary": ("span", "job-detail-salary"),
}


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def below(self, *tags: str) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                if not tags or child.tag in tags:
                    yield child
                yield from child.below(*tags)

    def own_text(self) -> str:
        return next((child for child in self.children if isinstance(child, str)), "")

    def text(self) -> str:
        return re.sub("[ \t\n\f\r\xa0]+", " ", self.raw_text()).strip(" ")

    def raw_text(self) -> str:
        if self.tag in ("script", "style"):
            return ""
        inner_text = "".join(
            child if isinstance(child, str) else child.raw_text()
            for child in self.children
        )
        return (
            f" {inner_text} "
            if self.tag in ("br", "p", "div", "ul", "li")
            else inner_text
        )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.path = [Node("document", {})]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        open_list_tags = [
            node.tag for node in self.path if node.tag in ("li", "ul", "ol")
        ]
        if tag == "li" and open_list_tags[-1:] == ["li"]:
            self.handle_endtag("li")
        if tag in "p div ul ol li h1 h2 h3 section aside footer article".split():
            self.handle_endtag("p")
        node = Node(tag, dict(reversed(attrs)))
        self.path[-1].children.append(node)
        if tag not in ("br", "img", "meta"):
            self.path.append(node)

    def handle_endtag(self, tag: str) -> None:
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data: str) -> None:
        self.path[-1].children.append(data)


def parse(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(re.sub(r"<[^>]*\Z", "", html or ""))
    builder.close()
    return builder.path[0]


def extract_links(data_dir: str) -> list[dict]:
    """Return each job card link with its listing page ID, run ID and position."""
    links = []
    for page in read_table_records(data_dir, "listing_pages"):
        articles = parse(page["html"]).below("article")
        cards = [
            article
            for article in articles
            if article.attributes.get("data-testid") == "job-card"
        ]
        anchors = [anchor for card in cards for anchor in list(card.below("a"))[:1]]
        hrefs = [
            anchor.attributes["href"]
            for anchor in anchors
            if "href" in anchor.attributes
        ]
        for pos, href in enumerate(hrefs):
            join_key = {"run_id": page["run_id"], "job_url": urljoin(page["url"], href)}
            links.append({"listing_page_id": page["page_id"], "pos": pos, **join_key})
    return links


def extract_pages(data_dir: str) -> list[dict]:
    """Return each detail page with its extracted fields and any missing required field names."""
    pages = []
    for page in read_table_records(data_dir, "detail_pages"):
        root = parse(page["html"])
        for name, (tag, automation_id) in _FIELD_SELECTORS.items():
            matches = [
                e
                for e in root.below(tag)
                if e.attributes.get("data-automation") == automation_id
            ]
            page[name] = matches[0].text() if matches else None
        relative_dates = [
            span.text() for span in root.below("span") if "Posted" in span.own_text()
        ]
        page["dates"] = relative_dates[0] if relative_dates else None
        page["items"] = items = _items(root)
        page["item_count"] = None if items is None else len(items)
        page["qualifications"] = None if items is None else "; ".join(items)
        page["missing"] = ",".join(name for name in REQUIRED if page[name] is None)
        pages.append(page)
    return pages


def followed_links(data_dir: str) -> list[dict]:
    """Join each link from a completed run to that run and its latest fetched page, if any."""
    runs_by_id = {
        run["run_id"]: run for run in read_table_records(data_dir, "scrape_runs")
    }
    sorted_pages = sorted(extract_pages(data_dir), key=lambda page: page["page_id"])
    latest_pages = {(page["run_id"], page["url"]): page for page in sorted_pages}
    return [
        link
        | runs_by_id[link["run_id"]]
        | latest_pages.get((link["run_id"], link["job_url"]), {})
        for link in extract_links(data_dir)
        if link["run_id"] in runs_by_id
    ]


def _items(root: Node) -> list[str] | None:
    headings = []
    for node in root.below("strong", "h3", "p", "span", "ul"):
        if node.tag != "ul":
            if re.search(_HEADING_WORDS, node.own_text().lower()):
                headings.append(node)
        elif any(node not in heading.below() for heading in headings):
            return [item.text() for item in node.below("li")]
    return None
