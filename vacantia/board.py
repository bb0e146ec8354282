"""Board-specific configuration: page selectors and field vocabulary.

The defaults describe an Indonesian job board. Pass custom instances to parse a different one.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Null markers produced by CSV tools. They are matched exactly, without trimming.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Placeholder for postings whose location has no province.
UNKNOWN_PROVINCE = "UNKNOWN"


@dataclass(frozen=True)
class BoardVocabulary:
    """Terms the board uses for posting ages, locations, salaries and screening questions."""

    # Seconds per unit of a posting's age: Indonesian for second, minute, hour and day.
    age_units: Mapping[str, int] = field(
        default_factory=lambda: {"detik": 1, "menit": 60, "jam": 3600, "hari": 86400}
    )
    # The board caps ages at "30+" days, so an age without a known unit defaults to one day more.
    default_age_days: int = 31
    # Maps the board's province names to those in the geography table.
    province_aliases: Mapping[str, str] = field(
        default_factory=lambda: {"JAKARTA RAYA": "DKI JAKARTA"}
    )
    # The en dash (U+2013) between the lower and upper bounds of a salary range.
    salary_separator: str = "–"
    # Substrings that identify a list as screening questions rather than requirements.
    screening_terms: tuple[str, ...] = (
        "what",
        "how",
        "berapa",
        "which",
        "kamu",
        "expected",
        "gaji",
        "salary",
        "senin",
    )


@dataclass(frozen=True)
class Selector:
    """Matches elements by tag and, optionally, an attribute value or a phrase in their own text."""

    tag: str
    attribute: str = ""
    value: str = ""
    phrase: str = ""


@dataclass(frozen=True)
class PageLayout:
    """Selectors for the job cards, fields and requirement lists on the board's pages."""

    card: Selector = Selector("article", "data-testid", "job-card")
    fields: Mapping[str, Selector] = field(
        default_factory=lambda: {
            "job_titles": Selector("h1", "data-automation", "job-detail-title"),
            "dates": Selector("span", phrase="Posted"),
            "location": Selector("span", "data-automation", "job-detail-location"),
            "type_work": Selector("span", "data-automation", "job-detail-work-type"),
            "classification": Selector(
                "span", "data-automation", "job-detail-classifications"
            ),
            "company": Selector("span", "data-automation", "advertiser-name"),
            "salary": Selector("span", "data-automation", "job-detail-salary"),
        }
    )
    # Tags and keywords (English and Indonesian) that identify a requirements heading.
    heading_tags: tuple[str, ...] = ("strong", "h3", "p", "span")
    heading_words: tuple[str, ...] = (
        "qualification",
        "requirement",
        "kualifikasi",
        "persyaratan",
    )
    # A nested item's text is repeated in every ancestor item, so a small page of unclosed lists can
    # expand to gigabytes. A page with a list too large for one row is treated as unreadable.
    most_list_characters: int = 64 * 2**20


BOARD_VOCABULARY = BoardVocabulary()
LAYOUT = PageLayout()
