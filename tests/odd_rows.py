"""Synthetic edge-case tables: nulls, missing-value markers, duplicates, ties, skew, unusual text."""

import random
from datetime import UTC, date, datetime, timedelta

from tests.support import PROVINCES, make_csv_text, make_listing_page, vacancy_page
from vacantia.schemas import CURATED, RAW

_TITLES = [
    "Kasir",
    "kasir",
    "Kasir ",
    "",
    "N/A",
    None,
    'Staf "A", B\\',
    "K 🔥",
    "K ｚ",
    "a\r\nb",
]
_COMPANIES = [
    "PT Sinar Terang",
    "Sinar Terang Tbk",
    "PT. SINAR TERAN",
    "CV Sinar Teman",
    "PT Abadi",
    "PT Abdi",
    "PT",
    "???",
    "null",
    "",
    None,
    *(f"Toko {letter * 3}" for letter in "ABCDEFGH"),
]
_WORK_TYPES = ["Full time", "full time", "Kontrak", "NA", None]
_SIGHTING_CHOICES = {
    "dates": [
        "Posted 2 jam yang lalu",
        "Posted 1 hari yang lalu",
        "Baru · Posted 3\tHARI",
        "Posted 30+ hari, Posted 2 menit",
        "Posted 000000000000007 detik",
        "Posted 2147483647 hari",
        "Posted 2147483648 detik",
        "Posted 5\xa0hari",
        "posted 3 hari",
        None,
    ],
    "location": [
        "Bandung, Jawa Barat",
        " bogor ,jawa barat ",
        "Jakarta Raya",
        "Tebet, Jakarta Raya",
        "Kuta, Badung, Bali",
        "Tarakan, Kalimantan Utara",
        "Café,\xa0Bali",
        "Desa, n/a",
        "Desa, unknown",
        ",",
        None,
    ],
    "type_work": _WORK_TYPES,
    "classification": [
        "Web (Teknologi)",
        "Web ( Teknologi )",
        " Ritel (Niaga) (Jauh)",
        "A (b (c))",
        "Dua (ba\nris)",
        ") Terbalik (",
        "Kosong ()",
        "Lain (N/A)",
        None,
    ],
    "salary": [
        "Rp 8.000.000 – Rp 9.500.001",
        "Rp 8.000.000 – Rp 9.500.001 – 3x",
        "Rp 2.147.483.647 – Rp 2.147.483.647",
        "Rp 2.147.483.648 – 00000000000012",
        "Rp 5.000.000 - Rp 7.000.000",
        "– Rp 9.000.000",
        "٣ juta",
        "",
        None,
    ],
    "qualifications": [
        "Python; SQL",
        "python,\nsql!",
        "SQL; C++ & Node.js",
        "Crème brûlée; pastry",
        "Siap jaga SHOWroom",
        "数据 2025",
        "Excel " * 3000 + "gaji",
        "",
        None,
    ],
}
_POSTING_CHOICES = {
    "type_work": _WORK_TYPES,
    "city": ["BANDUNG", ' KOTA, "X" ', "", None],
    "prov": [
        "DKI JAKARTA",
        "DKI JAKARTA",
        "JAWA BARAT",
        "KALIMANTAN UTARA",
        "UNKNOWN",
        "N/A",
    ],
    "lat": [-6.25, 0.0, 0.0001],
    "long": [106.75, 0.0],
    "classification": [
        "Teknologi",
        "teknologi",
        "Tani, dll.",
        "posting_date",
        "",
        "nan",
        None,
    ],
    "min_salary": [0, 75, 4_000_000, 2_147_483_647],
    "max_salary": [0, 9_000_000, 2_147_483_647],
    "avg_salary": [0, 42, 65_535, 65_536, 6_500_001, 2_147_483_647],
    "qualifications": [
        "python sql",
        "sql python python",
        "sql git linux data analysis",
        "python git linux",
        "pastry oven dough",
        "oven dough",
        "Mixed CASE, 3 digits",
        "excel " * 3000,
        "null",
        "",
    ],
    "posting_date": [
        None,
        date(2024, 12, 29),
        *(date(2025, 7, day) for day in (5, 6, 9, 10, 28)),
    ],
}


def generate_tables() -> dict[str, list]:
    """Generate rows for every table in a data directory, keyed by table name."""
    rng = random.Random(7)
    staged_rows = [_random_sighting(rng, ingest_id) for ingest_id in range(-5, 400)]
    postings = [_random_row(rng, _POSTING_CHOICES) for _ in range(90)]
    return {
        "staged_postings": staged_rows + staged_rows[:20] + staged_rows[:1] * 150,
        "stored_postings": postings + postings[:10] + postings[:1] * 7,
        "batch_files": _batch_files(staged_rows),
        "snapshot_files": _snapshot_files(postings),
        "provinces": [*PROVINCES, ("BADUNG", 1.5, None)],
        "dashboard_filters": [
            (1, None, None, None, None),
            (2, [], None, None, None),
            (3, [None], None, None, None),
            (
                4,
                ["DKI JAKARTA", "DKI JAKARTA", None],
                ["Teknologi", "Teknologi", ""],
                0,
                None,
            ),
            (5, None, ["teknologi", "nan"], None, 65_535),
            (6, ["UNKNOWN", "N/A", "jawa barat"], None, 42, 42),
            (7, None, None, 9, 3),
        ],
        "skill_searches": list(
            enumerate(
                [
                    None,
                    "",
                    " \t",
                    "123",
                    "zzz",
                    "PYTHON; sql!",
                    "sql sql git",
                    "pastry",
                    "c",
                ]
            )
        ),
        **_crawl(rng, staged_rows),
    }


def _random_row(rng: random.Random, choices: dict[str, list]) -> dict:
    """Sample a row from ``choices``. About a third of rows share one vacancy key to create skew."""
    is_hot_key = rng.random() < 1 / 3
    return {
        "job_titles": _TITLES[0] if is_hot_key else rng.choice(_TITLES),
        "company": _COMPANIES[0] if is_hot_key else rng.choice(_COMPANIES),
    } | {column: rng.choice(values) for column, values in choices.items()}


def _random_sighting(rng: random.Random, ingest_id: int) -> dict:
    day = datetime(2025, 7, rng.choice([1, 2, 9, 10, 18]), tzinfo=UTC)
    return _random_row(rng, _SIGHTING_CHOICES) | {
        "ingest_id": ingest_id,
        "scraped_at": day + timedelta(seconds=rng.choice([0, 7200, 43200, 86399])),
        "load_date": day.date() + timedelta(rng.choice([0, 0, 1])),
    }


def _batch_files(staged_rows: list[dict]) -> list[tuple]:
    invalid_timestamps = [
        "2025-09-31 10:00:00",
        "2025-9-1 10:00:00",
        "2025-07-10 24:00:00",
        "NA",
        None,
    ]
    invalid_rows = [
        staged_rows[0] | {"scraped_at": timestamp} for timestamp in invalid_timestamps
    ]
    csv_texts = [
        make_csv_text(RAW, staged_rows[:80] + staged_rows[:3]),
        make_csv_text(
            RAW, [*invalid_rows, ["too", "few"], ["x"] * 10, RAW.names, [" "]]
        )
        + "\n\n",
        "\r\n" + make_csv_text(RAW, staged_rows[80:160], "\r\n").removesuffix("\r\n"),
        make_csv_text(RAW, staged_rows[:80] + staged_rows[:3]),
        make_csv_text(RAW, []),
        make_csv_text(RAW, []),
        "",
        None,
    ]
    return [
        (file_id, date(2025, 7, 20 + file_id // 3), text)
        for file_id, text in enumerate(csv_texts)
    ]


def _snapshot_files(postings: list[dict]) -> list[tuple]:
    overrides = [
        {"avg_salary": "1,250,000.5"},
        {"avg_salary": "#N/A", "lat": None, "min_salary": "nan"},
        {"avg_salary": "1.250.000"},
        {"avg_salary": ","},
        {"min_salary": "1.5"},
        {"max_salary": "2147483648"},
        {"posting_date": "2025-02-30"},
        {"posting_date": "2025-7-1"},
    ]
    modified_rows = [row | override for row, override in zip(postings, overrides * 3)]
    return [
        (1, make_csv_text(CURATED, postings)),
        (2, make_csv_text(CURATED, [*modified_rows, ["cut", "short"]], "\r\n")),
        (3, None),
    ]


def _crawl(rng: random.Random, staged_rows: list[dict]) -> dict[str, list]:
    """Build the crawl tables. Runs 1 to 3 are complete, run 4 is not, and run 3 has no job cards."""
    base_url = "https://jobs.example"
    html_pages = [vacancy_page(row) for row in staged_rows[:150]]
    html_pages += [None, "", html_pages[0][:90], "<p>Mohon tunggu"]
    links = [f"/job/{job_id}" for job_id in range(45)] + ["/job/1"] * 20
    return {
        "scrape_runs": [
            (
                run_id,
                None,
                datetime(2025, 7, 9 + run_id, 1, tzinfo=UTC),
                date(2025, 7, 9 + run_id),
            )
            for run_id in (1, 2, 3)
        ],
        "listing_pages": [
            (
                page_id,
                run_id,
                f"{base_url}/search",
                None if run_id == 3 else make_listing_page(*links),
            )
            for page_id, run_id in enumerate((1, 2, 2, 3, 4))
        ],
        "detail_pages": [
            (
                page_id,
                rng.choice((1, 2, 2, 4)),
                f"{base_url}/job/{rng.randrange(40)}",
                html,
            )
            for page_id, html in enumerate(html_pages)
        ],
    }
