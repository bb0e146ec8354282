"""Tests for the cleaning rules against hand-computed expected values."""

from datetime import date

import pytest
from pyspark.errors import NumberFormatException

from tests.support import collect_sorted_rows, sighting, table
from vacantia.board import MISSING_MARKERS, BoardVocabulary
from vacantia.operators import clean, curation
from vacantia.schemas import STAGING


def apply_to_values(spark, column, values, transform, *output_columns):
    """Apply ``transform`` to the given column values and map each retained input to its output."""
    values = list(values)
    staged_df = table(
        spark,
        STAGING,
        [sighting(i, **{column: value}) for i, value in enumerate(values)],
    )
    result_rows = collect_sorted_rows(
        transform(staged_df), "ingest_id", *output_columns
    )
    return {
        values[i]: tuple(outputs) if len(outputs) > 1 else outputs[0]
        for i, *outputs in result_rows
    }


def test_resolves_relative_dates_to_posting_dates(spark):
    fallback = date(2025, 6, 9)
    cases = {
        "Posted 10800 detik yang lalu": date(2025, 7, 10),
        "Posted 10801 detik yang lalu": date(2025, 7, 9),
        "Posted 181 menit yang lalu": date(2025, 7, 9),
        "Baru · Posted 3\tHARI": date(2025, 7, 7),
        "Posted 45846 hari": date(1900, 1, 1),
        "Posted 45847 hari": None,
        "Posted 2147483648 detik": None,
        "Posted 30+ hari yang lalu": fallback,
        "Posted 3 days ago": fallback,
        "Posted 3\xa0hari": fallback,
        "posted 3 hari yang lalu": fallback,
        None: fallback,
    }
    assert (
        apply_to_values(
            spark, "dates", cases, clean.resolve_posting_date, "posting_date"
        )
        == cases
    )


def test_parses_salary_ranges(spark):
    cases = {
        "Rp 2.000.000.000 – Rp 2.100.000.000": (
            2_000_000_000,
            2_100_000_000,
            2_050_000_000,
        ),
        "Rp 2.000.000.000 – Rp 3.000.000.000": (2_000_000_000, 0, 1_000_000_000),
        "Rp 7,5 juta – Rp 10 juta – 13x": (75, 10, 42),
        "$500 - $700": (500_700, 0, 250_350),
        "– Rp 9.000.000": (0, 9_000_000, 4_500_000),
        "Kompetitif": (0, 0, 0),
        None: (0, 0, 0),
    }

    def parse_salary(staged_df):
        return clean.salary_midpoint(clean.parse_salary_range(staged_df))

    salary_columns = ["min_salary", "max_salary", "avg_salary"]
    assert (
        apply_to_values(spark, "salary", cases, parse_salary, *salary_columns) == cases
    )


def test_parses_and_geocodes_locations(spark, geography):
    cases = {
        " bandung ,Jawa Barat ": ("BANDUNG", "JAWA BARAT", -7.0),
        "Jakarta Raya": ("JAKARTA RAYA", "DKI JAKARTA", -6.25),
        "Tebet, Jakarta Raya": ("TEBET", "DKI JAKARTA", -6.25),
        "Bali": ("BALI", "UNKNOWN", 0.0),
        "Kuta, Badung, Bali": ("KUTA", "BADUNG", 0.0),
        "Café,\xa0Bali": ("CAFÉ", "\xa0BALI", 0.0),
        "Tarakan, Kalimantan Utara": ("TARAKAN", "KALIMANTAN UTARA", 0.0),
        None: (None, "UNKNOWN", 0.0),
    }

    def geocode(staged_df):
        return curation.locate(clean.resolve_places(staged_df), geography)

    assert (
        apply_to_values(spark, "location", cases, geocode, "city", "prov", "lat")
        == cases
    )


def test_extracts_classification_from_first_parentheses(spark):
    cases = {
        "A (B) (C)": "B",
        "A (b (c))": "b (c",
        "A ( b )": " b ",
        "A (b": "",
        None: None,
    }
    actual = apply_to_values(
        spark, "classification", cases, clean.extract_classification, "classification"
    )
    assert actual == cases


def test_clean_text_keeps_only_words_and_is_idempotent(spark):
    cases = {
        "Min. S1; C#/.NET": "min s c net",
        "Café  résumé": "caf r sum",
        "25!": "",
        None: None,
    }

    def clean_twice(staged_df):
        return clean.normalize_whitespace(clean.clean_text(clean.clean_text(staged_df)))

    for transform in (clean.clean_text, clean_twice):
        assert (
            apply_to_values(spark, "qualifications", cases, transform, "qualifications")
            == cases
        )


def test_screening_terms_match_substrings_anywhere_in_text(spark):
    texts = ["Python", "", "ho w", "SHOWroom", "x " * 20_000 + "gaji", None]
    retained = apply_to_values(
        spark, "qualifications", texts, clean.drop_screening_text, "company"
    )
    assert list(retained) == ["Python", "", "ho w"]


def test_only_exact_missing_markers_become_null(spark):
    cases = dict.fromkeys(MISSING_MARKERS) | {
        text: text for text in (" NA", "none", "Null", " ")
    }
    assert (
        apply_to_values(spark, "company", cases, clean.normalize_missing, "company")
        == cases
    )


def test_coerce_number_accepts_thousands_separators_and_rejects_words(spark):
    amounts_df = table(spark, "avg_salary STRING", [("1,250,000.5",), (None,)])
    assert collect_sorted_rows(clean.coerce_number(amounts_df)) == [
        (None,),
        (1_250_000.5,),
    ]
    with pytest.raises(NumberFormatException):
        clean.coerce_number(table(spark, "avg_salary STRING", [("9 juta",)])).collect()


def test_curate_supports_custom_board_vocabulary(spark, geography):
    vocabulary = BoardVocabulary(
        age_units={"days": 86_400},
        province_aliases={"WEST JAVA": "JAWA BARAT"},
        salary_separator=" to ",
        screening_terms=("Tell us",),
    )
    english_fields = {
        "dates": "Posted 3 days ago",
        "location": "Bogor, West Java",
        "salary": "5 to 7",
    }
    rows = [
        sighting(1, qualifications="Please TELL, us more", **english_fields),
        sighting(2, qualifications="Know-how", **english_fields),
    ]
    curated_df = curation.curate(
        table(spark, STAGING, rows), geography, wording=vocabulary
    )
    assert collect_sorted_rows(
        curated_df, "posting_date", "lat", "avg_salary", "qualifications"
    ) == [(date(2025, 7, 7), -7.0, 6, "know how")]


def test_empty_screening_terms_drop_only_null_text(spark):
    staged_df = table(
        spark, STAGING, [sighting(1, qualifications="how"), {"ingest_id": 2}]
    )
    filtered_df = clean.drop_screening_text(
        staged_df, BoardVocabulary(screening_terms=())
    )
    assert collect_sorted_rows(filtered_df, "ingest_id") == [(1,)]
