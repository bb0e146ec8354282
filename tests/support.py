"""Test helpers for building small tables and comparing results."""

import csv
import io
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from html import escape
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vacantia.sources.tables import TABLES

SCRAPED_AT = datetime(2025, 7, 10, 3, tzinfo=UTC)
LOAD_DATE = date(2025, 7, 10)

# Synthetic coordinates that are exactly representable as 32-bit floats.
PROVINCES = [
    ("DKI JAKARTA", -6.25, 106.75),
    ("JAWA BARAT", -7.0, 107.5),
    ("BALI", -8.5, 115.25),
    ("KALIMANTAN UTARA", None, None),
]


class Stopped(Exception):
    """Raised to simulate an interrupted job."""

    @classmethod
    def now(cls, *_: object) -> None:
        raise cls


def sighting(ingest_id: int = 1, **changes: object) -> dict:
    """Build a staging row with valid defaults, overridden by ``changes``."""
    return {
        "ingest_id": ingest_id,
        "job_titles": "Data Engineer",
        "dates": "Posted 2 jam yang lalu",
        "location": "Bandung, Jawa Barat",
        "type_work": "Full time",
        "classification": "Basis Data (Teknologi)",
        "company": "PT Alfa",
        "salary": "Rp 8.000.000 – Rp 12.000.000 per month",
        "scraped_at": SCRAPED_AT,
        "qualifications": "Python, SQL",
        "load_date": LOAD_DATE,
    } | changes


def posting(**changes: object) -> dict:
    """Build a curated row whose defaults match the result of curating the default ``sighting``."""
    return {
        "job_titles": "Data Engineer",
        "type_work": "Full time",
        "city": "BANDUNG",
        "prov": "JAWA BARAT",
        "lat": -7.0,
        "long": 107.5,
        "classification": "Teknologi",
        "company": "PT Alfa",
        "min_salary": 8_000_000,
        "max_salary": 12_000_000,
        "avg_salary": 10_000_000,
        "qualifications": "python sql",
        "posting_date": LOAD_DATE,
    } | changes


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_arrow_table(
    schema: StructType | str, rows: Iterable[dict | tuple]
) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Omitted columns are null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_data_folder(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables not provided are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_csv_text(
    schema: StructType, rows: Iterable[dict | list], line_terminator: str = "\n"
) -> str:
    """Serialize rows to CSV text with the schema's header, using the stdlib CSV writer."""
    lines = []
    for row in [schema.names, *rows]:
        values = (
            [row.get(name) for name in schema.names] if isinstance(row, dict) else row
        )
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else value
            for value in values
        )
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_terminator)
    return "".join(lines)


def vacancy_page(row: dict) -> str:
    """Render a staging row as an HTML detail page, omitting null fields."""
    templates = {
        "job_titles": '<h1 data-automation="job-detail-title">{}</h1>',
        "company": '<span data-automation="advertiser-name">{}</span>',
        "location": '<span data-automation="job-detail-location">{}</span>',
        "classification": '<span data-automation="job-detail-classifications">{}</span>',
        "type_work": '<span data-automation="job-detail-work-type">{}</span>',
        "salary": '<span data-automation="job-detail-salary">{}</span>',
        "dates": "<span>{}</span>",
        "qualifications": "<h3>Kualifikasi</h3><ul><li>{}</li></ul>",
    }
    elements = [
        template.format(escape(row[name]))
        for name, template in templates.items()
        if row[name] is not None
    ]
    return f"<html><body>{''.join(elements)}</body></html>"


def make_listing_page(*hrefs: str) -> str:
    """Render a search results page with one job card per link."""
    card_template = (
        '<article data-testid="job-card"><a href="{}">Lowongan</a></article>'
    )
    return "".join(map(card_template.format, hrefs))


def dicts_to_rows(rows: Iterable[dict], *columns: str) -> list[tuple]:
    """Convert dicts to the tuple format returned by ``collect_sorted_rows``."""
    return [
        tuple(_strip_timezone(row[name]) for name in columns or row) for row in rows
    ]


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as naive UTC."""
    if columns:
        result = result.select(list(columns))
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        _strip_column_timezone(column).to_pylist() for column in arrow_table.columns
    ]
    return sorted(zip(*values, strict=True), key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_row_sort_key)
    )
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the reference SQL run in DuckDB."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with a view for each table in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    """Read an entire table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def _column_types(arrow_table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (name, _strip_column_timezone(arrow_table[name]).type)
        for name in arrow_table.column_names
    ]


def _strip_column_timezone(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _row_sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that rounding errors don't determine the order."""
    exact_key = [
        (0,) if value is None else (1,) if isinstance(value, float) else (2, value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
