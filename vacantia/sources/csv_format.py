"""The CSV dialect for batches and snapshots: RFC 4180 with a header, ISO dates and UTC timestamps.

Use ``read_csv`` for trusted files, such as this library's own exports. Use ``parse_records`` for
external files: it numbers every record and reports a validation error for each malformed one.
"""

import io
import re
from collections.abc import Collection, Iterator, Sequence
from typing import TextIO

import pyarrow as pa
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from vacantia.functions.money import strip_thousands_separators
from vacantia.operators.clean import normalize_missing
from vacantia.runtime.folders import resolve_arrow_path
from vacantia.runtime.outputs import replacing
from vacantia.schemas import build_schema

# Quotes are escaped by doubling them, so backslashes are treated literally.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}

# Multiline CSV files can't be split across tasks, so cap their size.
_RECORDS_PER_FILE = 250_000

# A record ends at the first unquoted line break. Empty lines are skipped. These patterns behave
# the same in the Java and Python regex engines.
_QUOTED = r'"(?:[^"]++|"")*+'
_BARE = r"(?:[^,\r\n]++|\r(?!\n))*+"
_END = r"(?![\s\S])"
_FIELD = rf'(?:{_QUOTED}")?+{_BARE}'
_RECORD = rf"(?!\r?\n|{_END}){_FIELD}(?:,{_FIELD})*+"

# When reading in chunks, a quote left open at the end of one chunk may close in the next.
_FIELD_SO_FAR = rf'(?:{_QUOTED}(?:"|{_END}))?+{_BARE}'
_RECORD_SO_FAR = rf"(?!\r?\n|{_END}){_FIELD_SO_FAR}(?:,{_FIELD_SO_FAR})*+"
_CHARACTERS_AT_ONCE = 1 << 22

# The fixed schema of Spark's binaryFile source. Used only to list files; content is never read.
_BINARY_FILES = """path STRING NOT NULL, modificationTime TIMESTAMP NOT NULL,
    length BIGINT NOT NULL, content BINARY"""

# Validation patterns for each type. A cast alone would also accept '2025-9' or 'Infinity'.
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_FORMS = {
    "int": r"[+-]?\d+",
    "float": _DECIMAL,
    "double": _DECIMAL,
    "date": _DATE,
    "timestamp": rf"{_DATE} \d\d:\d\d:\d\d",
}


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the CSV files at ``path``."""
    save_csv(replacing(rows, path).partitionBy(*partition_by), path)


def save_csv(writer: DataFrameWriter, path: str) -> None:
    """Write CSV in this dialect, preserving surrounding whitespace and leaving nulls empty."""
    writer.options(**_DIALECT, maxRecordsPerFile=_RECORDS_PER_FILE).csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read CSV files with an explicit schema. A malformed record fails the job."""
    reader = spark.read.schema(schema).options(**_DIALECT, **options)
    return reader.csv(path, header=True, multiLine=True, mode="FAILFAST")


def list_files(
    reader: DataFrameReader | DataStreamReader, path: str, *extra_cols: Column
) -> DataFrame:
    """Return one row per file under ``path``, with ``file_id`` (a path hash) and ``csv_path``."""
    files = reader.schema(_BINARY_FILES).load(
        path, "binaryFile", recursiveFileLookup=True
    )
    file_path = F.col("_metadata.file_path")
    return files.select(
        F.xxhash64(file_path).alias("file_id"), *extra_cols, file_path.alias("csv_path")
    )


def parse_records(
    files: DataFrame, schema: StructType, thousands_commas: Collection[str] = ()
) -> DataFrame:
    """Parse each ``csv_text`` or ``csv_path`` into one row per record, skipping the header.

    Fields map to ``schema`` by position. Each row also has the file's other columns and a 1-based
    ``record_no``. Invalid rows include the error in ``problem`` and the raw text in ``record``.
    Missing-value markers become null.
    """
    records = (
        _records_from_texts(files)
        if "csv_text" in files.columns
        else _records_from_paths(files)
    )
    # Split by regex: Spark's CSV parser treats some characters specially and can fail the job.
    fields = F.regexp_extract_all(
        F.concat("record", F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    # The generator blocks predicate pushdown, so each record is split once, not once per filter.
    with_fields = records.withColumn("_fields", F.explode(F.array(fields)))
    values = {
        name: _unquote(F.get("_fields", i)) for i, name in enumerate(schema.names)
    }
    normalized = normalize_missing(with_fields.withColumns(values), schema.names)
    normalized = normalized.withColumns(
        {name: strip_thousands_separators(F.col(name)) for name in thousands_commas}
    )

    casts = {
        field.name: _cast_field(field)
        for field in schema
        if field.dataType != StringType()
    }
    error = F.when(F.size("_fields") != len(schema), f"not {len(schema)} fields")
    for name, value in casts.items():
        error = error.when(F.isnotnull(name) & value.isNull(), f"invalid {name}")
    validated = normalized.withColumns({**casts, "problem": error}).drop("_fields")
    return validated.withColumn(
        "record", F.when(F.isnotnull("problem"), F.col("record"))
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return records.filter(F.isnull("problem")).drop("record", "problem")


def bad_records(records: DataFrame) -> DataFrame:
    """Return the invalid records with their file ID, record number, error and raw text."""
    return records.filter(F.isnotnull("problem")).select(
        "file_id", "record_no", "problem", "record"
    )


def _records_from_texts(files: DataFrame) -> DataFrame:
    exploded = F.posexplode(F.regexp_extract_all("csv_text", F.lit(_RECORD), 0))
    records = files.select("*", exploded.alias("record_no", "record"))
    return records.filter(F.col("record_no") > 0).drop("csv_text")


def _records_from_paths(files: DataFrame) -> DataFrame:
    """Read each file incrementally within a task, so it doesn't have to fit in memory."""

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            fs, path = resolve_arrow_path(file["csv_path"][0].as_py())
            with io.TextIOWrapper(
                fs.open_input_stream(path), "utf-8", "replace", ""
            ) as text:
                count = 0
                for records in _iter_record_batches(text):
                    record_nos = pa.array(
                        range(count, count := count + len(records)), pa.int32()
                    )
                    rows = file.drop_columns("csv_path").take([0] * len(records))
                    rows = rows.append_column("record_no", record_nos)
                    yield rows.append_column("record", pa.array(records))

    schema = build_schema(
        files.drop("csv_path").schema, record_no=IntegerType(), record=StringType()
    )
    return files.mapInArrow(read_records, schema).filter(F.col("record_no") > 0)


def _iter_record_batches(text: TextIO) -> Iterator[list[str]]:
    """Yield records in batches, buffering each chunk's last record as it may be incomplete."""
    buffer = ""
    while chunk := text.read(max(_CHARACTERS_AT_ONCE, len(buffer))):
        buffer += chunk
        matches = list(re.finditer(_RECORD_SO_FAR, buffer))
        if len(matches) > 1:
            yield [match[0] for match in matches[:-1]]
        buffer = buffer[matches[-1].start() :] if matches else ""
    if buffer:
        yield re.findall(_RECORD, buffer)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _cast_field(field: StructField) -> Column:
    """Cast a field to its declared type, returning null if it is malformed or out of range."""
    type_name = field.dataType.simpleString()
    text = F.col(field.name)
    cast_input = F.concat(text, F.lit("Z")) if type_name == "timestamp" else text
    value = cast_input.try_cast(field.dataType)
    is_valid = text.rlike(rf"\A{_FORMS[type_name]}\z")
    if type_name in ("float", "double"):
        is_valid &= F.abs(value) < float("inf")
    return F.when(is_valid, value)
