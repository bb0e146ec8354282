"""Write and read web pages as WARC records in seekable Zstandard bundles.

An archive is a directory with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record
id to its bundle, frame and offset within the frame. Reading a record decompresses a single frame.

Tasks write bundles directly, under content-addressed names that become visible only once the file
is complete. Spark commits the index last, and the index defines the archive's contents, so failed
or retried tasks cannot drop or duplicate records.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vacantia.llm.seekable import BundleReader, BundleWriter
from vacantia.llm.warc_records import format_record, parse_record
from vacantia.operators.relational import join_lookup
from vacantia.runtime.folders import qualified_uri, resolve_arrow_path
from vacantia.runtime.scratch import materialize

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)
_FRAME_BATCH_SIZE = 8


@dataclass(frozen=True)
class ArchiveFormat:
    """Uncompressed frame size, compressed bundle size and minimum payload size to deduplicate."""

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 64 << 20
    level: int = 3
    least_shared_bytes: int = 1000


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    archive_format: ArchiveFormat = ArchiveFormat(),
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row and return the archive index.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads that meet the
    size threshold are deduplicated: the page with the largest id gets the response record and the
    others get revisit records. Null ids sort lowest, and duplicate rows produce duplicate records.
    Spaces, control characters and non-ASCII characters in URLs are percent-encoded. Extra columns
    are ignored, and empty input produces an empty index. ``archive_dir`` must not already contain
    an archive and must be accessible to PyArrow on every executor.
    """
    spark = pages.sparkSession
    bundles_uri = qualified_uri(spark, f"{archive_dir}/bundles")
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (page for batch in batches for page in batch.to_pylist())
        for first_page in page_iter:
            writer = BundleWriter(archive_format.frame_bytes, archive_format.level)
            entries = []
            for page in chain([first_page], page_iter):
                record_id, record = format_record(page, warc_date)
                entries.append(
                    (record_id, page["page_id"], *writer.add(record), len(record))
                )
                if writer.size >= archive_format.bundle_bytes:
                    break
            record_ids, page_ids, *location_columns = zip(*entries)
            bundle_names = [_publish_bundle(writer.finish(), bundles_uri)] * len(
                entries
            )
            yield pa.record_batch(
                [record_ids, page_ids, bundle_names, *location_columns],
                schema=_INDEX_SCHEMA,
            )

    index = _deduplicate_payloads(pages, archive_format).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{archive_dir}/index")
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index: one ``record_id, page_id, bundle, frame, offset, length`` row per record."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_records(index_rows: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records referenced by ``index_rows``, which may be all or part of the index.

    Returns ``record_id, record_type, page_id, url, refers_to, payload``. Revisit records have a
    null payload and their response's id in ``refers_to``. A corrupt frame raises an error.
    """
    spark = index_rows.sparkSession
    bundles_uri = qualified_uri(spark, f"{archive_dir}/bundles")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_arrow_path(bundles_uri)
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for bundle_name, bundle_entries in groupby(entries, itemgetter("bundle")):
            with filesystem.open_input_file(f"{root}/{bundle_name}") as file:
                reader = BundleReader(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    spans = map(itemgetter("offset", "length"), frame_entries)
                    records = [
                        parse_record(frame[start : start + size])
                        for start, size in spans
                    ]
                    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    # Index rows are small but expensive to process, so set the partition count explicitly.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        index_rows.select("bundle", "frame", "offset", "length")
        .repartition(num_partitions, "bundle", F.expr(f"frame div {_FRAME_BATCH_SIZE}"))
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``response``, a struct of the record holding the payload (itself, for a response).

    ``records`` is scanned twice and shuffled, so reduce the payloads to the data you need first.
    ``response`` is null if the referenced record is not in ``records``.
    """
    responses = records.where(F.isnull("refers_to")).withColumn(
        "response", F.struct("*")
    )
    lookup = responses.select(F.col("record_id").alias("refers_to"), "response")
    revisits = records.where(F.isnotnull("refers_to"))
    return responses.union(
        join_lookup(revisits, lookup.dropDuplicates(["refers_to"]), ["refers_to"])
    )


def _deduplicate_payloads(pages: DataFrame, archive_format: ArchiveFormat) -> DataFrame:
    """Deduplicate payloads for ``format_record`` by SHA-256, as SHA-1 collisions can be forged."""
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("binary"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumns(
        {"size": F.length("payload"), "content": F.unhex(F.sha2("payload", 256))}
    )
    originals = (
        pages.where(F.col("size") >= archive_format.least_shared_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("last"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
        .select("content", "last.*")
        .toDF("content", "original_id", "original_url")
    )
    is_response = F.isnull("original_id") | F.equal_null("page_id", "original_id")
    return join_lookup(
        pages, materialize(originals, "shared-payloads"), ["content"]
    ).withColumns(
        {
            "sha1": F.unhex(F.sha1("payload")),
            "payload": F.when(is_response, F.col("payload")),
        }
    )


def _publish_bundle(bundle: bytearray, bundles_uri: str) -> str:
    """Write a finished bundle to a temporary file, move it into place and return its file name."""
    filesystem, root = resolve_arrow_path(bundles_uri)
    bundle_name = f"{hashlib.sha256(bundle).hexdigest()[:32]}.warc.zst"
    temp_path = f"{root}/.{uuid4().hex}.part"
    filesystem.create_dir(root)
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.write(bundle)
    filesystem.move(temp_path, f"{root}/{bundle_name}")
    return bundle_name
