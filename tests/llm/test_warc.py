"""Tests that WARC archives round-trip every page and use a standard bundle format."""

import hashlib
import io
import struct
from datetime import UTC, datetime

import duckdb
import pytest
import zstandard

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, table
from vacantia.llm import queries, warc
from vacantia.llm.corpus import TABLES
from vacantia.llm.seekable import BundleReader, BundleWriter
from vacantia.llm.warc_records import parse_record

SHARED, SMALL = "é" * 500, "x" * 999

# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", generate_text(page_id, 300))
        for page_id in range(40)
    ),
    *((page_id, f"https://example.org/{page_id}", SHARED) for page_id in (50, 52, 51)),
    (60, "https://example.org/a", SMALL),
    (61, "https://example.org/b", SMALL),
    (62, None, None),
    (63, "", ""),
    (
        64,
        "https://example.org/é\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nPage-ID: 1\r\n\r\n\0",
    ),
    (65, "https://example.org/long", generate_text(1, 300_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    duplicates = [(None, "https://example.org/none", SHARED), PAGES[41], PAGES[42]]
    pages_df = with_conflicting_columns(
        table(spark, TABLES["pages"], PAGES + duplicates)
    ).repartition(2)
    archive_format = warc.ArchiveFormat(frame_bytes=6000, bundle_bytes=8000)
    warc.write_archive(
        pages_df, str(archive_dir), datetime(2025, 7, 10, tzinfo=UTC), archive_format
    )
    return archive_dir


def test_payloads_round_trip_including_revisit_records(spark, archive):
    records_df = warc.read_records(warc.read_index(spark, str(archive)), str(archive))
    resolved_df = warc.resolve_revisits(records_df)
    expected = [
        (page_id, 52 if html == SHARED else page_id, (html or "").encode())
        for page_id, _, html in PAGES
    ]
    expected += [(page_id, 52, SHARED.encode()) for page_id in (None, 52, 51)]
    assert_same_rows(
        resolved_df.select("page_id", "response.page_id", "response.payload"), expected
    )
    revisits = collect_sorted_rows(
        records_df.filter("record_type = 'revisit'"), "page_id", "payload"
    )
    assert revisits == [(None, None), (50, None), (51, None), (51, None)]


def test_reads_individual_records_from_filtered_index(spark, archive):
    filtered_index_df = warc.read_index(spark, str(archive)).filter(
        "page_id BETWEEN 62 AND 64"
    )
    assert collect_sorted_rows(
        warc.read_records(filtered_index_df, str(archive)), "page_id", "url"
    ) == [
        (62, None),
        (63, ""),
        (64, "https://example.org/%C3%A9%0D%0AWARC-Type:%20x"),
    ]


def test_bundles_are_valid_zstandard_with_seek_table(spark, archive):
    index = warc.read_index(spark, str(archive)).collect()
    assert {row.bundle for row in index} == {
        file.name for file in archive.glob("bundles/*")
    }
    assert len({row.bundle for row in index}) > 2 and any(
        row.frame and row.offset for row in index
    )
    for row in index:
        compressed = (archive / "bundles" / row.bundle).read_bytes()
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(compressed, read_across_frames=True)
            .read()
        )
        num_frames, _, magic = struct.unpack("<IBI", compressed[-9:])
        frame_sizes = [
            decompressed_size
            for _, decompressed_size in struct.iter_unpack(
                "<II", compressed[-9 - 8 * num_frames : -9]
            )
        ]
        assert magic == 0x8F92EAB1 and sum(frame_sizes) == len(decompressed)
        record = decompressed[sum(frame_sizes[: row.frame]) + row.offset :][
            : row.length
        ]
        assert parse_record(record)["record_id"] == row.record_id
        assert b"\r\nWARC-Date: 2025-07-10T00:00:00Z\r\n" in record


def test_corruption_is_detected_and_isolated_to_one_frame():
    writer = BundleWriter(frame_bytes=1, level=3)
    records = [hashlib.sha512(b"a").digest(), b"second"]
    assert [writer.add(record) for record in records] == [(0, 0), (1, 0)]
    corrupted = writer.finish()
    corrupted[30] ^= 1
    reader = BundleReader(io.BytesIO(corrupted))
    assert reader.frame(1) == b"second"
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(io.BytesIO(corrupted[:-1]))


def test_existing_archive_is_not_overwritten(spark, archive):
    with pytest.raises(Exception, match="already exists"):
        warc.write_archive(table(spark, TABLES["pages"], []), str(archive))


def test_archived_pages_matches_reference_sql(
    spark, sample_dir, corpus_folder, as_if_large
):
    hot_key_pages = [
        (1000 + i, "https://example.org/hot", SHARED * 2) for i in range(300)
    ]
    for data_dir in (sample_dir, corpus_folder(pages=PAGES + hot_key_pages)):
        with duckdb.connect() as conn:
            conn.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
            expected = conn.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
        assert_same_rows(queries.archived_pages(spark, data_dir), expected)
