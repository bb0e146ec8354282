"""Tests that a task's memory usage does not grow with the number of pages it parses."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vacantia.operators import extraction
from vacantia.schemas import build_schema


def measure_peak_memory(session, num_pages):
    """Return peak Python memory in bytes as one task parses 20 kB pages, traced from the first."""

    def record_peak(page):
        if page.url == "0":
            # PyArrow imports pandas on a worker's first array. Trigger that before tracing starts.
            pa.array([page.url])
            tracemalloc.start()
        _, peak = tracemalloc.get_traced_memory()
        if page.url == str(num_pages - 1):
            tracemalloc.stop()
        return [str(peak)]

    # The synthetic pages contain an emoji, which forces Python to use four bytes per character.
    html = F.concat(F.lit("<p>\N{ROCKET}"), F.repeat(F.lit("x"), 20_000)).alias("html")
    pages = session.range(num_pages, numPartitions=1).select(
        F.expr("string(id) AS url"), html
    )
    peaks = extraction._parse_pages(
        pages, build_schema(peak=StringType()), record_peak
    ).collect()
    assert [row.url for row in peaks] == list(map(str, range(num_pages)))
    return max(int(row.peak) for row in peaks)


def test_pages_are_sent_to_python_in_small_batches(spark):
    assert measure_peak_memory(spark.newSession(), 5000) < 15_000_000


def test_user_configured_large_batches_are_decoded_page_by_page(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "16m")
    assert measure_peak_memory(session, 1700) < 40_000_000
    assert session.conf.get(config_key) == "16m"
