"""Test that texts reach Python workers in small Arrow batches without being lost or split."""

import pyarrow as pa

from vacantia.llm.corpus import select_id_and_text


def get_batch_sizes(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    text_expr = "repeat('x', if(id = 1000, 5000000, 10000)) AS text"
    docs = select_id_and_text(
        spark.range(1001, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    )
    return [
        size for (size,) in docs.mapInArrow(measure_batches, "size bigint").collect()
    ]


def test_limits_batch_size_without_splitting_long_text(spark):
    *regular_sizes, last_size = get_batch_sizes(spark)
    assert max(regular_sizes) < 3_000_000 and last_size >= 5_000_000
    assert sum(regular_sizes) + last_size == 15_000_000


def test_respects_configured_batch_size(spark, configure):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "32m"})
    assert get_batch_sizes(spark) == [15_000_000]
