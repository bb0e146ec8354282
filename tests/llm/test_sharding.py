"""Tests that sharding gives exact shard sizes, preserves all rows and assigns them uniformly."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_documents, make_documents_from_texts
from tests.support import read_table_records, collect_sorted_rows
from vacantia.llm import sharding
from vacantia.llm.queries import document_shards
from vacantia.llm.sharding import (
    Exchange,
    draw_hypergeometric,
    shard_parquet,
    shard_rows,
)


def expected_shard_slots(num_rows, num_shards):
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


@pytest.mark.parametrize(
    ("rows", "shards", "stride"), [(1003, 7, 50), (3, 16, 2), (64, 4, 16)]
)
def test_exchange_matrix_sums_match_source_and_piece_sizes(rows, shards, stride):
    exchange = Exchange(rows, shards, stride, seed=1)
    source_sizes = np.bincount(np.arange(rows) // stride)
    matrix = np.array([exchange.counts(source) for source in range(len(source_sizes))])
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == source_sizes.tolist()
    assert matrix.sum(axis=0).tolist() == exchange.piece_sizes().tolist()


def test_shard_assignments_are_uniformly_distributed():
    exchanges = (
        Exchange(rows=6, shards=3, stride=2, seed=seed) for seed in range(2700)
    )
    assignment_counts = Counter(
        tuple(np.hstack([*map(exchange.destinations, range(3))]))
        for exchange in exchanges
    )
    chi_square = sum((count - 30) ** 2 / 30 for count in assignment_counts.values())
    assert len(assignment_counts) == 90 and chi_square < 140


def test_hypergeometric_draws_have_expected_variance_for_large_population():
    rng = np.random.default_rng(0)
    group_sizes = np.array([10**12 // 2] * 2)
    draws = np.array(
        [draw_hypergeometric(rng, group_sizes, 10**12 // 2) for _ in range(2000)]
    )
    assert set(draws.sum(axis=1)) == {10**12 // 2}
    assert draws[:, 0].var() == pytest.approx(10**12 / 16, rel=0.1)


def test_shuffle_is_independent_of_input_partitioning(spark, tmp_path, configure):
    path = str(tmp_path / "rows")
    spark.range(20_003, numPartitions=3).write.option(
        "parquet.block.size", 4096
    ).parquet(path)
    sharded_rows = collect_sorted_rows(shard_parquet(spark, path, shards=3))
    assert [row_id for row_id, *_ in sharded_rows] == list(range(20_003))
    assert sorted(row[1:] for row in sharded_rows) == expected_shard_slots(20_003, 3)
    assert np.abs(np.corrcoef(np.array(sharded_rows).T)[0, 1:]).max() < 0.03
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    assert collect_sorted_rows(shard_parquet(spark, path, 3)) == sharded_rows
    assert collect_sorted_rows(shard_parquet(spark, path, 3, seed=1)) != sharded_rows


def test_edge_case_rows_keep_all_columns_and_can_be_written(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "_LEAST_STRIDE", 2)
    documents_df = make_documents(
        spark, [(None, None), (1, ""), (2, "é" * 2_000_000), *[(3, "same")] * 30]
    )
    sharded_df = shard_rows(
        documents_df.withColumn("slot", F.lit("replaced")), shards=2
    )
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        documents_df
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), "shard", "slot"
    ) == expected_shard_slots(33, 2)
    assert shard_rows(make_documents_from_texts(spark, []), shards=2).collect() == []


def test_document_shards_reports_text_size_and_checksum(
    spark, sample_dir, corpus_folder
):
    for data_dir in (
        sample_dir,
        corpus_folder(documents=[(1, None), (2, ""), (3, "é")]),
    ):
        texts = {
            row["doc_id"]: row["text"] or ""
            for row in read_table_records(data_dir, "documents")
        }
        result = document_shards(spark, data_dir).toArrow()
        assert collect_sorted_rows(
            result, "doc_id", "size", "text_crc32", "law", "grown_shard"
        ) == [
            (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
            for doc_id, text in sorted(texts.items())
        ]
        assert collect_sorted_rows(result, "shard", "slot") == expected_shard_slots(
            len(texts), 16
        )
