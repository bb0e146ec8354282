"""Test the prefix forest's approximate nearest neighbours against brute-force search."""

import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    read_table_records,
    collect_sorted_rows,
    table,
)
from vacantia.llm.corpus import TABLES
from vacantia.llm.prefix_forest import ForestSettings, PrefixForest, nearest_neighbours
from vacantia.llm.queries import embedding_neighbours


def vectors(spark, rows):
    return with_conflicting_columns(table(spark, TABLES["embeddings"], rows))


def check_and_compute_recall(result_rows, matrix, query_ids):
    """Validate the neighbour ranks and cosine similarities, and return recall@5."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        _, ranks, neighbour_ids, scores = zip(
            *(row for row in result_rows if row[0] == query_id)
        )
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(similarities[list(neighbour_ids)], abs=1e-12)
        hits += len(set(neighbour_ids) & set(np.argsort(-similarities)[:5]))
    assert len(result_rows) == 5 * len(query_ids)
    return hits / len(result_rows)


def test_embedding_neighbours_reaches_90_percent_recall(spark, large_dir):
    records = sorted(
        read_table_records(large_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    matrix = np.array([row["embedding"] for row in records])
    result_df = embedding_neighbours(spark, large_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        check_and_compute_recall(
            collect_sorted_rows(result_df), matrix, range(0, len(matrix), 50)
        )
        >= 0.9
    )


@pytest.mark.parametrize("pull", [0, 2])
def test_maintains_recall_across_shards_and_blocks(spark, pull):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((600, 16))
    matrix += pull * np.tile(rng.standard_normal((20, 16)), (30, 1))
    vectors_df = vectors(spark, list(enumerate(matrix.tolist())))
    settings = ForestSettings(trees=16, task_bytes=50_000)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 200"), 5, settings
    )
    assert (
        check_and_compute_recall(collect_sorted_rows(result_df), matrix, range(200))
        >= 0.9
    )


def test_finds_close_neighbours_with_few_comparisons():
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.standard_normal((500, 32)), 10, axis=0)
    matrix += 0.2 * rng.standard_normal(matrix.shape)
    ids = np.arange(len(matrix))
    forest = PrefixForest(ids, matrix, ForestSettings())
    results = forest.search(ids[::50], matrix[::50], np.full(100, -1), 5)
    assert all(
        (query_ids // 10 == neighbour_ids // 10).all()
        for query_ids, neighbour_ids, _ in results
    )
    assert forest.compared < 0.02 * 100 * len(matrix)


def test_similarity_lower_bound_prunes_shard_without_neighbours():
    matrix = np.random.default_rng(3).standard_normal((5100, 32))
    forest = PrefixForest(np.arange(5000), matrix[100:], ForestSettings())
    list(forest.search(np.full(100, -1), matrix[:100], np.full(100, 0.9), 5))
    assert forest.compared < 0.01 * 100 * 5000


def test_breaks_ties_by_vector_id(spark):
    vectors_df = vectors(spark, [(vec_id, [0.3, -1.7, 0.9]) for vec_id in range(3000)])
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 2"), 5, ForestSettings(task_bytes=2**20)
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [1e200, 1e200]),
        (12, [-1e-200, 0.0]),
        (12, [-1e-200, 0.0]),
    ]
    vectors_df = vectors(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0]), (13, [1.0])],
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (11, 12)"), 5
    )
    assert_same_rows(result_df, [(10, 1, 11, math.sqrt(0.5)), (10, 2, 12, -1.0)])
    assert nearest_neighbours(vectors(spark, []), vectors_df, 5).collect() == []
