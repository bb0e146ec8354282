"""Tests that neighbour search shuffles each vector a fixed number of times and preserves weights."""

import random

import numpy as np
import pytest

from tests.test_skills import SYNTHETIC_WORDS, neighbour_recall, make_postings
from vacantia.functions import vectors as sparse
from vacantia.operators import neighbours
from vacantia.skills.similar import similar_vacancies


def test_oversized_cells_are_split_without_extra_shuffles(spark, monkeypatch):
    shuffled_counts = []
    original_tiles = neighbours._tiles

    def tiles_spy(*args):
        tiles = original_tiles(*args)
        shuffled_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(neighbours, "_tiles", tiles_spy)
    rng = random.Random(5)
    template = SYNTHETIC_WORDS[:30]
    extras = SYNTHETIC_WORDS[30:50]
    near_duplicates = [
        " ".join(rng.sample(template, 29) + rng.sample(extras, 2)) for _ in range(2500)
    ]
    loosely_related = [
        " ".join(rng.sample(SYNTHETIC_WORDS[100:120], 7)) for _ in range(1500)
    ]
    postings = make_postings(spark, near_duplicates + loosely_related)
    result = similar_vacancies(postings, hashing=neighbours.LshConfig(cell_size=16))
    assert sum(shuffled_counts) <= 13 * 4000
    assert neighbour_recall(result, postings.toArrow().to_pylist()) >= 0.95


def test_packing_preserves_large_word_ids_and_counts(spark):
    rows = [([1, 127, 128, 2**40], [1, 128, 16_384, 3], 2.0), ([128], [2**33], 4.0)]
    vectors = spark.createDataFrame(
        rows, "words ARRAY<LONG>, counts ARRAY<LONG>, length DOUBLE"
    )
    packed = (
        vectors.coalesce(1)
        .select(sparse.pack_term_counts("words", "counts"), "length")
        .toArrow()
    )
    idf_table = sparse.IdfTable(np.array([1, 128]), np.array([1.0, 3.0]))
    unpacked = sparse.Vectors.unpack(*packed.columns, idf_table)
    assert unpacked.words.tolist() == [1, 127, 128, 2**40, 128]
    assert unpacked.weights.tolist() == [0.5, 64, 24_576, 4.5, 3 * 2**31]
    dot_products = unpacked.exact_products(np.array([0, 1]), np.array([1, 0]))
    assert dot_products == pytest.approx([24_576 * 3 * 2**31] * 2)
