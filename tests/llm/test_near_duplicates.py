"""Test DartMinHash similarity estimates and near-duplicate classes against brute force."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    make_documents,
    replace_random_words,
    make_documents_from_texts,
    generate_text,
    count_shingles,
    words_of,
)
from tests.support import read_table_records, collect_sorted_rows
from vacantia.llm import near_duplicates
from vacantia.llm.darts import dart_signatures
from vacantia.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    assign_duplicate_classes,
)
from vacantia.llm.queries import near_duplicate_classes


def reference_classes(texts):
    shingle_counts = [
        count_shingles(text) or Counter([tuple(words_of(text)) or text or ""])
        for text in texts
    ]
    sizes = [counts.total() for counts in shingle_counts]
    class_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if class_ids[a] != class_ids[b] and min(sizes[a], sizes[b]) >= 0.79 * max(
            sizes[a], sizes[b]
        ):
            intersection = sum(
                min(shingle_counts[a][shingle], shingle_counts[b][shingle])
                for shingle in shingle_counts[a].keys() & shingle_counts[b].keys()
            )
            if intersection / (sizes[a] + sizes[b] - intersection) >= 0.8:
                min_id, max_id = sorted([class_ids[a], class_ids[b]])
                class_ids = [
                    min_id if class_id == max_id else class_id for class_id in class_ids
                ]
    return [
        (doc_id, class_id, doc_id == class_id)
        for doc_id, class_id in enumerate(class_ids)
    ]


@pytest.mark.parametrize(
    ("elements", "heaviest"), [(1, 9), (3, 1000), (200, 4), (20_000, 2)]
)
def test_signatures_estimate_weighted_jaccard_similarity(elements, heaviest):
    rng = np.random.default_rng(elements)
    hashes = rng.integers(0, 2**52, elements, np.uint64)
    weights = rng.integers(1, heaviest + 1, (2, elements))
    offsets = np.array([0, elements, elements, 2 * elements])
    signature_a, empty_signature, signature_b = dart_signatures(
        np.tile(hashes, 2), weights.ravel(), offsets, 4096
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(signature_a == signature_b) == pytest.approx(similarity, abs=0.03)
    assert np.isfinite(signature_a).all() and np.isinf(empty_signature).all()
    assert np.array_equal(
        signature_b, dart_signatures(hashes, weights[1], offsets[:2], 4096)[0]
    )


@pytest.mark.parametrize(
    "settings", [SimilaritySettings(), SimilaritySettings(bands=10, band_width=1)]
)
def test_classes_match_brute_force(spark, settings):
    edit_chain = [generate_text(1, 150)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    variants = [
        replace_random_words(generate_text(2, 200), 100 + i, 1 + i % 5)
        for i in range(60)
    ]
    boilerplate = [
        f"{generate_text(3, 100)} {generate_text(200 + i, 8 + i)}" for i in range(25)
    ]
    sentence = generate_text(4, 8)
    long_text = generate_text(5, 100_000)
    repetitive_texts = [" ".join([sentence] * repeats) for repeats in (2, 10, 11, 30)]
    edge_cases = [
        None,
        "",
        "",
        "!!",
        "!!",
        "??",
        "Two words",
        "two, WORDS",
        "two words more",
    ]
    texts = [*edit_chain, *variants, *boilerplate, *repetitive_texts, *edge_cases]
    texts += [long_text, replace_random_words(long_text, 0, 500), *[edit_chain[9]] * 9]
    assert collect_sorted_rows(
        assign_duplicate_classes(make_documents_from_texts(spark, texts), settings)
    ) == reference_classes(texts)


def test_large_buckets_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    variants = [replace_random_words(generate_text(1, 200), i, 1) for i in range(600)]
    boilerplate = [
        f"{generate_text(2, 100)} {generate_text(1000 + i, 20)}" for i in range(600)
    ]
    class_ids = collect_sorted_rows(
        assign_duplicate_classes(
            make_documents_from_texts(spark, variants + boilerplate)
        ),
        "class_id",
    )
    assert class_ids == [(0,)] * 600 + [(doc_id,) for doc_id in range(600, 1200)]
    assert sum(pair_counts) < 5 * 1200


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (5, text),
        (7, replace_random_words(text, 1, 1)),
        (8, None),
        (9, "a"),
        (9, "longer"),
    ]
    docs = make_documents(spark, [*rows, (None, "no id")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        make_documents(spark, [(5, text), (8, None), (9, "longer")])
    )


def test_classes_match_brute_force_on_sample_data(spark, sample_dir):
    records = sorted(
        read_table_records(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = reference_classes([row["text"] for row in records])
    assert collect_sorted_rows(near_duplicate_classes(spark, sample_dir)) == expected
