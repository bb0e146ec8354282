"""Test that containment search matches a brute-force comparison of all shingle sets."""

import random

import duckdb
import numpy as np
import pytest

from tests.llm.support import (
    make_documents,
    replace_random_words,
    make_documents_from_texts,
    generate_text,
    count_shingles,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, table
from vacantia.llm import decontamination, queries
from vacantia.llm.arrays import to_lists
from vacantia.llm.corpus import TABLES
from vacantia.llm.decontamination import ContainmentSettings, drop_leaks, find_leaks
from vacantia.llm.text import SHINGLE_BITS, Tokens


def make_benchmark(spark, items):
    return with_conflicting_columns(table(spark, TABLES["benchmark"], items))


@pytest.mark.parametrize(
    "settings",
    [ContainmentSettings(), ContainmentSettings(threshold=0.5, block_shingles=400)],
)
def test_leaks_match_brute_force(spark, settings):
    rng = random.Random(1)
    items = [
        (i, generate_text(i, num_words))
        for i, num_words in enumerate([5, 6, 14, 30, 60, 200, 700])
    ]
    rows = []
    for doc_id in range(84):
        item, filler_length = items[doc_id % 7][1], rng.choice([0, 40, 600, 20_000])
        leaked_text = replace_random_words(
            item, doc_id, rng.choice([0, 0, 1, 2, 5])
        ).replace("fi", "FI")
        rows.append(
            (
                doc_id,
                f"{generate_text(100 + doc_id, filler_length)} {leaked_text.replace('.', ' —')} end",
            )
        )
    item_words = items[5][1].split()
    rows += [
        (84, " ".join([*item_words[100:], generate_text(9, 5000), *item_words[:100]]))
    ]
    rows += [
        (85, None),
        (86, ""),
        (87, "too short"),
        *[(88, items[3][1]), (None, items[3][1])] * 2,
    ]
    items += [items[2], (7, None), (8, ""), (9, "too short"), (None, items[4][1])]

    doc_shingles = [(doc_id, set(count_shingles(text))) for doc_id, text in rows]
    item_shingles = [
        (item_id, set(count_shingles(text))) for item_id, text in set(items)
    ]
    scored_pairs = [
        (doc_id, item_id, len(doc & item) / len(item))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
        if item
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= settings.threshold]
    assert any(containment < 1 for *_, containment in expected)
    leaks_df = find_leaks(
        make_documents(spark, rows), make_benchmark(spark, items), settings
    )
    assert_same_rows(leaks_df, expected)


def test_signatures_shrink_for_larger_items_and_respect_miss_rate():
    settings = ContainmentSettings(miss_rate=0.02)
    rng = np.random.default_rng(0)
    assert (
        settings.bin_width(8, 12)
        > settings.bin_width(4, 12)
        > settings.bin_width(4, 15)
    )
    doc_hashes = rng.integers(0, 2**SHINGLE_BITS, (500, 4000), np.uint64)
    item_hashes = np.hstack(
        [doc_hashes[:, :52], rng.integers(0, 2**SHINGLE_BITS, (500, 12), np.uint64)]
    )
    shingle_sets = [
        Tokens(np.sort(hashes).ravel(), np.arange(501) * hashes.shape[1])
        for hashes in (item_hashes, doc_hashes)
    ]
    index = decontamination._LshEnsemble(to_lists(*shingle_sets[0]), settings)
    assert 2**SHINGLE_BITS / settings.bin_width(7, 12) <= 512
    assert (
        sum(row in candidates for row, candidates in index.candidates(shingle_sets[1]))
        >= 0.98 * 500
    )


def test_drops_contaminated_documents_and_preserves_columns(spark):
    item = generate_text(1, 20)
    docs = make_documents(
        spark,
        [(0, f"see {item}"), (1, generate_text(2, 50)), (2, None), (None, "no id")],
    )
    clean_df = drop_leaks(docs, make_benchmark(spark, [(1, item)]))
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs.filter("doc_id > 0")
    )


def test_empty_tables_have_no_leaks(spark):
    text = generate_text(1, 20)
    assert (
        find_leaks(
            make_documents_from_texts(spark, [text]), make_benchmark(spark, [])
        ).collect()
        == []
    )
    assert (
        find_leaks(
            make_documents_from_texts(spark, []), make_benchmark(spark, [(1, text)])
        ).collect()
        == []
    )


def test_benchmark_leaks_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(queries.BENCHMARK_LEAKS_SQL).fetchall()
    assert expected
    assert_same_rows(queries.benchmark_leaks(spark, sample_dir), expected)
