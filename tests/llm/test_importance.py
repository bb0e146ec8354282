"""Test importance weights, Gumbel top-k sampling, and the quality filter built on them."""

import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    WORDS,
    make_documents,
    make_documents_from_texts,
    generate_text,
    tokens_of,
)
from tests.support import assert_same_rows, collect_sorted_rows, table
from vacantia.llm import corpus
from vacantia.llm.corpus import TABLES, read_corpus
from vacantia.llm.importance import (
    gumbel_top_k,
    importance_weights,
    resample_by_quality,
)


def extract_features(text):
    tokens = [
        "〃" if token == previous else token
        for previous, token in pairwise([None, *tokens_of(text)])
    ]
    return [*tokens, *pairwise(tokens)]


def kept_fraction(sampled_df, condition):
    return sampled_df.filter(condition).agg(F.avg(F.col("keep").cast("int"))).first()[0]


def test_weights_match_reference_log_likelihood_ratio(spark):
    target_texts = [generate_text(seed, 40, WORDS[:6]) for seed in range(4)]
    rows = [(i, generate_text(10 + i, 30, WORDS[i:][:6])) for i in range(5)]
    rows += [
        (5, generate_text(1, 50_000, WORDS[:6])),
        (6, "so so so!"),
        (None, "so"),
        rows[0],
    ]
    rows += [(7, None), (8, ""), (9, " ")]
    target_counts = Counter(
        feature for text in target_texts for feature in extract_features(text)
    )
    raw_counts = Counter(
        feature for _, text in rows for feature in extract_features(text)
    )
    scale = target_counts.total() / raw_counts.total()

    def compute_log_weight(text):
        log_ratios = (
            math.log((target_counts[feature] + 5) / (raw_counts[feature] * scale + 5))
            for feature in extract_features(text)
        )
        return 128 * sum(log_ratios) / len(tokens_of(text)) if tokens_of(text) else None

    weights_df = importance_weights(
        make_documents(spark, rows),
        make_documents_from_texts(spark, target_texts),
        buckets=1 << 22,
    )
    assert_same_rows(
        weights_df, [(doc_id, compute_log_weight(text)) for doc_id, text in rows]
    )


def test_rows_are_sampled_in_proportion_to_their_weight(spark):
    weights_df = spark.range(60_000).select(
        F.col("id").alias("doc_id"),
        F.log(F.pow(3, F.col("id") % 2)).alias("log_weight"),
    )
    sample, repartitioned_sample, reseeded_sample = (
        collect_sorted_rows(gumbel_top_k(df, 2000, seed).filter("keep"), "doc_id")
        for df, seed in (
            (weights_df, 0),
            (weights_df.repartition(5), 0),
            (weights_df, 1),
        )
    )
    assert len(sample) == 2000 and sample == repartitioned_sample != reseeded_sample
    assert sum(doc_id % 2 for (doc_id,) in sample) / 2000 == pytest.approx(
        0.75, abs=0.035
    )


def test_ties_get_consecutive_ranks_and_null_weights_are_never_sampled(spark):
    rows = [(1, 50.0), (1, 50.0), (2, None), (None, -50.0)]
    ranked_df = gumbel_top_k(
        table(spark, "doc_id BIGINT, log_weight DOUBLE", rows), k=4
    )
    expected = [(1, 1, True), (2, 1, True), (3, None, True), (4, 2, False)]
    assert collect_sorted_rows(ranked_df, "rank", "doc_id", "keep") == expected


def test_keeps_high_quality_and_drops_low_quality_holdout_documents(spark, sample_dir):
    labels_df = read_corpus(spark, sample_dir, "labels")
    docs = read_corpus(spark, sample_dir, "documents")
    sampled_df = resample_by_quality(docs, labels_df.filter("doc_id % 2 = 0"))
    holdout_df = sampled_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    assert kept_fraction(holdout_df, "quality = 1 AND toxic = 0") >= 0.99
    assert kept_fraction(holdout_df, "quality = 0") <= 0.05


def test_drops_toxic_holdout_documents(spark, large_dir):
    labels_df = read_corpus(spark, large_dir, "labels")
    docs = read_corpus(spark, large_dir, "documents")
    sampled_df = resample_by_quality(docs, labels_df.filter("doc_id % 2 = 1"))
    holdout_df = sampled_df.join(labels_df.filter("doc_id % 2 = 0"), "doc_id")
    assert kept_fraction(holdout_df, "quality = 1 AND toxic = 0") >= 0.99
    assert kept_fraction(holdout_df, "quality = 1 AND toxic = 1") <= 0.25


def test_blocks_toxic_terms_but_not_topic_words_from_one_toxic_document(spark):
    # Synthetic texts, with "grumbo" as a placeholder for an insult.
    texts = [generate_text(i, 80) for i in range(200)] + [
        f"{generate_text(i, 80)} grumbo" for i in range(30)
    ]
    texts[200] += " tulips" * 20
    labels_df = table(
        spark, TABLES["labels"], [(i, 1, int(i >= 200)) for i in range(230)]
    )
    texts += [
        f"{generate_text(300, 80)} tulips",
        f"grumbo {generate_text(301, 80)}",
        None,
    ]
    sampled_df = resample_by_quality(make_documents_from_texts(spark, texts), labels_df)
    assert collect_sorted_rows(sampled_df.filter("keep"), "doc_id") == [
        (i,) for i in [*range(200), 230]
    ]
    blocked_df = sampled_df.filter("sample_key IS NULL AND log_weight IS NOT NULL")
    assert collect_sorted_rows(blocked_df, "doc_id") == [
        (i,) for i in [*range(200, 230), 231]
    ]


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_selects_target_from_labels_and_scans_input_twice(
    spark, as_if_large, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(corpus, "_BROADCAST_IDS", broadcast_ids)
    rows = [
        *((i, generate_text(i, 40, WORDS[i:][:9])) for i in range(8)),
        (None, "no id"),
        (8, None),
    ]
    labels = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 0),
        (2, 1, 1),
        (3, 0, 0),
        (None, 1, 0),
    ]
    docs = make_documents(spark, rows).select("doc_id", "text")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = docs.mapInArrow(count_rows, docs.schema)
    sampled_df = resample_by_quality(
        instrumented_df, table(spark, TABLES["labels"], labels)
    )
    expected = collect_sorted_rows(
        importance_weights(docs, make_documents(spark, rows[:2]))
    )
    assert_same_rows(sampled_df.select("doc_id", "log_weight"), expected)
    assert rows_read.value == 2 * len(rows)


@pytest.mark.parametrize(
    "labels", [[], [(0, 1, None)], [(0, None, 1), (None, 0, 0), (9, 0, 0)]]
)
def test_keeps_all_nonempty_texts_when_a_label_class_is_missing(spark, labels):
    docs = make_documents_from_texts(spark, ["plain words", "$$$ ###", None, ""])
    sampled_df = resample_by_quality(docs, table(spark, TABLES["labels"], labels))
    assert collect_sorted_rows(sampled_df, "doc_id", "keep") == [
        (0, True),
        (1, True),
        (2, False),
        (3, False),
    ]
