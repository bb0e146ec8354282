"""Test cross-entropy difference scores against pure-Python reference n-gram models."""

import math
from collections import Counter

import pytest

from tests.llm.support import (
    WORDS,
    make_documents,
    make_documents_from_texts,
    generate_text,
    tokens_of,
)
from tests.support import (
    assert_same_rows,
    read_table_records,
    collect_sorted_rows,
    table,
)
from vacantia.llm import corpus
from vacantia.llm.lm_scoring import NgramSettings, cross_entropy_difference


def reference_scores(rows, target_ids, settings):
    target_counts = Counter(
        token
        for doc_id, text in rows
        if doc_id in target_ids
        for token in tokens_of(text)
    )
    corpus_counts = Counter(token for _, text in rows for token in tokens_of(text))
    target_fraction = target_counts.total() / corpus_counts.total()
    vocabulary = {
        token
        for token in corpus_counts
        if max(target_counts[token], corpus_counts[token] * target_fraction) >= 2
    }
    tokenized_texts = [
        tuple(token if token in vocabulary else None for token in tokens_of(text))
        for _, text in rows
    ]

    def count_ngrams(tokens):
        ends = range(1, len(tokens) + 1)
        orders = range(settings.order + 1)
        return Counter(
            tokens[end - n : end] for end in ends for n in orders if n <= end
        )

    def compute_cross_entropy(tokens, counts, excluded_counts, scale):
        loss = 0
        for end in range(1, len(tokens) + 1):
            ngrams = [
                tokens[end - n : end] for n in range(1, min(settings.order, end) + 1)
            ]
            adjusted_counts = {
                key: (counts[key] - excluded_counts[key]) * scale
                for g in ngrams
                for key in (g, g[:-1])
            }
            prob = (adjusted_counts[ngrams[0]] + 1) / (
                adjusted_counts[()] + len(vocabulary) + 1
            )
            for ngram in ngrams[1:]:
                prob = (adjusted_counts[ngram] + settings.prior * prob) / (
                    adjusted_counts[ngram[:-1]] + settings.prior
                )
            loss -= math.log2(prob)
        return loss / len(tokens)

    target_ngrams = Counter()
    background_ngrams = Counter()
    for (doc_id, _), tokens in zip(rows, tokenized_texts):
        background_ngrams.update(count_ngrams(tokens))
        target_ngrams.update(count_ngrams(tokens) if doc_id in target_ids else {})
    for (doc_id, _), tokens in zip(rows, tokenized_texts):
        if not tokens:
            yield doc_id, 0, None, None, None
            continue
        doc_ngrams = count_ngrams(tokens)
        target_entropy = compute_cross_entropy(
            tokens, target_ngrams, doc_ngrams if doc_id in target_ids else Counter(), 1
        )
        background_entropy = compute_cross_entropy(
            tokens,
            background_ngrams,
            doc_ngrams,
            target_ngrams[()] / background_ngrams[()],
        )
        yield doc_id, len(
            tokens
        ), target_entropy, background_entropy, target_entropy - background_entropy


def make_doc_ids(spark, doc_ids):
    return table(spark, "doc_id BIGINT", [(doc_id,) for doc_id in doc_ids])


@pytest.mark.parametrize(("order", "broadcast_ids"), [(2, 100), (3, 0)])
def test_scores_match_reference_models(spark, monkeypatch, order, broadcast_ids):
    monkeypatch.setattr(corpus, "_BROADCAST_IDS", broadcast_ids)
    rows = [(i, generate_text(i, 60, WORDS[i % 2 * 20 :][:40])) for i in range(30)]
    rows += [
        (30, None),
        (31, ""),
        (32, " \n"),
        (33, "word"),
        (34, generate_text(0, 20_000, WORDS[:90])),
    ]
    rows += [rows[2], rows[3], (None, "Without an id!!")]
    target_ids = set(range(0, 32, 2))
    settings = NgramSettings(order=order, block_tokens=1500)
    target_ids_df = make_doc_ids(spark, [*target_ids, 2, None, 999])
    scores_df = cross_entropy_difference(
        make_documents(spark, rows), target_ids_df, settings
    )
    assert_same_rows(scores_df, reference_scores(rows, target_ids, settings))


def test_empty_target_scores_zero_and_empty_corpus_returns_no_rows(spark):
    scores_df = cross_entropy_difference(
        make_documents_from_texts(spark, ["a b a", None]), make_doc_ids(spark, [])
    )
    assert collect_sorted_rows(scores_df, "doc_id", "score") == [(0, 0.0), (1, None)]
    assert (
        cross_entropy_difference(
            make_documents_from_texts(spark, []), make_doc_ids(spark, [1])
        ).collect()
        == []
    )


def test_high_quality_holdout_documents_score_lower_than_low_quality(spark, large_dir):
    labels = read_table_records(large_dir, "labels")
    target_ids = [
        row["doc_id"] for row in labels if row["quality"] and row["doc_id"] % 3
    ]
    docs = corpus.read_corpus(spark, large_dir, "documents")
    scores = dict(
        collect_sorted_rows(
            cross_entropy_difference(docs, make_doc_ids(spark, target_ids)),
            "doc_id",
            "score",
        )
    )
    holdout = [
        (row["quality"], scores[row["doc_id"]])
        for row in labels
        if row["doc_id"] % 3 == 0
    ]
    is_concordant = [
        score_a < score_b
        for quality_a, score_a in holdout
        for quality_b, score_b in holdout
        if quality_a > quality_b
    ]
    assert len(scores) == docs.count() and sum(is_concordant) >= 0.95 * len(
        is_concordant
    )
