"""Quality-based data selection using importance resampling.

Two generative models over hashed unigrams and bigrams, fitted on the target and raw corpora, assign
each document a log-likelihood ratio. Adding Gumbel noise and taking the top k samples without
replacement in proportion to the likelihood ratio (Xie, Santurkar, Ma and Liang, "Data Selection
for Language Models via Importance Resampling", 2023).

A few toxic words in otherwise normal text barely affect that ratio, so a second ratio, non-toxic
versus toxic, determines whether a document is eligible for sampling. The corpus is scanned twice:
once to collect counts for all four models, and once to compute both ratios.
"""

from collections.abc import Callable, Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.llm.arrays import parent_indices, row_sums
from vacantia.llm.corpus import (
    CountSpec,
    collect_dense_counts,
    select_id_and_text,
    aggregate_slot_counts,
    with_flags,
)
from vacantia.llm.text import Tokenizer, Tokens, ngrams, iter_text_batches
from vacantia.operators.relational import join_lookup, add_row_numbers, filter_not_null
from vacantia.runtime.scratch import materialize

# Maps a tokenized batch to each text's total log-likelihood ratio under two models.
LogRatio = Callable[[Tokens], np.ndarray]

NGRAM_BUCKETS = 1 << 16
WORD_BUCKETS = 1 << 22
SMOOTHING = 5.0
PASSAGE_TOKENS = 128

_REPEAT_TOKEN = np.uint64(1)


def importance_weights(
    documents: DataFrame,
    target: DataFrame,
    buckets: int = NGRAM_BUCKETS,
    smoothing: float = SMOOTHING,
    passage_tokens: int = PASSAGE_TOKENS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``log_weight``, its target-to-raw log-likelihood ratio.

    The raw model is fitted on all ``documents`` and the target model on all of ``target``. N-grams
    are hashed into ``buckets``, each with a pseudocount of ``smoothing``. Log-ratios are normalised
    to ``passage_tokens`` tokens because the method compares texts of equal length.

    Null or blank texts get a null weight. If the target is empty, all other weights are 0.
    Duplicate rows and null ids are scored like any other row. Extra columns are ignored.
    """
    target_texts, raw_texts = (
        texts.select(F.col("text").cast("string"), F.lit(in_target).alias("in_target"))
        for texts, in_target in ((target, True), (documents, False))
    )
    counts = aggregate_slot_counts(
        target_texts.union(raw_texts),
        target=_ngram_count_spec(F.col("in_target"), buckets),
        raw=_ngram_count_spec(~F.col("in_target"), buckets),
    )
    return _compute_log_weights(
        documents,
        passage_tokens,
        log_weight=_target_log_ratio(counts, buckets, smoothing),
    )


def _ngram_count_spec(condition: Column | bool, buckets: int) -> CountSpec:
    """Build a spec that counts all unigrams and bigrams in texts matching ``condition``."""

    def get_slots(tokens: Tokens) -> np.ndarray:
        return np.concatenate(
            [features.hashes for features in _hash_features(tokens, buckets)]
        )

    return CountSpec(get_slots, buckets, condition)


def _word_count_spec(condition: Column, buckets: int) -> CountSpec:
    """Build a spec that counts each word's document frequency in texts matching ``condition``.

    Counting a word once per text prevents a single text's topic words from becoming markers.
    """

    def get_slots(tokens: Tokens) -> np.ndarray:
        slots = (tokens.hashes % np.uint64(buckets)).view(np.int64)
        doc_slot_keys = np.sort(parent_indices(tokens.bounds) * buckets + slots)
        return doc_slot_keys[np.diff(doc_slot_keys, prepend=-1) > 0] % buckets

    return CountSpec(get_slots, buckets, condition)


def _target_log_ratio(counts: DataFrame, buckets: int, smoothing: float) -> LogRatio:
    """Build a log-ratio function from the ``target`` and ``raw`` n-gram counts."""
    target_counts, raw_counts = collect_dense_counts(counts, ["target", "raw"], buckets)
    # Scale to equal totals so smoothing affects both models equally and their denominators cancel.
    scaled_raw_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = counts.sparkSession.sparkContext.broadcast(
        np.log((target_counts + smoothing) / (scaled_raw_counts + smoothing))
    )

    def compute_log_ratio(tokens: Tokens) -> np.ndarray:
        features = _hash_features(tokens, buckets)
        return sum(
            row_sums(log_ratios.value[slots], bounds) for slots, bounds in features
        )

    return compute_log_ratio


def _non_toxic_log_ratio(counts: DataFrame, buckets: int, min_ratio: float) -> LogRatio:
    """Build a log-ratio function from the ``harmless`` and ``toxic`` word counts.

    The models differ only in marker words: those at least ``min_ratio`` times as frequent in toxic
    texts, with a margin of two standard errors on both counts. Texts without markers score 0, and
    all others score below 0. If either class has no words, all texts score 0.
    """
    scale = (
        counts.agg(F.try_divide(F.sum("harmless"), F.sum("toxic"))).first()[0] or 0.0
    )
    # The square root of a count has a standard error of 0.5.
    toxic_ratio = (
        (F.sqrt("toxic") - 1) / (F.sqrt(F.col("harmless") + 1) + 1)
    ) ** 2 * scale
    markers = counts.filter((F.col("toxic") > 0) & (toxic_ratio >= min_ratio))
    markers = markers.select("slot", toxic_ratio.alias("excess")).toArrow()
    lookup_table = np.zeros(buckets, np.float32)
    lookup_table[markers["slot"].to_numpy()] = -np.log(markers["excess"].to_numpy())
    log_ratios = counts.sparkSession.sparkContext.broadcast(lookup_table)

    def compute_log_ratio(tokens: Tokens) -> np.ndarray:
        return row_sums(
            log_ratios.value[tokens.hashes % np.uint64(buckets)], tokens.bounds
        )

    return compute_log_ratio


def _compute_log_weights(
    documents: DataFrame, passage_tokens: int, **ratio_fns: LogRatio
) -> DataFrame:
    """Return ``doc_id`` and one column per named log-ratio, normalised to ``passage_tokens``.

    Texts without tokens get null weights.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = Tokenizer(verbatim=True)
        for batch, texts in iter_text_batches(batches):
            tokens = tokenize(texts)
            columns = {"doc_id": batch["doc_id"]}
            lengths = np.diff(tokens.bounds)
            for name, ratio_fn in ratio_fns.items():
                weights = ratio_fn(tokens) * passage_tokens / np.maximum(lengths, 1)
                columns[name] = pa.array(weights, mask=lengths == 0)
            yield pa.record_batch(columns)

    schema = ", ".join(["doc_id bigint", *(f"{name} double" for name in ratio_fns)])
    return select_id_and_text(documents).mapInArrow(score_batches, schema)


def _hash_features(tokens: Tokens, buckets: int) -> list[Tokens]:
    """Return the hash bucket indices of the unigrams and of the bigrams.

    A token equal to its predecessor is replaced with a sentinel, so all consecutive repeats map to
    the same feature.
    """
    is_repeat = tokens.hashes == np.roll(tokens.hashes, 1)
    is_repeat[tokens.bounds[:-1][np.diff(tokens.bounds) > 0]] = False
    tokens = Tokens(np.where(is_repeat, _REPEAT_TOKEN, tokens.hashes), tokens.bounds)
    return [
        Tokens((hashes % np.uint64(buckets)).view(np.int64), bounds)
        for hashes, bounds in (tokens, ngrams(tokens, 2))
    ]


def gumbel_top_k(
    weights: DataFrame, k: int, seed: int = 0, eligible: Column | bool = True
) -> DataFrame:
    """Sample ``k`` rows of ``(doc_id, log_weight)`` without replacement, in proportion to weight.

    Every row is returned with its ``sample_key``, its 1-based ``rank`` by that key, and a ``keep``
    flag. The noise is a hash of the id and seed, so task retries are deterministic. Ties go to the
    smaller id, and duplicate rows get consecutive ranks. Rows that have a null weight or are not
    ``eligible`` get a null key, rank last and are never kept.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12)
    noise = -F.log(-F.log((bits + 0.5) / 2.0**52))
    sample_key = F.when(F.lit(eligible), F.col("log_weight") + noise)
    keyed = weights.select("doc_id", "log_weight", sample_key.alias("sample_key"))
    ranked = add_row_numbers(keyed, [F.desc_nulls_last("sample_key"), "doc_id"])
    keep = (F.col("rank") <= k) & F.isnotnull("sample_key")
    return ranked.withColumnRenamed("position", "rank").withColumn("keep", keep)


def resample_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    seed: int = 0,
    non_toxic_class_weight: float = 4.0,
    marker_ratio: float = 4.0,
) -> DataFrame:
    """Sample documents resembling those labelled high quality, in ``gumbel_top_k`` output format.

    ``labels`` provides binary ``quality`` and ``toxic`` labels for a subset of the documents. If an
    id has several labels, the maximum is used. The target set is the high-quality documents not
    labelled toxic.

    A word is a toxicity marker if it is at least ``marker_ratio`` times as frequent in toxic texts.
    Documents with a high marker density keep their weight but are ineligible. When fitting that
    threshold, dropping one non-toxic document costs as much as keeping ``non_toxic_class_weight``
    toxic ones.

    The sample size is the number of eligible documents above the weight threshold that best
    separates high from low quality. Each threshold requires labels from both classes. If neither
    can be fitted, all non-blank texts are kept.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("is_good"),
        (F.max("toxic") == 0).alias("is_harmless"),
    )
    doc_labels = materialize(filter_not_null(doc_labels, "doc_id"), "verdicts")
    is_toxic = F.col("is_harmless").eqNullSafe(False)
    counts = aggregate_slot_counts(
        with_flags(select_id_and_text(documents), doc_labels),
        target=_ngram_count_spec(F.col("is_good") & ~is_toxic, NGRAM_BUCKETS),
        raw=_ngram_count_spec(True, NGRAM_BUCKETS),
        harmless=_word_count_spec(F.col("is_harmless"), WORD_BUCKETS),
        toxic=_word_count_spec(is_toxic, WORD_BUCKETS),
    )
    counts = materialize(counts, "model-counts")
    weights = _compute_log_weights(
        documents,
        PASSAGE_TOKENS,
        log_weight=_target_log_ratio(counts, NGRAM_BUCKETS, SMOOTHING),
        harmless_weight=_non_toxic_log_ratio(counts, WORD_BUCKETS, marker_ratio),
    )
    weights = materialize(weights, "importance-weights")
    labelled = join_lookup(weights, doc_labels, ["doc_id"], "inner")
    is_good = _above_fitted_threshold(labelled, "log_weight", "is_good", step=1.0)
    eligible = _above_fitted_threshold(
        labelled, "harmless_weight", "is_harmless", 1 / 16, non_toxic_class_weight
    )
    return gumbel_top_k(
        weights, weights.filter(is_good & eligible).count(), seed, eligible
    )


def _above_fitted_threshold(
    labelled: DataFrame,
    score_col: str,
    label_col: str,
    step: float,
    positive_weight: float = 1.0,
) -> Column:
    """Fit a decision threshold and return the predicate ``score_col >= threshold``.

    Scores are grouped into bins of width ``step``. The threshold is the midpoint of the lowest gap
    between bins that minimises misclassifications, weighting positive rows by ``positive_weight``.
    """
    # Scores are length-normalised, so the bin count does not grow with text length or corpus size.
    histogram = (
        filter_not_null(labelled, score_col, label_col)
        .groupBy(F.floor(F.col(score_col) / step))
        .agg(F.count_if(label_col), F.count_if(~F.col(label_col)))
    )
    bins, positives, negatives = np.array(sorted(histogram.collect())).reshape(-1, 3).T
    split = int(np.argmin(np.cumsum([0, *(positive_weight * positives - negatives)])))
    midpoint = (
        float(bins[split - 1] + 1 + bins[split]) / 2 if 0 < split < len(bins) else -inf
    )
    return F.col(score_col) >= midpoint * step
