"""Document scoring by cross-entropy difference between two n-gram models.

The target and background models share the same vocabulary, order and smoothing, and background
counts are scaled to the target corpus size (Moore and Lewis, "Intelligent Selection of
Language Model Training Data", 2010).

Only the vocabulary is broadcast. Higher-order n-gram counts grow with the corpus and stay
distributed: each block of documents shuffles its partial counts to hash buckets and receives the
corpus-wide totals. Each n-gram is sent once per block, regardless of its frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.llm.arrays import (
    lengths_to_offsets,
    mix64,
    parent_indices,
    pack_varints,
    concat_ranges,
    row_sums,
    unpack,
)
from vacantia.llm.corpus import count_slots, select_id_and_text, split_by_ids
from vacantia.llm.text import Tokenizer, Tokens, iter_text_batches
from vacantia.runtime.outputs import save_table
from vacantia.runtime.scratch import create_scratch_folder, releasing_scratch

_UNKNOWN_WORD_ID = 1
_COUNTS_SCHEMA = "block bigint, bucket bigint, target binary, background binary"
_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, target_entropy double, background_entropy double, score double"


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    Tokens are hashed into ``2**vocabulary_bits`` slots. Those with a count below ``min_count`` in
    both models map to a single unknown word. Unigrams use add-one smoothing; each higher order is
    interpolated with the next lower one, weighted as ``prior`` pseudocounts. ``block_tokens``
    controls task size and does not affect scores.
    """

    order: int = 2
    vocabulary_bits: int = 20
    min_count: int = 2
    prior: float = 200.0
    block_tokens: int = 1 << 20

    def __post_init__(self) -> None:
        if self.order < 2 or self.order * self.vocabulary_bits > 62:
            raise ValueError(
                "The order must be at least 2, and an n-gram must fit in 62 bits."
            )

    def slots_of(self, tokens: Tokens) -> np.ndarray:
        return (tokens.hashes >> (64 - self.vocabulary_bits)).view(np.int64)


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    settings: NgramSettings = NgramSettings(),
) -> DataFrame:
    """Return ``doc_id, n_tokens, target_entropy, background_entropy, score`` for each row.

    The target model is fitted on the documents in ``target_ids`` and the background model on all
    documents. Entropies are in bits per token. ``score`` is target minus background entropy, so
    lower is closer to the target. Each row's own tokens are excluded from both models when it is
    scored (leave-one-out).

    Null or blank texts have zero tokens and null scores. If the target is empty, the models are
    identical and every score is 0. Duplicate rows are counted and returned once per occurrence.
    Rows with a null id contribute only to the background model. Extra columns are ignored.
    """
    spark = documents.sparkSession
    folder = create_scratch_folder(spark, "word-blocks")
    # A large target id set requires materializing the texts. Release them before shuffling n-grams.
    with releasing_scratch():
        target, non_target = split_by_ids(select_id_and_text(documents), target_ids)
        counts = count_slots(
            [target, non_target], settings.slots_of, 1 << settings.vocabulary_bits
        )
        vocabulary = spark.sparkContext.broadcast(_build_vocabulary(counts, settings))
        # Each bucket receives a row per block, so the block count must not exceed the block size.
        settings = replace(
            settings, block_tokens=max(settings.block_tokens, isqrt(counts.sum()))
        )
        blocks = _encode_blocks(target, True, vocabulary, settings)
        blocks = blocks.union(_encode_blocks(non_target, False, vocabulary, settings))
        blocks = save_table(
            blocks.withColumn("block", F.monotonically_increasing_id()), folder
        )
    buckets = max(1, ceil(counts.sum() / settings.block_tokens))

    def count_block_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield _NgramBlock(
                    batch.slice(i, 1), vocabulary.value, settings, buckets
                ).own_counts()

    def score_block(block: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        return _NgramBlock(block, vocabulary.value, settings, buckets).scores(
            corpus_counts.sort_by("bucket")
        )

    partial_counts = blocks.mapInArrow(
        count_block_ngrams, f"{_COUNTS_SCHEMA}, ngrams binary"
    )
    corpus_counts = partial_counts.groupBy("bucket").applyInArrow(
        _aggregate_corpus_counts, _COUNTS_SCHEMA
    )
    return (
        blocks.groupBy("block")
        .cogroup(corpus_counts.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def _build_vocabulary(
    counts: np.ndarray, settings: NgramSettings
) -> dict[str, np.ndarray]:
    """Assign word ids by descending frequency, so common words encode as short varints."""
    target, background = counts[0], counts.sum(axis=0)
    # Include frequent background words. Otherwise, words specific to low-quality text would map to
    # the unknown word and be indistinguishable from rare target words.
    scaled_background = background * (target.sum() / max(background.sum(), 1))
    known_slots = np.flatnonzero(
        np.maximum(target, scaled_background) >= settings.min_count
    )
    slot_to_word_id = np.full(len(target), _UNKNOWN_WORD_ID, np.int32)
    slot_to_word_id[
        known_slots[np.argsort(-background[known_slots], kind="stable")]
    ] = (np.arange(len(known_slots)) + 2)
    totals = [
        np.bincount(slot_to_word_id, slot_counts, len(known_slots) + 2)
        for slot_counts in (target, background)
    ]
    return {"word_of_slot": slot_to_word_id, "counts": np.stack(totals)}


def _encode_blocks(
    texts: DataFrame, in_target: bool, vocabulary: Broadcast, settings: NgramSettings
) -> DataFrame:
    """Encode documents as word ids and pack them, unsplit, into rows of about ``block_tokens``."""

    def build_block(
        parts: list[tuple[pa.Array, np.ndarray, np.ndarray]],
    ) -> pa.RecordBatch:
        doc_ids, lengths, word_ids = zip(*parts)
        doc_ids = pa.concat_arrays(doc_ids)
        lengths = np.concatenate(lengths)
        word_ids = np.concatenate(word_ids)
        return pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                "lengths": pack_varints(lengths, np.array([0, len(lengths)])),
                "words": pack_varints(word_ids, np.array([0, len(word_ids)])),
            }
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = Tokenizer(verbatim=True)
        parts = []
        size = 0
        for batch, batch_texts in iter_text_batches(batches):
            tokens = tokenize(batch_texts)
            word_ids = vocabulary.value["word_of_slot"][settings.slots_of(tokens)]
            parts.append((batch["doc_id"], np.diff(tokens.bounds), word_ids))
            size += len(word_ids) + len(batch)
            if size >= settings.block_tokens:
                yield build_block(parts)
                parts, size = [], 0
        if parts:
            yield build_block(parts)

    blocks = texts.mapInArrow(
        encode_batches, "doc_ids array<bigint>, lengths binary, words binary"
    )
    return blocks.withColumn("in_target", F.lit(in_target))


def _aggregate_corpus_counts(asked: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return corpus-wide totals for each block's n-grams."""
    ngrams, bounds = unpack(asked["ngrams"])
    _, inverse = np.unique(ngrams, return_inverse=True)
    corpus_counts = asked.select(["block", "bucket"])
    for model in ("target", "background"):
        totals = np.bincount(inverse, unpack(asked[model])[0]).astype(np.int64)
        corpus_counts = corpus_counts.append_column(
            model, pack_varints(totals[inverse], bounds)
        )
    return corpus_counts


class _NgramOrderIndex(NamedTuple):
    """End positions of one order's n-grams, and their indices into the block's distinct n-grams."""

    ends: np.ndarray
    which: np.ndarray


class _NgramBlock:
    """A decoded block and its distinct n-grams, indexed in bucket order to align with totals."""

    def __init__(
        self,
        row: pa.RecordBatch | pa.Table,
        vocabulary: dict[str, np.ndarray],
        settings: NgramSettings,
        buckets: int,
    ) -> None:
        self._row = row
        self._settings = settings
        self._word_counts = vocabulary["counts"]
        self._in_target = row["in_target"][0].as_py()
        self._words = unpack(row["words"])[0]
        self._lengths = unpack(row["lengths"])[0]
        self._bounds = lengths_to_offsets(self._lengths)

        # Encode each n-gram as an integer with one digit per word, using the vocabulary size as the
        # base. Word ids are nonzero, so keys of different orders never collide.
        position_in_doc = concat_ranges(0, self._lengths)
        rolling_keys = self._words
        ends = []
        keys = []
        for context_length in range(1, settings.order):
            rolling_keys = (
                np.roll(rolling_keys, 1) * self._word_counts.shape[1] + self._words
            )
            ends.append(np.flatnonzero(position_in_doc >= context_length))
            keys.append(rolling_keys[ends[-1]])
        self._ngrams, inverse, self._counts = np.unique(
            np.concatenate(keys), return_inverse=True, return_counts=True
        )
        split_indices = np.cumsum(
            [len(positions) for positions in ends[:-1]], dtype=np.int64
        )
        self._orders = [
            _NgramOrderIndex(*pair)
            for pair in zip(ends, np.split(inverse, split_indices))
        ]
        self._buckets = (
            mix64(self._ngrams.view(np.uint64)) % np.uint64(buckets)
        ).astype(np.min_scalar_type(buckets))
        self._sent = np.argsort(self._buckets, kind="stable")

    def own_counts(self) -> pa.RecordBatch:
        """Return this block's partial n-gram counts, one row per non-empty bucket."""
        buckets, sizes = np.unique(self._buckets[self._sent], return_counts=True)
        bounds = lengths_to_offsets(sizes)
        counts = self._counts[self._sent]
        return pa.record_batch(
            {
                "block": np.full(len(buckets), self._row["block"][0].as_py(), np.int64),
                "bucket": buckets.astype(np.int64),
                "target": pack_varints(counts * self._in_target, bounds),
                "background": pack_varints(counts, bounds),
                "ngrams": pack_varints(self._ngrams[self._sent], bounds),
            }
        )

    def scores(self, corpus_counts: pa.Table) -> pa.Table:
        """Score this block's documents. ``corpus_counts`` must be sorted by bucket."""
        doc_indices = parent_indices(self._bounds)
        doc_counts = [_count_within_document(doc_indices, self._words)]
        doc_counts += [
            _count_within_document(doc_indices[order.ends], order.which)
            for order in self._orders
        ]
        corpus_sizes = self._word_counts.sum(axis=1)
        entropies = []
        for model, word_counts, in_model, scale in (
            ("target", self._word_counts[0], self._in_target, 1.0),
            (
                "background",
                self._word_counts[1],
                True,
                corpus_sizes[0] / max(corpus_sizes[1], 1),
            ),
        ):
            totals = np.empty(len(self._ngrams))
            totals[self._sent] = unpack(corpus_counts[model])[0]
            adjusted_counts = (
                word_counts[self._words] - in_model * doc_counts[0]
            ) * scale
            adjusted_sizes = (word_counts.sum() - in_model * self._lengths) * scale
            probs = (adjusted_counts + 1) / (
                adjusted_sizes[doc_indices] + len(word_counts) - 1
            )
            for (ends, ngram_indices), doc_ngram_counts in zip(
                self._orders, doc_counts[1:]
            ):
                context_counts = adjusted_counts[ends - 1]
                adjusted_counts[ends] = (
                    totals[ngram_indices] - in_model * doc_ngram_counts
                ) * scale
                prior = self._settings.prior
                probs[ends] = (adjusted_counts[ends] + prior * probs[ends]) / (
                    context_counts + prior
                )
            losses = row_sums(-np.log2(probs), self._bounds)
            entropies.append(losses / np.maximum(self._lengths, 1))
        is_blank = self._lengths == 0
        return pa.table(
            {
                "doc_id": self._row["doc_ids"][0].values,
                "n_tokens": self._lengths,
                "target_entropy": pa.array(entropies[0], mask=is_blank),
                "background_entropy": pa.array(entropies[1], mask=is_blank),
                "score": pa.array(entropies[0] - entropies[1], mask=is_blank),
            }
        )


def _count_within_document(doc_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each position, how often its value occurs in the same document."""
    _, inverse, counts = np.unique(
        doc_indices << 32 | values, return_inverse=True, return_counts=True
    )
    return counts[inverse]
