"""Deduplicate passages across a corpus using a sliding window of sentences.

A span of a few sentences starts at every sentence. Its first occurrence in the corpus is kept, and
the sentences in all other occurrences are removed (Raffel et al., "Exploring the Limits of Transfer
Learning with a Unified Text-to-Text Transformer", 2020).

With very long sentences or no punctuation, a long passage may contain no complete span. Only in
that case, a fixed-length fragment is used as a fallback, and is joined and removed the same way.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacantia.llm.arrays import (
    MIX_MULTIPLIERS,
    hash_slices,
    parent_indices,
    concat_ranges,
)
from vacantia.llm.corpus import select_id_and_text
from vacantia.llm.text import (
    SPACE,
    CharacterBuffer,
    Tokenizer,
    Tokens,
    iter_text_batches,
)
from vacantia.operators.relational import join_lookup, filter_not_null
from vacantia.runtime.scratch import materialize

# Terminators end a sentence only if whitespace follows before the next word; hard breaks always do.
_SENTENCE_TERMINATORS = ".!?…؟।"
_HARD_BREAKS = "\n\r\u2028\u2029。！？"

# Broadcast up to this many spans (about 60 MB) to avoid shuffling the texts.
_MAX_BROADCAST_SPANS = 400_000


@dataclass(frozen=True)
class SpanSettings:
    """Settings that control span length.

    A span normally has ``sentences`` sentences. It is extended until it has ``least_words`` words,
    since short phrases repeat by chance, and takes no more sentences once it has ``enough_words``.

    Any ``passage_words`` consecutive words contain either a span or a fragment covering over three
    quarters of them, so a later duplicate of a passage that long is never left intact.
    """

    sentences: int = 3
    least_words: int = 20
    enough_words: int = 25
    passage_words: int = 51

    def __post_init__(self) -> None:
        if not (self.sentences >= 1 and 1 <= self.least_words <= self.enough_words):
            raise ValueError(
                "A span needs a sentence, and 1 <= least_words <= enough_words."
            )
        if self.passage_words < 4:
            raise ValueError("A passage needs at least four words.")


def remove_repeated_spans(
    documents: DataFrame, settings: SpanSettings = SpanSettings()
) -> DataFrame:
    """Return all rows with duplicate passages removed from ``text`` and ``removed_spans`` added.

    Spans are compared by their words, ignoring case and punctuation. The first occurrence is the
    one with the smallest ``doc_id``, then the smallest offset; a fragment is removed only if an
    earlier document contains it. ``removed_spans`` lists the removed ranges as zero-based character
    offsets into the original text, with ``start`` inclusive and ``end`` exclusive.

    Null and empty texts, and rows with a null id, are returned unchanged. Rows that share an id are
    not deduplicated against each other, so duplicate rows get the same removals. Other columns are
    preserved, but an existing ``removed_spans`` column is overwritten.
    """
    removed_spans = F.coalesce("removed_spans", F.array())
    df = _apply_span_removals(documents, settings)
    return df.select(
        F.col("row").withField("removed_spans", removed_spans).alias("row")
    ).select("row.*")


def drop_repeated_spans(
    documents: DataFrame, settings: SpanSettings = SpanSettings()
) -> DataFrame:
    """Like ``remove_repeated_spans``, but add no column and drop rows that lose all their text."""
    df = _apply_span_removals(documents, settings)
    return df.filter(F.isnull("removed_spans") | ~F.col("is_emptied")).select("row.*")


def _apply_span_removals(documents: DataFrame, settings: SpanSettings) -> DataFrame:
    """Return each cleaned ``row`` with its removed spans. The struct avoids column name clashes."""
    df = documents.select(
        F.col("doc_id").cast("bigint"),
        F.hash(F.col("text").cast("string")).alias("version"),
        F.struct("*").alias("row"),
    )
    text = F.col("row.text")
    spans = F.col("removed_spans")
    # Only send texts that have spans to remove to the Python UDF.
    cleaned_text = F.arrow_udf(_cut, "string")(F.when(spans.isNotNull(), text), spans)
    return join_lookup(
        df, _find_spans_to_remove(documents, settings), ["doc_id", "version"]
    ).select(
        F.col("row").withField("text", F.coalesce(cleaned_text, text)).alias("row"),
        spans,
        (spans[0]["end"] - spans[0]["start"] == F.length(text)).alias("is_emptied"),
    )


def _find_spans_to_remove(documents: DataFrame, settings: SpanSettings) -> DataFrame:
    """Find ``removed_spans`` per affected text. ``version`` distinguishes texts sharing an id."""
    texts = filter_not_null(select_id_and_text(documents), "doc_id").withColumn(
        "version", F.hash("text")
    )
    # Hashing the spans twice is cheaper than materializing them.
    spans = _extract_spans(texts, settings)
    hash_keys = ["high", "low"]
    repeated = (
        spans.groupBy(*hash_keys)
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    repeated = materialize(repeated.drop("occurrences"), "repeated-spans")
    duplicates = join_lookup(spans, repeated, hash_keys, "inner").filter(
        (F.col("doc_id") > F.col("first_id")) | F.col("seen_in_text")
    )
    removals = materialize(_merge_spans(duplicates), "cuts")
    can_broadcast = (
        removals.agg(F.sum(F.size("removed_spans"))).first()[0] or 0
    ) <= _MAX_BROADCAST_SPANS
    return F.broadcast(removals) if can_broadcast else removals


def _extract_spans(texts: DataFrame, settings: SpanSettings) -> DataFrame:
    """Return each span's 128-bit hash, offsets and whether it occurs earlier in the same text."""

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer()
        for batch, batch_texts in iter_text_batches(batches):
            buffer = tokenizer.layout(batch_texts)
            words = tokenizer.tokens(buffer)
            sentence_starts, sentence_char_starts = _sentence_starts(buffer)
            sentence_spans = _sentence_span_bounds(words, sentence_starts, settings)
            span_starts, span_ends = np.hstack(
                [
                    sentence_spans,
                    _fragment_bounds(words, *sentence_spans, settings.passage_words),
                ]
            )
            text_idx = parent_indices(words.bounds)[span_starts]
            high, low = (
                hash_slices(words.hashes, span_starts, span_ends, base)
                for base in MIX_MULTIPLIERS
            )

            # Extend the first and last sentences to the start and end of their text.
            char_starts = np.append(buffer.token_starts, len(buffer.codes))
            char_starts[sentence_starts] = sentence_char_starts
            text_start = buffer.text_starts[text_idx]
            text_end = buffer.text_starts[text_idx + 1] - 1
            start = np.where(
                span_starts == words.bounds[text_idx],
                text_start,
                char_starts[span_starts],
            )
            end = np.minimum(char_starts[span_ends], text_end)
            seen = np.arange(len(text_idx)) < sentence_spans.shape[1]
            seen[np.unique(high + text_idx.view(np.uint64), return_index=True)[1]] = (
                False
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "version": batch["version"].take(text_idx),
                    "high": high.view(np.int64),
                    "low": low.view(np.int64),
                    "start": (start - text_start).astype(np.int32),
                    "end": (end - text_start).astype(np.int32),
                    "seen_in_text": seen,
                }
            )

    span_schema = "high bigint, low bigint, start int, end int, seen_in_text boolean"
    return texts.mapInArrow(hash_spans, f"doc_id bigint, version int, {span_schema}")


def _sentence_span_bounds(
    words: Tokens, sentence_starts: np.ndarray, settings: SpanSettings
) -> np.ndarray:
    """Return the start and exclusive end word indices of the sentence spans as a (2, n) array."""
    boundaries = np.append(sentence_starts, len(words.hashes))
    end_sentences = np.clip(
        np.arange(len(sentence_starts)) + settings.sentences,
        np.searchsorted(boundaries, sentence_starts + settings.least_words),
        np.searchsorted(boundaries, sentence_starts + settings.enough_words),
    )
    in_bounds = end_sentences <= np.searchsorted(
        boundaries, _text_ends(words, sentence_starts)
    )
    return np.stack([sentence_starts[in_bounds], boundaries[end_sentences[in_bounds]]])


def _fragment_bounds(
    words: Tokens, span_starts: np.ndarray, span_ends: np.ndarray, passage_words: int
) -> np.ndarray:
    """Return (2, n) word bounds of fallback fragments for passages that contain no complete span.

    Whether and where a fragment is placed depends only on the passage, so all duplicates agree. A
    span counts only if it lies strictly inside, since a duplicate need not align with sentence
    boundaries. As in winnowing, the fragment starts at the word with the minimum hash in the first
    quarter of the passage, which neighbouring passages usually share.
    """
    starts = np.append(0, span_starts)
    ends = np.append(
        np.minimum(span_starts, span_ends - passage_words + 1), len(words.hashes)
    )
    uncovered = concat_ranges(starts, np.maximum(ends - starts, 0))
    fragment_starts = uncovered = uncovered[
        uncovered + passage_words <= _text_ends(words, uncovered)
    ]
    for offset in range(1, passage_words // 4):
        fragment_starts = np.where(
            words.hashes[uncovered + offset] < words.hashes[fragment_starts],
            uncovered + offset,
            fragment_starts,
        )
    fragment_starts = np.unique(fragment_starts)
    return np.stack(
        [fragment_starts, fragment_starts + passage_words - passage_words // 4 + 1]
    )


def _text_ends(words: Tokens, word_indices: np.ndarray) -> np.ndarray:
    """Return the exclusive end word index of the text containing each given word."""
    return words.bounds[np.searchsorted(words.bounds, word_indices, "right")]


def _sentence_starts(buffer: CharacterBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Locate each sentence's first word and first character, which may be an opening quote."""

    def find_previous_match(mask: np.ndarray, positions: np.ndarray) -> np.ndarray:
        matches = np.append(-1, np.flatnonzero(mask))
        return matches[np.searchsorted(matches, positions) - 1]

    is_terminator, is_break = (
        np.logical_or.reduce([buffer.codes == ord(char) for char in chars])
        for chars in (_SENTENCE_TERMINATORS, _HARD_BREAKS)
    )
    word_indices = np.unique(
        np.searchsorted(buffer.token_starts, np.flatnonzero(is_terminator | is_break))
    )
    word_indices = word_indices[word_indices < len(buffer.token_starts)]
    starts = buffer.token_starts[word_indices]
    prev_ends = np.append(0, buffer.token_ends)[word_indices]
    separators = find_previous_match((buffer.kinds == SPACE) | is_break, starts)
    is_start = (find_previous_match(is_break, starts) >= prev_ends) | (
        find_previous_match(is_terminator, separators) >= prev_ends
    )
    return word_indices[is_start], separators[is_start] + 1


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into a sorted ``removed_spans`` array."""
    text_keys = ["doc_id", "version"]
    window = Window.partitionBy(*text_keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.select(*text_keys, "start", "end")
        .distinct()
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("cut", F.count_if("opens").over(window))
        .groupBy(*text_keys, "cut")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*text_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
                "removed_spans"
            )
        )
    )


def _cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Remove the given spans from each text. Spark's substring would rescan it for each segment."""
    cleaned_texts = []
    for raw, spans in zip(texts.cast(pa.large_binary()).to_pylist(), cuts.to_pylist()):
        if raw is None:
            cleaned_texts.append(None)
            continue
        text = raw.decode(errors="replace")
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        cleaned_texts.append(
            "".join(text[start:end] for start, end in zip(starts, ends))
        )
    return pa.array(cleaned_texts, pa.string())
