"""Word co-occurrence counts for job qualifications.

Enumerating word pairs is quadratic in document length. Instead, each task multiplies binary
document-term matrices for thousands of documents at a time and emits only the aggregated counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.keys import fingerprint
from vacantia.functions.text import distinct_words
from vacantia.operators.relational import join_skewed_lookup
from vacantia.runtime.scratch import materialize
from vacantia.skills.weights import word_frequencies

# Words per matrix block, which bounds task memory regardless of vocabulary size.
_WORDS_PER_BLOCK = 1024

# Maximum vocabulary size to inline in the query plan as an IN list.
_LISTED_WORDS = 20_000


def count_cooccurrences(postings: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the ``postings`` count and ``lift`` for each co-occurring pair of distinct words.

    ``vocabulary`` is a materialized subset of ``word_frequencies`` with an ``is_anchor`` column.
    Both words come from it, and ``word_a`` is an anchor. A lift of 1 indicates independence.
    """
    pairs = (
        _word_lists(postings, vocabulary)
        .mapInArrow(_count_in_batches, "word_a STRING, word_b STRING, postings BIGINT")
        .filter(F.col("word_a") != F.col("word_b"))
        .groupBy("word_a", "word_b")
        .agg(F.sum("postings").alias("postings"))
    )
    doc_freq_a = vocabulary.selectExpr(
        "word AS word_a", "holders AS holders_a", "all_postings"
    )
    doc_freq_b = vocabulary.selectExpr("word AS word_b", "holders AS holders_b")
    observed = F.col("postings").cast("double") * F.col("all_postings")
    expected = F.col("holders_a").cast("double") * F.col("holders_b")
    return (
        pairs.join(doc_freq_a, "word_a", "left")
        .join(doc_freq_b, "word_b", "left")
        .select(*pairs.columns, (observed / expected).alias("lift"), "all_postings")
    )


def skill_pairs(postings: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return word pairs that co-occur in at least ``min_percent`` percent of postings.

    Both words must meet that threshold individually, so rarer words are pruned first. The number
    of remaining words is bounded by the mean document length rather than the table size.
    """
    threshold = F.col("all_postings") * min_percent
    frequent = word_frequencies(postings).filter(F.col("holders") * 100 >= threshold)
    frequent = materialize(
        frequent.withColumn("is_anchor", F.lit(True)), "frequent-words"
    )
    return (
        count_cooccurrences(postings, frequent)
        .filter(
            (F.col("word_a") < F.col("word_b")) & (F.col("postings") * 100 >= threshold)
        )
        .drop("all_postings")
    )


def _word_lists(postings: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each document's in-vocabulary ``words``, ``anchors`` and row count (``copies``).

    A small vocabulary is inlined as a map-side filter. A larger one is applied with a join.
    """
    vocab_rows = vocabulary.select("word", "is_anchor").take(_LISTED_WORDS + 1)
    if len(vocab_rows) <= _LISTED_WORDS:
        vocab_words = _only("words", [word for word, _ in vocab_rows])
        anchors = _only("words", [word for word, is_anchor in vocab_rows if is_anchor])
        return (
            postings.select(distinct_words("qualifications").alias("words"))
            .select(vocab_words.alias("words"))
            .select(F.lit(1).alias("copies"), anchors.alias("anchors"), "words")
        )
    tokens = postings.withColumn("text_id", fingerprint("qualifications")).select(
        "text_id", F.explode(distinct_words("qualifications")).alias("word")
    )
    return (
        join_skewed_lookup(tokens, vocabulary, ["word"], F.desc("holders"))
        .groupBy("text_id")
        .agg(
            F.count("*").alias("uses"),
            F.collect_set(F.when(F.col("is_anchor"), F.col("word"))).alias("anchors"),
            F.collect_set("word").alias("words"),
        )
        .select((F.col("uses") / F.size("words")).alias("copies"), "anchors", "words")
    )


def _only(column: str, words: list[str]) -> Column:
    """Filter an array column to ``words``, which contain only a-z and so need no escaping."""
    return F.expr(f"""filter({column}, word -> word IN ('{"', '".join(words)}'))""")


def _count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        copies = batch["copies"].to_numpy()
        for anchors, anchor_matrix in _word_blocks(batch["anchors"], copies):
            for words, word_matrix in _word_blocks(
                batch["words"], np.ones_like(copies)
            ):
                cooccurrences = anchor_matrix.T @ word_matrix
                rows, cols = np.nonzero(cooccurrences)
                counts = cooccurrences[rows, cols].astype(np.int64)
                yield pa.record_batch(
                    {
                        "word_a": anchors.take(rows),
                        "word_b": words.take(cols),
                        "postings": counts,
                    }
                )


def _word_blocks(
    docs: pa.ListArray, values: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield blocks of distinct words, each with a document-term matrix weighted by ``values``."""
    encoded = docs.flatten().dictionary_encode()
    doc_ids = pc.list_parent_indices(docs).to_numpy()
    word_ids = encoded.indices.to_numpy()
    for start in range(0, len(encoded.dictionary), _WORDS_PER_BLOCK):
        block = encoded.dictionary.slice(start, _WORDS_PER_BLOCK)
        in_block = (word_ids >= start) & (word_ids < start + len(block))
        matrix = np.zeros((len(docs), len(block)))
        matrix[doc_ids[in_block], word_ids[in_block] - start] = values[
            doc_ids[in_block]
        ]
        yield block, matrix
