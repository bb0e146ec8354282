"""TF-IDF weights for the terms in requirement texts (Salton and Buckley, 1988).

A term's weight in a document is its term frequency times ``ln((N + 1) / (df + 1)) + 1``, where
``df`` of the ``N`` documents contain it. The vocabulary is a regular DataFrame with no size limit.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.keys import fingerprint
from vacantia.functions.text import distinct_words, words
from vacantia.functions.vectors import IdfTable, pack_term_counts
from vacantia.operators.relational import (
    join_lookup,
    join_skewed_lookup,
    add_row_numbers,
    filter_not_null,
    total,
)
from vacantia.runtime.scratch import materialize
from vacantia.schemas import VACANCY_KEY


def inverse_document_frequency(doc_freq: Column, num_docs: Column) -> Column:
    """Return the smoothed IDF of a term that appears in ``doc_freq`` of ``num_docs`` documents."""
    return F.log((num_docs + 1) / (doc_freq + 1)) + 1


def word_frequencies(postings: DataFrame) -> DataFrame:
    """Return each term's document frequency (``holders``) and corpus size (``all_postings``)."""
    terms = postings.select(F.explode(distinct_words("qualifications")).alias("word"))
    frequencies = terms.groupBy("word").agg(F.count("*").alias("holders"))
    return frequencies.withColumn("all_postings", total(postings, F.count("*")))


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """Replace a text column with ``terms``: each distinct ``word`` and its ``occurrences``.

    Counts come from run-length encoding each row's sorted tokens, which avoids a shuffle.
    """
    sorted_tokens = F.col("_ordered")
    boundaries = F.col("_borders")
    boundaries_expr = F.filter(
        F.sequence(F.lit(0), F.array_size(sorted_tokens)),
        lambda i: ~F.equal_null(F.get(sorted_tokens, i - 1), F.get(sorted_tokens, i)),
    )
    terms = F.transform(
        F.array_remove(boundaries, 0),
        lambda end, i: F.struct(
            sorted_tokens[end - 1].alias("word"),
            (end - boundaries[i]).alias("occurrences"),
        ),
    )
    return (
        df.withColumn("_ordered", F.sort_array(words(text_col)))
        .withColumn("_borders", boundaries_expr)
        .withColumn("terms", terms)
        .drop(text_col, "_ordered", "_borders")
    )


def vacancy_vectors(postings: DataFrame, min_holders: int = 1) -> DataFrame:
    """Return each vacancy's sorted ``words`` and their L2-normalized TF-IDF ``weights``.

    A vacancy's document is the combined text of all its rows. Terms are counted before they are
    collected, so the array size depends only on the number of distinct terms. Vacancies without a
    title or company are ignored; those without terms count as documents but produce no row.
    Terms with a document frequency below ``min_holders`` are dropped after normalization.
    """
    vacancies, counts, vocabulary = _vacancy_word_stats(postings)
    term = F.struct("word", (F.col("count") * F.col("idf")).alias("weight"), "holders")
    # Sum in term order so that identical texts produce bit-identical vectors.
    norm = F.aggregate("terms.weight", F.lit(0.0), lambda acc, w: acc + w * w, F.sqrt)
    frequent_terms = F.filter("terms", lambda t: t["holders"] >= min_holders)
    normalized = F.zip_with(
        "kept.weight", F.array_repeat("length", F.size("kept")), lambda w, n: w / n
    )
    vectors = (
        join_skewed_lookup(counts, vocabulary, ["word"], F.desc("holders"))
        .groupBy("vacancy_id")
        .agg(F.sort_array(F.collect_list(term)).alias("terms"))
        .select("vacancy_id", norm.alias("length"), frequent_terms.alias("kept"))
        .select(
            "vacancy_id", F.col("kept.word").alias("words"), normalized.alias("weights")
        )
    )
    return vacancies.join(vectors, "vacancy_id")


def packed_vectors(
    postings: DataFrame, min_holders: int = 1
) -> tuple[DataFrame, IdfTable]:
    """Return compact ``vacancy_vectors`` for shuffling, along with their IDF table.

    ``packed`` holds the term IDs and counts, and ``length`` is the L2 norm. IDs are assigned by
    descending document frequency, so IDF is a step function of the ID with one step per distinct
    frequency. There are at most ``sqrt(2 * n)`` steps for ``n`` (vacancy, term) pairs.
    """
    vacancies, counts, vocabulary = _vacancy_word_stats(postings)
    indexed_vocab = materialize(
        add_row_numbers(vocabulary, [F.desc("holders"), "word"]), "word-numbers"
    )
    idf_steps = indexed_vocab.groupBy("idf").agg(F.min("position"))
    idfs, start_ids = np.array(sorted(idf_steps.collect())).reshape(-1, 2).T

    term = F.when(F.col("holders") >= min_holders, F.struct("position", "count"))
    squared_norm = F.sum((F.col("count") * F.col("idf")) ** 2)
    vectors = (
        join_skewed_lookup(counts, indexed_vocab, ["word"], F.asc("position"))
        .groupBy("vacancy_id")
        .agg(
            F.sort_array(F.collect_list(term)).alias("terms"),
            F.sqrt(squared_norm).alias("length"),
        )
        .select(
            "vacancy_id",
            pack_term_counts("terms.position", "terms.count").alias("packed"),
            "length",
        )
    )
    return vacancies.join(vectors, "vacancy_id"), IdfTable(
        start_ids.astype(np.int64), idfs
    )


def _vacancy_word_stats(postings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the vacancies, their term counts, and the vocabulary with ``holders`` and ``idf``.

    Counting terms requires a shuffle only for vacancies with multiple rows.
    """
    texts = filter_not_null(postings, *VACANCY_KEY).withColumn(
        "vacancy_id", fingerprint(*VACANCY_KEY)
    )
    vacancies = materialize(
        texts.groupBy("vacancy_id", *VACANCY_KEY).count(), "vacancies"
    )
    multi_row = vacancies.filter(F.col("count") > 1).select("vacancy_id", "count")
    texts = join_lookup(
        texts.select("vacancy_id", "qualifications"), multi_row, ["vacancy_id"]
    )
    # With a non-outer generator, Spark would infer a filter that recomputes the counts per term.
    single_row_counts = count_words(
        texts.filter(F.isnull("count")), "qualifications"
    ).select("vacancy_id", F.inline_outer("terms"))
    tokens = filter_not_null(texts, "count").withColumn(
        "word", F.explode(words("qualifications"))
    )
    counts = (
        tokens.groupBy("vacancy_id", "word")
        .count()
        .union(filter_not_null(single_row_counts, "word"))
    )
    counts = materialize(counts, "word-counts")

    idf = inverse_document_frequency(F.col("holders"), total(vacancies, F.count("*")))
    vocabulary = (
        counts.groupBy("word").agg(F.count("*").alias("holders")).withColumn("idf", idf)
    )
    return vacancies.drop("count"), counts, materialize(vocabulary, "vocabulary")
