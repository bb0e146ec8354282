"""TF-IDF index over stored postings, with cosine similarity search for job recommendations."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacantia.functions.keys import fingerprint
from vacantia.functions.text import is_blank, words
from vacantia.operators.relational import (
    join_lookup,
    join_skewed_lookup,
    top_k_rows,
    total,
)
from vacantia.runtime.outputs import replacing
from vacantia.runtime.partitioning import estimate_num_partitions
from vacantia.runtime.scratch import materialize
from vacantia.schemas import VACANCY_KEY
from vacantia.skills.weights import (
    count_words,
    inverse_document_frequency,
    word_frequencies,
)

_SAVED_PARTS = {
    "vocabulary": "word STRING, postings BIGINT, occurrences BIGINT, idf DOUBLE",
    "postings": "posting_id BIGINT, job_titles STRING, company STRING, norm DOUBLE",
    "weights": "posting_id BIGINT, word STRING, occurrences BIGINT, weight DOUBLE",
}

# Approximate size in bytes of each broadcast block of searches.
_BLOCK_BYTES = 32 * 2**20


@dataclass(frozen=True)
class SkillIndex:
    """A TF-IDF index of the terms in all postings.

    ``vocabulary`` holds each term's counts and ``idf``. ``postings`` holds the L2 ``norm`` of each
    posting's weights. ``terms`` has one row per posting and term.
    """

    vocabulary: DataFrame
    postings: DataFrame
    terms: DataFrame

    @classmethod
    def build(cls, curated: DataFrame) -> "SkillIndex":
        """Build an index from curated postings. The text is tokenized once and never shuffled."""
        posting_id = F.monotonically_increasing_id().alias("posting_id")
        with_ids = curated.select(posting_id, *VACANCY_KEY, "qualifications")
        documents = materialize(count_words(with_ids, "qualifications"), "documents")
        terms = documents.select("posting_id", F.inline("terms"))
        counts = terms.groupBy("word").agg(
            F.count("*").alias("postings"), F.sum("occurrences").alias("occurrences")
        )
        idf = inverse_document_frequency(
            F.col("postings"), total(documents, F.count("*"))
        )
        vocabulary = materialize(counts.withColumn("idf", idf), "vocabulary")
        weights = _add_tfidf_weights(terms, vocabulary)
        norms = weights.groupBy("posting_id").agg(
            F.sqrt(_sum_squared_weights()).alias("norm")
        )
        return cls(vocabulary, documents.drop("terms").join(norms, "posting_id"), terms)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SkillIndex":
        """Load the index saved at ``path``."""

        def read_part(name: str) -> DataFrame:
            saved = spark.read.schema(f"{_SAVED_PARTS[name]}, part STRING").parquet(
                path
            )
            return saved.filter(F.col("part") == name).drop("part")

        return cls(read_part("vocabulary"), read_part("postings"), read_part("weights"))

    def save(self, path: str) -> "SkillIndex":
        """Overwrite the index at ``path`` and return the saved index.

        All parts are saved as partitions of a single write, so different builds are never mixed.
        """
        weights = _add_tfidf_weights(self.terms, self.vocabulary)
        parts = {
            "vocabulary": self.vocabulary,
            "postings": self.postings,
            "weights": weights,
        }
        labelled = (df.withColumn("part", F.lit(name)) for name, df in parts.items())
        combined = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled
        )
        replacing(combined, path).parquet(path, partitionBy="part")
        return SkillIndex.load(combined.sparkSession, path)

    def search_terms(self, searches: DataFrame) -> DataFrame:
        """Return each search term's ``idf`` and ``weight``, ignoring out-of-vocabulary terms."""
        tokens = searches.select("search_id", F.explode(words("skills")).alias("word"))
        counts = tokens.groupBy("search_id", "word").agg(
            F.count("*").alias("occurrences")
        )
        with_idf = counts.join(self.vocabulary.select("word", "idf"), "word")
        return with_idf.withColumn("weight", _tfidf_weight())

    def best_matches(
        self, search_terms: DataFrame, k: int, *extra_aggs: Column
    ) -> DataFrame:
        """Return the top ``k`` postings per search by cosine similarity, rounded to four decimals.

        A search term with a null weight excludes the postings that contain it. ``extra_aggs`` are
        computed over the terms a posting shares with the search and added as columns.
        """
        norm = F.sqrt(_sum_squared_weights().over(Window.partitionBy("search_id")))
        searches = (
            search_terms.withColumn(
                "per_occurrence", F.col("weight") / norm * F.col("idf")
            )
            .groupBy("search_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("word", "per_occurrence"))).alias(
                    "terms"
                )
            )
        )
        # Searches with the same terms and weights share a ``shape`` hash and are scored only once.
        searches = materialize(
            searches.withColumn("shape", fingerprint("terms")), "searches"
        )
        query_terms = searches.select("shape", F.inline("terms"))
        estimated_bytes = (
            query_terms.agg(F.sum(100 + F.octet_length("word"))).first()[0] or 1
        )
        num_blocks = math.ceil(estimated_bytes / _BLOCK_BYTES)
        block = F.pmod(F.hash("shape"), F.lit(num_blocks))
        block_matches = (
            materialize(
                self._best(query_terms.filter(block == n).distinct(), k, extra_aggs),
                "matches",
            )
            for n in range(num_blocks)
        )
        matches = reduce(DataFrame.union, block_matches)
        return join_lookup(
            searches.select("search_id", "shape"), matches, ["shape"], "inner"
        ).drop("shape")

    def _best(
        self, query_terms: DataFrame, k: int, extra_aggs: tuple[Column, ...]
    ) -> DataFrame:
        """Score one block of searches and return the top ``k`` postings for each.

        The join on ``posting_id`` is the last shuffle before the top-k filter, so a posting's pairs
        with the searches are generated, aggregated and filtered in one task. Spark would size the
        partitions from the terms alone, and the far more numerous pairs would spill to disk.
        """
        term_stats = self.vocabulary.join(
            F.broadcast(query_terms.select("word")), "word"
        )
        num_partitions = estimate_num_partitions(
            query_terms.sparkSession, term_stats.agg(F.sum("postings")).first()[0] or 0
        )
        postings = self.postings.repartition(num_partitions, "posting_id")
        terms = self.terms.select("posting_id", "word", "occurrences")
        terms = terms.join(F.broadcast(query_terms.select("word")), "word", "left_semi")
        dot_product = F.sum(F.col("occurrences") * F.col("per_occurrence"))
        no_excluded_terms = F.count("per_occurrence") == F.count("*")
        score = F.when(
            no_excluded_terms, F.round(dot_product / F.col("norm"), 4)
        ).alias("score")
        scores = (
            terms.repartition(num_partitions, "posting_id")
            .join(postings.hint("merge"), "posting_id")
            .join(F.broadcast(query_terms), "word")
            .groupBy("posting_id", "norm", "shape", *VACANCY_KEY)
            .agg(score, *extra_aggs)
            .filter(F.isnotnull("score"))
        )
        top_k = top_k_rows(
            scores.drop("posting_id", "norm"), k, _ranking_order(), within=["shape"]
        )
        return top_k.select("rank", *top_k.columns[:-1]).withColumnRenamed(
            "job_titles", "title"
        )

    def recommend_for_searches(self, searches: DataFrame, k: int = 5) -> DataFrame:
        """Return the ``k`` most similar postings for each ``(search_id, skills)`` row."""
        return self.best_matches(self.search_terms(searches), k)

    def recommend(self, skills: str, k: int = 5) -> DataFrame:
        """Return the ``k`` postings most similar to ``skills``, which must not be blank."""
        _require_non_blank(skills)
        one_row = self.vocabulary.sparkSession.range(1, numPartitions=1).toDF(
            "search_id"
        )
        search = one_row.withColumn("skills", F.lit(skills))
        return self.recommend_for_searches(search, k).drop("search_id")


def recommend_jobs(curated: DataFrame, skills: str, k: int = 5) -> DataFrame:
    """Return the ``k`` postings most similar to ``skills`` without using a saved index.

    The first pass computes IDF over all postings. The second scores those containing a search term.
    """
    _require_non_blank(skills)
    query_tokens = words(F.lit(skills))
    idf = inverse_document_frequency(F.col("holders"), F.col("all_postings"))
    query_weight = (
        F.size(F.filter(query_tokens, lambda word: word == F.col("word"))) * idf
    )
    vocabulary = word_frequencies(curated).select(
        "word", idf.alias("idf"), query_weight.alias("wanted")
    )
    vocabulary = materialize(vocabulary, "vocabulary")

    candidates = curated.filter(F.arrays_overlap(words("qualifications"), query_tokens))
    candidates = candidates.withColumn("text_id", fingerprint("qualifications"))
    # With a non-outer generator, Spark would infer a filter that recomputes the counts per term.
    terms = count_words(candidates, "qualifications").select(
        *VACANCY_KEY, "text_id", F.size("terms").alias("size"), F.inline_outer("terms")
    )
    # Duplicate rows fall into the same group, so its sums include every copy.
    num_copies = F.count("*") / F.col("size")
    norm_product = F.sqrt(
        F.sum(_tfidf_weight() ** 2)
        * num_copies
        * total(vocabulary, F.sum(F.pow("wanted", 2)))
    )
    score = F.round(F.sum(_tfidf_weight() * F.col("wanted")) / norm_product, 4)
    scores = (
        join_skewed_lookup(terms, vocabulary, ["word"], F.asc("idf"))
        .groupBy(*VACANCY_KEY, "text_id", "size")
        .agg(
            score.alias("score"),
            F.least(num_copies, F.lit(k)).cast("int").alias("copies"),
        )
        .select(
            *VACANCY_KEY, F.explode(F.array_repeat("score", "copies")).alias("score")
        )
    )
    return top_k_rows(scores, k, _ranking_order()).select(
        "rank", F.col("job_titles").alias("title"), "company", "score"
    )


def rejected_searches(searches: DataFrame) -> DataFrame:
    """Return the searches with empty ``skills``, with a ``reason`` of 'null' or 'blank'."""
    reason = F.when(F.isnull("skills"), "null").otherwise("blank")
    return searches.filter(is_blank("skills")).select(
        "search_id", reason.alias("reason")
    )


def _ranking_order() -> list[Column]:
    return [F.desc("score"), *map(F.asc_nulls_last, VACANCY_KEY)]


def _add_tfidf_weights(terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    with_idf = join_skewed_lookup(
        terms, vocabulary.select("word", "idf"), ["word"], F.asc("idf")
    )
    return with_idf.withColumn("weight", _tfidf_weight()).drop("idf")


def _tfidf_weight() -> Column:
    return F.col("occurrences") * F.col("idf")


def _sum_squared_weights() -> Column:
    return F.sum(F.col("weight") ** 2)


def _require_non_blank(skills: str | None) -> None:
    if not skills or skills.isspace():
        raise ValueError("Enter at least one skill.")
