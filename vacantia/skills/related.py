"""Related skills by co-occurrence, and query expansion to vacancies with no exact term match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.operators.relational import join_lookup, top_k_rows
from vacantia.runtime.scratch import materialize
from vacantia.skills.cooccurrence import count_cooccurrences, word_frequencies
from vacantia.skills.index import SkillIndex

# Minimum co-occurrence count and lift for two terms to be considered related.
MIN_SHARED_POSTINGS = 3
MIN_LIFT = 2


def related_skills(postings: DataFrame, skills: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` related terms for each ``word`` in ``skills``, based on all postings.

    ``strength`` is normalised pointwise mutual information (Bouma, 2009): 0 for independent terms
    and 1 for terms that always co-occur.
    """
    anchors = skills.select("word", F.lit(True).alias("is_anchor")).distinct()
    candidates = word_frequencies(postings).filter(
        F.col("holders") >= MIN_SHARED_POSTINGS
    )
    vocabulary = materialize(candidates.join(anchors, "word", "left"), "vocabulary")
    npmi = F.log("lift") / F.log(F.col("all_postings") / F.col("postings"))
    related = (
        count_cooccurrences(postings, vocabulary)
        .filter(
            (F.col("postings") >= MIN_SHARED_POSTINGS) & (F.col("lift") >= MIN_LIFT)
        )
        .select("word_a", "word_b", "postings", npmi)
        .toDF("word", "related_word", "postings", "strength")
    )
    top_k = top_k_rows(
        related, k, [F.desc("strength"), "related_word"], within=["word"]
    )
    return top_k.select("word", "rank", "related_word", "postings", "strength")


def recommend_by_related_skills(
    postings: DataFrame, searches: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` postings per search among those containing none of its terms.

    Each search term propagates its weight to its related terms. Postings are scored by cosine
    similarity to the related terms, and ``matched_words`` lists the ones a posting contains.
    """
    index = SkillIndex.build(postings)
    query_terms = materialize(index.search_terms(searches), "typed-words")
    related_terms = join_lookup(
        query_terms, related_skills(postings, query_terms), ["word"], "inner"
    ).select(
        "search_id",
        F.col("related_word").alias("word"),
        (F.col("weight") * F.col("strength")).alias("weight"),
    )
    # Keep the original terms with a null weight to exclude postings that contain any of them.
    weight = F.when(F.count("weight") == F.count("*"), F.sum("weight")).alias("weight")
    expanded_terms = (
        related_terms.union(query_terms.select("search_id", "word", F.lit(None)))
        .groupBy("search_id", "word")
        .agg(weight)
        .join(index.vocabulary.select("word", "idf"), "word")
    )
    matched_words = F.array_join(F.sort_array(F.collect_list("word")), " ")
    return index.best_matches(expanded_terms, k, matched_words.alias("matched_words"))
