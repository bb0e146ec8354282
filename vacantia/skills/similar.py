"""Nearest-neighbour search over vacancies by cosine similarity of their requirements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions.keys import fingerprint
from vacantia.functions.vectors import IdfTable
from vacantia.operators.neighbours import HASHING, LshConfig, nearest_neighbours
from vacantia.operators.relational import join_lookup, top_k_rows
from vacantia.runtime.scratch import materialize
from vacantia.schemas import VACANCY_KEY
from vacantia.skills.weights import packed_vectors


def similar_vacancies(
    postings: DataFrame,
    k: int = 5,
    min_score: float = 0.7,
    hashing: LshConfig = HASHING,
) -> DataFrame:
    """Return up to ``k`` neighbours per vacancy with cosine similarity of at least ``min_score``.

    Scores are exact, but LSH may miss a few neighbours; ``hashing`` controls the recall.
    """
    vectors, idf_table = _shared_word_vectors(postings)
    # Vacancies with identical vectors are interchangeable, so search only k + 1 representatives per
    # group. The remaining vacancies reuse a representative's neighbours.
    representatives = materialize(
        top_k_rows(vectors, k + 1, ["vacancy"], within=["shape"]), "searched"
    )
    groups = representatives.groupBy("shape").agg(
        F.min("id").alias("stand_in"),
        F.max("vacancy").alias("last"),
        F.count("*").alias("size"),
    )
    query_id = F.when(F.col("vacancy") > F.col("last"), F.col("stand_in")).otherwise(
        F.col("id")
    )
    queries = join_lookup(vectors, groups.filter(F.col("size") > k), ["shape"]).select(
        "vacancy.*", query_id.alias("id")
    )

    neighbour_keys = representatives.select("id", "vacancy.*").toDF(
        "other", "similar_title", "similar_company"
    )
    neighbour_pairs = nearest_neighbours(
        representatives, idf_table, k, min_score, hashing
    )
    neighbours = join_lookup(neighbour_pairs, neighbour_keys, ["other"])
    return join_lookup(queries, neighbours, ["id"], "inner").select(
        *VACANCY_KEY, "rank", "similar_title", "similar_company", "score"
    )


def _shared_word_vectors(postings: DataFrame) -> tuple[DataFrame, IdfTable]:
    """Build vectors without terms unique to one vacancy, which add nothing to any dot product.

    Texts that differ only in such a term, such as a reference code, get the same ``shape`` hash.
    """
    vectors, idf_table = packed_vectors(postings, min_holders=2)
    vectors = vectors.select(
        F.monotonically_increasing_id().alias("id"),
        F.struct(*VACANCY_KEY).alias("vacancy"),
        "packed",
        "length",
        # Quantize the norm, since floating-point summation order can change its low-order bits.
        fingerprint("packed", F.floor(F.log("length") * 2**36)).alias("shape"),
    )
    return (
        materialize(vectors, "vectors").filter(F.octet_length("packed") > 0),
        idf_table,
    )
