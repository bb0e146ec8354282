"""Cluster vacancies with similar qualifications into job families using spherical k-means."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vacantia.operators.relational import join_skewed_lookup, top_k_rows, total
from vacantia.runtime.scratch import materialize
from vacantia.schemas import VACANCY_KEY, build_schema
from vacantia.skills.weights import vacancy_vectors


@dataclass(frozen=True)
class JobFamilies:
    """Vacancy vectors with their assigned ``family``, and centroids as summed word weights."""

    members: DataFrame
    centres: DataFrame

    @classmethod
    def learn(
        cls,
        postings: DataFrame,
        num_families: int = 16,
        max_iter: int = 15,
        seed: int = 1,
        num_features: int = 2**14,
    ) -> "JobFamilies":
        """Cluster vacancies with at least one word into at most ``num_families`` families.

        Words are hashed into ``num_features`` buckets for training. Centroids, similarities and
        profiles are then computed from the original words.
        """
        vectors = materialize(
            _with_features(vacancy_vectors(postings), num_features), "vectors"
        )
        members = vectors.withColumn("family", F.lit(0))
        if not vectors.isEmpty():
            k_means = KMeans(
                k=num_families, maxIter=max_iter, seed=seed, distanceMeasure="cosine"
            )
            model = k_means.setPredictionCol("family").fit(vectors)
            members = model.transform(vectors)
        centroids = (
            _explode_terms(members)
            .groupBy("family", "word")
            .agg(F.sum("weight").alias("summed"))
        )
        return cls(members, materialize(centroids, "centres"))

    def closeness(self) -> DataFrame:
        """Return each vacancy's ``family`` and its cosine similarity to that family's centroid."""
        # One row per family, so it is safe to broadcast.
        centroid_norms = self.centres.groupBy("family").agg(
            F.sqrt(F.sum(F.col("summed") ** 2)).alias("length")
        )
        dot_products = (
            join_skewed_lookup(
                _explode_terms(self.members),
                self.centres,
                ["family", "word"],
                F.desc("summed"),
            )
            .groupBy("vacancy_id")
            .agg(F.sum(F.col("weight") * F.col("summed")).alias("product"))
        )
        return (
            self.members.join(dot_products, "vacancy_id")
            .join(F.broadcast(centroid_norms), "family")
            .select(
                *VACANCY_KEY,
                "family",
                (F.col("product") / F.col("length")).alias("closeness")
            )
        )

    def profiles(self, num_words: int = 10) -> DataFrame:
        """Return each family's ``vacancies`` count, ``heaviest_words`` and ``distinctive_words``.

        Boilerplate has high weight in most families, so distinctiveness is weight * log(lift).
        Lift is the family's share of a word's total weight divided by its share of all vacancies.
        """
        family_sizes = self.members.groupBy("family").agg(
            F.count("*").alias("vacancies")
        )
        family_sizes = materialize(family_sizes, "family-sizes")
        # Each window partition has at most one row per family.
        weight_share = F.col("summed") / F.sum("summed").over(
            Window.partitionBy("word")
        )
        lift = (
            weight_share * total(family_sizes, F.sum("vacancies")) / F.col("vacancies")
        )
        candidates = self.centres.join(F.broadcast(family_sizes), "family").withColumn(
            "lift", lift
        )
        candidates = candidates.where(F.col("lift") > 1)
        top_weighted = _top_words(
            self.centres, F.col("summed"), num_words, "heaviest_words"
        )
        distinctive = _top_words(
            candidates, F.col("summed") * F.log("lift"), num_words, "distinctive_words"
        )
        return (
            family_sizes.join(top_weighted, "family")
            .join(distinctive, "family", "left")
            .fillna("")
        )


def _top_words(
    centroids: DataFrame, score: Column, num_words: int, output_col: str
) -> DataFrame:
    ranked = top_k_rows(centroids, num_words, [score.desc(), "word"], within=["family"])
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return ranked.groupBy("family").agg(
        F.array_join(sorted_words, " ").alias(output_col)
    )


def _explode_terms(members: DataFrame) -> DataFrame:
    term = F.inline(F.arrays_zip("words", "weights")).alias("word", "weight")
    return members.select("vacancy_id", "family", term)


def _with_features(vectors: DataFrame, num_features: int) -> DataFrame:
    """Add a sparse MLlib ``features`` vector via feature hashing, summing weights on collision."""
    buckets = F.transform(
        "words", lambda word: F.pmod(F.xxhash64(word), F.lit(num_features))
    )
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def add_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = pc.list_parent_indices(batch["slots"]).to_numpy()
            flat_indices = (
                row_indices * num_features + batch["slots"].flatten().to_numpy()
            )
            unique_indices, inverse_indices = np.unique(
                flat_indices, return_inverse=True
            )
            weights = np.bincount(
                inverse_indices, batch["weights"].flatten().to_numpy()
            )
            offsets = np.searchsorted(
                unique_indices, np.arange(len(batch) + 1) * num_features
            ).astype(np.int32)
            vector_fields = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), num_features),
                "indices": pa.ListArray.from_arrays(
                    offsets, unique_indices % num_features
                ),
                "values": pa.ListArray.from_arrays(offsets, weights),
            }
            features = (
                pa.record_batch(vector_fields).to_struct_array().cast(vector_type)
            )
            yield batch.drop_columns("slots").append_column("features", features)

    schema = build_schema(vectors.schema, features=VectorUDT())
    return vectors.withColumn("slots", buckets).mapInArrow(add_features, schema)
