"""Near-duplicate detection using LSH banding of DartMinHash signatures.

Two texts are linked when the weighted Jaccard similarity of their word shingles, with counts as
weights, reaches a threshold. A duplicate class is a connected component of these links. Every link
is verified exactly, without enumerating all pairs in a group:

1. Exact duplicates are collapsed, so only one representative enters the band join.
2. The texts in each LSH bucket are compared with its centre, the most connected member.
3. Texts in buckets that still span multiple classes go through an exact similarity join, which
   only generates cross-class pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    hash_slices,
    concat_ranges,
    to_lists,
)
from vacantia.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    filter_by_ids,
    exclude_ids,
)
from vacantia.llm.darts import dart_signatures
from vacantia.llm.text import (
    Tokenizer,
    Tokens,
    distinct_shingles,
    ngrams,
    iter_text_batches,
)
from vacantia.operators.components import connected_components
from vacantia.operators.relational import join_lookup, filter_not_null
from vacantia.runtime.scratch import materialize_and_cleanup, materialize

# Limit the batch size: each text generates about 1,000 darts regardless of its length.
_TEXTS_AT_ONCE = 64


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate criteria and LSH banding parameters for candidate generation.

    With the defaults, a pair at the threshold shares a band with probability 0.99995.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_width: int = 5

    def weighted_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Tokens, np.ndarray]]:
        tokenize = Tokenizer()
        for batch, texts in iter_text_batches(batches, _TEXTS_AT_ONCE):
            shingles = ngrams(tokenize(texts), self.shingle_words, short_whole=True)
            yield batch, *distinct_shingles(shingles)


def assign_duplicate_classes(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one row per ``doc_id`` with its duplicate ``class_id`` and a ``keep`` flag.

    ``class_id`` is the smallest id in the class, and ``keep`` is true only for that document. Case
    and punctuation are ignored, and a text shorter than the shingle size forms a single shingle.
    Texts without words are duplicates only if identical, with null treated as empty. Rows sharing
    an id are treated as one document with the links of all their texts. Rows with a null id are
    dropped. Extra columns are ignored.
    """
    texts = filter_not_null(select_id_and_text(documents), "doc_id")
    classes = _with_class_id(
        texts.select("doc_id").distinct(), _find_duplicate_documents(texts, settings)
    )
    return classes.withColumn("keep", F.col("doc_id") == F.col("class_id"))


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row per class from ``assign_duplicate_classes``, preserving all columns."""
    documents = filter_not_null(documents, "doc_id")
    classes = _find_duplicate_documents(select_id_and_text(documents), settings)
    deduplicated = exclude_ids(
        documents, classes.filter(F.col("doc_id") != F.col("class_id"))
    )
    # Deduplicating by id shuffles the texts, so first check the ids alone for duplicates.
    duplicate_ids = documents.groupBy("doc_id").count().filter(F.col("count") > 1)
    return deduplicated if duplicate_ids.isEmpty() else deduplicate_by_id(deduplicated)


def _find_duplicate_documents(
    texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the ``class_id`` of each document with a duplicate, cleaning up scratch tables."""
    return materialize_and_cleanup(
        texts.sparkSession, lambda: _find_classes(texts, settings), "duplicates"
    )


def _find_classes(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    signatures = materialize(_compute_signatures(texts, settings), "signatures")
    canonical_ids = signatures.groupBy("digest").agg(F.min("doc_id").alias("first"))
    signatures = materialize(
        join_lookup(signatures, canonical_ids, ["digest"], "inner").drop("digest"),
        "copies",
    )
    is_canonical = F.col("doc_id") == F.col("first")
    exact_duplicates = signatures.filter(~is_canonical).select("doc_id", "first")
    members = _find_shared_buckets(signatures.filter(is_canonical))

    candidates = filter_by_ids(texts, members.select("doc_id").distinct()).distinct()
    shingles = materialize(_numbered_shingles(candidates, settings), "shingles")
    non_centres = members.filter(F.col("doc_id") != F.col("centre"))
    links = _verified(non_centres.select("doc_id", "centre"), shingles, settings)
    classes = _classes_from_edges(links.union(exact_duplicates))

    # Skip the centres, which have already been compared with every member of their buckets.
    unresolved = _filter_cross_class_keys(
        _with_class_id(non_centres, classes), "bucket"
    )
    unresolved = materialize(
        unresolved.select("doc_id", "class_id").distinct(), "unsettled"
    )
    if unresolved.isEmpty():
        return classes
    links = _verified(
        _find_cross_class_candidates(unresolved, shingles, settings), shingles, settings
    )
    links = materialize(links, "links")
    return classes if links.isEmpty() else _classes_from_edges(links.union(classes))


def _compute_signatures(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Compute each text's content ``digest`` and its LSH ``buckets``, one per band."""

    def hash_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, (elements, bounds), weights in settings.weighted_shingles(batches):
            has_words = np.diff(bounds) > 0
            ranks = dart_signatures(
                elements, weights, bounds, settings.bands * settings.band_width
            )
            darts = ranks[has_words].view(np.uint64).reshape(-1)
            starts = np.arange(0, len(darts), settings.band_width)
            buckets = hash_slices(darts, starts, starts + settings.band_width)
            yield batch.drop_columns("text").append_column(
                "buckets",
                to_lists(buckets, lengths_to_offsets(has_words * settings.bands)),
            )

    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).substr(1, 16)
    return texts.withColumn("digest", digest).mapInArrow(
        hash_bands, "doc_id bigint, digest binary, buckets array<bigint>"
    )


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of buckets containing multiple texts, each with its bucket's ``centre``.

    The centre is the member with the most collisions across all its bands. Among edited copies of
    a text, this is the one closest to the original.
    """
    entries = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    sizes = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members = materialize(join_lookup(entries, sizes, ["bucket"], "inner"), "buckets")
    collision_counts = members.groupBy("doc_id").agg(
        F.sum(F.col("size") - 1).alias("reach")
    )
    centres = (
        join_lookup(members, collision_counts, ["doc_id"], "inner")
        .groupBy("bucket")
        .agg(F.min_by("doc_id", F.struct(-F.col("reach"), "doc_id")).alias("centre"))
    )
    return materialize(join_lookup(members, centres, ["bucket"], "inner"), "centres")


def _numbered_shingles(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Number repeated shingles within each text, so set Jaccard equals weighted Jaccard."""

    def number_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, (elements, bounds), weights in settings.weighted_shingles(batches):
            occurrence_indices = concat_ranges(0, weights).view(np.uint64)
            numbered = np.repeat(elements, weights) + occurrence_indices * np.uint64(
                GOLDEN_GAMMA
            )
            shingles = to_lists(numbered, lengths_to_offsets(weights)[bounds])
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return texts.mapInArrow(number_occurrences, "doc_id bigint, shingles array<bigint>")


def _verified(
    pairs: DataFrame, shingles: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the id pairs ``(a, b)`` whose exact Jaccard similarity reaches the threshold."""
    pairs = pairs.toDF("a", "b").distinct()
    for side in "ab":
        pairs = join_lookup(pairs, shingles.toDF(side, f"in_{side}"), [side], "inner")
    overlap = F.size(F.array_intersect("in_a", "in_b"))
    similarity = overlap / (F.size("in_a").cast("bigint") + F.size("in_b") - overlap)
    return pairs.filter(similarity >= settings.threshold).select("a", "b")


def _classes_from_edges(links: DataFrame) -> DataFrame:
    """Assign each linked document the smallest id in its connected component as ``class_id``."""
    components = connected_components(links)
    min_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    classes = join_lookup(components, min_ids, ["component"], "inner")
    return materialize(
        classes.select(F.col("node").alias("doc_id"), "class_id"), "classes"
    )


def _with_class_id(rows: DataFrame, classes: DataFrame) -> DataFrame:
    joined = join_lookup(rows, classes, ["doc_id"])
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _filter_cross_class_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` spans multiple classes, adding the key's row count as ``holders``."""
    is_cross_class = F.min("class_id") < F.max("class_id")
    key_counts = rows.groupBy(key).agg(
        F.when(is_cross_class, F.count("*")).alias("holders")
    )
    return join_lookup(rows, filter_not_null(key_counts, "holders"), [key], "inner")


def _find_cross_class_candidates(
    texts: DataFrame, shingles: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Generate cross-class candidate pairs using prefix and positional filtering.

    Two texts join on their rarest shared shingle, so their overlap is limited to that shingle and
    more frequent ones (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). This prunes large groups that share only boilerplate or a template, without
    enumerating their pairs.
    """
    doc_shingles = join_lookup(texts, shingles, ["doc_id"], "inner").select(
        "doc_id",
        "class_id",
        F.size("shingles").cast("bigint").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    size, remaining = F.col("size"), F.col("left")
    frequency_window = Window.partitionBy("doc_id", size).orderBy(
        F.desc("holders"), "shingle"
    )
    prefixes = (
        _filter_cross_class_keys(doc_shingles, "shingle")
        .withColumn("left", F.least(F.row_number().over(frequency_window), size))
        .filter(remaining / size >= settings.threshold)
    )
    prefixes = materialize(
        prefixes.select("shingle", "class_id", "doc_id", size, remaining), "prefixes"
    )
    candidates = materialize(_filter_by_similarity_bound(prefixes, settings), "hopeful")

    # Join to each shingle's classes before its documents to avoid generating same-class pairs.
    class_matches = _filter_by_similarity_bound(
        candidates, settings, F.col("class_id").alias("rival")
    )
    class_matches = class_matches.filter(F.col("class_id") < F.col("rival"))
    right_candidates = candidates.toDF(
        "shingle", "rival", "rival_id", "rival_size", "rival_left"
    )
    max_overlap = F.least(remaining, "rival_left")
    return (
        join_lookup(class_matches, right_candidates, ["shingle", "rival"], "inner")
        .filter(
            max_overlap / (size + F.col("rival_size") - max_overlap)
            >= settings.threshold
        )
        .select("doc_id", "rival_id")
    )


def _filter_by_similarity_bound(
    prefixes: DataFrame, settings: SimilaritySettings, *group_cols: Column
) -> DataFrame:
    """Keep prefix rows whose similarity upper bound reaches the threshold.

    Bounds are aggregated by shingle and ``group_cols``. Each row is returned once per group of its
    shingle that it could match.
    """
    size, remaining = F.col("size"), F.col("left")
    bounds = {
        "least_size": F.min(size),
        "least_lost": F.min(size - remaining),
        "most_left": F.max(remaining),
    }
    group_bounds = prefixes.groupBy("shingle", *group_cols).agg(
        *(bounds[name].alias(name) for name in bounds)
    )
    max_overlap = F.least(remaining, "most_left")
    min_union = size + F.greatest("least_lost", F.col("least_size") - max_overlap)
    joined = join_lookup(prefixes, group_bounds, ["shingle"], "inner")
    return joined.filter(max_overlap / min_union >= settings.threshold).drop(*bounds)
