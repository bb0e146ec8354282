"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

Each tree hashes every vector to a 64-bit signature, one bit per random hyperplane, and is stored as
a sorted array of signatures. A query descends to its longest matching prefixes, then ascends all
trees in lockstep, one bit at a time, collecting candidates (Bawa, Condie and Ganesan, "LSH Forest",
2005). The search stops once a vector as similar as the k-th best would have been found with the
target probability, so difficult data increases runtime instead of reducing recall
(Aumüller, Christiani, Pagh and Vesterli, 2019).

Vectors are hash-partitioned by id into shards, and queries into blocks. A task holds one shard's
forest and one block, regardless of table size or duplicate vectors. Most shards contain none of a
query's neighbours and, searched independently, would ascend almost to the root. The search
therefore runs in a few passes, sharing the best scores across shards between passes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.llm.arrays import concat_ranges
from vacantia.operators.relational import join_lookup, top_k_rows
from vacantia.runtime.scratch import materialize

_HASH_BITS = 64
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest settings. ``recall`` is the minimum probability of finding each true neighbour.

    ``guesses`` are the similarity thresholds of successive passes; a final pass has no threshold.
    ``task_bytes`` is the approximate memory budget of a shard or block.
    """

    trees: int = 64
    recall: float = 0.95
    guesses: tuple[float, ...] = (0.9, 0.7)
    seed: int = 0
    task_bytes: int = 32 << 20


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact cosine similarity in
    double precision, ties go to the smaller id, and a query never matches its own id. If there are
    fewer than ``k`` candidates, all are returned. Only vectors of equal dimension are compared.

    Rows with a null id, and vectors that are null, zero or contain a null or non-finite component,
    are dropped. Duplicate ids keep their smallest vector. Other columns are ignored.
    """
    vectors = _materialize_valid_vectors(vectors)
    queries = _materialize_valid_vectors(queries)
    pending = queries.withColumn("reached", F.lit(-1.0))
    nearest = None
    for threshold in (*settings.guesses, -1.0):
        min_score = F.greatest("reached", F.lit(threshold))
        matches = _best(
            _search_shards(
                vectors, pending.withColumn("floor", min_score), k, settings
            ),
            k,
        )
        if nearest is not None:
            matches = _best(
                matches.union(nearest).dropDuplicates(["query_id", "vec_id"]), k
            )
        nearest = materialize(matches, "nearest")
        kth_scores = nearest.filter(F.col("rank") == k).select("query_id", "score")
        pending = join_lookup(
            queries, kth_scores.toDF("vec_id", "reached"), ["vec_id"]
        ).fillna(-1.0, "reached")
        pending = materialize(pending.filter(F.col("reached") < threshold), "queries")
        if pending.isEmpty():
            break
    return nearest.select("query_id", "rank", "vec_id", "score")


def _search_shards(
    vectors: DataFrame, queries: DataFrame, k: int, settings: ForestSettings
) -> DataFrame:
    """Run one pass: find each shard's top ``k`` per query, down to the similarity in ``floor``."""
    num_shards = _estimate_num_partitions(vectors, settings)
    num_blocks = _estimate_num_partitions(queries, settings)
    vectors = vectors.withColumns(
        {
            "shard": _hash_partition_id(num_shards),
            "block": _explode_partition_ids(num_blocks),
        }
    )
    queries = queries.withColumns(
        {
            "shard": _explode_partition_ids(num_shards),
            "block": _hash_partition_id(num_blocks),
        }
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard) and len(block):
            forest = PrefixForest(*_ids_and_matrix(shard), settings)
            matches += forest.search(
                *_ids_and_matrix(block), block["floor"].to_numpy(), k
            )
        columns = [np.concatenate(column) for column in zip(*matches)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    group_keys = ["shard", "block", "length"]
    cogrouped = vectors.groupBy(*group_keys).cogroup(queries.groupBy(*group_keys))
    return cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )


def _best(matches: DataFrame, k: int) -> DataFrame:
    return top_k_rows(matches, k, [F.desc("score"), "vec_id"], ["query_id"])


def _materialize_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    valid_df = valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return materialize(valid_df.withColumn("length", F.size("embedding")), "vectors")


def _estimate_num_partitions(df: DataFrame, settings: ForestSettings) -> int:
    """Estimate the partition count, sizing each vector at 8 bytes per component and 16 per tree."""
    total_bytes = (
        df.agg(F.sum(8 * F.col("length") + 16 * settings.trees)).first()[0] or 1
    )
    return ceil(total_bytes / settings.task_bytes)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and the embedding matrix.

    Each vector is scaled by a power of two, which prevents overflow and keeps cosines exact.
    """
    matrix = (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
    return table["vec_id"].to_numpy(), np.ldexp(matrix, -exponents)


class PrefixForest:
    """An LSH forest index over one shard's vectors, stored as sorted hash signatures."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._norms = np.linalg.norm(vectors, axis=1)
        shape = (settings.trees, vectors.shape[1], _HASH_BITS)
        self._planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        signatures = self._hash(vectors)
        self._rows = np.argsort(signatures, axis=1)
        self._strings = np.take_along_axis(signatures, self._rows, axis=1)
        self.compared = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the repeated query id, neighbour ids and cosine similarities for each query.

        Vectors below a query's minimum score are not searched for, but may still be returned.
        """
        for batch_start in range(0, len(ids), _QUERY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
            for i, ranges in enumerate(self._descend(queries[batch]), batch_start):
                rows, scores = self._ascend(
                    ids[i], queries[i], min_scores[i], ranges, k
                )
                yield np.full(len(rows), ids[i]), self._ids[rows], scores

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """Compute signatures indexed by tree and vector, most significant bit first."""
        vectors_f32 = vectors.astype(np.float32)
        packed = np.stack(
            [np.packbits(vectors_f32 @ planes > 0, axis=1) for planes in self._planes]
        )
        return packed.view(">u8")[:, :, 0].astype(np.uint64)

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """Return the index ranges of signatures sharing each query's prefix, by depth and tree."""
        suffix_masks = np.array(
            [2 ** (_HASH_BITS - depth) - 1 for depth in range(_HASH_BITS + 1)],
            np.uint64,
        )
        ranges = np.empty(
            (len(queries), 2, _HASH_BITS + 1, self._settings.trees), np.int64
        )
        for tree, (query_signatures, signatures) in enumerate(
            zip(self._hash(queries), self._strings)
        ):
            ranges[:, 0, :, tree] = np.searchsorted(
                signatures, query_signatures[:, None] & ~suffix_masks
            )
            ranges[:, 1, :, tree] = np.searchsorted(
                signatures, query_signatures[:, None] | suffix_masks, "right"
            )
        return ranges + np.arange(self._settings.trees) * len(self._ids)

    def _ascend(
        self,
        query_id: int,
        query: np.ndarray,
        min_score: float,
        ranges: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices and scores, searching the longest prefixes first."""
        seen = self._ids == query_id
        norm = np.linalg.norm(query)
        rows, scores = np.empty(0, np.int64), np.empty(0)
        starts, ends = ranges
        start = end = starts[_HASH_BITS]
        candidate_depths = np.flatnonzero(
            np.diff((ends - starts).sum(axis=1), append=0)
        )
        for depth in candidate_depths[::-1].tolist():
            kth_score = scores[-1] if len(rows) == k else -np.inf
            if self._was_met(max(kth_score, min_score), depth + 1):
                break
            added_counts = np.append(start - starts[depth], ends[depth] - end)
            candidates = self._rows.take(
                concat_ranges(np.append(starts[depth], end), added_counts)
            )
            start, end = starts[depth], ends[depth]
            candidates = np.unique(candidates[~seen[candidates]])
            seen[candidates] = True
            self.compared += len(candidates)
            cosines = np.einsum("ij,j->i", self._vectors[candidates], query) / (
                self._norms[candidates] * norm
            )
            keep_mask = cosines >= kth_score
            rows = np.append(rows, candidates[keep_mask])
            scores = np.append(scores, cosines[keep_mask])
            top_k = np.lexsort((self._ids[rows], -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
        return rows, scores

    def _was_met(self, cosine: float, depth: int) -> bool:
        """Check whether ``depth``-bit prefixes meet the target recall at this cosine similarity."""
        bit_collision_prob = 1 - acos(min(max(cosine, -1), 1)) / pi
        miss_prob = (1 - bit_collision_prob**depth) ** self._settings.trees
        return depth <= _HASH_BITS and miss_prob <= 1 - self._settings.recall
