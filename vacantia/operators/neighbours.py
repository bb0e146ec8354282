"""Nearest-neighbour search on ``(id, packed, length)`` vectors by locality-sensitive hashing (LSH).

Spark groups the vectors into buckets (the ``cell`` column) by short signatures. The number of bands
is independent of the table size, so every vector is shuffled a fixed number of times. The longer
signatures needed for a large bucket are computed in its task, where extra bands use no disk.

Each task searches at several similarity thresholds. A vector that finds all its neighbours at a
high threshold stops early, so near-duplicates are matched without being compared with the rest of
their cluster. Buckets are never truncated: one that is too large for a task is tiled over several.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions import vectors as sparse
from vacantia.operators.relational import join_lookup, top_k_rows
from vacantia.runtime.partitioning import ensure_parallelism, estimate_num_partitions
from vacantia.runtime.scratch import materialize

# Pairs are selected in single precision and their scores are rounded to four decimals, so a score
# slightly below the minimum may still qualify.
_POINTS = 10_000
_ROUNDING = 0.00006

# Hashes per band in the shuffle signatures, and the probability that a pair still shares a bucket
# after a task subdivides it.
_SHUFFLED_HASHES = 2
_RECALL_IN_CELL = 0.82

# When sizing tiles, a long vector counts as one member per this many bytes.
_BYTES_PER_MEMBER = 128
_VECTORS_PER_BLOCK = 1024
_PAIRS_HELD = 2**20

_PAIR = np.dtype([("one", np.int32), ("other", np.int32), ("score", np.float32)])


@dataclass(frozen=True)
class LshConfig:
    """Tuning parameters for LSH bucketing.

    ``recall`` is the probability of finding a typical pair right at a similarity threshold; it is
    higher for closer pairs. ``rungs`` is the number of thresholds, each three times as far from 1
    as the one above. Small buckets are scored together, about ``cell_size`` members at a time, and
    buckets with more than ``tile_size`` members are tiled.
    """

    recall: float = 0.97
    rungs: int = 3
    cell_size: int = 256
    tile_size: int = 2**17

    def ladder(self, min_score: float) -> list[float]:
        """Return the similarity thresholds in descending order."""
        return [1 - (1 - min_score) / 3**level for level in reversed(range(self.rungs))]

    def copies(self, min_score: float) -> int:
        """Return the number of bands used to shuffle the vectors."""
        band_recall = (
            _collision_probability(min_score) ** _SHUFFLED_HASHES * _RECALL_IN_CELL
        )
        return math.ceil(math.log(1 - self.recall, 1 - band_recall))

    def sizes(self, num_vectors: int, score: float) -> tuple[int, int]:
        """Return the band count and hashes per band for subdividing a bucket at a threshold."""
        collision_prob = _collision_probability(score)
        # Larger buckets get longer signatures to keep false positives rare. The number of bands
        # needed to maintain recall grows with the cube root of the bucket size.
        num_hashes = max(
            1,
            round(math.log((num_vectors / self.cell_size) ** (-1 / 3), collision_prob)),
        )
        return (
            math.ceil(math.log(1 - _RECALL_IN_CELL, 1 - collision_prob**num_hashes)),
            num_hashes,
        )


HASHING = LshConfig()


def nearest_neighbours(
    vectors: DataFrame,
    idf: sparse.IdfTable,
    k: int,
    min_score: float,
    hashing: LshConfig = HASHING,
) -> DataFrame:
    """Return up to ``k`` rows ``(id, other, score, rank)`` per vector, scored to four decimals."""
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1.")
    threshold = max(min_score, 1 / _POINTS) - _ROUNDING
    num_bands = hashing.copies(threshold)
    buckets = sparse.signatures("packed", "length", idf, num_bands, _SHUFFLED_HASHES)
    hashed = ensure_parallelism(vectors.select("id", "packed", "length")).withColumn(
        "cell", buckets
    )
    hashed = materialize(hashed, "signatures")
    num_entries = (hashed.count() + 1) * num_bands

    def search_tile(tile: pa.Table) -> pa.Table:
        ids, first_indices, members = np.unique(
            tile["id"], return_index=True, return_inverse=True
        )
        distinct = tile.take(first_indices)
        tile_vectors = sparse.Vectors.unpack(
            distinct["packed"], distinct["length"], idf
        )
        pairs = _TileSearch(tile_vectors, k, threshold, hashing).run(
            members, tile["cell"].to_numpy()
        )
        left, right = pairs["one"], pairs["other"]
        quantized_scores = _quantize_scores(tile_vectors.exact_products(left, right))
        return pa.table(
            {"id": ids[left], "other": ids[right], "points": quantized_scores}
        )

    scored = (
        _tiles(hashed.withColumn("cell", F.explode("cell")), num_entries, hashing)
        .repartition(
            estimate_num_partitions(vectors.sparkSession, num_entries), "batch", "tile"
        )
        .groupBy("batch", "tile")
        .applyInArrow(search_tile, "id LONG, other LONG, points SHORT")
        .repartition(estimate_num_partitions(vectors.sparkSession, num_entries), "id")
        .groupBy("id", "other")
        .agg((F.max("points") / _POINTS).alias("score"))
        .filter(F.col("score") >= min_score)
    )
    return top_k_rows(scored, k, [F.desc("score"), "other"], within=["id"])


def _tiles(entries: DataFrame, count: int, hashing: LshConfig) -> DataFrame:
    """Hash buckets into batches. Shard oversized buckets, with one tile per pair of shards."""
    size = F.sum(F.ceil(F.octet_length("packed") / _BYTES_PER_MEMBER))
    buckets = entries.groupBy("cell").agg(
        F.ceil(2 * size / hashing.tile_size).alias("parts")
    )
    num_shards = F.col("parts")
    other_shard = F.col("partner")
    shard = F.pmod(F.xxhash64("id"), num_shards)
    batch = F.pmod(F.xxhash64("cell"), F.lit(math.ceil(16 * count / hashing.tile_size)))
    return (
        join_lookup(
            entries,
            materialize(buckets.filter(num_shards > 2), "large-cells"),
            ["cell"],
        )
        .withColumn(
            "partner", F.explode_outer(F.sequence(shard + 1, shard + num_shards - 1))
        )
        .withColumn("partner", other_shard % num_shards)
        .select(
            *entries.columns,
            F.when(F.isnull(num_shards), batch).otherwise(F.col("cell")).alias("batch"),
            (
                F.least(shard, other_shard) * num_shards
                + F.greatest(shard, other_shard)
            ).alias("tile"),
        )
    )


@dataclass(frozen=True)
class _TileSearch:
    """Search one tile's vectors for pairs with a score of at least ``floor``."""

    vectors: sparse.Vectors
    k: int
    floor: float
    hashing: LshConfig

    def run(self, members: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Return each vector's top ``k`` pairs, given vector indices and their bucket IDs."""
        distinct = np.unique(members)
        # Compare all pairs when the buckets overlap so much that brute force costs no more.
        if len(distinct) ** 2 <= 2 * len(members) * self.hashing.cell_size:
            return self._best(self._compare(distinct, len(distinct)))
        return self._best(
            self._in_cells(members, buckets, self.hashing.ladder(self.floor))
        )

    def _best(self, pair_batches: Iterable[np.ndarray]) -> np.ndarray:
        """Merge batches into each vector's top ``k`` pairs, using a bounded buffer."""
        buffer, size = [np.empty(0, _PAIR)], 0
        for pairs in pair_batches:
            buffer.append(pairs)
            if (size := size + len(pairs)) > _PAIRS_HELD:
                buffer = [self._cut(np.concatenate(buffer))]
                size = 0
        return self._cut(np.concatenate(buffer))

    def _in_cells(
        self, members: np.ndarray, buckets: np.ndarray, thresholds: list[float]
    ) -> Iterator[np.ndarray]:
        """Yield scored pairs for members that share a bucket."""
        bucket_ids, sizes = np.unique(buckets, return_counts=True)
        members = members[np.argsort(buckets, kind="stable")]
        ends = np.cumsum(sizes)
        is_large = sizes > self.hashing.cell_size
        for bucket_id, size, end in zip(
            bucket_ids[is_large], sizes[is_large], ends[is_large], strict=True
        ):
            yield from self._in_large_cell(
                np.unique(members[end - size : end]), int(bucket_id), thresholds
            )

        is_small = ~is_large & (sizes > 1)
        groups = np.repeat(
            np.cumsum(sizes[is_small]) // self.hashing.cell_size, sizes[is_small]
        )
        boundaries = np.flatnonzero(np.diff(groups)) + 1
        for group in map(
            np.unique, np.split(members[np.repeat(is_small, sizes)], boundaries)
        ):
            yield from self._compare(group, len(group))

    def _in_large_cell(
        self, members: np.ndarray, name: int, thresholds: list[float]
    ) -> Iterator[np.ndarray]:
        """Subdivide a bucket at the lowest threshold that saves work, or else score all pairs."""
        is_resolved = np.zeros(len(members), bool)
        min_size = self.hashing.cell_size
        for level, threshold in reversed(list(enumerate(thresholds))):
            num_bands, num_hashes = self.hashing.sizes(len(members), threshold)
            # Higher thresholds resolve fewer vectors, so they get a smaller cost budget.
            budget = len(members) / 2 ** (self.hashing.rungs - level)
            if num_bands * min_size > budget:
                continue
            signatures = (
                self.vectors.take(members)
                .signatures(num_bands, num_hashes, abs(name) + level)
                .T
            )
            _, sizes = np.unique(signatures, return_counts=True)
            if sizes @ np.maximum(sizes, min_size) > budget * len(members):
                continue
            band_results = (
                self._in_cells(members, band, thresholds[:level]) for band in signatures
            )
            yield (
                top_pairs := self._best(
                    pairs for band in band_results for pairs in band
                )
            )
            if level == self.hashing.rungs - 1:
                return
            matched, counts = np.unique(
                top_pairs["one"][top_pairs["score"] >= threshold], return_counts=True
            )
            is_resolved = np.isin(members, matched[counts == self.k])
            break
        queries = members[~is_resolved]
        yield from self._compare(np.append(queries, members[is_resolved]), len(queries))

    def _compare(self, members: np.ndarray, num_queries: int) -> Iterator[np.ndarray]:
        """Score the first ``num_queries`` members against all members, block by block."""
        blocks = np.split(
            members, range(_VECTORS_PER_BLOCK, len(members), _VECTORS_PER_BLOCK)
        )
        for i, left in enumerate(blocks[: math.ceil(num_queries / _VECTORS_PER_BLOCK)]):
            for right in blocks[i:]:
                scores = self.vectors.products(left, right)
                yield self._highest(scores, left, right)
                if right is not left:
                    yield self._highest(scores.T, right, left)

    def _highest(
        self, scores: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        # Keep 2 * k candidates because rounding may reorder close scores.
        i, j = sparse.top_k_per_row(scores, 2 * self.k, self.floor)
        pairs = np.empty(len(i), _PAIR)
        pairs["one"], pairs["other"], pairs["score"] = rows[i], columns[j], scores[i, j]
        return pairs

    def _cut(self, pairs: np.ndarray) -> np.ndarray:
        query_keys = pairs["one"].astype(np.int64) << 32
        _, unique_idx = np.unique(query_keys + pairs["other"], return_index=True)
        order = np.argsort(
            (query_keys - _quantize_scores(pairs["score"]))[unique_idx], kind="stable"
        )
        ranks = sparse.positions_in_runs(np.bincount(pairs["one"][unique_idx]))
        return pairs[unique_idx[order[ranks < self.k]]]


def _collision_probability(score: float) -> float:
    """Return the probability that a typical pair with this score collides on a single hash."""
    return min(score / (2 - score), 0.99)


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * _POINTS + 0.5).astype(np.int16)
