"""Shuffle rows uniformly at random into shards of exact sizes, using a single exchange.

The table is split into source partitions, and each shard into target partitions ("pieces"). The
row counts sent from each source to each piece form a matrix sampled from the hypergeometric
distribution, matching a uniform permutation. Each source permutes its rows and distributes them by
these counts, and each piece permutes the rows it receives (Gustedt, "Efficient Sampling of Random
Permutations", 2008).

A source is a fixed range of stored rows, and all sampling is determined by the seed. A retried task
therefore routes every row exactly as the first attempt did, however Spark splits the files.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacantia.operators.relational import join_lookup
from vacantia.runtime.scratch import materialize

# Rows per source or piece, raised to the square root of the total row count if that is larger, so
# the number of partitions grows no faster than their size.
_LEAST_STRIDE = 2048


def shard_parquet(
    spark: SparkSession, path: str, shards: int, seed: int = 0
) -> DataFrame:
    """Read the Parquet table at ``path`` and assign each row a zero-based ``shard`` and ``slot``.

    Shard sizes differ by at most one, with larger shards first, and slots are contiguous within a
    shard. All permutations are equally likely. Assignment ignores row values, so nulls, duplicates
    and hot keys have no effect, and an empty table returns no rows. Existing ``shard`` or ``slot``
    columns are overwritten.
    """
    return _shuffle(spark.read.parquet(path), shards, seed)


def shard_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Like ``shard_parquet``, but materialize a DataFrame first to get stable row positions."""
    return _shuffle(materialize(rows, "unshuffled"), shards, seed)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True)
class Exchange:
    """A plan for routing rows from sources to pieces, each holding up to ``stride`` rows."""

    rows: int
    shards: int
    stride: int
    seed: int

    @property
    def pieces_per_shard(self) -> int:
        return max(1, -(-self.rows // (self.shards * self.stride)))

    def piece_sizes(self) -> np.ndarray:
        """Return the row count of every piece, ordered by shard."""
        shard_sizes = (
            self.rows + self.shards - 1 - np.arange(self.shards)
        ) // self.shards
        piece_offsets = np.arange(self.pieces_per_shard) * self.stride
        return np.clip(shard_sizes[:, None] - piece_offsets, 0, self.stride).reshape(-1)

    def counts(self, source: int) -> np.ndarray:
        """Compute one row of the communication matrix without building the full matrix.

        The source range is bisected repeatedly, sampling how piece capacities split between the
        halves. Each split is seeded by its range, so every task draws the same sample for it.
        """
        start = 0
        end = -(-self.rows // self.stride)
        capacities = self.piece_sizes()
        while end - start > 1:
            middle = (start + end) // 2
            rng = np.random.default_rng([self.seed, start, end])
            left_counts = draw_hypergeometric(
                rng, capacities, (middle - start) * self.stride
            )
            if source < middle:
                end, capacities = middle, left_counts
            else:
                start = middle
                capacities = capacities - left_counts
        return capacities

    def destinations(self, source: int) -> np.ndarray:
        """Return the destination piece for each row of a source."""
        counts = self.counts(source)
        rng = np.random.default_rng([self.seed, source, source + 1])
        return rng.permutation(np.repeat(np.arange(len(counts)), counts))


def draw_hypergeometric(
    random: np.random.Generator, category_counts: np.ndarray, size: int
) -> np.ndarray:
    """Sample ``size`` items without replacement and return the count per category.

    Takes a Bernoulli sample, then recursively removes the surplus or draws the shortfall. Each step
    treats all items equally, so the result is exact, even beyond NumPy's limit of 10**9 items.
    """
    if size == 0:
        return np.zeros_like(category_counts)
    sampled = random.binomial(category_counts, size / category_counts.sum())
    surplus = int(sampled.sum()) - size
    if surplus >= 0:
        return sampled - draw_hypergeometric(random, sampled, surplus)
    return sampled + draw_hypergeometric(random, category_counts - sampled, -surplus)


def _shuffle(scan_df: DataFrame, shards: int, seed: int) -> DataFrame:
    if shards < 1 or seed < 0:
        raise ValueError("There must be a shard, and the seed must not be negative.")
    indexed_df, row_count = _with_row_index(scan_df)
    exchange = Exchange(row_count, shards, max(_LEAST_STRIDE, isqrt(row_count)), seed)

    @F.arrow_udf("bigint")
    def assign_piece(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_destinations = lru_cache(maxsize=2)(exchange.destinations)
        for positions in batches:
            sources, offsets = np.divmod(positions.to_numpy(), exchange.stride)
            pieces = np.empty(len(sources), np.int64)
            for source in np.unique(sources).tolist():
                pieces[sources == source] = get_destinations(source)[
                    offsets[sources == source]
                ]
            yield pa.array(pieces)

    shuffle_window = Window.partitionBy("piece").orderBy(
        F.xxhash64(F.lit(seed), "position")
    )
    pieces_per_shard = exchange.pieces_per_shard
    shard = F.expr(f"piece div {pieces_per_shard}").cast("int")
    slot = (
        F.col("piece") % pieces_per_shard * exchange.stride
        + F.row_number().over(shuffle_window)
        - 1
    )
    output_row = F.col("row").withField("shard", shard).withField("slot", slot)
    assigned_df = indexed_df.withColumn("piece", assign_piece("position"))
    return assigned_df.select(output_row.alias("row")).select("row.*")


def _with_row_index(scan_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a zero-based global index in file and row order, and the row count."""
    metadata = scan_df.metadataColumn("_metadata")
    df = scan_df.select(
        F.struct("*").alias("row"),
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("index"),
    )
    # This unpartitioned window only processes one row per file.
    cumulative_count = F.sum("count").over(Window.orderBy("file"))
    file_counts = materialize(
        df.groupBy("file").count().withColumn("end", cumulative_count), "file-sizes"
    )
    position = F.col("end") - F.col("count") + F.col("index")
    df = join_lookup(df, file_counts, ["file"], "inner").select(
        "row", position.alias("position")
    )
    return df, file_counts.agg(F.max("end")).first()[0] or 0
