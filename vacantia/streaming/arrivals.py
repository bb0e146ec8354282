"""Incremental micro-batch processing with exactly-once output.

Spark replays an interrupted micro-batch with the same batch ID, so all writes in this module are
idempotent. The batch ID is stored in the ``arrival`` partition column.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vacantia.operators.relational import first_per_key, join_lookup
from vacantia.runtime import folders
from vacantia.runtime.outputs import save_table
from vacantia.runtime.scratch import releasing_scratch
from vacantia.runtime.session import is_local, preferred_settings
from vacantia.sources.partitioned import empty_table

# There is no watermark, so state is never evicted and must be kept on disk instead of the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def process_available(
    stream: DataFrame, checkpoint: str, batch_handler: Callable[[DataFrame, int], None]
) -> None:
    """Call ``batch_handler(batch_df, batch_id)`` for each unprocessed micro-batch, then stop.

    For a streaming aggregation, ``batch_df`` contains the groups updated by that micro-batch.
    """
    spark = stream.sparkSession
    # The state partition count is fixed on the first run, when a cluster may still be scaling up.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, 1 if is_local(spark) else 200
    )
    settings = _ROCKSDB_STATE_STORE_CONF | {
        "spark.sql.shuffle.partitions": str(num_partitions)
    }
    writer = stream.writeStream.foreachBatch(
        releasing_scratch()(batch_handler)
    ).trigger(availableNow=True)
    with preferred_settings(spark, settings):
        query = writer.start(outputMode="update", checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for writing to multiple sinks, and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def with_batch_timestamp(stream: DataFrame) -> DataFrame:
    """Add ``arrived_at``, which is constant within a micro-batch and stable across replays."""
    return stream.withColumn("arrived_at", F.current_timestamp())


def is_first_seen_in_batch() -> Column:
    """Return an aggregate over ``arrived_at`` that is true only in a group's first micro-batch."""
    return F.min("arrived_at") == F.max("arrived_at")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, this partially aggregates before the shuffle, so a heavily
    duplicated row doesn't overload one task.
    """
    grouped = with_batch_timestamp(stream).groupBy(*stream.columns)
    return (
        grouped.agg(is_first_seen_in_batch().alias("_first"))
        .filter("_first")
        .drop("_first")
    )


@dataclass(frozen=True)
class MicroBatchLog:
    """An append-only Parquet table with one partition per micro-batch."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, overwriting any output from an interrupted attempt."""
        if batch_id < max(self.arrivals(), default=0):
            raise ValueError(
                f"{self.path} is ahead of the stream, so it has another checkpoint."
            )
        save_table(df.to(self.schema), self._folder(batch_id))
        # Use a custom commit marker because Spark's _SUCCESS marker can be disabled.
        folders.write_text(self.spark, f"{self._folder(batch_id)}/_COMPLETE")

    def arrivals(self) -> list[int]:
        """Return the IDs of committed micro-batches in ascending order."""
        committed_dirs = folders.list_subfolders_containing(
            self.spark, self.path, "_COMPLETE"
        )
        return sorted(int(name.removeprefix("arrival=")) for name in committed_dirs)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given micro-batches (default: all committed), with their IDs in ``arrival``."""
        paths = [
            self._folder(batch_id)
            for batch_id in (self.arrivals() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return empty_table(self.spark, self.schema).withColumn("arrival", F.lit(0))
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/arrival={batch_id}"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table with one current row per key, stored as a changelog of micro-batches.

    A full snapshot is written every ``full_copy_every`` micro-batches, so a read merges at most
    that many partitions.
    """

    log: MicroBatchLog
    keys: Sequence[str]
    full_copy_every: int = 16

    def read(self, before: float = float("inf")) -> DataFrame:
        """Return the latest row per key, optionally limited to batch IDs below ``before``."""
        batch_ids = [batch_id for batch_id in self.log.arrivals() if batch_id < before]
        snapshot_id = max(filter(self._is_full_copy, batch_ids), default=0)
        ids_to_merge = [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]
        versions = self.log.read(ids_to_merge)
        return (
            self._latest(versions)
            if len(ids_to_merge) > 1
            else versions.drop("arrival")
        )

    def upsert(
        self, changes: DataFrame, batch_id: int, add: Sequence[str] = ()
    ) -> None:
        """Upsert one row per key. Columns in ``add`` increment the stored values."""
        existing = self.read(before=batch_id)
        if add:
            previous_totals = existing.select(
                *self.keys, F.struct(*add).alias("_so_far")
            )
            changes = join_lookup(changes, previous_totals, self.keys).withColumns(
                {name: F.col(name) + F.zeroifnull(f"_so_far.{name}") for name in add}
            )
        if batch_id > 0 and self._is_full_copy(batch_id):
            new_versions = changes.select(
                *existing.columns, F.lit(batch_id).alias("arrival")
            )
            changes = self._latest(
                existing.withColumn("arrival", F.lit(0)).union(new_versions)
            )
        self.log.write(changes, batch_id)

    def _is_full_copy(self, batch_id: int) -> bool:
        return batch_id % self.full_copy_every == 0

    def _latest(self, versions: DataFrame) -> DataFrame:
        return first_per_key(versions, self.keys, [-F.col("arrival")]).drop("arrival")
