"""Skew-tolerant joins, deduplication and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.runtime.scratch import materialize

# Broadcast limits for ``join_skewed_lookup``: maximum row count and maximum key size in bytes.
_POPULAR_ROWS = 200_000
_POPULAR_KEY_BYTES = 100

# A key is hot if its row count exceeds both this fraction of an average partition and this minimum.
_HOT_SHARE = 0.1
_HOT_ROWS = 1_000
_SLOTS_PER_TASK = 100


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all the given columns are non-null, using filters that can be pushed down."""
    for column in columns:
        rows = rows.filter(F.isnotnull(column))
    return rows


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, using null-safe equality.

    There is no broadcast hint: Spark broadcasts the lookup if it is small enough. Otherwise it
    shuffles, and adaptive query execution splits a hot key in ``rows`` across several tasks. That
    only works if both inputs come directly from a shuffle. Null-safe join keys guarantee this,
    because no aggregation before or after the join can share their partitioning.
    """
    aliases = {key: f"_side_{key}" for key in keys}
    condition = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_skewed_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], frequency_order: Column
) -> DataFrame:
    """Inner-join ``rows`` to a materialized lookup of numeric values per key, such as a vocabulary.

    A small lookup is broadcast in full. For a larger one, only the most frequent keys are
    broadcast. They cover nearly all rows and all the skew, so only the long tail is shuffled.
    """
    keys = list(keys)
    is_short_key = F.octet_length(F.concat_ws("", *keys)) <= _POPULAR_KEY_BYTES
    row_count, short_key_count = lookup.agg(
        F.count("*"), F.count_if(is_short_key)
    ).first()
    if row_count == short_key_count <= _POPULAR_ROWS:
        return rows.join(F.broadcast(lookup), keys)
    hot_lookup = (
        lookup.filter(is_short_key).orderBy(frequency_order).limit(_POPULAR_ROWS)
    )
    hot_lookup = F.broadcast(materialize(hot_lookup, "popular-keys"))
    tail_matches = rows.join(hot_lookup, keys, "left_anti").join(
        lookup.hint("merge"), keys
    )
    return rows.join(hot_lookup, keys).union(tail_matches)


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ascending ``order`` (nulls first), with optional aggregates.

    Partial aggregation means each task shuffles only one row per key, however many it reads.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_columns), F.struct(*order)).alias("_first")
    grouped = rows.groupBy(*keys).agg(first_row, *aggregates)
    original_columns = [
        name if name in keys else f"_first.{name}" for name in rows.columns
    ]
    return grouped.select(*original_columns, *grouped.columns[len(keys) + 1 :])


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a non-null boolean column that flags keys with too many rows for a single task.

    This eagerly scans the key columns. Keys are counted by hash bucket to keep the aggregation
    small, so a key that shares a bucket with a hot key is also flagged.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_SLOTS_PER_TASK * num_partitions))
    counts = rows.groupBy(bucket.alias("slot")).count()
    threshold = F.greatest(
        total(counts, F.sum("count")) * _HOT_SHARE / num_partitions, F.lit(_HOT_ROWS)
    )
    return bucket.isin(
        [row.slot for row in counts.filter(F.col("count") > threshold).collect()]
    )


def top_k_rows(
    rows: DataFrame, k: int, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, with a 1-based ``rank``.

    Each task limits its own rows to ``k`` per group before the shuffle.
    """
    if not within:
        rows = rows.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` to each row, overall or per group. ``order`` must have no ties.

    A window would send a whole group to one task. Instead, the rows are range-partitioned and
    numbered within each partition, and only the partition sizes are combined to compute offsets.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    ordered = materialize(
        rows.orderBy(*within, *order).withColumns(id_columns), "ordered"
    )
    partition_stats = ordered.groupBy(*within, "_range").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    # This window holds only one row per range partition.
    last_position = F.sum("size").over(Window.partitionBy(*within).orderBy("_range"))
    offsets = partition_stats.select(
        *within, "_range", (last_position - F.col("last_serial")).alias("_shift")
    )
    return join_lookup(ordered, offsets, [*within, "_range"]).select(
        *rows.columns, (F.col("_serial") + F.col("_shift")).alias("position")
    )


def total(rows: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of ``rows`` as a scalar subquery."""
    return rows.agg(aggregate).scalar()
