"""Corpus table schemas and readers, plus document transformations shared across operators."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacantia.llm.text import Tokenizer, Tokens, iter_text_batches
from vacantia.operators.relational import join_lookup, filter_not_null
from vacantia.runtime.scratch import materialize
from vacantia.runtime.session import set_default_arrow_batch_size

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
}

# Maximum number of IDs to broadcast. At this limit the hash table takes about 50 MB.
_BROADCAST_IDS = 2_000_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a single Parquet file or a directory of Parquet files."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def get_positive_example_ids(labels: DataFrame) -> DataFrame:
    """Return the IDs of documents labelled as high quality and not labelled as toxic."""
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions; default to small Arrow batches."""
    set_default_arrow_batch_size(documents.sparkSession)
    return documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is in ``ids``. Evaluates ``ids`` twice."""
    return documents.join(_broadcast_if_small(ids), "doc_id", "left_semi")


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is null or not in ``ids``. Evaluates ``ids`` twice."""
    return documents.join(_broadcast_if_small(ids), "doc_id", "left_anti")


def split_by_ids(documents: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``filter_by_ids`` and ``exclude_ids`` results, reusable with at most one shuffle."""
    if ids.count() <= _BROADCAST_IDS:
        return filter_by_ids(documents, ids), exclude_ids(documents, ids)
    id_lookup = (
        filter_not_null(ids, "doc_id")
        .select("doc_id", F.lit(True).alias("is_listed"))
        .distinct()
    )
    flagged = materialize(join_lookup(documents, id_lookup, ["doc_id"]), "marked-texts")
    splits = flagged.filter(F.isnotnull("is_listed")), flagged.filter(
        F.isnull("is_listed")
    )
    return splits[0].drop("is_listed"), splits[1].drop("is_listed")


def with_flags(documents: DataFrame, flags: DataFrame) -> DataFrame:
    """Left join a few boolean flag columns on ``doc_id``. Evaluates ``flags`` twice."""
    return documents.join(
        _broadcast_if_small(flags, *flags.drop("doc_id").columns), "doc_id", "left"
    )


def _broadcast_if_small(ids: DataFrame, *flag_cols: str) -> DataFrame:
    """Broadcast the non-null IDs if they are within the limit, to avoid shuffling the documents."""
    ids = filter_not_null(ids.select("doc_id", *flag_cols), "doc_id")
    return F.broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the longest text and dropping rows with a null ID."""
    order_by = [F.length("row.text").desc(), F.xxhash64("row.text")]
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(*order_by))
    rows = filter_not_null(documents, "doc_id").select(
        "doc_id", F.struct("*").alias("row")
    )
    return (
        rows.withColumn("place", row_number).filter(F.col("place") == 1).select("row.*")
    )


class CountSpec(NamedTuple):
    """Specification of the features to count for a model.

    ``slots_of`` maps tokens to slot indices, ``slots`` is the total number of slots, and
    ``condition`` selects the rows to count.
    """

    slots_of: Callable[[Tokens], np.ndarray]
    slots: int
    condition: Column | bool = True


def aggregate_slot_counts(documents: DataFrame, **specs: CountSpec) -> DataFrame:
    """Count slots over verbatim tokens, with one row per used ``slot`` and one column per spec.

    All specs are computed in a single pass, with partial aggregation in each task.
    """
    slot_fns = {name: spec.slots_of for name, spec in specs.items()}
    sizes = {name: spec.slots for name, spec in specs.items()}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = Tokenizer(verbatim=True)
        totals = {
            name: np.zeros(num_slots, np.int64) for name, num_slots in sizes.items()
        }
        for batch, texts in iter_text_batches(batches):
            tokens = tokenize(texts)
            for name, slot_fn in slot_fns.items():
                np.add.at(totals[name], slot_fn(tokens.of(np.asarray(batch[name]))), 1)
        for name, counts in totals.items():
            used_slots = np.flatnonzero(counts)
            columns = dict.fromkeys(totals, np.zeros_like(used_slots)) | {
                name: counts[used_slots]
            }
            yield pa.record_batch({"slot": used_slots, **columns})

    mask_cols = (
        F.lit(spec.condition).eqNullSafe(True).alias(name)
        for name, spec in specs.items()
    )
    schema = ", ".join(f"{name} bigint" for name in ("slot", *specs))
    partial_counts = documents.select(
        F.col("text").cast("string"), *mask_cols
    ).mapInArrow(count_partition, schema)
    return partial_counts.groupBy("slot").agg(
        *(F.sum(name).alias(name) for name in specs)
    )


def collect_dense_counts(
    counts: DataFrame, names: list[str], num_slots: int
) -> np.ndarray:
    """Collect the named columns of ``aggregate_slot_counts`` into a dense array.

    The result has shape ``(len(names), num_slots)`` regardless of corpus size.
    """
    table = counts.filter(F.col("slot") < num_slots).select("slot", *names).toArrow()
    totals = np.zeros((len(names), num_slots), np.int64)
    totals[:, table["slot"].to_numpy()] = [table[name].to_numpy() for name in names]
    return totals


def count_slots(
    groups: list[DataFrame], slot_fn: Callable[[Tokens], np.ndarray], num_slots: int
) -> np.ndarray:
    """Return a dense matrix of slot counts with one row per group of documents."""
    group_counts = (
        aggregate_slot_counts(group, tokens=CountSpec(slot_fn, num_slots))
        for group in groups
    )
    return np.vstack(
        [collect_dense_counts(counts, ["tokens"], num_slots) for counts in group_counts]
    )
