"""Benchmark contamination detection using size-partitioned MinHash containment search.

An item contained in a long document has a very low Jaccard similarity with it, and the value
depends on both sizes. Items and documents are therefore partitioned by size. For each pair of
partitions, the containment threshold is converted to a Jaccard threshold and the shortest
sufficient signature is used (Zhu, Nargesian, Pu and Miller, "LSH Ensemble", 2016).

Signatures use one-permutation MinHash: the hash range is split into bins, each keeping its minimum
shingle hash (Li, Owen and Zhang, 2012). At such low similarities, each bin is its own LSH band.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, expm1

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_sums,
    to_lists,
)
from vacantia.llm.corpus import select_id_and_text, exclude_ids
from vacantia.llm.text import (
    SHINGLE_BITS,
    Tokenizer,
    Tokens,
    distinct_shingles,
    ngrams,
    iter_text_batches,
)
from vacantia.operators.relational import filter_not_null
from vacantia.runtime.scratch import materialize

_MATCHES_SCHEMA = "doc_id bigint, item_id bigint, containment double"

# Partition p holds the sets of 2**(p - 1) to 2**p - 1 shingles.
_NUM_SIZE_PARTITIONS = 33


@dataclass(frozen=True)
class ContainmentSettings:
    """Settings for benchmark leak detection.

    An item has leaked if at least a ``threshold`` fraction of its shingles appear anywhere in a
    document. ``miss_rate`` bounds the false negative rate for pairs at the threshold. Items are
    searched in blocks of about ``block_shingles`` shingles to bound the broadcast size.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    block_shingles: int = 2_000_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                "The threshold and the miss rate must lie between 0 and 1."
            )

    def bin_width(self, item_partition: int, doc_partition: int) -> int:
        """Return the largest bin width (shortest signature) that satisfies ``miss_rate``."""
        item_size = 2 ** (item_partition - 1)
        doc_size = 2**doc_partition
        intersection = self.threshold * item_size
        union = doc_size + 2 * item_size - intersection
        for bits in range(SHINGLE_BITS):
            load_factor = union / 2**bits
            p_no_band_match = (1 - intersection / union) ** 2**bits
            # Once most bins are empty, a match depends on a shared shingle being its bin's minimum.
            p_no_shared_minimum = (1 + expm1(-load_factor) / load_factor) ** ceil(
                intersection
            )
            if max(p_no_band_match, p_no_shared_minimum) <= self.miss_rate:
                return 1 << (SHINGLE_BITS - bits)
        return 1

    def shingle_sets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
        tokenize = Tokenizer()
        for batch, texts in iter_text_batches(batches):
            yield batch, distinct_shingles(ngrams(tokenize(texts), self.shingle_words))[
                0
            ]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return a ``doc_id, item_id, containment`` row for each benchmark item found in a document.

    ``benchmark`` has ``item_id`` and ``text`` columns. ``containment`` is the exact fraction of the
    item's distinct shingles present in the document, ignoring case and punctuation. Null text and
    text shorter than one shingle never match. Duplicate items count once, while duplicate documents
    are each reported. Null IDs are preserved and extra columns are ignored. The documents are
    never shuffled.
    """

    def shingle_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingles in settings.shingle_sets(batches):
            yield pa.record_batch(
                {"item_id": batch["item_id"], "shingles": to_lists(*shingles)}
            )

    items = benchmark.select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")
    )
    items = items.distinct().mapInArrow(
        shingle_items, "item_id bigint, shingles array<bigint>"
    )
    items = materialize(items.filter(F.size("shingles") > 0), "benchmark-shingles")
    total_shingles = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    num_blocks = max(1, ceil(total_shingles / settings.block_shingles))
    block_id = F.pmod(F.xxhash64("item_id", "shingles"), F.lit(num_blocks))
    block_matches = (
        _search_block(documents, items.filter(block_id == i), settings)
        for i in range(num_blocks)
    )
    return reduce(DataFrame.union, block_matches)


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop contaminated documents, and rows with a null ID since they cannot be verified as clean."""
    return exclude_ids(
        filter_not_null(documents, "doc_id"), find_leaks(documents, benchmark, settings)
    )


def _search_block(
    documents: DataFrame, items: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Broadcast one block of benchmark items and match it against all documents."""
    items_broadcast = documents.sparkSession.sparkContext.broadcast(items.toArrow())

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _LshEnsemble(
            items_broadcast.value["shingles"].combine_chunks(), settings
        )
        item_ids = items_broadcast.value["item_id"].combine_chunks()
        for batch, shingles in settings.shingle_sets(batches):
            for row, candidates in index.candidates(shingles):
                doc_shingles = shingles.hashes[
                    shingles.bounds[row] : shingles.bounds[row + 1]
                ]
                containment = index.containment(candidates, doc_shingles)
                if len(leaked := np.flatnonzero(containment >= settings.threshold)):
                    yield pa.record_batch(
                        {
                            "doc_id": pa.repeat(batch["doc_id"][row], len(leaked)),
                            "item_id": item_ids.take(candidates[leaked]),
                            "containment": containment[leaked],
                        }
                    )

    matches = materialize(
        select_id_and_text(documents).mapInArrow(search_batches, _MATCHES_SCHEMA),
        "leaks",
    )
    items_broadcast.destroy()
    return matches


def _assign_size_partitions(shingle_sets: Tokens) -> np.ndarray:
    """Return the size partition of each shingle's set."""
    sizes = np.diff(shingle_sets.bounds)
    return np.repeat(np.frexp(sizes)[1], sizes)


def _bin_minimum_bounds(shingle_sets: Tokens) -> np.ndarray:
    """Return, for each shingle, an upper bound on the bin widths at which it is its bin's minimum.

    Sets must be sorted. A shingle is the minimum when it differs from its predecessor in a bin
    index bit, so this one array encodes a set's signatures of every length.
    """
    width_bounds = shingle_sets.hashes ^ np.roll(shingle_sets.hashes, 1)
    width_bounds[shingle_sets.bounds[:-1][np.diff(shingle_sets.bounds) > 0]] = (
        1 << SHINGLE_BITS
    )
    return width_bounds


class _LshEnsemble:
    """LSH index over a block of items, with one sorted signature table per size partition."""

    def __init__(self, items: pa.ListArray, settings: ContainmentSettings) -> None:
        self._items = Tokens(
            items.flatten().to_numpy().view(np.uint64),
            lengths_to_offsets(items.value_lengths().to_numpy()),
        )
        partitions = _assign_size_partitions(self._items)
        width_bounds = _bin_minimum_bounds(self._items)
        item_idx = parent_indices(self._items.bounds)
        self._tables = []
        for partition in np.unique(partitions).tolist():
            widths = [
                settings.bin_width(partition, doc_partition)
                for doc_partition in range(_NUM_SIZE_PARTITIONS)
            ]
            shingle_idx = np.flatnonzero(partitions == partition)
            shingle_idx = shingle_idx[np.argsort(self._items.hashes[shingle_idx])]
            table = (
                self._items.hashes[shingle_idx],
                width_bounds[shingle_idx],
                item_idx[shingle_idx],
            )
            self._tables.append((np.array(widths, np.uint64), *table))

    def candidates(self, documents: Tokens) -> Iterator[tuple[int, np.ndarray]]:
        """For each size partition, yield document rows with the items that match them in any bin."""
        partitions = _assign_size_partitions(documents)
        width_bounds = _bin_minimum_bounds(documents)
        doc_idx = parent_indices(documents.bounds)
        for widths, item_hashes, item_width_bounds, item_idx in self._tables:
            min_idx = np.flatnonzero(width_bounds >= widths[partitions])
            match_starts = np.searchsorted(item_hashes, documents.hashes[min_idx])
            is_match = (
                item_hashes.take(match_starts, mode="clip") == documents.hashes[min_idx]
            )
            min_idx = min_idx[is_match]
            match_starts = match_starts[is_match]
            match_counts = (
                np.searchsorted(item_hashes, documents.hashes[min_idx], "right")
                - match_starts
            )
            rows, starts = np.unique(doc_idx[min_idx], return_index=True)
            for row, start, end in zip(
                rows.tolist(), starts, [*starts[1:], len(min_idx)]
            ):
                entries = concat_ranges(
                    match_starts[start:end], match_counts[start:end]
                )
                bin_matches = entries[
                    item_width_bounds[entries] >= widths[partitions[min_idx[start]]]
                ]
                yield row, np.unique(item_idx[bin_matches])

    def containment(self, items: np.ndarray, doc_shingles: np.ndarray) -> np.ndarray:
        """Return the exact fraction of each item's shingles found in the sorted ``doc_shingles``."""
        sizes = self._items.bounds[items + 1] - self._items.bounds[items]
        item_shingles = self._items.hashes[
            concat_ranges(self._items.bounds[items], sizes)
        ]
        is_match = (
            doc_shingles.take(np.searchsorted(doc_shingles, item_shingles), mode="clip")
            == item_shingles
        )
        return row_sums(is_match, lengths_to_offsets(sizes)) / sizes
