"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash", 2020).

Darts are pseudorandom points in a per-element (weight, rank) plane. They are generated by hashing,
so they are identical across sets. A dart hits a set if its weight is below the element's weight.
Each dart is assigned to one signature bucket, which keeps its minimum-rank hit. Two signatures
match in a bucket with probability equal to the sets' weighted Jaccard similarity.

Darts are generated only up to the rank expected to fill every bucket. For n elements and k
buckets, this takes about n + k log k steps instead of n * k.
"""

from math import e, factorial, log

import numpy as np

from vacantia.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    mix64,
    parent_indices,
    concat_ranges,
    row_sums,
)

# CDF of the number of darts per unit area: Poisson with mean 1.
_POISSON_CDF = np.cumsum([1 / (e * factorial(k)) for k in range(18)])

_ELEMENT_BATCH_SIZE = 1 << 14


def dart_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return one signature per set, holding the minimum dart rank in each bucket.

    ``elements`` are hashes and ``weights`` are their counts. Ranks are random enough to serve as
    dart fingerprints. An empty set has infinite ranks.
    """
    set_idx = parent_indices(offsets)
    total_weights = row_sums(weights, offsets)
    min_ranks = np.full((len(total_weights), num_buckets), np.inf)
    target_hits = num_buckets * (log(num_buckets) + 2)
    while len(set_idx):
        for start in range(0, len(set_idx), _ELEMENT_BATCH_SIZE):
            batch = slice(start, start + _ELEMENT_BATCH_SIZE)
            rank_limits = target_hits / total_weights[set_idx[batch]]
            element_idx, ranks, buckets = _generate_darts(
                elements[batch], weights[batch], rank_limits, num_buckets
            )
            np.minimum.at(
                min_ranks.reshape(-1),
                set_idx[batch][element_idx] * num_buckets + buckets,
                ranks,
            )
        has_empty_bucket = np.isinf(min_ranks).any(axis=1)[set_idx]
        elements = elements[has_empty_bucket]
        weights = weights[has_empty_bucket]
        set_idx = set_idx[has_empty_bucket]
        target_hits *= 2
    return min_ranks


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and bucket of each dart below the weight and rank limits."""
    # Region v of an element spans the weights from 2**v - 1 to 2**(v + 1) - 1.
    region_counts = np.frexp(weights)[1]
    element_idx = np.repeat(np.arange(len(elements)), region_counts)
    heights = 1 << concat_ranges(0, region_counts)
    region_seeds = elements[element_idx] + heights.view(np.uint64) * np.uint64(
        MIX_MULTIPLIERS[0]
    )

    # Split each region along the rank axis into cells of unit area.
    cell_counts = np.ceil(rank_limits[element_idx] * heights).astype(np.int64)
    region_idx = np.repeat(np.arange(len(cell_counts)), cell_counts)
    cell_positions = concat_ranges(0, cell_counts)
    cell_seeds = mix64(
        region_seeds[region_idx]
        + cell_positions.view(np.uint64) * np.uint64(GOLDEN_GAMMA)
    )

    dart_counts = np.searchsorted(_POISSON_CDF, _uniform(cell_seeds))
    cell_idx = np.repeat(np.arange(len(dart_counts)), dart_counts)
    rank_hashes = mix64(
        cell_seeds[cell_idx] + concat_ranges(0, dart_counts).view(np.uint64)
    )
    weight_hashes = mix64(rank_hashes)
    region_idx = region_idx[cell_idx]
    element_idx = element_idx[region_idx]
    heights = heights[region_idx]
    ranks = (cell_positions[cell_idx] + _uniform(rank_hashes)) / heights
    dart_weights = heights - 1 + _uniform(weight_hashes) * heights
    hits = np.flatnonzero(
        (dart_weights < weights[element_idx]) & (ranks < rank_limits[element_idx])
    )
    buckets = (weight_hashes[hits] & np.uint64(0xFFFFFFFF)).view(
        np.int64
    ) * num_buckets >> 32
    return element_idx[hits], ranks[hits], buckets


def _uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53
