"""Sparse TF-IDF vector operations. A vector holds sorted term IDs, term counts and a norm.

A term's weight is its count times its IDF, divided by the norm. Tasks can reconstruct the exact
weights from these values, so a serialized vector needs only about three bytes per term.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms per matrix multiplication. Bounds task memory regardless of text length.
_WORDS_PER_BLOCK = 4096


@dataclass(frozen=True)
class IdfTable:
    """IDF lookup by term ID range: ``values[i]`` applies to the range starting at ``firsts[i]``."""

    firsts: np.ndarray
    values: np.ndarray

    def of(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the IDF of each term ID."""
        return self.values[np.searchsorted(self.firsts, term_ids, "right") - 1]


def pack_term_counts(term_ids: Column | str, counts: Column | str) -> Column:
    """Encode interleaved term IDs and counts as varints (7 data bits plus a continuation bit)."""

    @F.arrow_udf("binary")
    def encode(term_lists: pa.Array, count_lists: pa.Array) -> pa.Array:
        values = np.column_stack([term_lists.flatten(), count_lists.flatten()]).ravel()
        widths = 1 + np.searchsorted(128 ** np.arange(1, 9), values, "right")
        shifted = np.repeat(values, widths) >> 7 * positions_in_runs(widths)
        data = (shifted & 127 | (shifted > 127) << 7).astype(np.uint8)
        offsets = _offsets(widths)[2 * _offsets(term_lists.value_lengths().to_numpy())]
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(term_lists), buffers)

    return encode(term_ids, counts)


def signatures(
    packed_col: str, norm_col: str, idf: IdfTable, num_bands: int, band_size: int
) -> Column:
    """Compute ``Vectors.signatures`` for each row as an array column."""

    @F.arrow_udf("array<bigint>")
    def compute_signatures(vectors: pa.Array, norms: pa.Array) -> pa.Array:
        band_hashes = Vectors.unpack(vectors, norms, idf).signatures(
            num_bands, band_size, seed=0
        )
        offsets = np.arange(0, band_hashes.size + 1, num_bands, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, band_hashes.ravel())

    return compute_signatures(packed_col, norm_col)


@dataclass(frozen=True)
class Vectors:
    """In-memory sparse vectors in CSR layout. Vector ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    words: np.ndarray
    weights: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Array, norms: pa.Array, idf: IdfTable) -> "Vectors":
        """Decode the output of ``pack_term_counts``. All vectors must be non-empty."""
        row_bytes = packed.to_pylist()
        data = np.frombuffer(b"".join(row_bytes), np.uint8)
        byte_offsets = np.append(0, np.flatnonzero(data < 128) + 1)
        values = np.add.reduceat(
            (data & 127) << 7 * positions_in_runs(np.diff(byte_offsets)),
            byte_offsets[:-1],
        )
        offsets = (
            np.searchsorted(
                byte_offsets, _offsets(np.fromiter(map(len, row_bytes), int))
            )
            // 2
        )
        term_ids = values[::2].copy()
        counts = values[1::2]
        weights = (
            counts * idf.of(term_ids) / np.repeat(norms.to_numpy(), np.diff(offsets))
        )
        return cls(offsets, term_ids, weights)

    def take(self, rows: np.ndarray) -> "Vectors":
        """Return the vectors at the given row indices."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        indices = np.repeat(self.offsets[rows], sizes) + positions_in_runs(sizes)
        return Vectors(_offsets(sizes), self.words[indices], self.weights[indices])

    def signatures(self, num_bands: int, band_size: int, seed: int) -> np.ndarray:
        """Return one hash per LSH band. Vectors that share more weight collide more often.

        Uses weighted MinHash (Moulton and Jiang, 2018). Each hash function derives an exponential
        sample from the term ID, scales it down by the term's weight, and selects the term with
        the smallest sample.
        """
        multipliers = (
            np.random.default_rng(seed).integers(
                0, 2**64, (num_bands, band_size), np.uint64
            )
            | 1
        )
        unique_terms, codes = _renumber(self.words)
        term_hashes = _splitmix64(unique_terms.view(np.uint64))
        scales = self.weights**-2
        starts = self.offsets[:-1]
        sizes = np.diff(self.offsets)
        band_hashes = np.zeros((len(sizes), num_bands), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            samples = (-np.log((term_hashes * multiplier + 0.5) / 2.0**64))[
                codes
            ] * scales
            argmins = np.flatnonzero(
                samples == np.repeat(np.minimum.reduceat(samples, starts), sizes)
            )
            band_hashes[:, band] += (
                term_hashes[codes[argmins[np.searchsorted(argmins, starts)]]]
                * multiplier
            )
        return band_hashes.view(np.int64)

    def products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the float32 matrix of dot products between two sets of row indices.

        ``left`` and ``right`` must be the same object or disjoint. Self-products are set to 0.
        """
        vectors = self.take(left if left is right else np.append(left, right))
        rows, (_, codes) = vectors._rows(), _renumber(vectors.words)
        is_shared = np.bincount(codes) > 1
        columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[codes]
        num_columns = np.count_nonzero(is_shared)

        products = np.zeros((len(left), len(right)), np.float32)
        for start in range(0, num_columns, _WORDS_PER_BLOCK):
            matrix = np.zeros(
                (rows[-1] + 1, min(_WORDS_PER_BLOCK, num_columns - start)), np.float32
            )
            in_block = (columns >= start) & (columns < start + _WORDS_PER_BLOCK)
            matrix[rows[in_block], columns[in_block] - start] = vectors.weights[
                in_block
            ]
            products += matrix[: len(left)] @ matrix[-len(right) :].T
        if left is right:
            np.fill_diagonal(products, 0)
        return products

    def exact_products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the float64 dot product of each pair of rows ``(left[i], right[i])``."""
        products = np.zeros(len(left))
        step = min(len(self.offsets), _WORDS_PER_BLOCK)
        stride = self.words.max() + 1
        for start in range(0, len(left), step):
            lhs, rhs = self.take(left[start : start + step]), self.take(
                right[start : start + step]
            )
            left_keys, right_keys = (
                side._rows() * stride + side.words for side in (lhs, rhs)
            )
            match_idx = np.searchsorted(right_keys[:-1], left_keys)
            term_products = (
                lhs.weights
                * rhs.weights[match_idx]
                * (right_keys[match_idx] == left_keys)
            )
            products[start : start + step] = np.add.reduceat(
                term_products, lhs.offsets[:-1]
            )
        return products

    def _rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def top_k_per_row(
    matrix: np.ndarray, k: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` values at or above ``threshold``."""
    rows = np.flatnonzero(matrix.max(axis=1, initial=-np.inf) >= threshold)
    columns = np.argpartition(matrix[rows], -min(k, matrix.shape[1]), axis=1)[:, -k:]
    rows = np.repeat(rows, columns.shape[1])
    columns = columns.ravel()
    meets_threshold = matrix[rows, columns] >= threshold
    return rows[meets_threshold], columns[meets_threshold]


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run sizes."""
    offsets = _offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes))


def _renumber(term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(term_ids).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 hash to decorrelate consecutive integers."""
    values = (values + 1) * 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
