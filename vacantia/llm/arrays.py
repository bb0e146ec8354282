"""NumPy helpers for ragged arrays, stored as flat ``values`` and row ``offsets``.

Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in an Arrow list array.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values + np.uint64(GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def hash_slices(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = GOLDEN_GAMMA
) -> np.ndarray:
    """Return a 64-bit rolling hash of each ``values[start:end]``, in linear time even with overlap."""
    powers = np.cumprod(np.full(len(values) + 1, base, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    # Shift every slice to a common power, then divide it out, so hashes are position-independent.
    inverse_power = np.uint64(pow(base, -len(values), 2**64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - starts]
        * inverse_power
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row independently, so other rows in the batch cannot affect the result."""
    return np.bincount(parent_indices(offsets), values, len(offsets) - 1).astype(
        np.float64
    )


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert rows of 64-bit values to an Arrow list array for a Spark ``array<bigint>`` column."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values.view(np.int64)
    )


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode rows of non-negative integers as varints (7 data bits plus a continuation bit)."""
    widths = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(widths)
    packed = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        packed[positions] = values.astype(np.uint8) | 0x80
        pending = np.flatnonzero(values > 0x7F)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    packed[byte_offsets[1:] - 1] &= 0x7F
    buffers = [
        None,
        pa.py_buffer(byte_offsets[offsets].astype(np.int32)),
        pa.py_buffer(packed),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(rows: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_varints`` into values and offsets."""
    row_bytes = rows.to_pylist()
    packed = np.frombuffer(b"".join(row_bytes), np.uint8)
    last_idx = np.flatnonzero(packed < 0x80)
    values = packed[last_idx].astype(np.int64)
    pending, lookback = np.arange(len(last_idx)), 1
    while len(pending := pending[packed[last_idx[pending] - lookback] >= 0x80]):
        values[pending] = (
            values[pending] << 7 | packed[last_idx[pending] - lookback] & 0x7F
        )
        lookback += 1
    return values, np.searchsorted(
        last_idx, lengths_to_offsets(np.array([len(row) for row in row_bytes]))
    )
