"""Vectorized tokenization and shingle hashing for text batches, with no per-word Python loop.

A word is a run of letters, digits and combining marks, or a single ideograph or kana.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vacantia.llm.arrays import (
    lengths_to_offsets,
    hash_slices,
    parent_indices,
    concat_ranges,
)

SPACE, PUNCTUATION, LETTER, IDEOGRAPH = range(4)

# Shingle hashes leave the high bits free for the text index, so one sort orders a whole batch.
SHINGLE_BITS = 52
_MAX_BATCH_TEXTS = 1 << (64 - SHINGLE_BITS)
_BATCH_BYTES = 1 << 18
_TOKEN_BATCH_SIZE = 1 << 13

# Unicode ranges for kana and CJK ideographs, which are written without spaces between words.
_UNSPACED_SCRIPT_RANGES = (
    (0x3041, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)


class Tokens(NamedTuple):
    """Hashed tokens or n-grams. Text ``i`` maps to ``hashes[bounds[i] : bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def of(self, mask: np.ndarray) -> "Tokens":
        """Return the tokens of the texts selected by the boolean ``mask``."""
        lengths = np.diff(self.bounds)
        return Tokens(
            self.hashes[np.repeat(mask, lengths)], lengths_to_offsets(lengths[mask])
        )


class CharacterBuffer(NamedTuple):
    """A batch as one array of code points, with a newline before each text and after the last."""

    codes: np.ndarray
    kinds: np.ndarray
    text_starts: np.ndarray
    token_starts: np.ndarray
    token_ends: np.ndarray


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], most_texts: int = _MAX_BATCH_TEXTS
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Split a task's rows into small batches and yield each with its decoded ``text`` values.

    Nulls become empty strings and invalid UTF-8 becomes U+FFFD. Individual texts are never split.
    """
    for batch in batches:
        encoded = batch["text"].fill_null("").cast(pa.large_binary())
        byte_offsets = lengths_to_offsets(pc.binary_length(encoded).to_numpy())
        start = 0
        while start < len(batch):
            end = int(np.searchsorted(byte_offsets, byte_offsets[start] + _BATCH_BYTES))
            end = min(end, start + most_texts, len(batch))
            texts = [
                raw.decode(errors="replace") for raw in encoded[start:end].to_pylist()
            ]
            yield batch[start:end], texts
            start = end


class Tokenizer:
    """Splits texts into lowercase words. ``verbatim`` preserves case and runs of punctuation."""

    def __init__(self, verbatim: bool = False) -> None:
        characters = np.arange(0x20000, dtype=np.uint32).view("U1")
        self._kinds = np.full(sys.maxunicode + 1, PUNCTUATION, np.uint8)
        self._kinds[np.flatnonzero(np.strings.isalnum(characters))] = LETTER
        non_alnum_codes = np.flatnonzero(
            self._kinds[: len(characters)] == PUNCTUATION
        ).tolist()
        self._kinds[
            [
                code
                for code in non_alnum_codes
                if unicodedata.category(chr(code))[0] == "M"
            ]
        ] = LETTER
        self._kinds[np.flatnonzero(np.strings.isspace(characters))] = SPACE
        for first, last in _UNSPACED_SCRIPT_RANGES:
            self._kinds[first : last + 1] = IDEOGRAPH
        self._least_kind = PUNCTUATION if verbatim else LETTER
        self._spelling = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        # Remap NUL, since a zero would not contribute to the hash.
        self._spelling[0] = sys.maxunicode + 1
        if not verbatim:
            uppercase_codes = np.flatnonzero(np.strings.isupper(characters)).tolist()
            self._spelling[uppercase_codes] = [
                ord(chr(code).lower()[0]) for code in uppercase_codes
            ]

    def __call__(self, texts: list[str]) -> Tokens:
        return self.tokens(self.layout(texts))

    def layout(self, texts: list[str]) -> CharacterBuffer:
        """Concatenate the texts into a character buffer and find the token boundaries."""
        codes = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        kinds = self._kinds.take(codes)
        boundaries = 1 + np.flatnonzero(
            (kinds[1:] != kinds[:-1]) | (kinds[1:] == IDEOGRAPH)
        )
        start_indices = np.flatnonzero(kinds[boundaries] >= self._least_kind)
        text_starts = 1 + lengths_to_offsets(
            np.array([len(text) + 1 for text in texts])
        )
        return CharacterBuffer(
            codes,
            kinds,
            text_starts,
            boundaries[start_indices],
            boundaries[start_indices + 1],
        )

    def tokens(self, buffer: CharacterBuffer) -> Tokens:
        """Hash the tokens in batches to limit memory use on long texts."""
        hashes = np.empty(len(buffer.token_starts), np.uint64)
        for batch_start in range(0, len(hashes), _TOKEN_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _TOKEN_BATCH_SIZE)
            starts = buffer.token_starts[batch]
            ends = buffer.token_ends[batch]
            normalized_codes = self._spelling.take(buffer.codes[starts[0] : ends[-1]])
            hashes[batch] = hash_slices(
                normalized_codes, starts - starts[0], ends - starts[0]
            )
        return Tokens(hashes, np.searchsorted(buffer.token_starts, buffer.text_starts))


def ngrams(tokens: Tokens, n: int, short_whole: bool = False) -> Tokens:
    """Hash all token n-grams. With ``short_whole``, a shorter non-empty text yields one n-gram."""
    lengths = np.diff(tokens.bounds)
    counts = np.maximum(lengths - n + 1, (lengths > 0) & short_whole)
    starts = concat_ranges(tokens.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, n), counts)
    return Tokens(hash_slices(tokens.hashes, starts, ends), lengths_to_offsets(counts))


def distinct_shingles(shingles: Tokens) -> tuple[Tokens, np.ndarray]:
    """Return each text's distinct shingles in ascending order, with their occurrence counts."""
    text_idx = parent_indices(shingles.bounds).view(np.uint64)
    keys = text_idx << SHINGLE_BITS | shingles.hashes >> (64 - SHINGLE_BITS)
    keys, counts = np.unique(keys, return_counts=True)
    bounds = np.searchsorted(
        (keys >> SHINGLE_BITS).view(np.int64), np.arange(len(shingles.bounds))
    )
    return Tokens(keys & np.uint64((1 << SHINGLE_BITS) - 1), bounds), counts
