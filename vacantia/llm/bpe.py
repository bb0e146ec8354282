"""Byte-level BPE encoding and decoding for DataFrames.

Both run in a single pass without a shuffle. Each worker builds the transducer lazily, creating
only the states that its input reaches.
"""

import base64
import os
import re
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm.arrays import lengths_to_offsets
from vacantia.llm.corpus import select_id_and_text
from vacantia.llm.text import iter_text_batches
from vacantia.llm.transducer import LazyTable, MergeTransducer, Utf8StreamDecoder
from vacantia.runtime import folders

# Pre-tokenization pattern: splits contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The regex module recognizes them, but tiktoken
# treats them as unassigned and therefore splits them as symbols.
_NEWER_CHARACTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1
    AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1
    1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81
    1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_UNASSIGNED = "\uffff"

_MAX_CACHED_CHARACTERS = 3_000_000
_ID_BATCH_SIZE = 4096
_ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, token_ids array<int>"


def read_ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """Read a BPE rank file with one Base64-encoded token and its ID per line.

    ``path`` is a local path or a URI and defaults to the 50k vocabulary in ``$TOKENIZER_DIR``. IDs
    must be below 1,114,112, which also bounds the broadcast size.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    content = folders.read_text(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    )
    lines = (line.split() for line in content.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte.")
    if not len(ranks) == len(
        {rank for rank in ranks.values() if 0 <= rank <= sys.maxunicode}
    ):
        raise ValueError(f"{path} has ids that repeat or are out of range.")
    return ranks


def encode_texts(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each row as tiktoken would, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    Each match of ``pattern`` is encoded separately, with no special tokens. ``decode_again`` adds
    the round-trip decoded ``text`` in the same pass. Null or empty text produces no tokens.
    Duplicate rows and null IDs are preserved, and extra columns are ignored.
    """
    state_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"ranks": dict(ranks)}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers cache broadcast values, so transducer states stored here are reused across tasks.
        worker_state = state_broadcast.value
        if "coders" not in worker_state:
            worker_state["coders"] = make_encoder(
                worker_state["ranks"], pattern
            ), make_decoder(worker_state["ranks"])
        encoder, decoder = worker_state["coders"]
        for batch, texts in iter_text_batches(batches):
            encoded = [encoder(text) for text in texts]
            lengths = np.array([len(ids) for ids in encoded])
            offsets = pa.array(lengths_to_offsets(lengths), pa.int32())
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "token_ids": pa.ListArray.from_arrays(offsets, np.concatenate(encoded)),
            }
            if decode_again:
                columns["text"] = [decoder(ids.tolist()) for ids in encoded]
            yield pa.record_batch(columns)

    schema = f"{_ENCODED_SCHEMA}, text string" if decode_again else _ENCODED_SCHEMA
    return select_id_and_text(documents).mapInArrow(encode_batches, schema)


def decode_tokens(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    A null array decodes to an empty string. Unknown or null tokens and invalid UTF-8 sequences
    decode to U+FFFD. Extra columns are ignored.
    """
    ranks_broadcast = encoded.sparkSession.sparkContext.broadcast(dict(ranks))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = make_decoder(ranks_broadcast.value)
        for batch in batches:
            texts = [decoder(ids.as_py() or []) for ids in batch["token_ids"]]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            )

    rows = encoded.select(F.col("doc_id").cast("bigint"), "token_ids")
    return rows.mapInArrow(decode_batches, "doc_id bigint, text string")


def make_encoder(
    ranks: Mapping[bytes, int], pattern: str
) -> Callable[[str], np.ndarray]:
    """Build a function that encodes text to token IDs, caching results for recent pre-tokens."""
    transducer, split = MergeTransducer(ranks), _make_splitter(pattern)
    cache_size = 0

    def encode_piece(piece: str) -> str:
        nonlocal cache_size
        cache_size += len(piece) + 4
        if cache_size > _MAX_CACHED_CHARACTERS:
            cache_size = 0
            cache.clear()
        return transducer.encode(piece.encode())

    def encode(text: str) -> np.ndarray:
        symbols = "".join(map(cache.__getitem__, split(text)))
        return np.frombuffer(symbols.encode("utf-32-le", "surrogatepass"), np.int32)

    cache = LazyTable(encode_piece)
    return encode


def _make_splitter(pattern: str) -> Callable[[str], list[str]]:
    piece_re = regex.compile(pattern)
    char_ranges = re.sub(
        r"\s*(\w+)", lambda match: chr(int(match[1], 16)), _NEWER_CHARACTERS
    )
    # Prefiltering with one wide range is much faster than testing every range on every character.
    newer_char_re = re.compile(
        f"[{char_ranges[0]}-{char_ranges[-1]}](?<=[{char_ranges}])"
    )

    def split(text: str) -> list[str]:
        if not newer_char_re.search(text):
            return piece_re.findall(text, concurrent=False)
        return [
            text[slice(*match.span())]
            for match in piece_re.finditer(newer_char_re.sub(_UNASSIGNED, text))
        ]

    return split


def make_decoder(ranks: Mapping[bytes, int]) -> Callable[[Sequence[int | None]], str]:
    """Build a function that decodes token IDs to text with a streaming UTF-8 decoder."""
    bytes_by_id = LazyTable(lambda _: "\ufffd".encode())
    bytes_by_id.update((rank, token) for token, rank in ranks.items())

    def decode(ids: Sequence[int | None]) -> str:
        stream = Utf8StreamDecoder()
        chunks = (
            ids[start : start + _ID_BATCH_SIZE]
            for start in range(0, len(ids), _ID_BATCH_SIZE)
        )
        parts = [
            stream.feed(b"".join(map(bytes_by_id.__getitem__, chunk)))
            for chunk in chunks
        ]
        return "".join(parts) + stream.close()

    return decode
