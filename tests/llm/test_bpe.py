"""Test that the BPE transducer matches tiktoken and that decoding restores the text."""

import codecs
import hashlib
import sys

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_documents, make_documents_from_texts, generate_text
from tests.support import read_table_records, collect_sorted_rows, table
from vacantia.llm import bpe
from vacantia.llm.queries import token_digests
from vacantia.llm.transducer import MergeTransducer, Utf8StreamDecoder


@pytest.fixture(scope="module")
def encode(ranks):
    return bpe.make_encoder(ranks, bpe.SPLIT_PATTERN)


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text("ab e'stl1.-\n\t\r\x1c\x85\xa0é漢🔥", max_size=60))
def test_encoding_matches_tiktoken(encode, expected_ids, text):
    assert encode(text).tolist() == expected_ids(text)


def test_pretokenization_matches_tiktoken_for_every_character(encode, expected_ids):
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    text = "".join(
        f"{char}'s " for char in regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}]", all_chars)
    )
    assert encode(text).tolist() == expected_ids(text)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_transducer_matches_tiktoken_for_arbitrary_merges(merged_tokens, text):
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in merged_tokens
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "small", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    symbols = MergeTransducer(ranks).encode(text.encode())
    assert list(map(ord, symbols)) == encoding.encode_ordinary(text)


@pytest.mark.parametrize(
    "unit", ["a", "ab", "=", "0", "é", generate_text(1, 400).replace(".", "")]
)
def test_lookahead_and_memory_stay_bounded_on_long_input(ranks, expected_ids, unit):
    piece = (unit.replace(" ", "") * 20_000)[:20_000]
    transducer = MergeTransducer(ranks, most_arcs=100)
    assert list(map(ord, transducer.encode(piece.encode()))) == expected_ids(piece)
    assert transducer.lookahead <= 2 * max(map(len, ranks))


# Synthetic byte streams, mostly invalid UTF-8.
BYTES = st.sampled_from(b"a\x80\x9f\xa0\xbf\xc3\xe0\xe2\xed\xf0\xf4\xff")
CHUNKS = st.lists(st.lists(BYTES).map(bytes))


@settings(deadline=None, max_examples=500)
@given(CHUNKS)
def test_stream_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(map(decoder.feed, chunks)) + decoder.close()
    assert text == codecs.decode(b"".join(chunks), errors="replace")


def test_stream_decoder_emits_character_on_final_byte():
    decoder = Utf8StreamDecoder()
    assert [decoder.feed(bytes([byte])) for byte in "é🔥".encode()] == [
        "",
        "é",
        "",
        "",
        "",
        "🔥",
    ]


def test_edge_case_rows_round_trip(spark, ranks, expected_ids):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "it's 🔥\0\ufeff\r\n\n",
        generate_text(1, 100_000),
    ]
    rows = [(None, "no id"), *enumerate(texts), (9, "twice"), (9, "twice")]
    encoded_df = bpe.encode_texts(make_documents(spark, rows), ranks)
    expected = [(doc_id, expected_ids(text)) for doc_id, text in rows]
    assert collect_sorted_rows(encoded_df) == [
        (doc_id, len(ids), ids) for doc_id, ids in expected
    ]
    assert collect_sorted_rows(bpe.decode_tokens(encoded_df, ranks)) == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert bpe.encode_texts(make_documents_from_texts(spark, []), ranks).collect() == []


def test_invalid_token_ids_decode_to_replacement_character(spark, ranks):
    rows = [(0, None), (1, [ranks[b"a"], None, 10**6]), (2, [ranks[b"\xc3"]])]
    decoded_df = bpe.decode_tokens(
        table(spark, "doc_id BIGINT, token_ids ARRAY<INT>", rows), ranks
    )
    assert collect_sorted_rows(decoded_df) == [(0, ""), (1, "a��"), (2, "�")]


def test_rejects_vocabulary_with_missing_byte_tokens(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        bpe.read_ranks(spark, str(tmp_path / "ranks"))


def test_token_digests_match_tiktoken_ids_and_source_text(
    spark, sample_dir, expected_ids
):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_table_records(sample_dir, "documents")
    )
    encoded = [(doc_id, expected_ids(text), text) for doc_id, text in rows]
    assert collect_sorted_rows(token_digests(spark, sample_dir)) == [
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text))
        for doc_id, ids, text in encoded
    ]
