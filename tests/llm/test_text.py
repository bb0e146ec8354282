"""Tests for the array helpers and batch tokenizer against pure-Python references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, count_shingles, tokens_of, words_of
from vacantia.llm import arrays
from vacantia.llm.text import Tokenizer, distinct_shingles, ngrams, iter_text_batches

WORDS = Tokenizer()
VERBATIM = Tokenizer(verbatim=True)
TEXTS = st.lists(st.text("aAbéÉß1_.,!\n\t 🔥\0", max_size=30), min_size=1, max_size=5)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)), min_size=1))
def test_varint_packing_round_trips(rows):
    values = np.array(sum(rows, []), np.int64)
    offsets = arrays.lengths_to_offsets(np.array([len(row) for row in rows]))
    unpacked, unpacked_offsets = arrays.unpack(arrays.pack_varints(values, offsets))
    assert (
        unpacked.tolist() == values.tolist()
        and unpacked_offsets.tolist() == offsets.tolist()
    )


@pytest.mark.parametrize(
    ("tokenize", "plain"), [(WORDS, words_of), (VERBATIM, tokens_of)]
)
@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_tokens_are_equal(tokenize, plain, texts):
    hashes, offsets = tokenize(texts)
    tokens = [token for text in texts for token in plain(text)]
    assert np.diff(offsets).tolist() == [len(plain(text)) for text in texts]
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_shingles_are_independent_of_batching():
    text = generate_text(1, 30_000)
    unbatched, counts = distinct_shingles(ngrams(WORDS([text]), 5))
    batched, _ = distinct_shingles(
        ngrams(WORDS(["one two three", "", text, "four"]), 5)
    )
    assert np.array_equal(unbatched.hashes, batched.hashes)
    assert sorted(counts) == sorted(count_shingles(text).values())


def test_tokenizer_splits_ideographs_and_keeps_combining_marks_attached():
    assert np.diff(WORDS(["漢字かな ok", "हिन्दी भाषा"]).bounds).tolist() == [5, 2]


def test_batching_keeps_texts_whole_and_replaces_invalid_utf8():
    # The last value is intentionally invalid UTF-8.
    raw = pa.array([b"a" * 400_000, None, b"b", b"c\xff"]).view(pa.string())
    batches = [
        texts
        for _, texts in iter_text_batches(
            [pa.record_batch({"text": raw})], most_texts=2
        )
    ]
    assert batches == [["a" * 400_000], ["", "b"], ["c�"]]
