"""Vectorised word splitting matches a regex reference implementation."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.arrays import hash_spans, iter_chunk_slices
from ledgerloom.llm.texts import WHITE_SPACE, split_words, hash_word_ngrams

TEXTS = st.lists(st.text("aAb \n\0é", max_size=24), min_size=1, max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_ngram_hashes_match_iff_words_match(texts, ngram_size, keep_short):
    expected = []
    for text in texts:
        words = re.findall(rb"[^ \n]+", text.encode().lower())
        count = max(len(words) - ngram_size + 1, keep_short and bool(words))
        expected.append([tuple(words[i : i + ngram_size]) for i in range(count)])

    sliced = pa.array(["not read", *texts])[1:]
    hashes, offsets = hash_word_ngrams(
        split_words(sliced, WHITE_SPACE), ngram_size, keep_short
    )

    assert np.diff(offsets).tolist() == [len(ngrams) for ngrams in expected]
    ngrams = [ngram for text_ngrams in expected for ngram in text_ngrams]
    assert len(set(zip(hashes, ngrams))) == len(set(hashes)) == len(set(ngrams))


def test_span_hash_depends_on_length_and_byte_order():
    data = b"aaaaaaaabbbbbbbbaaaaaaaa\0\0"
    starts, ends = np.array([(0, 16), (8, 24), (16, 24), (16, 25), (16, 26)]).T
    assert len(set(hash_spans(data, starts, ends))) == 5


def test_chunks_cover_all_rows_and_isolate_oversized_rows():
    chunks = list(iter_chunk_slices(np.array([4, 6, 1, 50, 0, 3]), 10))
    assert chunks == [slice(0, 2), slice(2, 3), slice(3, 4), slice(4, 6)]
