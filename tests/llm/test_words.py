"""Tests for byte-level word splitting and shingling against Python string equivalents."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from faultcast.llm.words import hash_shingles, split_words
from tests.llm.support import word_shingles

TEXTS = st.lists(st.text("ab \n\x00é字😀\u00a0\u2003", max_size=40), max_size=6)


@settings(max_examples=300)
@given(TEXTS)
def test_split_words_matches_str_split(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    data = words.texts.values.tobytes()
    actual = [data[start:end].decode() for start, end in zip(words.starts, words.ends)]
    assert actual == [word for text in texts for word in text.split()]
    assert list(words.hashes.lengths) == [len(text.split()) for text in texts]
    hashes = words.hashes.values
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@settings(max_examples=300)
@given(TEXTS)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    hashed = hash_shingles(
        split_words(pa.array(texts, pa.string())).hashes, 2
    ).distinct()
    expected = [word_shingles(text.split(), 2) for text in texts]
    assert list(hashed.lengths) == [len(shingles) for shingles in expected]
    for a in range(len(texts)):
        for b in range(a):
            assert len(set(hashed[a]) & set(hashed[b])) == len(
                expected[a] & expected[b]
            )
